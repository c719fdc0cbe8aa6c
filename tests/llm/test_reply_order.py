"""The place of each turn in reply order, against a walk through the tree of answers."""

import random

import pytest

from feedlens.llm import quotes


def reply_order(replies, turns):
    """The turns sorted by the answered turns that lead to them."""
    above, path = {}, ()
    for t in turns:
        if t in replies:
            path = (*above[replies[t]], replies[t])
        above[t] = path
    return sorted(turns, key=lambda t: (*above[t], t))


@pytest.mark.parametrize("block", [quotes.BLOCK, 4])
def test_places_follow_the_tree_of_answers(spark, monkeypatch, block):
    monkeypatch.setattr(quotes, "BLOCK", block)
    draw, answers, turns = random.Random(1), {}, {}
    for conv in range(12):
        turns[conv] = sorted(draw.sample(range(90), 60))
        # Some conversations have no branch; in one, all branches hang on the first turn; in one, each hangs on the one before.
        answers[conv] = {t: turns[conv][0 if conv == 2 else i - 2 if conv == 3 else draw.randrange(i - 1)]
                         for i, t in enumerate(turns[conv]) if i > 1 and conv and (conv in (2, 3) or draw.random() < 0.4)}
    found = quotes._places(
        spark.createDataFrame([(c, t) for c in turns for t in turns[c]], "conv_id long, turn int"),
        spark.createDataFrame([(c, t, r) for c in turns for t, r in answers[c].items()], "conv_id long, turn int, reply_to int")).collect()
    places = {(r.conv_id, r.turn): r.place for r in found}
    assert len(found) == 12 * 60
    for conv in turns:
        assert [places[conv, t] for t in reply_order(answers[conv], turns[conv])] == list(range(60))


def test_place_is_one_number(spark):
    rows = spark.createDataFrame([(1, 0, "user", "a")], "conv_id long, turn long, role string, text string")
    assert dict(quotes.link_quotations(rows).dtypes)["place"] == "bigint"
