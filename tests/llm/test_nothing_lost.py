"""What corpus steps must keep or find, on rows made up for the test; the credentials are invented."""

import pytest

from feedlens.llm import decontamination, language, pii, quotes


def test_unlinked_marks_stay(spark):
    rows = [(1, "We meet at the old bridge near the market tomorrow.\nBring water."),
            (2, "> We meet at the old bridge near the market tomorrow.\n>\n> Bring water.\nFine.\n>= 5 people are needed\n> /dev/null is where it goes"),
            (3, "> 3 apples\n\n>> Fine.\nNo quote above."), (4, "> We meet at the old\n> bridge near the market tomorrow.\nAgain?"), (5, None)]
    frame = spark.createDataFrame([(1, t, "user", x, 0, 0) for t, x in rows],
                                  "conv_id long, turn int, role string, text string, part int, gone int")
    found = {r.turn: (r.text, r.reply_to) for r in quotes.link_quotations(frame).collect()}
    assert found == {1: (rows[0][1], None), 2: ("Fine.\n>= 5 people are needed\n> /dev/null is where it goes", 1),
                     3: ("> 3 apples\n\nNo quote above.", 2), 4: ("Again?", 1), 5: ("", None)}


def test_unlabelled_corpus_stays(spark):
    rows = [(1, "one text", None), (2, None, None), (3, " 12 ", None), (4, "größer", None), (4, "größer", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in language.keep_known_languages(docs).collect()) == [1, 4, 4]


SECRETS = {"password: hunter2x9": "hunter2x9", "my passport C01X00T47 expired": "C01X00T47", "login = anna_1987.": "anna_1987"}
PLAIN = ["the key 2nd floor", "call me at 5pm", "a token economy", "see page a4b6c8", "the account of 1987", "Karte: Berlin"]


def test_short_secrets_after_cue_words(spark):
    rows = [*SECRETS, *PLAIN] + [f"api key: {i:040x}" for i in range(30)] + [f"order {i} of {10_000_000 + i} pages" for i in range(30)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(2).cache()
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(docs).collect()}
    assert [masked[i] for i in range(3)] == [t.replace(s, "<SECRET>") for t, s in SECRETS.items()]
    assert [masked[3 + i] for i in range(len(PLAIN))] == PLAIN


@pytest.mark.parametrize("words", [4, 5, 7, 8, 13])
def test_short_benchmark_items(spark, words):
    item = [f"w{i}" for i in range(words)]
    texts = [["a", *item, "b"], item, item[:-1], [*item[:1], "x", *item[1:]], []]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(item).upper() + "!"), (2, "a b"), (3, None)], "item_id long, text string")
    found = {r.doc_id for r in decontamination.contaminated(docs, bench).collect()}
    assert found >= {0, 1} and (found == {0, 1} or words >= 8)
