"""Corpus operators on small rows made up for the tests, odd ones included."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.llm import decontamination, html_text, language, mixing, pii, quality, quotes, simhash, topk, toxicity
from feedlens.llm.components import smallest_reachable

WORDS = {"en": "the of and river stone walks under bright morning window garden letter".split(),
         "de": "der und straße über schloß mädchen fährt nächste brücke größe zwölf".split()}


def text_of(lang, n, seed):
    return " ".join(random.Random(seed).choices(WORDS[lang], k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Sixty documents, then a null, an empty, a blank, a letterless and a very long text, and a repeated row."""
    rows = [(i, text_of("en" if i % 2 else "de", 40 + i, i), "en" if i % 2 else "de", f"s{i % 4}") for i in range(60)]
    rows += [(100, None, "en", None), (101, "", None, "s0"), (102, " \n\t", "en", "s1"), (103, "12 34!", None, "s2"),
             (104, text_of("en", 60_000, 5), "en", "s0"), rows[3]]
    # Columns named like the operators' own ones must not disturb them.
    return spark.createDataFrame([(*r, 0, "x", 1) for r in rows],
                                 "doc_id long, text string, lang string, source string, size int, fingerprint string, score int").cache()


def test_components_of_a_path_and_a_star(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(50, i) for i in range(51, 60)] + [(70, 70), (None, 3)],
                                  "a long, b long")
    found = {r.id: r.component for r in smallest_reachable(links).collect()}
    assert found == {i: 0 for i in range(1, 21)} | {i: 50 for i in range(51, 60)}


@pytest.mark.parametrize("block", [simhash.BLOCK, 5])
def test_links_join_all_near_fingerprints(spark, block):
    draw = random.Random(1)
    prints = {draw.getrandbits(64) for _ in range(150)}
    for start in list(prints)[:12]:
        for _ in range(8):
            start ^= sum(1 << b for b in draw.sample(range(64), draw.randint(1, 4)))
            prints.add(start)
    prints = sorted(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    frame = spark.createDataFrame(list(enumerate(signed)), "id long, fingerprint long")
    found = {r.id: r.component for r in smallest_reachable(simhash.near_links(frame, 3, block)).collect()}
    label = list(range(len(prints)))
    for _ in prints:
        before = list(label)
        for i, p in enumerate(prints):
            label[i] = min(label[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3)
        if before == label:
            break
    assert [found.get(i, i) for i in range(len(prints))] == label


def test_near_duplicates_on_odd_rows(docs):
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert simhash.near_duplicates(docs).count() == 66
    assert {rows[i].component_id for i in (100, 101, 102)} == {100} and rows[100].fingerprint == "0" * 16
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()}.isdisjoint({101, 102})


def test_decontamination_tolerates_replaced_words(spark):
    vocabulary = [f"w{i}" for i in range(500)]
    item = random.Random(3).sample(vocabulary, 30)
    changed = [w if i % 6 else "other" for i, w in enumerate(item)]
    filler = random.Random(4).choices(vocabulary, k=80)
    texts = [filler, filler + item, changed + filler, filler[:40] + item[:13] + filler[40:], item[:9] + filler, None]
    docs = spark.createDataFrame([(i, t and " ".join(t), "z") for i, t in enumerate(texts)], "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([(7, " ".join(item).upper()), (8, None), (9, "too short")], "item_id long, text string")
    found = decontamination.contaminated(docs, bench)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 7), (2, 7), (3, 7)}
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, bench).collect()} == {0, 4, 5}


def test_any_two_replaced_words_leave_a_seed():
    for a in range(decontamination.WINDOW):
        for b in range(decontamination.WINDOW):
            assert any({a, b}.isdisjoint(at + o for o in mask) for mask in decontamination.MASKS
                       for at in range(decontamination.WINDOW - decontamination.SPAN + 1))


def test_personal_data_positions_and_masks(spark):
    # Made-up addresses and numbers.
    text = "é Mail a.b@c.de.x or +1 (555) 555-0100, host 10.0.0.255 not 10.0.0.256; card 4111 1111 1111 1111."
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "a@b.c_d@e.f"), (5, "7" * 50_000), (6, "x" * 50_000)],
                                 "doc_id long, text string")
    model = pii.learn_span_classifier(docs)
    rows = {r.doc_id: r for r in pii.find_personal_data(docs, model).collect()}
    base = [s for s in rows[1].spans.split(",") if s.split(":")[0] in ("email", "ip", "card", "phone")]
    assert [(k, text[int(a):int(b)]) for k, a, b in (s.split(":") for s in base)] == [
        ("email", "a.b@c.de.x"), ("phone", "+1 (555) 555-0100"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111")]
    assert rows[4].n_email == 2 and rows[2].spans == rows[3].spans == ""
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(docs).collect()}
    assert "<EMAIL> or <PHONE>, host <IP> not" in masked[1] and masked[2] is None and masked[3] == ""


def test_mix_meets_its_targets(docs):
    rows = mixing.mix_sources(docs).toPandas()
    assert len(rows) == 66 and (rows.taken <= 3 * rows["size"]).all()
    per_source = rows.groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "source_size": "first", "size": "sum"})
    assert (abs(per_source.taken - per_source.target) <= 0.5).all() and (per_source.source_size == per_source["size"]).all()
    assert per_source.target.sum() == pytest.approx(rows["size"].sum())
    again = mixing.mix_sources(docs.repartition(5)).toPandas()
    order = ["doc_id", "taken"]
    assert rows[order].sort_values(order).values.tolist() == again[order].sort_values(order).values.tolist()


def test_top_k_equals_all_products(spark):
    draw = np.random.default_rng(2)
    vectors = draw.integers(-3, 4, (90, 4)) / 64
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(200, None), (201, [1.0, None, 0.0, 0.0]), (202, [float("nan")] * 4)]
    found = topk.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 5).collect()
    scores = np.floor(64 * vectors) @ np.floor(64 * vectors).T
    for q in range(0, 90, 20):
        best = sorted((-scores[q, i], i) for i in range(90) if i != q)[:5]
        assert sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q) == [(k + 1, i, -s) for k, (s, i) in enumerate(best)]


def test_languages_and_mixtures(docs, spark):
    model = language.learn_languages(docs.where("doc_id < 40"))
    found = {r.doc_id: r for r in language.identify_languages(docs, model).collect()}
    assert all(found[i].lang_pred == ("en" if i % 2 else "de") for i in range(40, 60))
    assert {found[i].lang_pred for i in (100, 101, 102, 103)} == {"und"}
    mixed = model.mixture((text_of("en", 300, 1) + " " + text_of("de", 300, 2)).encode())
    assert set(mixed) == {"en", "de"} and min(mixed.values()) > 0.3
    kept = language.keep_known_languages(docs)
    assert kept.columns == docs.columns and kept.count() == 62


def test_classifiers_separate_unseen_texts(spark):
    junk, slur = " ".join(["###$$ |"] * 30), " blorgface "  # an invented insult
    rows = [(i, text_of("en", 80, i) + (slur if i % 3 == 0 else " ") + (junk if i % 4 == 0 else "")) for i in range(400)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"), (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    seen = labels.where("doc_id < 250")
    toxic = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, seen)).collect()}
    good = {r.doc_id: r for r in quality.score_quality(docs, quality.learn_quality(docs, seen)).collect()}
    unseen = range(250, 400)
    assert np.mean([toxic[i] == (i % 3 == 0) for i in unseen]) > 0.95
    assert np.mean([good[i].predicted == (i % 4 != 0) for i in unseen]) > 0.95
    assert 0 <= good[900].score <= 1 and 900 in toxic
    none = seen.where("false")
    assert toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, none)).count() == 402
    assert quality.score_quality(docs, quality.learn_quality(docs, none)).count() == 402


def test_main_text_of_unseen_layouts(spark):
    model = html_text.learn_main_text(300)
    page = ("<html><head><title>t</title><script>var a='<p>no</p>'</script></head><body><nav><a href=/>Home</a></nav>"
            "<article><h1>A &amp; B</h1><p>First <b>bold</b>face  text, with words.<p>Second paragraph, as long as the first.</article>"
            "<div class='comments'><div class=comment><b>Ann</b><p>Nice read.</p></div></div><footer>&copy; us</footer></body>")
    frame = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<foo")], "page_id long, url string, html string")
    rows = {r.page_id: r for r in html_text.extract_main_text(frame, model).collect()}
    assert rows[1].text == "A & B First boldface text, with words. Second paragraph, as long as the first."
    assert rows[1].n_chars == len(rows[1].text) and [rows[i].text for i in (2, 3, 4)] == ["", "", ""]


def test_quotations_become_links(spark):
    # An invented conversation.
    turns = ["Where do we meet?", "At the old bridge.\nBring a lamp.", "What time?", "> at the OLD bridge\nWhich one?",
             ">> Where do we meet?\n> At the old bridge. Bring\n> a lamp.\nFine.", None]
    rows = spark.createDataFrame([(1, i, "user", t) for i, t in enumerate(turns)] + [(None, 1, "user", "> x\ny")],
                                 "conv_id long, turn long, role string, text string")
    found = {(r.conv_id, r.turn): r for r in quotes.link_quotations(rows).collect()}
    assert [found[1, i].reply_to for i in range(6)] == [None, None, None, 1, 1, None]
    assert found[1, 4].text == "Fine." and found[1, 5].text == "" and found[None, 1].place is None
    order = sorted(range(6), key=lambda i: found[1, i].place)
    assert order == [0, 1, 3, 4, 5, 2]


def test_parts_of_messages_are_found_when_quoted(spark):
    # An invented conversation.
    turns = ["Yes. We meet at the old bridge near the mill. Bring a lamp!",
             "The first paragraph is about boats\nand oars.\n\nThe second tells of the weather\non the lake.\n\nThe third is on food.",
             "Yes.", "Fine.",
             "> Bring a lamp!\nWhich?",
             "> The first paragraph is\n> about boats and oars.\n>\n> The third\n> is on food.\nGood.",
             "> at the old bridge near\nWhere is it?", "> the mill\nWhose?", "> Yes.\nSure?", "> Nobody said this here.\nHm.", "...", "> ...\nWell?"]
    rows = spark.createDataFrame([(1, i, "user", t) for i, t in enumerate(turns)], "conv_id long, turn long, role string, text string")
    found = {r.turn: r.reply_to for r in quotes.link_quotations(rows).collect()}
    assert [found[i] for i in range(4, 12)] == [0, 1, 0, 0, 2, None, None, None]


def test_empty_tables(docs, spark):
    none = docs.where("false")
    assert simhash.near_duplicates(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert language.identify_languages(none, language.learn_languages(none)).count() == 0
    assert pii.find_personal_data(none, pii.learn_span_classifier(none)).count() == 0
    assert decontamination.contaminated(none, docs.select(F.col("doc_id").alias("item_id"), "text").where("false")).count() == 0
    assert topk.top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True), 3).count() == 0
