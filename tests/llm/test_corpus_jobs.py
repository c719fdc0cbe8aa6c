"""The corpus jobs on small folders of tables made up for the tests: held-out labels, word order, the whole pipeline."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedlens.llm import language, quality, toxicity

SUBJECTS = "The miller|A young sailor|Our neighbour|The old queen|My sister|Every baker".split("|")
VERBS = "carries|paints|forgets|repairs|admires|sells".split("|")
OBJECTS = "a wooden boat|the garden gate|two silver spoons|his winter coat|an empty barrel|the village clock".split("|")
PLACES = "near the river|behind the church|before sunrise|in the market|under the bridge|without a word".split("|")


def prose(n, seed):
    """``n`` sentences of about nine words."""
    draw = random.Random(seed)
    return " ".join(" ".join(map(draw.choice, (SUBJECTS, VERBS, OBJECTS, PLACES))) + "." for _ in range(n))


def test_shuffled_words_score_lower(spark):
    junk = lambda i: " ".join(w.upper() + "$$$" for w in prose(9, i).split())
    docs = spark.createDataFrame([(i, prose(9, i) if i % 4 else junk(i)) for i in range(400)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    model = quality.learn_quality(docs, labels)
    draw, unseen = random.Random(2), [prose(9, i) for i in range(1000, 1050)]
    salad = [" ".join(draw.sample(t.split(), len(t.split()))) for t in unseen]
    score = lambda texts: model.score([t.encode() for t in texts])
    assert min(score(unseen)) > 0.7 and max(score(salad)) < 0.5 and max(score(map(junk, range(1000, 1050)))) < 0.5
    # Very long, empty and tiny texts get a score too.
    assert np.isfinite(score([prose(20_000, 1), "", "a", "ab"])).all()


@pytest.mark.parametrize("job, divisor, held", [(quality.quality_job, 4, 2), (toxicity.toxicity_job, 5, 0), (language.language_job, 3, 1)])
def test_held_out_labels_are_not_learned(spark, tmp_path, job, divisor, held):
    is_held = lambda i: zlib.crc32(str(i).encode()) % divisor == held
    results = []
    for name, changed in (("as_is", lambda i, v: v), ("changed", lambda i, v: 1 - v if is_held(i) else v)):
        rows = [(i, prose(8, i) + (" blorgface" if i % 3 == 0 else "") + (" ##$$ |" * 20 if i % 2 else ""),
                 ["en", "de"][changed(i, i % 2)], "s", 1) for i in range(200)]
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame([(i, changed(i, 1 - i % 2), changed(i, int(i % 3 == 0))) for i in range(200)],
                              "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        results.append(sorted(map(tuple, job(spark, f"{tmp_path}/{name}").collect())))
    assert results[0] == results[1]
    assert [r[1] for r in results[0]] == [is_held(i) for i in range(200)]


def test_pipeline_from_documents_to_mix(spark, tmp_path):
    item = " ".join(f"question{i}" for i in range(30))
    texts = {i: prose(12, i) for i in range(60)}
    texts |= {100: texts[7], 101: texts[7], 102: prose(6, 200) + " " + item + " " + prose(6, 201),
              103: prose(12, 300) + " Write to anna.smith@example.org today.", 104: None, 105: "12 34!"}
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        before, docs = docs, spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == before.columns
        kept[name] = {r.doc_id for r in docs.collect()}
    clean = set(range(60)) - {7}
    assert kept["language"] == set(texts) - {104, 105}
    assert clean < kept["near_duplicates"] and len(kept["near_duplicates"] & {7, 100, 101}) == 1
    assert kept["decontamination"] == kept["near_duplicates"] - {102} == kept["personal_data"]
    masked = {r.doc_id: r.text for r in docs.collect()}
    assert "anna.smith" not in masked[103] and masked[103].startswith(texts[103][:100])
    assert all(masked[i] == texts[i] for i in clean)
    mix = corpus_pipeline.run(spark, str(tmp_path))
    assert 0 < mix.count() and {r.doc_id for r in mix.collect()} <= kept["personal_data"]
