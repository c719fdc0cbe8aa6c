"""Exact deduplication of stored documents, made up for the tests, against grouping by text."""

import hashlib
import uuid

import pytest
from pyspark.sql import functions as F

from feedlens.llm import exact_dedup

TEXTS = ["same", "same", "Same", "same ", None, "", "long " * 40_000, "long " * 40_000, "alone", "b", "a", "b", "same"]
SCHEMA = "doc_id long, text string, digest string, copies int, place int, keeper string"


@pytest.fixture
def folder(spark, scratch):
    path = f"{scratch}/{uuid.uuid4().hex}"
    store(spark, path, [(i, t) for i, t in enumerate(TEXTS)])
    return path


def store(spark, path, rows):
    # The other columns are named like the operator's own.
    spark.createDataFrame([(*r, "x", 1, 2, "y") for r in rows], SCHEMA).repartition(3).write.mode("append").parquet(f"{path}/documents.parquet")


def expected(texts):
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(text or "", []).append(i)
    return sorted((i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]),
                   hashlib.sha256((t or "").encode()).hexdigest()) for i, t in enumerate(texts))


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.least(F.length(text), F.lit(5)).cast("string")])
def test_equals_grouping_by_text(spark, folder, digest):
    """Also with a digest under which most texts collide."""
    found = exact_dedup.exact_duplicates(spark, folder, f"{folder}/progress", digest, max_files_per_trigger=1)
    assert sorted(map(tuple, found.collect())) == expected(TEXTS)


def test_later_files_meet_the_kept_state(spark, folder):
    exact_dedup.exact_duplicates(spark, folder, f"{folder}/progress").collect()
    later = ["alone", "same", "new"]
    store(spark, folder, [(len(TEXTS) + i, t) for i, t in enumerate(later)])
    found = exact_dedup.exact_duplicates(spark, folder, f"{folder}/progress")
    assert sorted(map(tuple, found.collect())) == expected(TEXTS + later)


def test_hot_digests_join_apart_from_the_rest(spark, folder):
    """Nearly all rows share one text; its group is found although its rows have keys of their own."""
    many = f"{folder}/many"
    store(spark, many, [(i, "hot" if i % 50 else f"t{i // 100}") for i in range(3_000)])
    found = exact_dedup.exact_duplicates(spark, many, f"{folder}/progress")
    sizes = {r.group_size: r["count"] for r in found.groupBy("group_size").count().collect()}
    assert sizes == {2940: 2940, 2: 60} and found.where("kept").count() == 31


def test_rows_without_or_with_repeated_id(spark, folder):
    odd = f"{folder}/odd"
    store(spark, odd, [(None, "t"), (4, "t"), (4, "t"), (None, "u"), (None, "u")])
    found = [tuple(r)[:4] for r in exact_dedup.exact_duplicates(spark, odd, f"{folder}/progress").collect() if r.kept]
    assert sorted(found, key=str) == [(4, 4, 3, True), (None, None, 2, True)]


def test_empty_table(spark, folder):
    empty = f"{folder}/empty"
    store(spark, empty, [])
    assert exact_dedup.exact_duplicates(spark, empty, f"{folder}/progress").count() == 0
