"""The Merkle manifest against a tree built by hand-written recursion, on rows made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from feedlens.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, received_text string, leaf string, root int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))


def climb(nodes):
    """The top of a list of nodes and, for each, the hashes beside it on the way up."""
    ways = [[] for _ in nodes]
    groups = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for j in run:
                for i in groups[j]:
                    ways[i].append(("".join(nodes[k] for k in run if k < j), "".join(nodes[k] for k in run if k > j)))
        nodes, groups = [digest(*(nodes[k] for k in run)) for run in runs], [sum((groups[k] for k in run), []) for run in runs]
    return nodes[0], ways


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    parts = [sorted(r for r in rows if r[1] == s) for s in sources]
    trees = [climb([leaf(r, r[4]) for r in part]) for part in parts]
    root, upper = climb([top for top, _ in trees])
    out = {}
    for part, (top, ways), way in zip(parts, trees, upper):
        for row, steps in zip(part, ways):
            steps, folded = steps + way, leaf(row, row[5])
            for left, right in steps:
                folded = digest(left, folded, right)
            proof = digest(*(left + right for left, right in steps))
            out[row[0]] = (row[0], leaf(row, row[4]), top, root, proof, folded, folded == root)
    return out


@pytest.mark.parametrize("count,spread", [(1, 1), (40, 1), (900, 1), (300, 10**12)])
def test_matches_a_tree_built_by_recursion(spark, count, spread):
    """One leaf, several sources, a source of more than one block, and ids far apart, negative ones included."""
    rows = [((i - count // 3) * spread, [None, "a", "é", "B"][0 if i % 7 else i % 4], "en" if i % 5 else None, i if i % 3 else None,
             f"text {i}" if i % 11 else None, f"text {i}" if i % 13 and i % 11 else None, "x", 1) for i in range(count)]
    found = {r.doc_id: tuple(r) for r in manifest.verify_received(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == expected([r[:6] for r in rows])


def test_odd_rows(spark):
    rows = [(1, "a", "en", 1, "one", "one"), (1, "a", "en", 1, "one", "one"), (2, "a", "en", 1, "two", "two"),
            (2, "a", "en", 1, "another", "another"), (None, "a", "en", 1, "lost", "lost")]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    found = manifest.verify_received(frame).collect()
    assert sorted((r.doc_id or 0, r.verified) for r in found) == [(0, False), (1, True), (2, False), (2, True)]
    assert manifest.verify_received(frame.where("doc_id > 5")).count() == 0


def test_running_counts_in_stretches(spark):
    words = [1, 5, 40_000, 40_001, 10**9, 5 * 10**12]
    frame = spark.createDataFrame([(t, w, 3) for t in "ab" for w in words], "tree string, word long, ones long")
    found = {(r.tree, r.word): (r.before, r.total) for r in manifest.running_counts(frame, 1, 5 * 10**12).collect()}
    assert found == {(t, w): (3 * i, 18) for t in "ab" for i, w in enumerate(words)}


def test_extra_columns_come_back(spark):
    leaves = spark.createDataFrame([(i, "s", digest(str(i)), i * 2) for i in range(5)], "doc_id long, source string, leaf string, tree int")
    found = manifest.merkle_paths(leaves)
    assert found.where(manifest.fold("leaf") == F.col("root")).count() == 5
    assert {(r.doc_id, r.tree) for r in found.collect()} == {(i, i * 2) for i in range(5)}
