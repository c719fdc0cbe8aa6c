"""Passages of a text that repeat themselves at a fixed distance: all maximal runs, exactly.

Every run holds a Lyndon word of its period's length, the longest one that
starts at its position, in the order of the words' numbers or in the opposite
order.  These candidates follow from the order of the suffixes.  Each is then
extended in both directions by longest common extensions, from suffix trees
of the passage and of its reversal, and is a run if it holds its period often
enough.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.suffix_tree import CommonExtensions

#: A run has at least this many words and holds its period at least twice.
MIN_WORDS = 12


def _next_smaller(rank: list[int]) -> list[int]:
    """For each position the next one of smaller rank, or the end."""
    found, open_ = [len(rank)] * len(rank), []
    for i, r in enumerate(rank):
        while open_ and rank[open_[-1]] > r:
            found[open_.pop()] = i
        open_.append(i)
    return found


def passage_runs(codes: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """Rows of start, length and period of all runs in a sequence of positive numbers."""
    n = len(codes)
    ahead, back = CommonExtensions(codes), CommonExtensions(codes[::-1])
    rank = ahead.rank[:n]
    a = np.tile(np.arange(n), 2)
    b = np.array(_next_smaller(rank.tolist()) + _next_smaller((-rank).tolist()))
    a, b = a[b < n], b[b < n]
    stop = b + ahead(a, b)
    start = a - np.where(a > 0, back(n - a, n - b), 0)
    runs = np.stack([start, stop - start, b - a], axis=1)
    return np.unique(runs[runs[:, 1] >= np.maximum(min_words, 2 * runs[:, 2])], axis=0)


def _repeating_passages(codes: np.ndarray, width: int) -> Iterator[tuple[int, int]]:
    """The stretches in which every element lies in a window of ``width`` that occurs more than once.

    A run of at least twice ``width`` elements lies within one of them: its
    windows all occur again, a period earlier or later, or are surrounded by such.
    """
    mixed = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    size = len(codes) - width + 1
    keys = np.zeros(size, np.uint64)
    for k in range(width):
        keys = keys * np.uint64(0xBF58476D1CE4E5B9) + mixed[k:k + size]
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    edges = np.zeros(len(codes) + 1, np.int64)
    again = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    np.add.at(edges, again, 1)
    np.add.at(edges, again + width, -1)
    inside = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(edges[:-1]) > 0, [0]]).astype(np.int8)))
    return zip(inside[::2].tolist(), inside[1::2].tolist())


def word_runs(words: list[bytes], min_words: int = MIN_WORDS) -> np.ndarray:
    """Start, length and period of all runs of a text, by start, then period.

    Only passages whose word windows occur again get suffix trees; no run reaches beyond one.
    """
    found = [np.empty((0, 3), np.int64)]
    if len(words) >= min_words:
        numbers: dict[bytes, int] = {}
        codes = np.fromiter((numbers.setdefault(w, len(numbers) + 1) for w in words), np.int64, len(words))
        for start, stop in _repeating_passages(codes, max(1, min_words // 2)):
            if stop - start >= min_words:
                found.append(passage_runs(np.unique(codes[start:stop], return_inverse=True)[1] + 1, min_words) + [start, 0, 0])
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def find_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The periodic runs of every document's whole text, and the text without their repetitions.

    A run is a longest stretch of at least ``min_words`` words in which each
    word equals the one a period later, holding the smallest such period twice
    or more.  Returns ``doc_id``, ``runs`` (array of ``start``, ``length`` and
    ``period`` in words, by start, then period) and ``collapsed``: the words
    outside runs or within the first period of every run they lie in, joined
    by spaces.  Words are separated by ASCII white space.  A null or blank
    text has no runs and an empty ``collapsed``; each row is treated by
    itself, and other columns are ignored.  Memory grows with the longest
    passage that repeats within one document.
    """
    @F.pandas_udf("struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>")
    def runs_of(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in texts:
            runs, collapsed = [], []
            for text in part:
                words = (text or b"").split()
                found = word_runs(words, min_words)
                if len(found):
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, found[:, 0] + found[:, 2], 1)
                    np.add.at(edges, found[:, 0] + found[:, 1], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found.tolist()])
                collapsed.append(b" ".join(words).decode())
            yield pd.DataFrame({"runs": runs, "collapsed": collapsed})

    return docs.select("doc_id", runs_of(F.col("text").cast("binary")).alias("found")).select("doc_id", "found.*")


def run_summary(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one of the smaller period;
    without a run its four columns are null.  ``exponent_milli`` is how often
    the run holds its period, in thousandths rounded down.
    """
    found = find_runs(docs, min_words).withColumn("longest", F.expr(
        "array_min(transform(runs, r -> struct(-r.length AS shorter, r.start AS start, r.period AS period)))"))
    length = -F.col("longest.shorter")
    lines = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\\n'), '')")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"), length.alias("length"),
        F.col("longest.period").alias("period"), F.floor(1000 * length / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
