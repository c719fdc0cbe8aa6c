"""Periodic runs against a search over all periods, on texts made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from feedlens.llm import periodic_runs
from feedlens.llm.suffix_tree import CommonExtensions


def all_runs(words, shortest):
    """Every maximal stretch with a period, tried one period after the other, smallest first."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(shortest, 2 * p):
                found.setdefault((i, j + p - i), p)
            i = max(j, i + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def repeating_words(draw):
    words = [draw.randint(0, draw.choice([0, 1, 3, 20])) for _ in range(draw.randint(0, 60))]
    if len(words) > 6:
        at, p = draw.randrange(len(words)), draw.randint(1, 8)
        for i in range(at, draw.randint(at, len(words))):
            words[i] = words[at + (i - at) % p]
    return [str(w).encode() for w in words]


@pytest.mark.parametrize("shortest", [2, 5, 12])
def test_finds_every_run(shortest):
    draw = random.Random(shortest)
    for _ in range(500):
        words = repeating_words(draw)
        assert list(map(tuple, periodic_runs.word_runs(words, shortest).tolist())) == all_runs(words, shortest)


def test_common_extensions():
    draw = random.Random(2)
    for _ in range(50):
        codes = np.array([draw.randint(1, 3) for _ in range(draw.randint(2, 50))])
        a, b = np.array([(i, j) for i in range(len(codes)) for j in range(len(codes)) if i != j]).T
        shared = [next((k for k, (x, y) in enumerate(zip(codes[i:], codes[j:])) if x != y), len(codes) - max(i, j)) for i, j in zip(a, b)]
        assert CommonExtensions(codes)(a, b).tolist() == shared


def test_documents(spark):
    """Runs within runs, a null, a blank, a very long repeating text and one without repetition."""
    inner = "a a a a a a a a a a a a b " * 2
    texts = [inner, None, " \n", "to be or not " * 20_000, " ".join(map(str, range(100))), "so " * 11, "é x " * 12, inner]
    frame = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs int, found string")
    found = {r.doc_id: r for r in periodic_runs.find_runs(frame).collect()}
    for i, text in enumerate(texts):
        if i != 3:
            words = [w.decode() for w in (text or "").encode().split()]
            runs = all_runs(words, 12)
            kept = [w for k, w in enumerate(words) if not any(s + p <= k < s + n for s, n, p in runs)]
            assert ([tuple(r) for r in found[i].runs], found[i].collapsed) == (runs, " ".join(kept))
    assert [tuple(r) for r in found[3].runs] == [(0, 80_000, 4)] and found[3].collapsed == "to be or not"
    summary = {r.doc_id: r for r in periodic_runs.run_summary(frame).collect()}
    assert tuple(summary[3])[1:6] == (1, 0, 80_000, 4, 20_000_000) and tuple(summary[1])[1:6] == (0, None, None, None, None)
    assert summary[3].runs_sha256 == hashlib.sha256(b"0,80000,4\n").hexdigest()
    assert periodic_runs.find_runs(frame.where("doc_id < 0")).count() == 0
