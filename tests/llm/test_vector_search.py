"""Exact vector search against all products, with many small shards and tiles; the vectors are made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.llm import topk


@pytest.mark.parametrize("size, shard, tile", [(1.0, 50, 7), (1.0, 10_000, 10_000), (1e4, 90, 30), (1e6, 90, 30)])
def test_all_products_are_considered(spark, monkeypatch, size, shard, tile):
    monkeypatch.setattr(topk, "BLOCK", 5)
    draw = np.random.default_rng(3)
    vectors = draw.normal(0, size, (400, 6))
    vectors[100:300] = vectors[100]  # copies, all of equal score
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(7, vectors[7].tolist()), (900, None)],
                                  "vec_id long, embedding array<double>")
    whole = np.floor(64 * vectors).astype(np.int64)
    scores = whole @ whole.T
    expected = []
    for q in range(0, 400, 20):
        best = sorted((i for i in range(400) if i != q), key=lambda i: (-scores[q, i], i))[:9]
        expected += [(q, rank, i, scores[q, i]) for rank, i in enumerate(best, 1)]
    found = topk.top_k(frame, F.col("vec_id") % 20 == 0, 9, shard=shard, tile=tile)
    assert sorted(map(tuple, found.collect())) == expected
