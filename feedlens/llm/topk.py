"""Exact nearest vectors by inner product: tiled matrix products, merged per query.

Candidates are dealt into shards and queries into tiles of bounded size.  Each
pair of a shard and a tile meets in one task, which multiplies them block by
block and keeps only the best of each query; these short lists are then merged
in two steps.  The larger shards and tiles are, the less often each vector is
sent.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.tables import read_table

#: Candidates and queries that meet in one task.
SHARD = TILE = 16_384
#: Queries of a tile that are multiplied at a time.
BLOCK = 256


def _best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's ``k`` best rows of one shard, without its own; ``ids`` ascend, and ties go to the smaller one."""
    scores = queries @ vectors.T
    keep = min(k + 1, len(ids))  # one more, as the query itself may be among them
    least = np.partition(scores, len(ids) - keep, axis=1)[:, len(ids) - keep, None]
    reached = scores >= least
    # Of many equal scores only the first ones are kept.
    many = np.flatnonzero(np.count_nonzero(reached, axis=1) > 2 * keep)
    tied = scores[many] == least[many]
    reached[many] &= ~tied | (np.cumsum(tied, axis=1, dtype=np.int32) <= keep)
    q, c = np.nonzero(reached)
    other = query_ids[q] != ids[c]
    q, c = q[other], c[other]
    order = np.lexsort((c, -scores[q, c], q))
    q, c = q[order], c[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    q, c = q[place < k], c[place < k]
    return pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[c], "score": scores[q, c].astype(np.int64)})


def top_k(vectors: DataFrame, is_query: Column, k: int, scale: int = 64, shard: int = SHARD, tile: int = TILE) -> DataFrame:
    """The ``k`` rows with the highest inner product for every row that ``is_query`` selects.

    ``vectors`` has ``vec_id`` and ``embedding``; each component x counts as
    floor(scale * x), so scores are exact integers.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller vec_id,
    and a query with fewer candidates gets them all.  Rows whose id or vector
    is null, or whose vector holds a null or non-finite component, take no
    part; vectors meet only others of their length.  Repeated rows are one
    candidate.  Other columns are ignored.
    """
    whole = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x)))
    scaled = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("long"))
    total, asking, largest = whole.select(is_query.alias("asks"), scaled.alias("vector")).select(
        F.count(F.lit(1)), F.count_if("asks"), F.max(F.greatest(F.array_max("vector"), -(F.array_min("vector") + 1)))).first()
    # The smallest type that holds every component is sent.
    kind = next(kind for bits, kind in ((15, "smallint"), (31, "int"), (63, "bigint")) if (largest or 0) < 1 << bits)
    rows = whole.select("vec_id", is_query.alias("asks"), F.size("embedding").alias("width"),
                        scaled.cast(f"array<{kind}>").alias("vector")).distinct()
    shards, tiles = max(1, -(-total // shard)), max(1, -(-asking // tile))
    part = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = rows.select("vec_id", "vector", "width", part(shards, "shard").alias("shard"), every(tiles).alias("tile"))
    # New names keep the two sides, which come from one table, apart.
    queries = rows.where("asks").select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), F.col("width").alias("query_width"),
        part(tiles, "tile").alias("query_tile"), every(shards).alias("query_shard"))

    def score(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or there.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        there = there.sort_values("vec_id")
        ids, vectors = there.vec_id.to_numpy(), np.stack(there.vector)
        # Exact either way, and much faster as doubles.
        exact = np.float64 if ((largest or 0) + 1) ** 2 * vectors.shape[1] < 2 ** 53 else np.int64
        vectors, parts = vectors.astype(exact), []
        for i in range(0, len(asked), BLOCK):
            part = asked[i:i + BLOCK]
            parts.append(_best(part.query_id.to_numpy(), np.stack(part["query"]).astype(exact), ids, vectors, k))
        return pd.concat(parts)

    best = (queries.groupBy("query_shard", "query_tile", "query_width")
            .cogroup(candidates.groupBy("shard", "tile", "width"))
            .applyInPandas(score, "query_id long, vec_id long, score long"))
    for group in (["query_id", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, round(shards ** 0.5))))], ["query_id"]):
        order = Window.partitionBy(*group).orderBy(F.desc("score"), "vec_id")
        best = best.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
    return best


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of every twentieth vector among all others."""
    return top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)
