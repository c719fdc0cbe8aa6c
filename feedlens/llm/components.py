"""Connected components of a link table, for links that arrive mostly as stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.session import ensure_checkpointing


def smallest_reachable(links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """The smallest id reachable from every linked id: columns ``id`` and ``component``.

    ``links`` holds two ids a row, ``a`` and ``b``.  Every round links each
    id's larger neighbours to its smallest neighbour, then does the same with
    its smaller ones, until each component is one star around its smallest
    id.  The number of rounds grows with the logarithm of the longest path.
    Ids that are not linked, or only to themselves, get no row; links with a
    null end are ignored.
    """
    ensure_checkpointing(links.sparkSession)
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
             .distinct().checkpoint())
    before = None
    for _ in range(max_rounds):
        state = edges.agg(F.count("hi"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if state == before:
            return edges.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
        before = state
        both = edges.select(F.inline(F.array(F.struct(F.col("hi").alias("u"), F.col("lo").alias("v")),
                                             F.struct(F.col("lo").alias("u"), F.col("hi").alias("v")))))
        near = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = (both.where("v > u").join(near, "u").where("v <> m")
                 .select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct())
        lowest = large.groupBy("hi").agg(F.min("lo").alias("m"))
        edges = (large.join(lowest, "hi")
                 .select(F.inline(F.array(F.struct("hi", F.col("m").alias("lo")),
                                          F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))))
                 .where("hi <> lo").distinct().checkpoint())
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
