"""Mixing sources to target weights by weighted sampling without replacement.

Each document draws an exponential key scaled by its quality weight
(Efraimidis-Spirakis sampling).  A source first gives every document as many
whole times as its target allows; what is missing then comes from the
documents in the order of their keys, up to the word budget.

No source is sorted as a whole.  The keys fall into slices; the slices' sizes
add up to the one slice in which the budget runs out, and only that slice's
documents are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.tables import broadcast_if_small, read_table
from feedlens.session import ensure_checkpointing

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: No source gives more than this many times its own words.
MAX_REPEATS = 3
SLICES = 4_096


def text_quality(text: Column) -> Column:
    """A sampling weight between 0.1 and 1 that falls with the share of symbols in the text."""
    symbols = F.length(text) - F.length(F.translate(text, "#$%&*|!<>{}[]^~=@\\_", ""))
    return F.greatest(F.lit(0.1), 1 - 5 * F.coalesce(symbols / F.nullif(F.length(text), F.lit(0)), F.lit(0.0)))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """The words each source should give: ``source``, ``source_size``, ``target``.

    Targets follow the weights until they reach ``max_repeats`` times a
    source's size; the excess goes to the other sources by weight.  Taking the
    sources by how soon they fill up, the level per weight rises until the
    first source that does not fill, so the final level is its maximum.
    The table has one row per source, so its windows are as small as the list of sources.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("fills_at", "place")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = lambda column: F.coalesce(F.sum(column).over(before), F.lit(0))
    left_words = F.sum("source_size").over(everything) - earlier("cap")
    left_weight = F.sum("weight").over(everything) - earlier("weight")
    return (sizes.withColumn("place", F.row_number().over(named) - 1)
            .withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.col("place") % len(weights)))
            .withColumn("cap", F.col("source_size") * max_repeats)
            .withColumn("fills_at", F.col("cap") / F.col("weight"))
            .withColumn("level", left_words / left_weight)
            .select("source", "source_size",
                    F.least(F.col("cap"), F.max("level").over(everything) * F.col("weight")).alias("target")))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                quality: Column | None = None) -> DataFrame:
    """How many words of every document the mix takes.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` and ``taken``.  A document is taken whole, several times if its
    source repeats; only the one at the edge of the budget gives just the
    words still missing, so each source gives exactly its rounded target.
    ``quality`` is a positive weight per document.  Keys depend on doc_id
    alone, so reruns agree; ties go to the smaller doc_id, then the shorter
    text.  A null text has size 0, a null source is a source of its own, and
    other columns are ignored.
    """
    ensure_checkpointing(docs.sparkSession)
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("mix")), 11) + 0.5) / float(1 << 53)
    weight = text_quality(F.col("text")) if quality is None else quality
    rows = (docs.select(
                "doc_id", "source",
                F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
                (-F.log(uniform) / weight).alias("key"))
            .withColumn("slice", F.floor((1 - F.exp(-F.col("key"))) * SLICES).cast("int"))
            .checkpoint())

    slices = rows.groupBy("source", "slice").agg(F.sum("size").alias("words")).checkpoint()
    targets = source_targets(slices.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_repeats)
    targets = (targets
               .withColumn("rounds", F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)))
               .withColumn("rest", F.round("target").cast("long") - F.col("rounds") * F.col("source_size"))
               .withColumnRenamed("source", "of"))
    order = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    edges = (slices.withColumn("before", F.coalesce(F.sum("words").over(order), F.lit(0)))
             .join(targets, F.col("source").eqNullSafe(F.col("of")))
             .where("before <= rest").groupBy("of")
             .agg(F.max_by(F.struct("slice", "before", "source_size", "target", "rounds", "rest"), "slice").alias("t"))
             .select("of", "t.before", F.col("t.slice").alias("edge"), "t.source_size", "t.target", "t.rounds", "t.rest"))

    placed = rows.join(broadcast_if_small(edges), F.col("source").eqNullSafe(F.col("of")))
    whole = placed.where("slice <> edge").withColumn(
        "extra", F.when(F.col("slice") < F.col("edge"), F.col("size")).otherwise(0))
    by_key = Window.partitionBy("source").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    missing = F.col("rest") - F.col("before") - F.coalesce(F.sum("size").over(by_key), F.lit(0))
    cut = placed.where("slice = edge").withColumn("extra", F.greatest(F.lit(0), F.least("size", missing)))
    return whole.unionByName(cut).select(
        "doc_id", "source", "size", "source_size", F.col("target").cast("double").alias("target"),
        (F.col("rounds") * F.col("size") + F.col("extra")).cast("long").alias("taken"))


def mixing_job(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents, sources weighing 5, 2, 1 in turn."""
    return mix_sources(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def mixed_corpus(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The documents that the mix takes, with the words ``taken`` of each.

    Rows that repeat a doc_id share the largest number; rows without doc_id go.
    """
    taken = (mix_sources(docs, weights, max_repeats).where("taken > 0")
             .groupBy(F.col("doc_id").alias("_id")).agg(F.max("taken").alias("_taken")))
    return (docs.join(taken, F.col("doc_id") == F.col("_id"))
            .select(*(c for c in docs.columns if c != "taken"), F.col("_taken").alias("taken")))
