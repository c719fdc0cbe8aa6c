"""Exact deduplication as a stream whose state knows every text seen so far.

The documents' folder is read as a stream.  The state lies on disk (RocksDB),
has one entry per digest and never expires: the number of copies, the document
that stays, and where its content lies.  Called again with the same folder for
its progress, the stream goes on with the files that arrived since.

A digest that is hit again counts only if the bytes agree: the smallest and
the largest text under it must be the same, which is combined before any
shuffle however many copies there are.  Texts that merely share a digest are
grouped by their content instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.llm.tables import broadcast_if_small
from feedlens.session import checkpoint_dir, ensure_checkpointing, fresh_run_folder
from feedlens.streaming.incremental import log_stream, read_changelog, write_changelog

DOCUMENTS_SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType())])
#: State on disk; it grows as it is used, since set-aside room would add megabytes to each of many small partitions.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
#: A group with more than this share of all rows is hot; there can be only 1,000 of them.
HOT_SHARE = 0.001


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def located(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """``doc_id``, ``text`` (null as empty) and its ``digest``, and ``place``: the id, the file and the row in it."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text"), digest(text).alias("digest"),
                       F.struct("doc_id", F.col("_metadata.file_path").alias("file"),
                                F.col("_metadata.row_index").alias("row")).alias("place"))


def repeated_digests(spark: SparkSession, folder: str, progress: str, digest: Callable[[Column], Column] = sha256,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the documents through the state and return every digest met more than once.

    Columns are ``digest``, ``copies`` and ``keeper``, the place of the
    document with the largest doc_id.  ``progress`` is a shared folder that
    keeps the state between calls.
    """
    stream = located(log_stream(spark, folder, "documents", DOCUMENTS_SCHEMA, max_files_per_trigger), digest)
    entries = (stream.groupBy("digest").agg(F.count("digest").alias("copies"), F.max("place").alias("keeper"))
               .where("copies > 1"))
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        write_changelog(entries, f"{progress}/repeated", f"{progress}/checkpoint")
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    # Counts only grow and the largest id only rises, so the largest version is the latest.
    return read_changelog(spark, f"{progress}/repeated", entries.schema, ["digest"], {"copies": F.max, "keeper": F.max})


def _with_group(rows: DataFrame, groups: DataFrame, how: str) -> DataFrame:
    """Join ``rows`` to their digest's group; a hot digest never meets in one task."""
    total = groups.agg(F.sum("copies")).first()[0] or 0
    hot = groups.where(F.col("copies") > total * HOT_SHARE)
    rest = broadcast_if_small(groups.where(F.col("copies") <= total * HOT_SHARE))
    by_hot = rows.join(F.broadcast(hot.select(F.col("digest").alias("hot"), F.struct("copies", "keeper").alias("hot_group"))),
                       F.col("digest") == F.col("hot"), "left")
    # Rows of hot digests get keys of their own, which spread and find nothing.
    key = F.when(F.col("hot").isNull(), F.col("digest")).otherwise(F.concat_ws(":", "digest", "place.file", "place.row"))
    joined = (by_hot.withColumn("key", key)
              .join(rest.select(F.col("digest").alias("key"), F.struct("copies", "keeper").alias("cool_group")), "key", "left")
              .withColumn("group", F.coalesce("hot_group", "cool_group"))
              .drop("key", "hot", "hot_group", "cool_group"))
    return joined if how == "left" else joined.where("group IS NOT NULL")


def exact_duplicates(spark: SparkSession, folder: str, progress: str, digest: Callable[[Column], Column] = sha256,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Which document of each set of equal texts stays: the one with the largest doc_id.

    Returns one row per stored row: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``.  Texts are compared as they are; a null text
    counts as empty.  Rows without doc_id stay only if no copy has one.  Of
    rows that share the largest doc_id, the one stored last stays.  Other
    columns are ignored, and an empty table gives no rows.
    """
    ensure_checkpointing(spark)
    groups = repeated_digests(spark, folder, progress, digest, max_files_per_trigger).checkpoint()
    docs = located(spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{folder}/documents.parquet"), digest)

    clashing = (_with_group(docs, groups, "inner").groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high"))
                .where("low <> high").select("digest").checkpoint())
    sound = groups.join(clashing, "digest", "left_anti")
    result = lambda rows: rows.select(
        "doc_id", F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("group.keeper.doc_id")).alias("keep_id"),
        F.coalesce("group.copies", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("group.keeper") == F.col("place"), F.lit(True)).alias("kept"), sha256(F.col("text")).alias("text_sha256"))
    if clashing.isEmpty():
        return result(_with_group(docs, sound, "left"))

    apart = docs.join(clashing, "digest", "left_anti")
    shared = docs.join(clashing, "digest", "left_semi").withColumn("digest", F.col("text"))
    by_text = shared.groupBy("digest").agg(F.count("digest").alias("copies"), F.max("place").alias("keeper")).checkpoint()
    return result(_with_group(apart, sound, "left")).unionByName(result(_with_group(shared, by_text, "left")))


def exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all documents, streamed from the beginning."""
    return exact_duplicates(spark, folder, fresh_run_folder(checkpoint_dir(spark), "exact-dedup"))
