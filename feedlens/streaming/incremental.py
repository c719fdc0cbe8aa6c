"""Streaming building blocks: log streams, an exactly-once append sink and a changelog sink.

Both logs are read as file streams with their fixed schemas; a log stored as
one Parquet file in a folder is picked out of the folder by name, a log
stored as a folder of part files is streamed as that folder.

Aggregates are maintained by Spark's stateful streaming aggregation in
``update`` mode.  Every micro-batch appends the groups it changed to a
changelog folder, ``epoch=<batch id>``.  All aggregates here are monotone
(counts only grow, minima only fall, flags only turn on), so compacting the
changelog with the same monotone function (max of counts, min of minima, or
of flags) yields exactly the current state, in one distributed aggregation,
without ordering versions; a batch replayed after a restart only appends
versions already covered, so nothing is lost, doubled or deleted.

Progress lives in the checkpoint folder; ``run_until_caught_up`` processes
everything available and stops, so a job can be re-run on a schedule and
continue where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.sources.activity import FEED, MESSAGES, _stack_columns, _placeable
from feedlens.sources.logs import (
    FEED_SCHEMA, FEED_TABLE, MESSAGE_SCHEMA, MESSAGE_TABLE, check_files, single_file, table_path)


def log_stream(spark: SparkSession, data_dir: str, table: str, schema: T.StructType,
               max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one log with its fixed schema, checked against the stored files first.

    A batch takes as many new files as one of the two limits allows, at least one.
    """
    path = table_path(data_dir, table)
    check_files(spark, path, schema, table)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if single_file(spark, path) is None:
        return reader.parquet(path)
    folder, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def activity_stream(spark: SparkSession, data_dir: str,
                    max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Both logs as one stream of activity rows, rows lacking a user or a time dropped."""
    feed = log_stream(spark, data_dir, FEED_TABLE, FEED_SCHEMA, max_files_per_trigger, max_bytes_per_trigger)
    messages = log_stream(spark, data_dir, MESSAGE_TABLE, MESSAGE_SCHEMA, max_files_per_trigger, max_bytes_per_trigger)
    return (feed.where(_placeable()).select(*_stack_columns(FEED, True))
            .unionByName(messages.where(_placeable()).select(*_stack_columns(MESSAGES, False))))


def run_until_caught_up(writer) -> None:
    """Start a stream writer with an available-now trigger and wait until it has processed all input."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def append_to_table(stream: DataFrame, sink: str, checkpoint: str,
                    partition_by: tuple[str, ...] = ()) -> None:
    """Append a stream to a Parquet table; the sink's commit log makes it exactly-once."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    run_until_caught_up(writer)


def append_distinct(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Append the rows of a stream that the Parquet table at ``sink`` does not hold yet, each once.

    Copies share a date, so every batch is compared only with the stored rows
    of its own dates, and no streaming state is kept.  A batch that is
    repeated after a stop finds the rows it had already stored.
    """
    columns = stream.columns

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        dates = [r.event_date for r in batch.select("event_date").distinct().collect()]
        stored = _read_or_none(batch.sparkSession, sink, stream.schema)
        rows = batch.withColumn("known", F.lit(False))
        if stored is not None:
            rows = rows.unionByName(stored.where(F.col("event_date").isin(dates)).withColumn("known", F.lit(True)))
        new = rows.groupBy(*columns).agg(F.bool_or("known").alias("known")).where(~F.col("known"))
        new.select(*columns).write.mode("append").partitionBy("event_date").parquet(sink)
        batch.unpersist()

    run_until_caught_up(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch))


def write_changelog(changes: DataFrame, sink: str, checkpoint: str, output_mode: str = "update",
                    combine: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> None:
    """Append each batch's changed groups of a streaming aggregate to ``sink``.

    For a stream without an aggregate, ``output_mode`` is ``append`` and
    ``combine`` may reduce the rows of each batch before they are written.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        combine(batch).write.mode("append").parquet(f"{sink}/epoch={batch_id}")

    run_until_caught_up(changes.writeStream.outputMode(output_mode)
                        .option("checkpointLocation", checkpoint).foreachBatch(write_batch))


Compaction = Callable[[str], F.Column]


def _read_or_none(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error):
            return None
        raise


def read_table_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or no rows when nothing was written there yet."""
    found = _read_or_none(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found


def _snapshot_path(sink: str) -> str:
    return sink.rstrip("/") + "_snapshots"


def read_changelog(spark: SparkSession, sink: str, schema: T.StructType, keys: list[str],
                   compact: dict[str, Compaction]) -> DataFrame:
    """The current state: one row per key, each value compacted over all its versions.

    When a snapshot exists, only the snapshot and the epochs written after it
    are read (a partition filter on ``epoch``), so reads stay proportional to
    the state plus recent changes, not to the whole history of batches.
    """
    versioned = T.StructType(schema.fields + [T.StructField("epoch", T.LongType())])
    log = _read_or_none(spark, sink, versioned)
    snapshots = _read_or_none(spark, _snapshot_path(sink),
                              T.StructType(schema.fields + [T.StructField("upto", T.LongType())]))
    parts = []
    if snapshots is not None:
        upto = snapshots.agg(F.max("upto")).first()[0]
        if upto is not None:
            parts.append(snapshots.where(F.col("upto") == upto).select(*schema.fieldNames()))
            if log is not None:
                log = log.where(F.col("epoch") > upto)
    if log is not None:
        parts.append(log.select(*schema.fieldNames()))
    if not parts:
        return spark.createDataFrame([], schema)
    state = parts[0]
    for part in parts[1:]:
        state = state.unionByName(part)
    return state.groupBy(*keys).agg(*[fn(col).alias(col) for col, fn in compact.items()])


def snapshot_changelog(spark: SparkSession, sink: str, schema: T.StructType, keys: list[str],
                       compact: dict[str, Compaction]) -> int | None:
    """Fold the changelog into a new snapshot; returns the last epoch it covers.

    Nothing is deleted: older epochs and snapshots stay for audit and are
    simply skipped by later reads.  Writing the same snapshot twice is
    harmless, since compaction is idempotent.
    """
    versioned = T.StructType(schema.fields + [T.StructField("epoch", T.LongType())])
    log = _read_or_none(spark, sink, versioned)
    if log is None:
        return None
    upto = log.agg(F.max("epoch")).first()[0]
    state = read_changelog(spark, sink, schema, keys, compact)
    state.write.mode("append").parquet(f"{_snapshot_path(sink)}/upto={upto}")
    return upto
