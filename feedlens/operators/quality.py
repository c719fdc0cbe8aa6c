"""Delivery quality of the logs: how far rows arrive out of time order.

A row's lateness is how far its event time lies behind the latest event time
stored before it in the log (its high-water mark); rows at or above the mark
are on time.  Storage order is the Parquet file path and the row's index in
that file (``_metadata.row_index``), so the measure needs no ordering column
in the data.

Plan.  A running maximum over the whole log would be one window without a
partition, i.e. one task.  Instead the log is cut into fixed chunks of
``chunk_rows`` consecutive rows: a running maximum inside each chunk (a
window bounded by the chunk size) is combined with the maximum of all earlier
chunks, which comes from a window over the small per-chunk summary table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.topk import gathered, sorted_small
from feedlens.sources.activity import FEED, MESSAGES
from feedlens.sources.logs import FEED_TABLE, MESSAGE_TABLE, table_path

# Lateness classes: upper bounds in seconds and their labels, shortest first.
LATENESS_CLASSES = (
    (0, "on_time"),
    (3600, "under_1h"),
    (6 * 3600, "1h_to_6h"),
    (24 * 3600, "6h_to_1d"),
    (3 * 86400, "1d_to_3d"),
    (7 * 86400, "3d_to_7d"),
)
LONGEST_CLASS = "7d_or_more"


def stored_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(service, file, row_index, user_id, time) for every row of both logs, in storage terms."""
    def positions(table: str, service: str) -> DataFrame:
        raw = spark.read.parquet(table_path(data_dir, table))
        return raw.select(F.lit(service).alias("service"),
                          F.col("_metadata.file_path").alias("file"),
                          F.col("_metadata.row_index").alias("row_index"),
                          F.col("user_id"), F.col("time"))
    return positions(FEED_TABLE, FEED).unionByName(positions(MESSAGE_TABLE, MESSAGES))


def lateness(positions: DataFrame, chunk_rows: int = 1 << 20) -> DataFrame:
    """Each row with a time, with ``delay_seconds`` behind the high-water mark before it."""
    rows = (positions.where(F.col("time").isNotNull())
            .withColumn("chunk", F.floor(F.col("row_index") / F.lit(chunk_rows))))
    chunks = rows.groupBy("service", "file", "chunk").agg(F.max("time").alias("chunk_max"))
    earlier = Window.partitionBy("service").orderBy("file", "chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    prefix = chunks.select("service", "file", "chunk",
                           F.max("chunk_max").over(earlier).alias("before_chunk"))
    inside = Window.partitionBy("service", "file", "chunk").orderBy("row_index").rowsBetween(
        Window.unboundedPreceding, -1)
    marked = (rows.withColumn("before_row", F.max("time").over(inside))
              .join(prefix, ["service", "file", "chunk"]))
    mark = F.greatest("before_chunk", "before_row")
    delay = F.timestamp_diff("SECOND", F.col("time"), mark)
    return marked.select("service", "file", "row_index", "time",
                         F.when(mark.isNotNull() & (delay > 0), delay)
                         .otherwise(F.lit(0)).cast("bigint").alias("delay_seconds"))


def late_arrivals(feed_positions: DataFrame) -> DataFrame:
    """Rows per service and lateness class, with their share and the largest delay in the class."""
    delays = lateness(feed_positions)
    label = F.lit(LONGEST_CLASS)
    for bound, name in reversed(LATENESS_CLASSES):
        label = F.when(F.col("delay_seconds") <= bound, F.lit(name)).otherwise(label)
    order = F.lit(len(LATENESS_CLASSES))
    for i, (bound, _) in reversed(list(enumerate(LATENESS_CLASSES))):
        order = F.when(F.col("delay_seconds") <= bound, F.lit(i)).otherwise(order)
    classes = gathered(delays.groupBy("service", label.alias("lateness"), order.alias("class_order")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("delay_seconds").alias("max_delay_seconds")))
    total = F.sum("rows").over(Window.partitionBy("service"))
    return (classes.withColumn("share", F.col("rows") / total)
            .transform(sorted_small("service", "class_order"))
            .select("service", "lateness", "rows", "share", "max_delay_seconds"))
