"""The activity table: both logs stacked, with a ``service`` column.

``activity`` is the canonical input of every metric.  Its columns are::

    service, user_id, time, event_date, post_id, action, receiver_id,
    source, gender, age, os, country, city

``service`` is ``feed`` or ``messages``; ``post_id`` and ``action`` are null on
message rows and ``receiver_id`` on feed rows.  Rows lacking a user or a time
cannot be placed in any metric and are dropped here, once; ``activity_rejects``
counts them so that bad input stays visible.

Nothing is filtered by date at this stage: the metrics use different cutoffs
(yesterday, last complete week, a 21-day window, none at all), so each applies
its own, which Catalyst pushes down to the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.sources.logs import read_feed, read_messages
from feedlens.sources.tables import new_load_folder, point_dates

FEED = "feed"
MESSAGES = "messages"

ACTIVITY_COLUMNS = [
    "service", "user_id", "time", "event_date", "post_id", "action", "receiver_id",
    "source", "gender", "age", "os", "country", "city",
]


def _stack_columns(service: str, has_post: bool) -> list[Column]:
    null_long = F.lit(None).cast(T.LongType())
    return [
        F.lit(service).alias("service"),
        F.col("user_id"),
        F.col("time"),
        F.to_date("time").alias("event_date"),
        (F.col("post_id") if has_post else null_long).alias("post_id"),
        (F.col("action") if has_post else F.lit(None).cast(T.StringType())).alias("action"),
        (null_long if has_post else F.col("receiver_id")).alias("receiver_id"),
        F.col("source"), F.col("gender"), F.col("age"),
        F.col("os"), F.col("country"), F.col("city"),
    ]


def _placeable() -> Column:
    return F.col("user_id").isNotNull() & F.col("time").isNotNull()


def stack_logs(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Stack validated feed and message rows into the activity table.

    ``event_date`` is the calendar date of ``time`` as stored; ``time`` is a
    ``timestamp_ntz``, so no session time zone shifts it.
    """
    f = feed.where(_placeable()).select(*_stack_columns(FEED, True))
    m = messages.where(_placeable()).select(*_stack_columns(MESSAGES, False))
    return f.unionByName(m)


def load_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both logs with their fixed schemas and return the activity table."""
    return stack_logs(read_feed(spark, data_dir), read_messages(spark, data_dir))


def store_activity(activity: DataFrame, table: str, emptied: Iterable[dt.date] = ()) -> None:
    """Load rows into the named activity table, divided by ``event_date``.

    Every date among the rows replaces what the table held for it, so loading
    a batch twice changes nothing; other dates stay, except that those in
    ``emptied`` hold no rows afterwards unless ``activity`` has some.  Metrics
    read from the table skip every date outside their cutoffs.  Rows are not
    shuffled by date, which would put a whole day in one task; each task sorts
    its rows by date and writes one file per date it holds.
    """
    spark, folder = activity.sparkSession, new_load_folder(activity.sparkSession, table)
    rows = activity.select(*[c for c in ACTIVITY_COLUMNS if c != "event_date"], "event_date")
    rows.sortWithinPartitions("event_date").write.partitionBy("event_date").parquet(folder)
    dates = spark.read.schema(rows.schema).parquet(folder).select("event_date").distinct().collect()
    folders = {r.event_date: f"{folder}/event_date={r.event_date}" for r in dates}
    without_rows = set(emptied) - set(folders)
    if without_rows:
        nothing = new_load_folder(spark, table)
        spark.createDataFrame([], rows.drop("event_date").schema).write.parquet(nothing)
        folders |= dict.fromkeys(without_rows, nothing)
    point_dates(spark, table, rows.drop("event_date").schema, "event_date", folders)


def read_activity(spark: SparkSession, table: str) -> DataFrame:
    """A named activity table, with the column order of ``ACTIVITY_COLUMNS``."""
    return spark.table(table).select(*ACTIVITY_COLUMNS)


def activity_days(activity: DataFrame) -> DataFrame:
    """Rows and distinct users, user 0 included, per date and service."""
    per_user = activity.groupBy("event_date", "service", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("event_date", "service").agg(
        F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("users"))


def activity_rejects(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Rows that loading drops, counted per log and reason.

    ``missing_user_id`` wins when both the user and the time are null.
    Together with the per-service row counts of the activity table these add
    up to each log's row count.
    """
    def rejected(df: DataFrame, service: str) -> DataFrame:
        return (df.where(~_placeable())
                .select(F.lit(service).alias("service"),
                        F.when(F.col("user_id").isNull(), F.lit("missing_user_id"))
                        .otherwise(F.lit("missing_time")).alias("reason")))

    both = rejected(feed, FEED).unionByName(rejected(messages, MESSAGES))
    return both.groupBy("service", "reason").agg(F.count(F.lit(1)).alias("row_count"))


def dedup_activity(activity: DataFrame) -> DataFrame:
    """The activity table with redelivered copies removed.

    Copies are rows equal in every column (null equal to null, text compared
    exactly).
    """
    return copies_together(activity.select(*ACTIVITY_COLUMNS)).distinct()


def copies_together(rows: DataFrame) -> DataFrame:
    """``rows`` with equal ones in the same partition, for grouping by all columns.

    Most rows of a log differ, so looking for copies before the shuffle would
    only fill a task's memory with every row of its part of the files.
    """
    return rows.repartition(*rows.columns)


def duplicate_events(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Exact repeated rows of each raw log, nulls included; always two rows.

    ``row_count`` is the log's size, ``distinct_rows`` its number of different
    rows, ``repeated`` their difference and ``max_copies`` the largest number of
    occurrences of one row (0 for an empty log).
    """
    def measure(df: DataFrame, service: str) -> DataFrame:
        copies = copies_together(df).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        return copies.agg(
            F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.coalesce(F.max("copies"), F.lit(0)).cast("bigint").alias("max_copies"),
        ).select(
            F.lit(service).alias("service"), "row_count", "distinct_rows",
            (F.col("row_count") - F.col("distinct_rows")).alias("repeated"), "max_copies")

    return measure(feed, FEED).unionByName(measure(messages, MESSAGES))


ACTIVITY_REJECTS_SQL = """
WITH r AS (
    SELECT 'feed' AS service, CASE WHEN user_id IS NULL THEN 'missing_user_id' ELSE 'missing_time' END AS reason
    FROM feed_actions WHERE user_id IS NULL OR time IS NULL
    UNION ALL
    SELECT 'messages', CASE WHEN user_id IS NULL THEN 'missing_user_id' ELSE 'missing_time' END
    FROM message_actions WHERE user_id IS NULL OR time IS NULL
)
SELECT service, reason, CAST(count(*) AS BIGINT) AS row_count FROM r GROUP BY service, reason
"""

DUPLICATE_EVENTS_SQL = """
WITH f AS (SELECT count(*) AS c FROM feed_actions
           GROUP BY user_id, post_id, action, time, gender, age, country, city, os, source),
m AS (SELECT count(*) AS c FROM message_actions
      GROUP BY user_id, receiver_id, time, source, gender, age, country, city, os)
SELECT 'feed' AS service, CAST(coalesce(sum(c), 0) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(coalesce(sum(c), 0) - count(*) AS BIGINT) AS repeated, CAST(coalesce(max(c), 0) AS BIGINT) AS max_copies
FROM f
UNION ALL
SELECT 'messages', CAST(coalesce(sum(c), 0) AS BIGINT), CAST(count(*) AS BIGINT),
       CAST(coalesce(sum(c), 0) - count(*) AS BIGINT), CAST(coalesce(max(c), 0) AS BIGINT)
FROM m
"""
