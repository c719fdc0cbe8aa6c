"""Sessions: a user's activity across both services split at silences longer than a gap.

A session starts at a user's first row and at every row more than ``gap``
after the previous one; a silence of exactly ``gap`` stays inside.

Plan.  A per-user window over raw rows would put every row of the busiest
account into one task.  Instead rows are first folded into fixed time
buckets of length ``gap`` per user (first time, last time and counts; a
map-side partial aggregate).  Two rows in one bucket are less than ``gap``
apart, so no session boundary falls inside a bucket and the buckets carry
all the information needed.  The per-user window then runs over buckets:
at most one per ``gap`` of calendar time per user, however many rows the
user has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.sources.activity import FEED, MESSAGES

SESSION_GAP_MINUTES = 30


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def micros_since_epoch(column: str = "time") -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz``, free of any time zone."""
    return F.timestamp_diff("MICROSECOND", _epoch(), F.col(column))


def session_buckets(activity: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Per (user, bucket of ``gap_minutes``): first and last time and row counts, user 0 excluded."""
    bucket_us = gap_minutes * 60 * 1_000_000
    rows = activity.where(F.col("user_id") != 0).select(
        "user_id", "time", "service",
        F.floor(micros_since_epoch() / F.lit(bucket_us)).alias("bucket"))
    return rows.groupBy("user_id", "bucket").agg(
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("service") == F.lit(FEED)).alias("feed_events"),
        F.count_if(F.col("service") == F.lit(MESSAGES)).alias("message_events"))


def sessions_from_buckets(buckets: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Merge ordered buckets of each user into sessions."""
    gap_us = gap_minutes * 60 * 1_000_000
    w = Window.partitionBy("user_id").orderBy("bucket")
    silence = F.timestamp_diff("MICROSECOND", F.lag("last_time").over(w), F.col("first_time"))
    starts = buckets.withColumn(
        "starts", F.when(silence.isNull() | (silence > gap_us), 1).otherwise(0))
    numbered = starts.withColumn(
        "session", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    sessions = numbered.groupBy("user_id", "session").agg(
        F.min("first_time").alias("session_start"),
        F.max("last_time").alias("session_end"),
        F.sum("events").cast("bigint").alias("events"),
        F.sum("feed_events").cast("bigint").alias("feed_events"),
        F.sum("message_events").cast("bigint").alias("message_events"))
    return sessions.select(
        "user_id", "session_start", "session_end", "events", "feed_events", "message_events",
        F.timestamp_diff("SECOND", F.col("session_start"), F.col("session_end"))
        .cast("bigint").alias("duration_seconds"))


def user_sessions(activity: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """One row per session of each user other than 0, across both services."""
    return sessions_from_buckets(session_buckets(activity, gap_minutes), gap_minutes)


USER_SESSIONS_SQL = """
WITH a AS (
    SELECT user_id, time, 1 AS f, 0 AS m FROM feed_actions
    WHERE user_id IS NOT NULL AND time IS NOT NULL AND user_id <> 0
    UNION ALL
    SELECT user_id, time, 0, 1 FROM message_actions
    WHERE user_id IS NOT NULL AND time IS NOT NULL AND user_id <> 0
), t AS (
    SELECT DISTINCT user_id, time FROM a
), g AS (
    SELECT *, lag(time) OVER (PARTITION BY user_id ORDER BY time) AS prev FROM t
), s AS (
    SELECT user_id, time,
           sum(CASE WHEN prev IS NULL OR time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
               OVER (PARTITION BY user_id ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM g
)
SELECT a.user_id, min(a.time) AS session_start, max(a.time) AS session_end,
       CAST(count(*) AS BIGINT) AS events, CAST(sum(f) AS BIGINT) AS feed_events,
       CAST(sum(m) AS BIGINT) AS message_events,
       CAST((epoch_us(max(a.time)) - epoch_us(min(a.time))) // 1000000 AS BIGINT) AS duration_seconds
FROM a JOIN s ON a.user_id = s.user_id AND a.time = s.time
GROUP BY a.user_id, s.sid
"""
