"""Daily cohort retention over the 21 days before the report date.

The report's definition, kept as is:

* The cohort of a user is its first active day **inside the window** (and the
  channel), so long-standing users fill the earliest cohorts.
  ``registration_retention`` gives the first-day-ever alternative.
* Activity is a distinct (user, day) pair per service, and the feed and
  messenger pairs are stacked: a user active in both services on one day
  counts twice, in the numerator and in the denominator, so ``rr`` can exceed
  1.  It is never clamped.
* The window holds 21 dates, offsets 0 to 20, and "retained on day N" means
  active on exactly day N.

Plan: one aggregation keyed by (channel, user) collects that user's set of
(day, service) pairs.  The set is bounded by 21 days x 2 services however
active the user is, and its partial aggregation runs map-side, so a heavy
user costs no more than a light one after the first stage.  Exploding the set
gives the (cohort, offset) counts; the day-0 count is copied across each
cohort with a window over at most 21 rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.dates import (
    DateLike, monday_of, retention_window, time_before, time_within, week_start)
from feedlens.functions.labels import day_label
from feedlens.functions.topk import gathered, sorted_small

CHANNELS = ("ads", "organic")
LOOKBACK_DAYS = 20


def _cohort_counts(pairs: DataFrame, key: str) -> DataFrame:
    """From (key, user_id, event_date, service) rows to (key, start_date, n_days, users)."""
    per_user = (pairs.distinct().groupBy(key, "user_id")  # distinct first: raw rows combine in their task
                .agg(F.collect_set(F.struct("event_date", "service")).alias("pairs")))
    days = per_user.select(
        key,
        F.array_min(F.col("pairs.event_date")).alias("start_date"),
        F.explode(F.col("pairs.event_date")).alias("event_date"))
    return (days.groupBy(key, "start_date",
                         F.datediff("event_date", "start_date").cast("int").alias("n_days"))
            .agg(F.count(F.lit(1)).alias("users")))


def _with_rates(counts: DataFrame, key: str) -> DataFrame:
    cohort = Window.partitionBy(key, "start_date")
    size = F.max(F.when(F.col("n_days") == 0, F.col("users"))).over(cohort)
    return (gathered(counts).withColumn("cohort_size", size)
            .withColumn("rr", F.col("users") / F.col("cohort_size"))
            .select(key, "start_date", "n_days", "users", "cohort_size", "rr")
            .transform(sorted_small(key, "start_date", "n_days")))


def cohort_retention(activity: DataFrame, as_of: DateLike,
                     sources: tuple[str, ...] = CHANNELS,
                     lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Retention per channel, cohort and day offset, for all ``sources`` in one pass.

    Columns: source, start_date, n_days, users (stacked pairs), cohort_size
    (users at offset 0) and rr = users / cohort_size.
    """
    first, last = retention_window(as_of, lookback_days)
    window = activity.where(time_within(first, last) & F.col("source").isin(*sources))
    pairs = window.select("source", "user_id", "event_date", "service")
    return _with_rates(_cohort_counts(pairs, "source"), "source")


def retention_for(activity: DataFrame, as_of: DateLike, source: str,
                  lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Retention of one channel; the channel name is data, never spliced into SQL."""
    return cohort_retention(activity, as_of, (source,), lookback_days)


def retention_matrix(retention: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """The heatmap's data: one row per (channel, cohort), columns d0..dN with rr or null.

    The pivot values are listed, so every column exists whatever the data
    and Spark runs no job to discover them.
    """
    offsets = list(range(lookback_days + 1))
    wide = (retention.groupBy("source", "start_date")
            .pivot("n_days", offsets).agg(F.first("rr")))
    return (wide.select("source", "start_date", day_label("start_date").alias("cohort_label"),
                        *[F.col(str(n)).cast("double").alias(f"d{n}") for n in offsets])
            .transform(sorted_small("source", "start_date")))


def retention_by_service(activity: DataFrame, as_of: DateLike,
                         lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Retention measured separately in the feed and in the messenger, with no channel filter.

    Within one service a pair is a distinct user, so rr is at most 1.
    """
    first, last = retention_window(as_of, lookback_days)
    pairs = activity.where(time_within(first, last)).select("service", "user_id", "event_date").distinct()
    per_user = (pairs.groupBy("service", "user_id")
                .agg(F.collect_set("event_date").alias("dates")))
    days = per_user.select("service", F.array_min("dates").alias("start_date"),
                           F.explode("dates").alias("event_date"))
    counts = (days.groupBy("service", "start_date",
                           F.datediff("event_date", "start_date").cast("int").alias("n_days"))
              .agg(F.count(F.lit(1)).alias("users")))
    return _with_rates(counts, "service")


def retention_curve(retention: DataFrame, as_of: DateLike,
                    lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Average retention by offset per channel, pooling cohorts old enough to reach the offset.

    ``cohort_size`` at offset n sums the cohorts whose start_date + n is on or
    before the window's last day, whether or not they have a row at n.
    """
    _, last = retention_window(as_of, lookback_days)
    users = retention.groupBy("source", "n_days").agg(F.sum("users").cast("bigint").alias("users"))
    cohorts = (retention.where(F.col("n_days") == 0)
               .select("source", "cohort_size",
                       F.datediff(F.lit(last), "start_date").alias("reach")))
    reachable = (cohorts.select("source", "cohort_size",
                                F.explode(F.sequence(F.lit(0), "reach")).alias("n_days"))
                 .groupBy("source", F.col("n_days").cast("int").alias("n_days"))
                 .agg(F.sum("cohort_size").cast("bigint").alias("cohort_size")))
    return (users.join(reachable, ["source", "n_days"], "left")
            .withColumn("rr", F.col("users") / F.col("cohort_size"))
            .select("source", "n_days", "users", "cohort_size", "rr")
            .transform(sorted_small("source", "n_days")))


def registration_retention(activity: DataFrame, as_of: DateLike,
                           sources: tuple[str, ...] = CHANNELS,
                           lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Retention where the cohort is the user's first day of all history in the channel.

    Users first seen before the window are in no cohort.  The per-user set
    only collects pairs inside the window, so it stays bounded.
    """
    first, last = retention_window(as_of, lookback_days)
    in_window = (F.col("event_date") >= F.lit(first)) & (F.col("event_date") <= F.lit(last))
    hist = activity.where(time_before(last + dt.timedelta(days=1)) & F.col("source").isin(*sources))
    hist = hist.select("source", "user_id", "event_date", "service").distinct()
    per_user = hist.groupBy("source", "user_id").agg(
        F.min("event_date").alias("start_date"),
        F.collect_set(F.when(in_window, F.struct("event_date", "service"))).alias("pairs"))
    days = (per_user.where(F.col("start_date") >= F.lit(first))
            .select("source", "start_date", F.explode(F.col("pairs.event_date")).alias("event_date")))
    counts = (days.groupBy("source", "start_date",
                           F.datediff("event_date", "start_date").cast("int").alias("n_days"))
              .agg(F.count(F.lit(1)).alias("users")))
    return _with_rates(counts, "source")


def weekly_cohort_retention(activity: DataFrame, as_of: DateLike) -> DataFrame:
    """Weekly cohorts of first-seen users and the share of each active in each later complete week.

    A user's cohort is its first complete week with activity (user 0
    excluded); ``n_weeks`` counts weeks from it.  Each user contributes a
    set of at most one entry per week.
    """
    weeks = (activity.where(time_before(monday_of(as_of)) & (F.col("user_id") != 0))
             .select("user_id", week_start("event_date").alias("week")).distinct()
             .groupBy("user_id").agg(F.collect_set("week").alias("weeks")))
    rows = weeks.select(F.array_min("weeks").alias("cohort_week"),
                        F.explode("weeks").alias("event_week"))
    counts = (rows.groupBy("cohort_week",
                           (F.datediff("event_week", "cohort_week") / 7).cast("int").alias("n_weeks"))
              .agg(F.count(F.lit(1)).alias("users")))
    cohort = Window.partitionBy("cohort_week")
    size = F.max(F.when(F.col("n_weeks") == 0, F.col("users"))).over(cohort)
    return (gathered(counts).withColumn("cohort_size", size)
            .withColumn("rr", F.col("users") / F.col("cohort_size"))
            .transform(sorted_small("cohort_week", "n_weeks")))


_SPAN = "user_id IS NOT NULL AND time IS NOT NULL"

WEEKLY_COHORT_RETENTION_SQL = f"""
WITH a AS (
    SELECT user_id, time FROM feed_actions WHERE {_SPAN}
    UNION ALL SELECT user_id, time FROM message_actions WHERE {_SPAN}
), uw AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', CAST(time AS DATE)) AS DATE) AS wk FROM a
    WHERE user_id <> 0 AND CAST(time AS DATE) < date_trunc('week', DATE '{{as_of}}')
), f AS (SELECT user_id, min(wk) AS cohort_week FROM uw GROUP BY user_id),
c AS (
    SELECT f.cohort_week, CAST((uw.wk - f.cohort_week) / 7 AS INTEGER) AS n_weeks, CAST(count(*) AS BIGINT) AS users
    FROM uw JOIN f USING (user_id) GROUP BY f.cohort_week, n_weeks
)
SELECT cohort_week, n_weeks, users,
       CAST(max(users) FILTER (WHERE n_weeks = 0) OVER (PARTITION BY cohort_week) AS BIGINT) AS cohort_size,
       users / max(users) FILTER (WHERE n_weeks = 0) OVER (PARTITION BY cohort_week) AS rr
FROM c ORDER BY cohort_week, n_weeks
"""
