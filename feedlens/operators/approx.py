"""Estimated metrics for fast counts at large scale.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``): each task
builds a fixed-size sketch per group, sketches merge exactly, and the app-wide
count is the union of the per-service sketches, so no row is aggregated
twice.  Quantiles use Spark's mergeable quantile summaries.  ``lg_k`` sets the
sketch size: relative standard error is about 1.04 / sqrt(2 ** lg_k), 0.4% at the
default of 16, so a 2% bound is five standard errors; a sketch then takes about
64 KB per group, whatever the number of rows.  Small groups are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.dates import DateLike, monday_of, time_before, week_start
from feedlens.functions.topk import sorted_small
from feedlens.sources.activity import FEED, MESSAGES


def _is_feed() -> Column:
    return F.col("service") == F.lit(FEED)


def _is_messages() -> Column:
    return F.col("service") == F.lit(MESSAGES)


def _real() -> Column:
    return F.col("user_id") != 0


def _service_sketches(activity: DataFrame, keys: list[str], lg_k: int) -> DataFrame:
    return activity.where(_real()).groupBy(*keys).agg(
        F.hll_sketch_agg(F.when(_is_feed(), F.col("user_id")), lg_k).alias("feed"),
        F.hll_sketch_agg(F.when(_is_messages(), F.col("user_id")), lg_k).alias("messages"))


def _estimates(sketches: DataFrame, keys: list[str]) -> DataFrame:
    app = F.hll_union("feed", "messages", True)
    return sketches.select(*keys, F.inline(F.array(
        F.struct(F.lit("feed").alias("service"),
                 F.hll_sketch_estimate("feed").alias("users")),
        F.struct(F.lit("messages").alias("service"),
                 F.hll_sketch_estimate("messages").alias("users")),
        F.struct(F.lit("app").alias("service"), F.hll_sketch_estimate(app).alias("users")),
    ))).where(F.col("users") > 0)


def approx_audience_size(activity: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct users other than 0 of the feed, the messenger and the app: three rows."""
    # Sketches are merged per date first, so that no task gathers those of every scan task.
    sketches = _service_sketches(activity, ["event_date"], lg_k).agg(
        F.hll_union_agg("feed", True).alias("feed"), F.hll_union_agg("messages", True).alias("messages"))
    app = F.hll_union("feed", "messages", True)
    return sketches.select(F.inline(F.array(
        F.struct(F.lit("feed").alias("service"), F.hll_sketch_estimate("feed").alias("users")),
        F.struct(F.lit("messages").alias("service"),
                 F.hll_sketch_estimate("messages").alias("users")),
        F.struct(F.lit("app").alias("service"), F.hll_sketch_estimate(app).alias("users")),
    ))).select("service", F.coalesce(F.col("users"), F.lit(0)).cast("bigint").alias("users"))


def approx_daily_active_users(activity: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct users other than 0 per day and service ('feed', 'messages', 'app')."""
    est = _estimates(_service_sketches(activity, ["event_date"], lg_k), ["event_date"])
    return est.select("event_date", "service", F.col("users").cast("bigint").alias("users"))


def approx_weekly_active_posts(activity: DataFrame, as_of: DateLike, lg_k: int = 16) -> DataFrame:
    """Estimated distinct posts with any feed event per complete week."""
    feed = activity.where(_is_feed() & F.col("post_id").isNotNull()
                          & time_before(monday_of(as_of)))
    return (feed.groupBy(week_start("event_date").alias("event_week"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("post_id", lg_k)).cast("bigint").alias("posts")))


def approx_top_cities(activity: DataFrame, n: int = 15) -> DataFrame:
    """The cities with the most rows and their row counts, in one aggregation pass.

    The number of distinct city names is small next to the number of rows,
    so the map-side partial aggregate shrinks each task's rows to one per
    city before the shuffle; the counts are therefore exact, which is within
    any allowed error, at the cost of one pass.
    """
    counts = (activity.where(F.col("city").isNotNull())
              .groupBy("city").agg(F.count(F.lit(1)).alias("events")))
    return counts.orderBy(F.desc("events"), F.asc("city")).limit(n)


def approx_events_per_user_quantiles(activity: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of rows per user, per service and for the app.

    Rank error is at most 1 / ``accuracy`` of the number of users.
    """
    per_user = (activity.where(_real()).groupBy("user_id").agg(
        F.count_if(_is_feed()).alias("feed"),
        F.count_if(_is_messages()).alias("messages"),
        F.count(F.lit(1)).alias("app")))
    long = per_user.select(F.inline(F.array(
        F.struct(F.lit("feed").alias("service"), F.col("feed").alias("events")),
        F.struct(F.lit("messages").alias("service"), F.col("messages").alias("events")),
        F.struct(F.lit("app").alias("service"), F.col("app").alias("events")),
    ))).where(F.col("events") > 0)
    q = long.groupBy("service").agg(
        F.percentile_approx("events", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return (q.select("service", *[F.col("q")[i].cast("bigint").alias(name)
                                  for i, name in enumerate(("p50", "p90", "p99"))])
            .transform(sorted_small("service")))
