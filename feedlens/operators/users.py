"""Per-user views of the activity: first and last seen, profiles, heavy users, distributions.

Each metric first reduces the logs to a bounded record per user (or per
user and day) with algebraic aggregates that combine on the map side, so an
account with a large share of all rows (a staff test account, a bot) is
folded into a few records before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.topk import sorted_small, top_n
from feedlens.sources.activity import FEED, MESSAGES


def _is_feed() -> Column:
    return F.col("service") == F.lit(FEED)


def _is_messages() -> Column:
    return F.col("service") == F.lit(MESSAGES)


PROFILE = ["gender", "age", "os", "country", "city"]


def top_active_users(activity: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` users with the most rows in both logs, with their share of all rows.

    The total is a scalar subquery evaluated once, not a window over every
    user, and the top-n is taken per task before the final merge.
    """
    per_user = activity.groupBy("user_id").agg(
        F.count_if(_is_feed()).alias("feed_events"),
        F.count_if(_is_messages()).alias("message_events"),
        F.count(F.lit(1)).alias("events"))
    total = activity.agg(F.count(F.lit(1)).alias("n")).scalar()
    best = top_n(per_user, n, [F.desc("events"), F.asc("user_id")])
    return (best.select("rank", "user_id", "feed_events", "message_events", "events",
                        (F.col("events") / total).alias("share"))
            .transform(sorted_small("rank")))


def user_first_last_seen(activity: DataFrame) -> DataFrame:
    """One row per acting user: first and last dates overall and per log, active days, rows."""
    per_day = activity.groupBy("user_id", "event_date").agg(
        F.bool_or(_is_feed()).alias("f"),
        F.bool_or(_is_messages()).alias("m"),
        F.count(F.lit(1)).alias("n"))
    return per_day.groupBy("user_id").agg(
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
        F.min(F.when(F.col("f"), F.col("event_date"))).alias("feed_first_date"),
        F.min(F.when(F.col("m"), F.col("event_date"))).alias("messages_first_date"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("n").cast("bigint").alias("events"))


def user_latest_profile(activity: DataFrame) -> DataFrame:
    """Each user's profile as sent on its most recent row in either log.

    Rows are first folded into the latest time of each of a user's profiles,
    which needs no sorting, so that a task holds profiles instead of rows.
    ``max`` over a struct led by ``time`` then picks the latest one and breaks
    ties between profiles at the same instant deterministically by the
    remaining fields.
    """
    profiles = activity.groupBy("user_id", *PROFILE, "source").agg(F.max("time").alias("time"))
    latest = profiles.groupBy("user_id").agg(
        F.max(F.struct("time", *PROFILE, "source")).alias("p"))
    return latest.select("user_id", F.col("p.time").alias("last_time"),
                         *[F.col(f"p.{c}").alias(c) for c in PROFILE], F.col("p.source").alias("source"))


def profile_changes(activity: DataFrame) -> DataFrame:
    """Users with more than one distinct profile, with their numbers of profiles and sources.

    A profile is (gender, age, os, country, city) compared exactly, null equal
    to null.  Profiles and sources are counted in two separate two-stage
    aggregations (distinct pairs first, then a count per user), so no per-user
    list is ever built; the two per-user results join on a unique key.
    """
    profiles = (activity.select("user_id", *PROFILE).distinct()
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("profiles"))
                .where(F.col("profiles") > 1))
    sources = (activity.where(F.col("source").isNotNull()).select("user_id", "source").distinct()
               .groupBy("user_id").agg(F.count(F.lit(1)).alias("sources")))
    return (profiles.join(sources, "user_id", "left")
            .select("user_id", "profiles", F.coalesce("sources", F.lit(0)).cast("bigint").alias("sources")))


def profile_history(activity: DataFrame) -> DataFrame:
    """Each user's profile over time: one row per unbroken run of one value of one attribute.

    Among different values at the same instant the greatest counts; nulls
    neither start nor end a run; user 0 has no profile.  Runs are found in two
    steps, first within each (user, hour), then over the few rows at which a
    value begins, so even an account with a large share of all rows is never
    sorted as one group.
    """
    attributes = [*PROFILE, "source"]
    moments = (activity.where(F.col("user_id") != 0)
               .withColumn("hour", F.hour("time"))
               .repartition("user_id", "event_date", "hour")
               .groupBy("user_id", "event_date", "hour", "time")
               .agg(*[F.max(c).alias(c) for c in attributes]))
    earlier = (Window.partitionBy("user_id", "event_date", "hour").orderBy("time")
               .rowsBetween(Window.unboundedPreceding, -1))
    begins = moments.select("user_id", "time", F.array(*[
        F.when(F.col(c).isNotNull() & ~F.col(c).eqNullSafe(F.last(c, ignorenulls=True).over(earlier)),
               F.struct(F.lit(c).alias("attribute"), F.col(c).cast("string").alias("value")))
        for c in attributes]).alias("begun"))
    values = (begins.select("user_id", "time", F.explode(F.array_compact("begun")).alias("b"))
              .select("user_id", "b.attribute", "b.value", "time"))
    by_time = Window.partitionBy("user_id", "attribute").orderBy("time")
    changes = (values.withColumn("previous", F.lag("value").over(by_time))
               .where(~F.col("value").eqNullSafe(F.col("previous"))))
    return changes.select("user_id", "attribute", "value", F.col("time").alias("valid_from"),
                          F.lead("time").over(by_time).alias("valid_to"))


def _per_user_counts(activity: DataFrame) -> DataFrame:
    """(service, user_id, events) for 'feed', 'messages' and 'app', user 0 excluded."""
    per_user = (activity.where(F.col("user_id") != 0).groupBy("user_id").agg(
        F.count_if(_is_feed()).alias("feed"),
        F.count_if(_is_messages()).alias("messages"),
        F.count(F.lit(1)).alias("app")))
    return per_user.select("user_id", F.inline(F.array(
        F.struct(F.lit("feed").alias("service"), F.col("feed").alias("events")),
        F.struct(F.lit("messages").alias("service"), F.col("messages").alias("events")),
        F.struct(F.lit("app").alias("service"), F.col("app").alias("events")),
    ))).where(F.col("events") > 0)


def events_per_user_quantiles(activity: DataFrame,
                              quantiles: tuple[int, ...] = (50, 90, 99)) -> DataFrame:
    """Exact nearest-rank percentiles of rows per active user, per service and for the app.

    ``pN`` is the smallest count c such that at least N% of users have at
    most c rows.  Users are reduced to a histogram of counts (how many users
    have exactly c rows); the running sum over that histogram answers every
    percentile exactly.  The histogram has at most about sqrt(2 x rows)
    distinct counts per service, so its window stays small at any scale.
    """
    counts = _per_user_counts(activity)
    hist = counts.groupBy("service", "events").agg(F.count(F.lit(1)).alias("k"))
    w = Window.partitionBy("service").orderBy("events").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cum = hist.select("service", "events",
                      F.sum("k").over(w).alias("cum"),
                      F.sum("k").over(Window.partitionBy("service")).alias("users"))
    aggs = [F.min(F.when(F.col("cum") * 100 >= F.col("users") * q, F.col("events")))
            .cast("bigint").alias(f"p{q}") for q in quantiles]
    return (cum.groupBy("service").agg(
        F.max("users").cast("bigint").alias("users"), *aggs,
        F.max("events").cast("bigint").alias("max_events"))
        .transform(sorted_small("service")))


_SPAN = "user_id IS NOT NULL AND time IS NOT NULL"

TOP_ACTIVE_USERS_SQL = f"""
WITH a AS (
    SELECT user_id, 1 AS f, 0 AS m FROM feed_actions WHERE {_SPAN}
    UNION ALL SELECT user_id, 0, 1 FROM message_actions WHERE {_SPAN}
), u AS (
    SELECT user_id, CAST(sum(f) AS BIGINT) AS feed_events, CAST(sum(m) AS BIGINT) AS message_events,
           CAST(count(*) AS BIGINT) AS events
    FROM a GROUP BY user_id
)
SELECT CAST(row_number() OVER (ORDER BY events DESC, user_id) AS INTEGER) AS rank,
       user_id, feed_events, message_events, events,
       events / (SELECT CAST(count(*) AS DOUBLE) FROM a) AS share
FROM u ORDER BY events DESC, user_id LIMIT 20
"""

USER_FIRST_LAST_SEEN_SQL = f"""
WITH a AS (
    SELECT user_id, CAST(time AS DATE) AS d, 'f' AS s FROM feed_actions WHERE {_SPAN}
    UNION ALL SELECT user_id, CAST(time AS DATE), 'm' FROM message_actions WHERE {_SPAN}
)
SELECT user_id, min(d) AS first_date, max(d) AS last_date,
       min(d) FILTER (WHERE s = 'f') AS feed_first_date,
       min(d) FILTER (WHERE s = 'm') AS messages_first_date,
       CAST(count(DISTINCT d) AS BIGINT) AS active_days, CAST(count(*) AS BIGINT) AS events
FROM a GROUP BY user_id
"""

PROFILE_CHANGES_SQL = f"""
WITH a AS (
    SELECT user_id, gender, age, os, country, city, source FROM feed_actions WHERE {_SPAN}
    UNION ALL SELECT user_id, gender, age, os, country, city, source FROM message_actions WHERE {_SPAN}
), p AS (SELECT DISTINCT user_id, gender, age, os, country, city FROM a),
pc AS (SELECT user_id, CAST(count(*) AS BIGINT) AS profiles FROM p GROUP BY user_id),
sc AS (SELECT user_id, CAST(count(DISTINCT source) AS BIGINT) AS sources FROM a GROUP BY user_id)
SELECT pc.user_id, profiles, sources FROM pc JOIN sc USING (user_id) WHERE profiles > 1
"""

EVENTS_PER_USER_QUANTILES_SQL = f"""
WITH a AS (
    SELECT user_id, 'feed' AS service FROM feed_actions WHERE {_SPAN} AND user_id <> 0
    UNION ALL SELECT user_id, 'messages' FROM message_actions WHERE {_SPAN} AND user_id <> 0
), c AS (
    SELECT service, user_id, count(*) AS n FROM a GROUP BY service, user_id
    UNION ALL SELECT 'app', user_id, count(*) FROM a GROUP BY user_id
), r AS (
    SELECT service, n, row_number() OVER (PARTITION BY service ORDER BY n) AS pos,
           count(*) OVER (PARTITION BY service) AS users
    FROM c
)
SELECT service, CAST(max(users) AS BIGINT) AS users,
       CAST(min(n) FILTER (WHERE pos * 100 >= users * 50) AS BIGINT) AS p50,
       CAST(min(n) FILTER (WHERE pos * 100 >= users * 90) AS BIGINT) AS p90,
       CAST(min(n) FILTER (WHERE pos * 100 >= users * 99) AS BIGINT) AS p99,
       CAST(max(n) AS BIGINT) AS max_events
FROM r GROUP BY service ORDER BY service
"""
