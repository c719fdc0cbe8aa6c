"""Activity volume and acquisition over time.

Weekly metrics count complete Monday-to-Sunday weeks only: rows dated before
the Monday of the report date's week.  The cutoff is applied to the raw
``time`` column so the Parquet reader skips later row groups.

Counts are plain row counts: a redelivered row counts each time, as the
report has always shown it.  "New users" are first-seen (user, source)
pairs, so a user that arrived through both channels is new twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.dates import (
    DateLike, as_date, iso_weekday, midnight, monday_of, time_before, time_within, week_start)
from feedlens.functions.labels import millions_label
from feedlens.functions.topk import gathered, sorted_small
from feedlens.sources.activity import FEED, MESSAGES

# The first day the logs cover: earlier sign-ups have no record of their first days.
FIRST_SIGNUP = "2025-03-03"


def _is_feed() -> Column:
    return F.col("service") == F.lit(FEED)


def _real_user() -> Column:
    return F.col("user_id") != 0


def _complete_weeks(activity: DataFrame, as_of: DateLike) -> DataFrame:
    return (activity.where(time_before(monday_of(as_of)))
            .withColumn("event_week", week_start("event_date")))


def weekly_actions(activity: DataFrame, as_of: DateLike) -> DataFrame:
    """Rows of both logs per complete week, with the count written in millions (one decimal)."""
    weekly = (_complete_weeks(activity, as_of).groupBy("event_week")
              .agg(F.count(F.lit(1)).alias("actions")))
    return (weekly.select("event_week", "actions", millions_label("actions").alias("millions_label"))
            .transform(sorted_small("event_week")))


def weekly_active_posts(activity: DataFrame, as_of: DateLike) -> DataFrame:
    """Distinct posts with any feed event per complete week; a post counts in every week it is active."""
    feed = _complete_weeks(activity.where(_is_feed() & F.col("post_id").isNotNull()), as_of)
    return (feed.groupBy("event_week").agg(F.count_distinct("post_id").alias("posts"))
            .transform(sorted_small("event_week")))


def weekly_actions_by_service(activity: DataFrame, as_of: DateLike) -> DataFrame:
    """Rows per complete week and service; summed over services it equals ``weekly_actions``."""
    return (_complete_weeks(activity, as_of).groupBy("event_week", "service")
            .agg(F.count(F.lit(1)).alias("actions")).transform(sorted_small("event_week", "service")))


def weekly_actions_by_type(activity: DataFrame, as_of: DateLike) -> DataFrame:
    """Views, likes and messages per complete week: the feed's action as stored, or ``message``."""
    action_type = F.when(_is_feed(), F.col("action")).otherwise(F.lit("message"))
    return (_complete_weeks(activity, as_of)
            .groupBy("event_week", action_type.alias("action_type"))
            .agg(F.count(F.lit(1)).alias("actions")).transform(sorted_small("event_week", "action_type")))


def weekly_like_rate(activity: DataFrame, as_of: DateLike) -> DataFrame:
    """Feed views, likes and likes per view for each complete week."""
    feed = _complete_weeks(activity.where(_is_feed()), as_of)
    weekly = feed.groupBy("event_week").agg(
        F.count_if(F.col("action") == "view").alias("views"),
        F.count_if(F.col("action") == "like").alias("likes"))
    return (weekly.withColumn("like_rate", F.try_divide(F.col("likes").cast("double"), F.col("views")))
            .transform(sorted_small("event_week")))


def daily_actions(activity: DataFrame) -> DataFrame:
    """Rows and distinct users other than 0 per day and service, over the whole log."""
    per_user = (activity.groupBy("event_date", "service", "user_id")
                .agg(F.count(F.lit(1)).alias("n")))
    return (per_user.groupBy("event_date", "service").agg(
        F.sum("n").cast("bigint").alias("actions"),
        F.count_if(_real_user()).alias("users"))
        .transform(sorted_small("event_date", "service")))


def hourly_activity(activity: DataFrame) -> DataFrame:
    """Rows per service, ISO weekday (1 = Monday) and hour of day, times read as stored."""
    return (activity.groupBy("service", iso_weekday("time").alias("weekday"),
                             F.hour("time").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("actions"))
            .transform(sorted_small("service", "weekday", "hour")))


def _first_seen(activity: DataFrame, keys: list[str]) -> DataFrame:
    return activity.groupBy(*keys).agg(F.min("event_date").alias("reg_date"))


def weekly_new_users(activity: DataFrame, as_of: DateLike) -> DataFrame:
    """First-seen (user, source) pairs per complete week and source; a null source is its own channel."""
    firsts = _first_seen(activity.where(time_before(monday_of(as_of))), ["user_id", "source"])
    return (firsts.groupBy(week_start("reg_date").alias("reg_week"), "source")
            .agg(F.count(F.lit(1)).alias("new_users")).transform(sorted_small("reg_week", "source")))


def daily_new_users(activity: DataFrame, as_of: DateLike) -> DataFrame:
    """First-seen (user, source) pairs per day and source, through the day before ``as_of``."""
    firsts = _first_seen(activity.where(time_before(as_of)), ["user_id", "source"])
    return (firsts.groupBy("reg_date", "source")
            .agg(F.count(F.lit(1)).alias("new_users")).transform(sorted_small("reg_date", "source")))


def weekly_new_users_by_service(activity: DataFrame, as_of: DateLike) -> DataFrame:
    """First-seen (user, source) pairs per complete week, source and service, each service on its own."""
    firsts = _first_seen(activity.where(time_before(monday_of(as_of))),
                         ["service", "user_id", "source"])
    return (firsts.groupBy(week_start("reg_date").alias("reg_week"), "service", "source")
            .agg(F.count(F.lit(1)).alias("new_users")).transform(sorted_small("reg_week", "service", "source")))


def signup_funnel(users: DataFrame, activity: DataFrame, as_of: DateLike,
                  first: DateLike = FIRST_SIGNUP, days: int = 7) -> DataFrame:
    """How far each week's sign-ups got in their first ``days`` days, per channel at sign-up.

    Covers sign-ups from ``first`` (when the logs begin) to the last Sunday
    whose ``days`` days ended before ``as_of``.  The logs are reduced to one
    row per (user, day) before they meet the users table, so a busy account
    joins with as few rows as a quiet one.
    """
    last = monday_of(as_date(as_of) - dt.timedelta(days=days - 1)) - dt.timedelta(days=1)
    registered = F.to_date("registered_at")
    signups = (users.where((F.col("registered_at") >= midnight(first))
                           & (F.col("registered_at") < midnight(last + dt.timedelta(days=1))))
               .select("user_id", "source", registered.alias("reg_date")))
    active_days = (activity.where(time_within(first, last + dt.timedelta(days=days - 1)))
                   .groupBy("user_id", "event_date").agg(
                       F.bool_or(F.coalesce(F.col("action") == "like", F.lit(False))).alias("like"),
                       F.bool_or(F.col("service") == F.lit(MESSAGES)).alias("message")))
    age = F.date_diff("event_date", "reg_date")
    in_time = F.coalesce(age.between(0, days - 1), F.lit(False))
    per_user = (signups.join(active_days, "user_id", "left")
                .groupBy("user_id", "reg_date", "source").agg(
                    F.bool_or(in_time).alias("active"),
                    F.bool_or(in_time & F.col("like")).alias("liked"),
                    F.bool_or(in_time & F.col("message")).alias("messaged"),
                    F.bool_or(in_time & (age > 0)).alias("returned")))
    return (per_user.groupBy(week_start("reg_date").alias("reg_week"), "source")
            .agg(F.count(F.lit(1)).alias("registered"),
                 *[F.count_if(step).alias(step) for step in ("active", "liked", "messaged", "returned")])
            .transform(sorted_small("reg_week", "source")))


def growth_accounting(activity: DataFrame, as_of: DateLike) -> DataFrame:
    """Weekly active users split into new, retained and resurrected, plus churned users.

    A user is active in a week when it has any row in it.  Each user's
    active weeks are ordered once (a window over at most one row per week);
    the gap to the previous active week classifies the week, and the gap to
    the next one marks a churn in the week after.  Weeks without activity
    appear with zeros, up to the last complete week.
    """
    last_monday = monday_of(as_of)
    weeks = (activity.where(time_before(last_monday) & _real_user())
             .select("user_id", week_start("event_date").alias("event_week")).distinct())
    w = Window.partitionBy("user_id").orderBy("event_week")
    gaps = weeks.select(
        "event_week",
        F.datediff("event_week", F.lag("event_week").over(w)).alias("since_prev"),
        F.datediff(F.lead("event_week").over(w), "event_week").alias("to_next"),
    )
    marks = gaps.select(F.inline(F.array(
        F.struct(F.col("event_week").alias("wk"),
                 F.lit(1).alias("active"),
                 F.when(F.col("since_prev").isNull(), 1).otherwise(0).alias("new"),
                 F.when(F.col("since_prev") == 7, 1).otherwise(0).alias("retained"),
                 F.when(F.col("since_prev") > 7, 1).otherwise(0).alias("resurrected"),
                 F.lit(0).alias("churned")),
        F.struct(F.date_add("event_week", 7).alias("wk"),
                 F.lit(0).alias("active"), F.lit(0).alias("new"), F.lit(0).alias("retained"),
                 F.lit(0).alias("resurrected"),
                 F.when(F.col("to_next").isNull() | (F.col("to_next") > 7), 1)
                 .otherwise(0).alias("churned")),
    )))
    per_week = marks.groupBy("wk").agg(*[
        F.sum(c).cast("bigint").alias(c)
        for c in ("active", "new", "retained", "resurrected", "churned")])
    # One record per week, so a single map holds them all and fills the weeks between them.
    by_week = per_week.agg(F.min("wk").alias("lo"), F.map_from_entries(F.collect_list(F.struct(
        "wk", F.struct("active", "new", "retained", "resurrected", "churned")))).alias("marks"))
    calendar = by_week.select("marks", F.explode(F.sequence(
        "lo", F.date_sub(F.lit(last_monday), 7), F.expr("INTERVAL 7 DAYS"))).alias("event_week"))
    found = F.try_element_at("marks", "event_week")
    return calendar.select("event_week", *[
        F.coalesce(found[c], F.lit(0).cast("bigint")).alias(f"{c}_users")
        for c in ("active", "new", "retained", "resurrected", "churned")]).transform(sorted_small("event_week"))



def acquisition_bursts(activity: DataFrame, as_of: DateLike, baseline_days: int = 28,
                       factor: float = 3.0, min_users: int = 10) -> DataFrame:
    """Days on which a channel brought unusually many new users, such as campaign bursts.

    For each source and day through the day before ``as_of`` (days without new
    pairs count as 0), ``baseline`` is the median of the previous
    ``baseline_days`` days and ``burst`` marks days with more than ``factor``
    times that baseline and at least ``min_users``, as a few users after quiet
    days are no campaign.  The per-source calendar is built from each source's
    own first and last day, and the window runs over it: one row per day.
    """
    daily = daily_new_users(activity, as_of)
    spans = daily.groupBy("source").agg(F.min("reg_date").alias("lo"), F.max("reg_date").alias("hi"))
    calendar = spans.select("source", F.explode(F.sequence("lo", "hi")).alias("reg_date"))
    # A null source is a channel of its own, so the join matches it null-safely.
    cal, day = calendar.alias("cal"), daily.alias("day")
    match = (F.col("cal.source").eqNullSafe(F.col("day.source"))
             & (F.col("cal.reg_date") == F.col("day.reg_date")))
    filled = gathered(cal.join(day, match, "left").select(
        F.col("cal.source").alias("source"), F.col("cal.reg_date").alias("reg_date"),
        F.coalesce(F.col("day.new_users"), F.lit(0)).cast("bigint").alias("new_users")))
    before = Window.partitionBy("source").orderBy("reg_date").rowsBetween(-baseline_days, -1)
    with_base = filled.withColumn("baseline", F.percentile(F.col("new_users"), F.lit(0.5)).over(before))
    return (with_base.select(
        "reg_date", "source", "new_users", "baseline",
        F.try_divide(F.col("new_users").cast("double"), F.col("baseline")).alias("ratio"),
        F.coalesce((F.col("new_users") > F.lit(factor) * F.col("baseline")) & (F.col("new_users") >= min_users),
                   F.lit(False)).alias("burst"))
        .transform(sorted_small("source", "reg_date")))

_SPAN = "user_id IS NOT NULL AND time IS NOT NULL"
_MONDAY = "date_trunc('week', DATE '{as_of}')"

WEEKLY_ACTIVE_POSTS_SQL = f"""
SELECT CAST(date_trunc('week', CAST(time AS DATE)) AS DATE) AS event_week,
       CAST(count(DISTINCT post_id) AS BIGINT) AS posts
FROM feed_actions
WHERE {_SPAN} AND post_id IS NOT NULL AND date_trunc('week', CAST(time AS DATE)) < {_MONDAY}
GROUP BY event_week ORDER BY event_week
"""

WEEKLY_ACTIONS_BY_SERVICE_SQL = f"""
WITH a AS (
    SELECT 'feed' AS service, time FROM feed_actions WHERE {_SPAN}
    UNION ALL SELECT 'messages', time FROM message_actions WHERE {_SPAN}
)
SELECT CAST(date_trunc('week', CAST(time AS DATE)) AS DATE) AS event_week, service,
       CAST(count(*) AS BIGINT) AS actions
FROM a WHERE CAST(time AS DATE) < {_MONDAY}
GROUP BY event_week, service ORDER BY event_week, service
"""

WEEKLY_ACTIONS_BY_TYPE_SQL = f"""
WITH a AS (
    SELECT action AS action_type, time FROM feed_actions WHERE {_SPAN}
    UNION ALL SELECT 'message', time FROM message_actions WHERE {_SPAN}
)
SELECT CAST(date_trunc('week', CAST(time AS DATE)) AS DATE) AS event_week, action_type,
       CAST(count(*) AS BIGINT) AS actions
FROM a WHERE CAST(time AS DATE) < {_MONDAY}
GROUP BY event_week, action_type ORDER BY event_week, action_type
"""

DAILY_ACTIONS_SQL = f"""
WITH a AS (
    SELECT 'feed' AS service, user_id, time FROM feed_actions WHERE {_SPAN}
    UNION ALL SELECT 'messages', user_id, time FROM message_actions WHERE {_SPAN}
)
SELECT CAST(time AS DATE) AS event_date, service, CAST(count(*) AS BIGINT) AS actions,
       CAST(count(DISTINCT user_id) FILTER (WHERE user_id <> 0) AS BIGINT) AS users
FROM a GROUP BY event_date, service ORDER BY event_date, service
"""

HOURLY_ACTIVITY_SQL = f"""
WITH a AS (
    SELECT 'feed' AS service, time FROM feed_actions WHERE {_SPAN}
    UNION ALL SELECT 'messages', time FROM message_actions WHERE {_SPAN}
)
SELECT service, CAST(isodow(time) AS INTEGER) AS weekday, CAST(hour(time) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS actions
FROM a GROUP BY service, weekday, hour ORDER BY service, weekday, hour
"""

DAILY_NEW_USERS_SQL = f"""
WITH a AS (
    SELECT user_id, source, CAST(time AS DATE) AS d FROM feed_actions WHERE {_SPAN}
    UNION ALL SELECT user_id, source, CAST(time AS DATE) FROM message_actions WHERE {_SPAN}
), u AS (SELECT user_id, source, min(d) AS reg_date FROM a WHERE d < DATE '{{as_of}}' GROUP BY user_id, source)
SELECT reg_date, source, CAST(count(*) AS BIGINT) AS new_users
FROM u GROUP BY reg_date, source ORDER BY reg_date, source
"""

GROWTH_ACCOUNTING_SQL = f"""
WITH a AS (
    SELECT user_id, time FROM feed_actions WHERE {_SPAN}
    UNION ALL SELECT user_id, time FROM message_actions WHERE {_SPAN}
), uw AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', CAST(time AS DATE)) AS DATE) AS wk
    FROM a WHERE user_id <> 0 AND CAST(time AS DATE) < {_MONDAY}
), cal AS (
    SELECT CAST(g AS DATE) AS wk FROM (SELECT min(wk) AS lo FROM uw),
    generate_series(lo, CAST({_MONDAY} AS DATE) - 7, INTERVAL 7 DAY) AS t(g)
)
SELECT cal.wk AS event_week,
    (SELECT CAST(count(*) AS BIGINT) FROM uw WHERE uw.wk = cal.wk) AS active_users,
    (SELECT CAST(count(*) AS BIGINT) FROM uw WHERE uw.wk = cal.wk
        AND NOT EXISTS (SELECT 1 FROM uw e WHERE e.user_id = uw.user_id AND e.wk < cal.wk)) AS new_users,
    (SELECT CAST(count(*) AS BIGINT) FROM uw WHERE uw.wk = cal.wk
        AND EXISTS (SELECT 1 FROM uw e WHERE e.user_id = uw.user_id AND e.wk = cal.wk - 7)) AS retained_users,
    (SELECT CAST(count(*) AS BIGINT) FROM uw WHERE uw.wk = cal.wk
        AND NOT EXISTS (SELECT 1 FROM uw e WHERE e.user_id = uw.user_id AND e.wk = cal.wk - 7)
        AND EXISTS (SELECT 1 FROM uw e WHERE e.user_id = uw.user_id AND e.wk < cal.wk - 7)) AS resurrected_users,
    (SELECT CAST(count(*) AS BIGINT) FROM uw WHERE uw.wk = cal.wk - 7
        AND NOT EXISTS (SELECT 1 FROM uw e WHERE e.user_id = uw.user_id AND e.wk = cal.wk)) AS churned_users
FROM cal ORDER BY event_week
"""

WEEKLY_LIKE_RATE_SQL = f"""
SELECT CAST(date_trunc('week', CAST(time AS DATE)) AS DATE) AS event_week,
       CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS like_rate
FROM feed_actions WHERE {_SPAN} AND CAST(time AS DATE) < {_MONDAY}
GROUP BY event_week ORDER BY event_week
"""

WEEKLY_NEW_USERS_BY_SERVICE_SQL = f"""
WITH a AS (
    SELECT 'feed' AS service, user_id, source, CAST(time AS DATE) AS d FROM feed_actions WHERE {_SPAN}
    UNION ALL SELECT 'messages', user_id, source, CAST(time AS DATE) FROM message_actions WHERE {_SPAN}
), u AS (
    SELECT service, user_id, source, min(d) AS reg_date FROM a WHERE d < {_MONDAY}
    GROUP BY service, user_id, source
)
SELECT CAST(date_trunc('week', reg_date) AS DATE) AS reg_week, service, source, CAST(count(*) AS BIGINT) AS new_users
FROM u GROUP BY reg_week, service, source ORDER BY reg_week, service, source
"""

ACQUISITION_BURSTS_SQL = f"""
WITH a AS (
    SELECT user_id, source, CAST(time AS DATE) AS d FROM feed_actions WHERE {_SPAN}
    UNION ALL SELECT user_id, source, CAST(time AS DATE) FROM message_actions WHERE {_SPAN}
), u AS (SELECT user_id, source, min(d) AS reg_date FROM a WHERE d < DATE '{{as_of}}' GROUP BY user_id, source),
daily AS (SELECT source, reg_date, count(*) AS n FROM u GROUP BY source, reg_date),
cal AS (
    SELECT s.source, CAST(g AS DATE) AS reg_date
    FROM (SELECT source, min(reg_date) AS lo, max(reg_date) AS hi FROM daily GROUP BY source) s,
         generate_series(s.lo, s.hi, INTERVAL 1 DAY) AS t(g)
), f AS (
    SELECT cal.source, cal.reg_date, CAST(coalesce(daily.n, 0) AS BIGINT) AS new_users
    FROM cal LEFT JOIN daily ON cal.source IS NOT DISTINCT FROM daily.source AND cal.reg_date = daily.reg_date
), b AS (
    SELECT *, quantile_cont(new_users, 0.5) OVER (
        PARTITION BY source ORDER BY reg_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS baseline
    FROM f
)
SELECT reg_date, source, new_users, baseline, new_users / nullif(baseline, 0) AS ratio,
       coalesce(new_users > 3.0 * baseline AND new_users >= 10, false) AS burst
FROM b ORDER BY source, reg_date
"""
