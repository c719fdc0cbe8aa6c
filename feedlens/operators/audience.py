"""Audience size: who uses the feed, the messenger or both.

All metrics here reduce the activity table to one small row per user (or per
user and day) with boolean service flags, combined on the map side before the
shuffle, and then count flags.  No join of raw events is needed: a full outer
join of the two logs on ``user_id`` would multiply each user's feed events by
its messages.

User 0 marks logged-out feed views.  It is counted in no audience segment, but
its rows still move the last feed date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.dates import DateLike, monday_of, time_before, week_start
from feedlens.functions.labels import day_label, grouped_thousands, percent_label
from feedlens.functions.topk import sorted_small
from feedlens.session import ensure_checkpointing
from feedlens.sources.activity import FEED, MESSAGES

SEGMENTS = ("both_services", "only_feed", "only_messages", "all_users")


def _is_feed() -> Column:
    return F.col("service") == F.lit(FEED)


def _is_messages() -> Column:
    return F.col("service") == F.lit(MESSAGES)


def _real_user() -> Column:
    return F.col("user_id") != 0


def _user_flags(activity: DataFrame) -> DataFrame:
    """One row per user: whether it has feed rows, message rows, and its last feed date."""
    return activity.groupBy("user_id").agg(
        F.bool_or(_is_feed()).alias("in_feed"),
        F.bool_or(_is_messages()).alias("in_messages"),
        F.max(F.when(_is_feed(), F.col("event_date"))).alias("last_feed_date"),
    )


def audience_overlap(activity: DataFrame, as_of: DateLike) -> DataFrame:
    """All-time audience segments through the day before ``as_of``: exactly one row.

    ``both_services``, ``only_feed`` and ``only_messages`` count users other than
    0 by the logs they appear in; ``all_users`` is their sum.  ``max_date`` is
    the last date with a feed row (user 0 included) and is the date the
    report is "as of"; messages never move it.  Empty input gives zero counts
    and a null date.
    """
    flags = _user_flags(activity.where(time_before(as_of)))
    real = _real_user()
    counts = flags.agg(
        F.count_if(real & F.col("in_feed") & F.col("in_messages")).alias("both_services"),
        F.count_if(real & F.col("in_feed") & ~F.col("in_messages")).alias("only_feed"),
        F.count_if(real & ~F.col("in_feed") & F.col("in_messages")).alias("only_messages"),
        F.max("last_feed_date").alias("max_date"),
    )
    return counts.select(
        "both_services", "only_feed", "only_messages",
        (F.col("both_services") + F.col("only_feed") + F.col("only_messages")).alias("all_users"),
        "max_date",
    )


def audience_summary(overlap: DataFrame) -> DataFrame:
    """The daily message's figures: each segment's count, share and display labels.

    Four rows.  ``share`` is the segment over ``all_users`` (null on the
    ``all_users`` row and when the total is 0).  The messenger-only share is
    labelled with one decimal, the others as whole percents, rounding exact
    halves to even.
    """
    stacked = overlap.select(
        F.inline(F.array(*[
            F.struct(F.lit(i).alias("pos"), F.lit(name).alias("segment"), F.col(name).alias("users"))
            for i, name in enumerate(SEGMENTS)
        ])),
        F.col("all_users").alias("total"),
        "max_date",
    )
    is_total = F.col("segment") == F.lit("all_users")
    share = F.when(~is_total, F.try_divide(F.col("users").cast("double"), F.col("total")))
    label = F.when(~is_total, F.when(F.col("segment") == F.lit("only_messages"),
                                     percent_label("users", "total", 1))
                   .otherwise(percent_label("users", "total", 0)))
    return stacked.transform(sorted_small("pos")).select(
        "segment", F.col("users").cast("bigint").alias("users"),
        share.alias("share"),
        grouped_thousands("users").alias("users_label"),
        label.alias("share_label"),
        day_label("max_date").alias("date_label"),
    )


def audience_overlap_series(activity: DataFrame, report_dates: DataFrame) -> DataFrame:
    """``audience_overlap`` for every date in ``report_dates.as_of``, in one pass over the logs.

    A user is a feed user at cutoff ``c`` when its first feed date is before
    ``c``, a messenger user when its first message date is, and in both when
    the later of the two is.  So each cutoff's counts are running totals of
    three small per-date histograms, and the per-user work is done once, not
    once per date.  The window below runs over distinct calendar dates only.
    """
    firsts = activity.groupBy("user_id").agg(
        F.min(F.when(_is_feed(), F.col("event_date"))).alias("first_feed"),
        F.min(F.when(_is_messages(), F.col("event_date"))).alias("first_messages"),
    )
    # Each contribution is keyed by the first cutoff it counts for: the next day.
    marks = firsts.select(
        F.inline(F.array(
            F.struct(F.date_add("first_feed", 1).alias("d"), F.lit("feed").alias("kind")),
            F.struct(F.date_add("first_messages", 1).alias("d"), F.lit("messages").alias("kind")),
            F.struct(F.date_add(F.when(F.col("first_feed").isNotNull() & F.col("first_messages").isNotNull(),
                                       F.greatest("first_feed", "first_messages")), 1).alias("d"),
                     F.lit("both").alias("kind")),
        )),
        F.col("user_id"),
    ).where(F.col("d").isNotNull() & _real_user())
    per_day = marks.groupBy("d").agg(
        F.count_if(F.col("kind") == "feed").alias("n_feed"),
        F.count_if(F.col("kind") == "messages").alias("n_messages"),
        F.count_if(F.col("kind") == "both").alias("n_both"),
    )
    feed_days = (activity.where(_is_feed()).select(F.date_add("event_date", 1).alias("d")).distinct()
                 .withColumn("feed_day", F.date_sub("d", 1)))
    cutoffs = report_dates.select(F.col("as_of").alias("d")).where(F.col("d").isNotNull()).distinct()
    calendar = (per_day.join(feed_days, "d", "full").join(
        cutoffs.withColumn("is_cutoff", F.lit(True)), "d", "full"))
    upto = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = calendar.select(
        "d", "is_cutoff",
        F.sum(F.coalesce("n_feed", F.lit(0))).over(upto).alias("feed_users"),
        F.sum(F.coalesce("n_messages", F.lit(0))).over(upto).alias("message_users"),
        F.sum(F.coalesce("n_both", F.lit(0))).over(upto).alias("both"),
        F.max("feed_day").over(upto).alias("max_date"),
    ).where(F.col("is_cutoff"))
    return running.select(
        F.col("d").alias("as_of"),
        F.col("both").cast("bigint").alias("both_services"),
        (F.col("feed_users") - F.col("both")).cast("bigint").alias("only_feed"),
        (F.col("message_users") - F.col("both")).cast("bigint").alias("only_messages"),
        (F.col("feed_users") + F.col("message_users") - F.col("both")).cast("bigint").alias("all_users"),
        "max_date",
    ).transform(sorted_small("as_of"))


def _daily_flags(activity: DataFrame) -> DataFrame:
    return (activity.where(_real_user())
            .groupBy("event_date", "user_id")
            .agg(F.bool_or(_is_feed()).alias("f"), F.bool_or(_is_messages()).alias("m")))


def _flag_counts(flags: DataFrame, key: str) -> DataFrame:
    return flags.groupBy(key).agg(
        F.count_if("f").alias("feed_users"),
        F.count_if("m").alias("message_users"),
        F.count_if(F.col("f") & F.col("m")).alias("both_services"),
        F.count(F.lit(1)).alias("all_users"),
    )


def daily_active_users(activity: DataFrame) -> DataFrame:
    """Distinct users other than 0 per day: in the feed, the messenger, both and either."""
    return _flag_counts(_daily_flags(activity), "event_date").transform(sorted_small("event_date"))


def weekly_active_users(activity: DataFrame, as_of: DateLike) -> DataFrame:
    """Distinct users other than 0 per complete week before ``as_of``'s week: in the feed, the messenger and the app."""
    weekly = (activity.where(time_before(monday_of(as_of)) & _real_user())
              .groupBy(week_start("event_date").alias("event_week"), "user_id")
              .agg(F.bool_or(_is_feed()).alias("f"), F.bool_or(_is_messages()).alias("m")))
    counts = _flag_counts(weekly, "event_week")
    return (counts.select("event_week", F.inline(F.array(
                *(F.struct(F.lit(service).alias("service"), F.col(column).alias("users")) for service, column in
                  (("feed", "feed_users"), ("messages", "message_users"), ("app", "all_users"))))))
            .where(F.col("users") > 0).transform(sorted_small("event_week", "service")))


def rolling_weekly_active_users(activity: DataFrame, days: int = 7) -> DataFrame:
    """For every date of the log's span, distinct users active in the ``days`` days ending that date.

    The span runs from the first to the last date with any row, user 0's
    included; user 0 itself is never counted.

    Each user's active dates are merged into coverage intervals (an active day
    covers itself and the next ``days - 1`` days); the interval starts and ends
    become +1/-1 marks whose running sum over the calendar is the answer.
    The per-user window holds one row per active day, so its size is bounded
    by the calendar, not by how many events a user has.
    """
    user_days = activity.where(_real_user()).select("user_id", "event_date").distinct()
    w = Window.partitionBy("user_id").orderBy("event_date")
    gaps = user_days.select(
        "event_date",
        F.datediff("event_date", F.lag("event_date").over(w)).alias("since_prev"),
        F.datediff(F.lead("event_date").over(w), "event_date").alias("to_next"),
    )
    marks = gaps.select(F.inline(F.array(
        F.struct(F.col("event_date").alias("d"),
                 F.when(F.col("since_prev").isNull() | (F.col("since_prev") > days), 1)
                 .otherwise(0).alias("delta")),
        F.struct(F.date_add("event_date", days).alias("d"),
                 F.when(F.col("to_next").isNull() | (F.col("to_next") > days), -1)
                 .otherwise(0).alias("delta")),
    ))).where(F.col("delta") != 0)
    per_day = marks.groupBy("d").agg(F.sum("delta").alias("delta"))
    # Min and max need no shuffle of rows: each task sends one partial row.
    span = activity.agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("d"))
    upto = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (calendar.join(per_day, "d", "left")
            .select(F.col("d").alias("event_date"),
                    F.sum(F.coalesce("delta", F.lit(0))).over(upto).cast("bigint").alias("users"))
            .transform(sorted_small("event_date")))



def stickiness(activity: DataFrame) -> DataFrame:
    """Daily, weekly and monthly active users per date of the log, and how sticky the app is.

    ``wau`` and ``mau`` count distinct users other than 0 active in the 7 and
    30 days ending on the date; ``dau_wau`` and ``dau_mau`` are the shares of
    those users active on the date itself.  The logs are read once, into a
    stored table of active days per user; the joins are between calendar-sized
    tables.
    """
    ensure_checkpointing(activity.sparkSession)
    active_days = activity.select("user_id", "event_date").distinct().checkpoint()
    dau = active_days.where(_real_user()).groupBy("event_date").agg(F.count(F.lit(1)).alias("dau"))
    wau = rolling_weekly_active_users(active_days, 7).withColumnRenamed("users", "wau")
    mau = rolling_weekly_active_users(active_days, 30).withColumnRenamed("users", "mau")
    joined = wau.join(mau, "event_date").join(dau, "event_date", "left")
    return (joined.select(
        "event_date", F.coalesce("dau", F.lit(0)).cast("bigint").alias("dau"), "wau", "mau",
        F.try_divide(F.coalesce("dau", F.lit(0)).cast("double"), F.col("wau")).alias("dau_wau"),
        F.try_divide(F.coalesce("dau", F.lit(0)).cast("double"), F.col("mau")).alias("dau_mau"))
        .transform(sorted_small("event_date")))

DAILY_ACTIVE_USERS_SQL = """
WITH a AS (
    SELECT DISTINCT CAST(time AS DATE) AS d, user_id, 'f' AS s FROM feed_actions
    WHERE user_id IS NOT NULL AND time IS NOT NULL AND user_id <> 0
    UNION ALL
    SELECT DISTINCT CAST(time AS DATE) AS d, user_id, 'm' AS s FROM message_actions
    WHERE user_id IS NOT NULL AND time IS NOT NULL AND user_id <> 0
), u AS (
    SELECT d, user_id, bool_or(s = 'f') AS f, bool_or(s = 'm') AS m FROM a GROUP BY d, user_id
)
SELECT d AS event_date,
       CAST(count(*) FILTER (WHERE f) AS BIGINT) AS feed_users,
       CAST(count(*) FILTER (WHERE m) AS BIGINT) AS message_users,
       CAST(count(*) FILTER (WHERE f AND m) AS BIGINT) AS both_services,
       CAST(count(*) AS BIGINT) AS all_users
FROM u GROUP BY d ORDER BY d
"""

ROLLING_WEEKLY_ACTIVE_USERS_SQL = """
WITH ud AS (
    SELECT DISTINCT user_id, CAST(time AS DATE) AS d FROM feed_actions
    WHERE user_id IS NOT NULL AND time IS NOT NULL AND user_id <> 0
    UNION
    SELECT DISTINCT user_id, CAST(time AS DATE) AS d FROM message_actions
    WHERE user_id IS NOT NULL AND time IS NOT NULL AND user_id <> 0
), span AS (
    SELECT CAST(time AS DATE) AS d FROM feed_actions WHERE user_id IS NOT NULL AND time IS NOT NULL
    UNION ALL
    SELECT CAST(time AS DATE) FROM message_actions WHERE user_id IS NOT NULL AND time IS NOT NULL
), cal AS (
    SELECT CAST(g AS DATE) AS event_date
    FROM (SELECT min(d) AS lo, max(d) AS hi FROM span), generate_series(lo, hi, INTERVAL 1 DAY) AS t(g)
)
SELECT cal.event_date, CAST(count(DISTINCT ud.user_id) AS BIGINT) AS users
FROM cal LEFT JOIN ud ON ud.d BETWEEN cal.event_date - 6 AND cal.event_date
GROUP BY cal.event_date ORDER BY cal.event_date
"""

AUDIENCE_OVERLAP_SERIES_SQL = """
WITH runs AS (SELECT DISTINCT as_of FROM report_runs WHERE as_of IS NOT NULL),
f AS (SELECT user_id, CAST(time AS DATE) AS d FROM feed_actions WHERE user_id IS NOT NULL AND time IS NOT NULL),
m AS (SELECT user_id, CAST(time AS DATE) AS d FROM message_actions WHERE user_id IS NOT NULL AND time IS NOT NULL),
ff AS (SELECT user_id, min(d) AS first_d FROM f GROUP BY user_id),
mf AS (SELECT user_id, min(d) AS first_d FROM m GROUP BY user_id),
j AS (SELECT coalesce(ff.user_id, mf.user_id) AS user_id, ff.first_d AS fd, mf.first_d AS md
      FROM ff FULL OUTER JOIN mf ON ff.user_id = mf.user_id)
SELECT r.as_of,
    CAST(count(*) FILTER (WHERE j.user_id <> 0 AND fd < r.as_of AND md < r.as_of) AS BIGINT) AS both_services,
    CAST(count(*) FILTER (WHERE j.user_id <> 0 AND fd < r.as_of AND (md IS NULL OR md >= r.as_of)) AS BIGINT) AS only_feed,
    CAST(count(*) FILTER (WHERE j.user_id <> 0 AND md < r.as_of AND (fd IS NULL OR fd >= r.as_of)) AS BIGINT) AS only_messages,
    CAST(count(*) FILTER (WHERE j.user_id <> 0 AND (fd < r.as_of OR md < r.as_of)) AS BIGINT) AS all_users,
    (SELECT max(d) FROM f WHERE f.d < r.as_of) AS max_date
FROM runs r LEFT JOIN j ON true
GROUP BY r.as_of ORDER BY r.as_of
"""

WEEKLY_ACTIVE_USERS_SQL = """
WITH a AS (
    SELECT DISTINCT CAST(date_trunc('week', CAST(time AS DATE)) AS DATE) AS w, user_id, 'f' AS s FROM feed_actions
    WHERE user_id IS NOT NULL AND time IS NOT NULL AND user_id <> 0
      AND CAST(time AS DATE) < date_trunc('week', DATE '{as_of}')
    UNION ALL
    SELECT DISTINCT CAST(date_trunc('week', CAST(time AS DATE)) AS DATE), user_id, 'm' FROM message_actions
    WHERE user_id IS NOT NULL AND time IS NOT NULL AND user_id <> 0
      AND CAST(time AS DATE) < date_trunc('week', DATE '{as_of}')
), u AS (SELECT w, user_id, bool_or(s = 'f') AS f, bool_or(s = 'm') AS m FROM a GROUP BY w, user_id)
SELECT w AS event_week, service, CAST(count(*) AS BIGINT) AS users
FROM (SELECT w, 'feed' AS service FROM u WHERE f
      UNION ALL SELECT w, 'messages' FROM u WHERE m
      UNION ALL SELECT w, 'app' FROM u)
GROUP BY w, service ORDER BY w, service
"""

STICKINESS_SQL = """
WITH ud AS (
    SELECT DISTINCT user_id, CAST(time AS DATE) AS d FROM feed_actions
    WHERE user_id IS NOT NULL AND time IS NOT NULL AND user_id <> 0
    UNION
    SELECT DISTINCT user_id, CAST(time AS DATE) AS d FROM message_actions
    WHERE user_id IS NOT NULL AND time IS NOT NULL AND user_id <> 0
), span AS (
    SELECT CAST(time AS DATE) AS d FROM feed_actions WHERE user_id IS NOT NULL AND time IS NOT NULL
    UNION ALL
    SELECT CAST(time AS DATE) FROM message_actions WHERE user_id IS NOT NULL AND time IS NOT NULL
), cal AS (
    SELECT CAST(g AS DATE) AS event_date
    FROM (SELECT min(d) AS lo, max(d) AS hi FROM span), generate_series(lo, hi, INTERVAL 1 DAY) AS t(g)
), c AS (
    SELECT cal.event_date,
           CAST(count(DISTINCT ud.user_id) FILTER (WHERE ud.d = cal.event_date) AS BIGINT) AS dau,
           CAST(count(DISTINCT ud.user_id) FILTER (WHERE ud.d > cal.event_date - 7) AS BIGINT) AS wau,
           CAST(count(DISTINCT ud.user_id) AS BIGINT) AS mau
    FROM cal LEFT JOIN ud ON ud.d BETWEEN cal.event_date - 29 AND cal.event_date
    GROUP BY cal.event_date
)
SELECT event_date, dau, wau, mau,
       CAST(dau AS DOUBLE) / nullif(wau, 0) AS dau_wau, CAST(dau AS DOUBLE) / nullif(mau, 0) AS dau_mau
FROM c ORDER BY event_date
"""
