"""How long new users stay, with those still active counted as such, and whether channels differ.

The logs only tell how long a user has stayed so far.  Kaplan-Meier estimates
use every sign-up for as long as it was observed: on each day of a lifetime,
those who left are set against all who were still there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.dates import DateLike, as_date, date_lit, midnight, time_before
from feedlens.functions.topk import gathered, sorted_small
from feedlens.operators.retention import CHANNELS


def signup_lifetimes(users: DataFrame, activity: DataFrame, first: DateLike, as_of: DateLike,
                     silent_days: int = 14) -> DataFrame:
    """``source``, ``lifetime`` in days and whether it ``ended``, per sign-up from ``first`` to the day before ``as_of``.

    A lifetime runs to the latest activity.  It ended if that is ``silent_days``
    or more before ``as_of``; otherwise the user may still be there.
    """
    signed = users.where((F.col("registered_at") >= midnight(first)) & (F.col("registered_at") < midnight(as_of))
                         & F.col("source").isin(*CHANNELS)).select("user_id", "source", F.to_date("registered_at").alias("joined"))
    seen = (activity.where(time_before(as_of) & (F.col("event_date") >= date_lit(first)))
            .groupBy("user_id").agg(F.max("event_date").alias("last")))
    stayed = F.greatest(F.coalesce("last", "joined"), F.col("joined"))
    return signed.join(seen, "user_id", "left").select(
        "source", F.datediff(stayed, "joined").alias("lifetime"),
        (stayed < date_lit(as_date(as_of) - dt.timedelta(days=silent_days))).alias("ended"))


def survival_curves(lifetimes: DataFrame, one: str = "ads") -> DataFrame:
    """The share of each ``source`` still there after every day of its longest lifetime.

    ``log_rank`` is the test statistic of channel ``one`` against the other,
    the same on all rows: above 3.84 their lifetimes differ at the 5% level.
    It is null when nobody left while both were observed.
    """
    ends = gathered(lifetimes.groupBy("source", "lifetime").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("ended").alias("left_users"))).withColumnRenamed("lifetime", "day")
    days = ends.groupBy("source").agg(F.max("day").alias("last")).select("source", F.explode(F.sequence(F.lit(0), "last")).alias("day"))
    source = Window.partitionBy("source")
    curve = (gathered(days).join(ends, ["source", "day"], "left").fillna(0, ["n", "left_users"])
             .withColumn("at_risk", F.sum("n").over(source.orderBy(F.desc("day"))))
             .withColumn("survival", F.product(1 - F.col("left_users") / F.col("at_risk")).over(source.orderBy("day"))))

    # Past its longest lifetime a source has nobody at risk.
    both = curve.groupBy("day").agg(
        F.sum("at_risk").alias("n"), F.sum("left_users").alias("d"),
        F.coalesce(F.sum(F.when(F.col("source") == one, F.col("left_users"))), F.lit(0)).alias("o"),
        (F.coalesce(F.sum(F.when(F.col("source") == one, F.col("at_risk"))), F.lit(0)) / F.sum("at_risk")).alias("p"))
    variance = F.when(F.col("n") > 1, F.expr("d * p * (1 - p) * (n - d) / (n - 1)")).otherwise(F.lit(0.0))
    test = both.agg(F.try_divide(F.pow(F.sum("o") - F.sum(F.expr("d * p")), F.lit(2)), F.sum(variance)).alias("log_rank"))
    return (curve.select(
        "source", F.col("day").cast("int").alias("day"), F.col("at_risk").cast("bigint").alias("at_risk"),
        F.col("left_users").cast("bigint").alias("left_users"), "survival", test.scalar().alias("log_rank"))
            .transform(sorted_small("source", "day")))


def signup_survival(users: DataFrame, activity: DataFrame, first: DateLike, as_of: DateLike) -> DataFrame:
    """Survival of the sign-ups since ``first`` per channel, with the log-rank test between the channels."""
    return survival_curves(signup_lifetimes(users, activity, first, as_of))


SIGNUP_SURVIVAL_SQL = """
WITH l AS (
    SELECT user_id, max(CAST(time AS DATE)) AS last FROM (
        SELECT user_id, time FROM feed_actions UNION ALL SELECT user_id, time FROM message_actions)
    WHERE time < TIMESTAMP '{as_of}' GROUP BY user_id
), u AS (
    SELECT source, CAST(registered_at AS DATE) AS joined, greatest(coalesce(last, joined), joined) AS stayed
    FROM users LEFT JOIN l USING (user_id)
    WHERE source IN ('ads', 'organic') AND registered_at >= TIMESTAMP '2025-03-03' AND registered_at < TIMESTAMP '{as_of}'
), t AS (SELECT source, stayed - joined AS lifetime, stayed < DATE '{as_of}' - 14 AS ended FROM u),
c AS (
    SELECT s.source, CAST(d.day AS INT) AS day, count(*) AS at_risk, count(*) FILTER (WHERE lifetime = day AND ended) AS left_users
    FROM (SELECT source, max(lifetime) AS longest FROM t GROUP BY source) s, generate_series(0, 60) AS d(day), t
    WHERE d.day <= s.longest AND t.source = s.source AND t.lifetime >= d.day GROUP BY s.source, d.day
), b AS (
    SELECT day, sum(at_risk) AS n, sum(left_users) AS d, coalesce(sum(left_users) FILTER (WHERE source = 'ads'), 0) AS o,
           coalesce(sum(at_risk) FILTER (WHERE source = 'ads'), 0) / sum(at_risk) AS p FROM c GROUP BY day
), x AS (SELECT sum(o) - sum(d * p) AS gap, sum(CASE WHEN n > 1 THEN d * p * (1 - p) * (n - d) / (n - 1) ELSE 0 END) AS v FROM b)
SELECT source, day, at_risk, left_users,
       product(1 - left_users / at_risk) OVER (PARTITION BY source ORDER BY day) AS survival,
       (SELECT CASE WHEN v > 0 THEN gap * gap / v END FROM x) AS log_rank
FROM c
"""
