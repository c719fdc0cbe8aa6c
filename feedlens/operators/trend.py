"""The make-up of the active audience over time, each action under the profile its user had then.

Clients leave out profile fields now and then.  Every row therefore takes, per
field, its user's last value up to that time, or the first one if there is
none yet.  Values are carried in two steps, within each hour of a user and
then from hour to hour, so that an account with a large share of all rows is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.dates import DateLike, monday_of, time_before, week_start
from feedlens.functions.profile import age_band, gender_label
from feedlens.functions.topk import gathered, sorted_small
from feedlens.operators.users import PROFILE

_HOUR = ["user_id", "event_date", "hour"]


def with_profile_then(activity: DataFrame) -> DataFrame:
    """Rows per user and moment, ``n`` each, with the profile valid at that time; user 0 is left out.

    Of different values at one moment the greatest counts.  A field is null
    only if its user never sent it.
    """
    moments = (activity.where(F.col("user_id") != 0).withColumn("hour", F.hour("time"))
               .repartition(*_HOUR)  # once for all steps within an hour
               .groupBy(*_HOUR, "time").agg(F.count(F.lit(1)).alias("n"), *(F.max(c).alias(c) for c in PROFILE)))
    so_far = Window.partitionBy(*_HOUR).orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = moments.select(*_HOUR, "n", *(F.last(c, ignorenulls=True).over(so_far).alias(c) for c in PROFILE))

    sent = lambda pick, c: pick(F.when(F.col(c).isNotNull(), F.struct("time", F.col(c).alias("value"))))["value"]
    hours = moments.groupBy(*_HOUR).agg(*(sent(F.max, c).alias(f"last_{c}") for c in PROFILE),
                                        *(sent(F.min, c).alias(f"first_{c}") for c in PROFILE))
    user = Window.partitionBy("user_id").orderBy("event_date", "hour")
    earlier = user.rowsBetween(Window.unboundedPreceding, -1)
    ever = user.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carried = hours.select(*_HOUR, *(F.coalesce(F.last(f"last_{c}", ignorenulls=True).over(earlier),
                                                F.first(f"first_{c}", ignorenulls=True).over(ever)).alias(f"carried_{c}") for c in PROFILE))
    return known.join(carried, _HOUR).select(
        "user_id", "event_date", "n", *(F.coalesce(c, f"carried_{c}").alias(c) for c in PROFILE))


def demographic_trend(activity: DataFrame, as_of: DateLike) -> DataFrame:
    """Actions and distinct users per complete week and category of each profile field.

    ``share`` is the category's users over all users of the week; a user whose
    profile changed during the week counts in both categories.  In each week
    the actions of every field add up to the same total.
    """
    activity = activity.where(time_before(monday_of(as_of)))
    rows = with_profile_then(activity)
    categories = {"gender": gender_label(), "age": age_band(), "os": F.col("os"), "country": F.col("country"), "city": F.col("city")}
    per_user = (rows.groupBy(week_start().alias("event_week"), "user_id", *PROFILE).agg(F.sum("n").alias("n"))
                .select("event_week", "user_id", "n", F.inline(F.array(*(
                    F.struct(F.lit(name).alias("dimension"), category.alias("category")) for name, category in categories.items()))))
                .groupBy("event_week", "dimension", "category", "user_id").agg(F.sum("n").alias("n")))
    counts = per_user.groupBy("event_week", "dimension", "category").agg(
        F.sum("n").cast("bigint").alias("actions"), F.count("user_id").alias("users"))
    active = activity.where("user_id <> 0").select(week_start().alias("event_week"), "user_id").distinct().groupBy("event_week").agg(F.count("user_id").alias("active"))
    return (counts.join(active, "event_week")
            .select("event_week", "dimension", "category", "actions", "users", (F.col("users") / F.col("active")).alias("share")))


DEMOGRAPHIC_TREND_SQL = """
WITH a AS (
    SELECT user_id, time, gender, age, os, country, city FROM feed_actions
    UNION ALL SELECT user_id, time, gender, age, os, country, city FROM message_actions
), r AS (SELECT *, row_number() OVER () AS id FROM a WHERE user_id <> 0 AND time < date_trunc('week', DATE '{as_of}')),
v AS (
    SELECT id, user_id, time, unnest(['gender', 'age', 'os', 'country', 'city']) AS dimension,
           unnest([CAST(gender AS VARCHAR), lpad(CAST(age AS VARCHAR), 9, '0'), os, country, city]) AS value FROM r
), t AS (SELECT user_id, dimension, time, max(value) AS value FROM v WHERE value IS NOT NULL GROUP BY ALL),
f AS (SELECT user_id, dimension, arg_min(value, time) AS value FROM t GROUP BY ALL),
p AS (
    SELECT v.user_id, v.dimension, CAST(date_trunc('week', v.time) AS DATE) AS event_week, coalesce(t.value, f.value) AS value
    FROM v ASOF LEFT JOIN t ON v.user_id = t.user_id AND v.dimension = t.dimension AND v.time >= t.time
    LEFT JOIN f ON v.user_id = f.user_id AND v.dimension = f.dimension
), c AS (
    SELECT event_week, dimension, user_id, CASE dimension
        WHEN 'gender' THEN CASE WHEN value = '0' THEN 'male' ELSE 'female' END
        WHEN 'age' THEN CASE WHEN CAST(value AS INT) < 20 THEN '0-19' WHEN CAST(value AS INT) < 25 THEN '20-24'
                             WHEN CAST(value AS INT) < 30 THEN '25-29' WHEN CAST(value AS INT) < 35 THEN '30-34'
                             WHEN CAST(value AS INT) < 40 THEN '35-39' ELSE '40+' END
        ELSE value END AS category FROM p
)
SELECT event_week, dimension, category, count(*) AS actions, count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) / any_value(n) AS share
FROM c JOIN (SELECT event_week, count(DISTINCT user_id) AS n FROM c GROUP BY ALL) USING (event_week)
GROUP BY event_week, dimension, category
"""
