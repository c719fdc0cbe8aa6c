"""Exact distinct users and posts of any period, from one stored summary per date.

A date's summary holds, for each log, which user ids and post ids were active
that day, as bitmaps of 32,768 ids each.  It depends on that date's rows
alone, so a date can be stored again by itself.  One period is answered by
merging its dates' bitmaps.  All periods together are answered in one pass:
an id counts in a period on its first date there, that is on every date whose
predecessor for this id lies before the period, so a small table of how many
ids have which pair of neighbouring dates gives every count.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.dates import DateLike, as_date, date_lit
from feedlens.functions.topk import gathered, sorted_small
from feedlens.sources.activity import FEED
from feedlens.sources.tables import new_load_folder, point_dates

#: Ids in one bitmap.
BITMAP_IDS = 32_768
SUMMARY_SCHEMA = "kind string, bucket bigint, ids binary"
#: Which bitmaps each count merges.
COUNTS = {"users": ("feed_users", "message_users"), "feed_users": ("feed_users",),
          "message_users": ("message_users",), "posts": ("posts",)}


def daily_summaries(activity: DataFrame) -> DataFrame:
    """Bitmaps ``ids`` of active users (user 0 excluded) and posts, per ``event_date``, ``kind`` and ``bucket``."""
    kind = F.when(F.col("service") == FEED, F.lit("feed_users")).otherwise(F.lit("message_users"))
    ids = activity.select("event_date", F.inline(F.array(
        F.struct(kind.alias("kind"), F.nullif("user_id", F.lit(0)).alias("id")),
        F.struct(F.lit("posts").alias("kind"), F.col("post_id").alias("id"))))).where("id IS NOT NULL")
    return (ids.groupBy("event_date", "kind", F.bitmap_bucket_number("id").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("ids")))


def store_summaries(activity: DataFrame, table: str) -> None:
    """Summarize every date among the rows and store it in ``table``, in place of what the date held."""
    spark, folder = activity.sparkSession, new_load_folder(activity.sparkSession, table)
    daily_summaries(activity).write.partitionBy("event_date").parquet(folder)
    schema = T.StructType.fromDDL(SUMMARY_SCHEMA)
    dates = (spark.read.schema(T.StructType([*schema.fields, T.StructField("event_date", T.DateType())])).parquet(folder)
             .select("event_date").distinct().collect())
    point_dates(spark, table, schema, "event_date", {r.event_date: f"{folder}/event_date={r.event_date}" for r in dates})


def period_counts(spark: SparkSession, table: str, first: DateLike, last: DateLike) -> DataFrame:
    """One row with the distinct users and posts from ``first`` to ``last``, by merging the dates' bitmaps."""
    stored = spark.table(table).where(F.col("event_date").between(date_lit(first), date_lit(last)))
    merged = stored.groupBy("bucket").agg(*(
        F.bitmap_count(F.bitmap_or_agg(F.when(F.col("kind").isin(*kinds), F.col("ids")).otherwise(F.lit(b""))))
        .alias(count) for count, kinds in COUNTS.items()))
    return merged.agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTS))


def _neighbouring_dates(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``ids`` that were active on ``day`` and before that on ``previous`` (-1: not before), per ``count``; days from ``first`` on."""
    days = (last - first).days + 1

    def pairs(bucket: pd.DataFrame) -> pd.DataFrame:
        found = []
        for place, kinds in enumerate(COUNTS.values()):
            latest = np.zeros(BITMAP_IDS, np.int64)
            for day, rows in bucket[bucket.kind.isin(kinds)].groupby("day"):
                bits = np.bitwise_or.reduce([np.frombuffer(b, np.uint8) for b in rows.ids])
                active = np.flatnonzero(np.unpackbits(bits, bitorder="little"))
                counts = np.bincount(latest[active], minlength=days + 1)
                latest[active] = day + 1
                found += [(place, day, previous - 1, counts[previous]) for previous in np.flatnonzero(counts)]
        return pd.DataFrame(found, columns=["place", "day", "previous", "ids"])

    placed = summaries.select("bucket", "kind", F.datediff("event_date", F.lit(first)).alias("day"), "ids")
    return (placed.groupBy("bucket").applyInPandas(pairs, "place int, day int, previous int, ids bigint")
            .groupBy("place", "day", "previous").agg(F.sum("ids").alias("ids"))
            .withColumn("count", F.get(F.array(*map(F.lit, COUNTS)), F.col("place"))))


def audience_by_period(spark: SparkSession, table: str, first: DateLike, last: DateLike) -> DataFrame:
    """Distinct users and posts of every period between two dates, both included, from the stored summaries.

    One row per ``date_from`` and ``date_to``, with zeros for a period without
    activity.  The tables behind the counts are bounded by the calendar.
    """
    first, last = as_date(first), as_date(last)
    stored = spark.table(table).where(F.col("event_date").between(date_lit(first), date_lit(last)))
    days = (last - first).days + 1
    # An id's activity on a day is new to all periods that start after its previous day.
    new = (gathered(_neighbouring_dates(stored, first, last))
           .select("count", "ids", F.col("day").alias("to"), F.explode(F.sequence(F.col("previous") + 1, F.col("day"))).alias("from")))
    calendar = (spark.range(1).select(F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("from"))
                .select("from", F.explode(F.sequence("from", F.lit(days - 1))).alias("to"))
                .select(F.lit(None).cast("string").alias("count"), F.lit(0).cast("bigint").alias("ids"), "to", "from"))
    daily = new.unionByName(calendar).groupBy("from", "to").agg(*(
        F.coalesce(F.sum(F.when(F.col("count") == c, F.col("ids"))), F.lit(0)).alias(c) for c in COUNTS))
    until = Window.partitionBy("from").orderBy("to")
    return (gathered(daily).select(
        F.date_add(F.lit(first), F.col("from")).alias("date_from"), F.date_add(F.lit(first), F.col("to")).alias("date_to"),
        *(F.sum(c).over(until).cast("bigint").alias(c) for c in COUNTS)).transform(sorted_small("date_from", "date_to")))


AUDIENCE_BY_PERIOD_SQL = """
WITH days AS (SELECT CAST(g AS DATE) AS d FROM generate_series(DATE '2025-03-03', DATE '{as_of}' - 1, INTERVAL 1 DAY) AS t(g)),
a AS (
    SELECT DISTINCT CAST(time AS DATE) AS d, 'feed' AS s, user_id, post_id FROM feed_actions WHERE user_id IS NOT NULL
    UNION ALL SELECT DISTINCT CAST(time AS DATE), 'messages', user_id, NULL FROM message_actions WHERE user_id IS NOT NULL
)
SELECT f.d AS date_from, t.d AS date_to,
       count(DISTINCT CASE WHEN user_id <> 0 THEN user_id END) AS users,
       count(DISTINCT CASE WHEN user_id <> 0 AND s = 'feed' THEN user_id END) AS feed_users,
       count(DISTINCT CASE WHEN user_id <> 0 AND s = 'messages' THEN user_id END) AS message_users,
       count(DISTINCT post_id) AS posts
FROM days f JOIN days t ON t.d >= f.d LEFT JOIN a ON a.d BETWEEN f.d AND t.d
GROUP BY f.d, t.d
"""
