"""Metrics kept current as log rows arrive.

Each metric is a streaming aggregate over the activity stream plus a
finishing step that reads the compacted state.  State is keyed so that late
rows, however late, update the right group: no watermark drops them.  The
state therefore grows with the number of keys (weeks, user-days,
(user, source) pairs, posts, user buckets), not with the number of rows; a
deployment with a bound on lateness can add a watermark to expire it.

All aggregates are monotone, which is what makes the changelog compaction
in ``feedlens.streaming.incremental`` exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.dates import week_start
from feedlens.functions.topk import sorted_small
from feedlens.operators.sessions import SESSION_GAP_MINUTES, micros_since_epoch, sessions_from_buckets
from feedlens.sources.activity import ACTIVITY_COLUMNS, FEED, MESSAGES
from feedlens.sources.logs import MESSAGE_SCHEMA, MESSAGE_TABLE, USERS_SCHEMA, USERS_TABLE
from feedlens.streaming.incremental import (
    activity_stream, append_distinct, append_to_table, log_stream, read_changelog, read_table_or_empty, write_changelog)


def _is_feed():
    return F.col("service") == F.lit(FEED)


def _is_messages():
    return F.col("service") == F.lit(MESSAGES)


#: Stored bytes of each log that one batch of the ingest takes per core of the cluster.
BATCH_BYTES_PER_CORE = 16 * 2**20


def ingest_activity(spark: SparkSession, data_dir: str, sink: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Append both logs, validated, to the activity table at ``sink``; returns the table.

    The table is partitioned by ``event_date``, so metrics run on it read only
    the dates inside their cutoffs.  Writing it sorts each task's rows by date,
    so unless files are counted a batch takes ``BATCH_BYTES_PER_CORE`` of each
    log: a long backlog means more batches, not larger tasks.
    """
    stream = activity_stream(spark, data_dir, max_files_per_trigger,
                             BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism)
    append_to_table(stream, sink, checkpoint, partition_by=("event_date",))
    return spark.read.schema(stream.schema).parquet(sink).select(*ACTIVITY_COLUMNS)


def dedup_activity_stream(spark: SparkSession, data_dir: str, sink: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Emit each distinct activity row once, however late its copies arrive.

    The table of emitted rows is what later copies are compared with, date by
    date, so no state grows beside it.
    """
    stream = activity_stream(spark, data_dir, max_files_per_trigger)
    append_distinct(stream, sink, checkpoint)
    return read_table_or_empty(spark, sink, stream.schema).select(*ACTIVITY_COLUMNS)


WEEKLY_ACTIONS_STATE = T.StructType([
    T.StructField("event_week", T.DateType()), T.StructField("actions", T.LongType())])


def weekly_actions_stream(spark: SparkSession, data_dir: str, sink: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows per week (Monday start) across both logs, every week including the current one."""
    agg = (activity_stream(spark, data_dir, max_files_per_trigger)
           .groupBy(week_start("event_date").alias("event_week"))
           .agg(F.count(F.lit(1)).alias("actions")))
    write_changelog(agg, sink, checkpoint)
    return (read_changelog(spark, sink, WEEKLY_ACTIONS_STATE, ["event_week"], {"actions": F.max})
            .transform(sorted_small("event_week")))


USER_DAY_STATE = T.StructType([
    T.StructField("event_date", T.DateType()), T.StructField("user_id", T.LongType()),
    T.StructField("f", T.BooleanType()), T.StructField("m", T.BooleanType())])


def daily_active_users_stream(spark: SparkSession, data_dir: str, sink: str, checkpoint: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct users other than 0 per day: feed, messenger, both and either.

    The stream keeps one state row per (day, user) with a flag per service;
    counting the flags is a small batch step over the compacted state.
    """
    agg = (activity_stream(spark, data_dir, max_files_per_trigger)
           .where(F.col("user_id") != 0)
           .groupBy("event_date", "user_id")
           .agg(F.bool_or(_is_feed()).alias("f"), F.bool_or(_is_messages()).alias("m")))
    write_changelog(agg, sink, checkpoint)
    flags = read_changelog(spark, sink, USER_DAY_STATE, ["event_date", "user_id"],
                           {"f": F.bool_or, "m": F.bool_or})
    return (flags.groupBy("event_date").agg(
        F.count_if("f").alias("feed_users"),
        F.count_if("m").alias("message_users"),
        F.count_if(F.col("f") & F.col("m")).alias("both_services"),
        F.count(F.lit(1)).alias("all_users"))
        .transform(sorted_small("event_date")))


FIRST_SEEN_STATE = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("source", T.StringType()),
    T.StructField("reg_date", T.DateType())])


def new_users_stream(spark: SparkSession, data_dir: str, sink: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """New (user, source) pairs per first date; a late earlier row moves the pair's date back."""
    agg = (activity_stream(spark, data_dir, max_files_per_trigger)
           .groupBy("user_id", "source").agg(F.min("event_date").alias("reg_date")))
    write_changelog(agg, sink, checkpoint)
    firsts = read_changelog(spark, sink, FIRST_SEEN_STATE, ["user_id", "source"], {"reg_date": F.min})
    return (firsts.groupBy("reg_date", "source").agg(F.count(F.lit(1)).alias("new_users"))
            .transform(sorted_small("reg_date", "source")))


USER_SERVICES_STATE = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("f", T.BooleanType()),
    T.StructField("m", T.BooleanType()), T.StructField("last_feed_date", T.DateType())])


def audience_overlap_stream(spark: SparkSession, data_dir: str, sink: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Users of both services, feed only and messenger only (user 0 in none), and the last feed date."""
    agg = (activity_stream(spark, data_dir, max_files_per_trigger)
           .groupBy("user_id").agg(
               F.bool_or(_is_feed()).alias("f"), F.bool_or(_is_messages()).alias("m"),
               F.max(F.when(_is_feed(), F.col("event_date"))).alias("last_feed_date")))
    write_changelog(agg, sink, checkpoint)
    flags = read_changelog(spark, sink, USER_SERVICES_STATE, ["user_id"],
                           {"f": F.bool_or, "m": F.bool_or, "last_feed_date": F.max})
    real = F.col("user_id") != 0
    counts = flags.agg(
        F.count_if(real & F.col("f") & F.col("m")).alias("both_services"),
        F.count_if(real & F.col("f") & ~F.col("m")).alias("only_feed"),
        F.count_if(real & ~F.col("f") & F.col("m")).alias("only_messages"),
        F.max("last_feed_date").alias("max_date"))
    return counts.select(
        "both_services", "only_feed", "only_messages",
        (F.col("both_services") + F.col("only_feed") + F.col("only_messages")).alias("all_users"),
        "max_date")


BUCKET_STATE = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("bucket", T.LongType()),
    T.StructField("first_time", T.TimestampNTZType()), T.StructField("last_time", T.TimestampNTZType()),
    T.StructField("events", T.LongType()), T.StructField("feed_events", T.LongType()),
    T.StructField("message_events", T.LongType())])


def user_sessions_stream(spark: SparkSession, data_dir: str, sink: str, checkpoint: str,
                         gap_minutes: int = SESSION_GAP_MINUTES,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Sessions across both services, split at silences longer than ``gap_minutes``.

    The stream keeps per-(user, time bucket) summaries; a late row updates
    its bucket, and sessions are formed from the ordered buckets when read,
    so a row that fills a gap merges the sessions on both sides.
    """
    bucket_us = gap_minutes * 60 * 1_000_000
    agg = (activity_stream(spark, data_dir, max_files_per_trigger)
           .where(F.col("user_id") != 0)
           .withColumn("bucket", F.floor(micros_since_epoch() / F.lit(bucket_us)))
           .groupBy("user_id", "bucket").agg(
               F.min("time").alias("first_time"), F.max("time").alias("last_time"),
               F.count(F.lit(1)).alias("events"),
               F.count_if(_is_feed()).alias("feed_events"),
               F.count_if(_is_messages()).alias("message_events")))
    write_changelog(agg, sink, checkpoint)
    buckets = read_changelog(spark, sink, BUCKET_STATE, ["user_id", "bucket"], {
        "first_time": F.min, "last_time": F.max, "events": F.max,
        "feed_events": F.max, "message_events": F.max})
    return sessions_from_buckets(buckets, gap_minutes)


POST_STATE = T.StructType([
    T.StructField("post_id", T.LongType()), T.StructField("views", T.LongType()),
    T.StructField("likes", T.LongType()), T.StructField("last_time", T.TimestampNTZType())])


def post_engagement_stream(spark: SparkSession, data_dir: str, sink: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Running views, likes and last event time per post."""
    agg = (activity_stream(spark, data_dir, max_files_per_trigger)
           .where(_is_feed() & F.col("post_id").isNotNull())
           .groupBy("post_id").agg(
               F.count_if(F.col("action") == "view").alias("views"),
               F.count_if(F.col("action") == "like").alias("likes"),
               F.max("time").alias("last_time")))
    write_changelog(agg, sink, checkpoint)
    return read_changelog(spark, sink, POST_STATE, ["post_id"],
                          {"views": F.max, "likes": F.max, "last_time": F.max})


HOUR_STATE = T.StructType([
    T.StructField("service", T.StringType()), T.StructField("hour_start", T.TimestampNTZType()),
    T.StructField("events", T.LongType())])


def activity_monitor_stream(spark: SparkSession, data_dir: str, sink: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Events per service and hour, with an alert for outages and surges."""
    hour_start = F.col("event_date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour("time"))
    agg = (activity_stream(spark, data_dir, max_files_per_trigger)
           .groupBy("service", hour_start.alias("hour_start")).agg(F.count(F.lit(1)).alias("events")))
    write_changelog(agg, sink, checkpoint)
    return hourly_alerts(read_changelog(spark, sink, HOUR_STATE, ["service", "hour_start"], {"events": F.max}))


def hourly_alerts(hours: DataFrame, days: int = 7, minimum: int = 20) -> DataFrame:
    """Compare every hour with the median of the same hour on the ``days`` (an odd number) days before.

    Hours without rows count as 0 events.  ``typical`` is null until all those
    days are known; hours with a typical count of at least ``minimum`` raise an
    alert below half or above twice that count.
    """
    span = hours.agg(F.min("hour_start").alias("first"), F.max("hour_start").alias("last"))
    clock = (span.select(F.explode(F.sequence("first", "last", F.make_dt_interval(hours=F.lit(1)))).alias("hour_start"))
             .select("hour_start", F.explode(F.array(F.lit(FEED), F.lit(MESSAGES))).alias("service")))
    counted = clock.join(hours, ["service", "hour_start"], "left").select(
        "service", "hour_start", F.coalesce("events", F.lit(0)).cast("bigint").alias("events"))
    before = F.collect_list("events").over(
        Window.partitionBy("service", F.hour("hour_start")).orderBy("hour_start").rowsBetween(-days, -1))
    typical = F.when(F.size(before) == days, F.sort_array(before)[days // 2])
    odd = (F.col("events") * 2 < F.col("typical")) | (F.col("events") > F.col("typical") * 2)
    return (counted.withColumn("typical", typical)
            .withColumn("alert", F.coalesce((F.col("typical") >= minimum) & odd, F.lit(False)))
            .transform(sorted_small("service", "hour_start")))


FIRST_MESSAGE_STATE = T.StructType([*USERS_SCHEMA.fields, T.StructField("first_message_at", T.TimestampNTZType())])


def first_message_stream(spark: SparkSession, data_dir: str, sink: str, checkpoint: str, permitted_delay: str = "400 days",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Sign-ups whose user sent a message within seven days, with the first such message.

    Both tables are streams that wait for each other: a sign-up for its
    messages and a message for its sign-up.  A row that arrives more than
    ``permitted_delay`` after the latest time seen so far may be dropped; in
    return, what is older than that need not be kept.
    """
    def with_clock(table: str, schema: T.StructType, column: str, clock: str) -> DataFrame:
        # Watermarks need an absolute time.
        return (log_stream(spark, data_dir, table, schema, max_files_per_trigger)
                .where(F.col("user_id").isNotNull() & F.col(column).isNotNull())
                .withColumn(clock, F.timestamp_micros(micros_since_epoch(column))).withWatermark(clock, permitted_delay))

    signed = with_clock(USERS_TABLE, USERS_SCHEMA, "registered_at", "signed")
    sent = with_clock(MESSAGE_TABLE, MESSAGE_SCHEMA, "time", "sent").select(
        F.col("user_id").alias("sender"), F.col("time").alias("first_message_at"), "sent")
    answered = signed.join(sent, F.expr("user_id = sender AND sent >= signed AND sent <= signed + INTERVAL 168 HOURS"))
    keys = USERS_SCHEMA.fieldNames()
    first = lambda rows: rows.groupBy(*keys).agg(F.min("first_message_at").alias("first_message_at"))
    write_changelog(answered.select(*keys, "first_message_at"), sink, checkpoint, "append", first)
    found = read_changelog(spark, sink, FIRST_MESSAGE_STATE, keys, {"first_message_at": F.min})
    return found.withColumn("seconds_to_message", F.timestamp_diff("SECOND", "registered_at", "first_message_at"))


_SPAN = "user_id IS NOT NULL AND time IS NOT NULL"

WEEKLY_ACTIONS_ALL_WEEKS_SQL = f"""
WITH a AS (
    SELECT time FROM feed_actions WHERE {_SPAN}
    UNION ALL SELECT time FROM message_actions WHERE {_SPAN}
)
SELECT CAST(date_trunc('week', CAST(time AS DATE)) AS DATE) AS event_week, CAST(count(*) AS BIGINT) AS actions
FROM a GROUP BY event_week ORDER BY event_week
"""

NEW_USERS_ALL_DATES_SQL = f"""
WITH a AS (
    SELECT user_id, source, CAST(time AS DATE) AS d FROM feed_actions WHERE {_SPAN}
    UNION ALL SELECT user_id, source, CAST(time AS DATE) FROM message_actions WHERE {_SPAN}
), u AS (SELECT user_id, source, min(d) AS reg_date FROM a GROUP BY user_id, source)
SELECT reg_date, source, CAST(count(*) AS BIGINT) AS new_users
FROM u GROUP BY reg_date, source ORDER BY reg_date, source
"""

POST_ENGAGEMENT_RUNNING_SQL = f"""
SELECT post_id,
       CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       max(time) AS last_time
FROM feed_actions WHERE {_SPAN} AND post_id IS NOT NULL GROUP BY post_id
"""

FIRST_MESSAGE_SQL = """
SELECT u.user_id, registered_at, u.source, min(m.time) AS first_message_at,
       CAST(floor((epoch_us(min(m.time)) - epoch_us(registered_at)) / 1000000) AS BIGINT) AS seconds_to_message
FROM users u JOIN message_actions m ON m.user_id = u.user_id AND m.time BETWEEN registered_at AND registered_at + INTERVAL 7 DAY
GROUP BY u.user_id, registered_at, u.source
"""
