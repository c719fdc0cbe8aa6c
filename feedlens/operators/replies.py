"""How quickly messages are answered.

A message is answered by the first later message in the other direction.  The
messages of two accounts are read from the latest to the earliest, keeping
the earliest time seen so far for each direction; one account with very many
partners is spread over as many groups.  Percentiles come from a histogram of
whole seconds, which combines before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.dates import DateLike, date_lit, monday_of, time_before, week_start
from feedlens.functions.topk import sorted_small
from feedlens.operators.sessions import micros_since_epoch
from feedlens.sources.activity import MESSAGES


def message_replies(activity: DataFrame, as_of: DateLike) -> DataFrame:
    """Every message dated before ``as_of`` with the time ``to_reply`` in microseconds, null without an answer.

    A message at the same time is no answer.  Messages to oneself or without a
    receiver are left out; repeated rows stay repeated.
    """
    sent = activity.where((F.col("service") == MESSAGES) & time_before(as_of) & (F.col("receiver_id") != F.col("user_id")))
    rows = sent.select("event_date", micros_since_epoch().alias("at"), (F.col("user_id") < F.col("receiver_id")).alias("up"),
                       F.least("user_id", "receiver_id").alias("one"), F.greatest("user_id", "receiver_id").alias("two"))
    # From the latest back, so that the frame only grows.
    later = Window.partitionBy("one", "two").orderBy(-F.col("at")).rangeBetween(Window.unboundedPreceding, -1)
    first_up, first_down = (F.min(F.when(direction, F.col("at"))).over(later) for direction in (F.col("up"), ~F.col("up")))
    return rows.select("event_date", (F.when(F.col("up"), first_down).otherwise(first_up) - F.col("at")).alias("to_reply"))


def reply_times(activity: DataFrame, as_of: DateLike) -> DataFrame:
    """Per complete week: messages, those ever answered, and the median and 90th percentile of the time to the reply.

    A percentile is the shortest time, in whole seconds, that at least this
    share of the answered messages do not exceed.  Replies count up to the day
    before ``as_of``, also after the week.
    """
    replies = message_replies(activity, as_of).where(F.col("event_date") < date_lit(monday_of(as_of)))
    seconds = F.floor(F.col("to_reply") / 1_000_000)
    histogram = (replies.groupBy(week_start().alias("event_week"), seconds.alias("seconds"))
                 .agg(F.count(F.lit(1)).alias("n")))
    up_to = Window.partitionBy("event_week").orderBy("seconds")
    answered = F.when(F.col("seconds").isNotNull(), F.col("n"))
    placed = (histogram.withColumn("reached", F.sum(answered).over(up_to))
              .withColumn("all", F.sum(answered).over(Window.partitionBy("event_week"))))
    shortest = lambda percent: F.min(F.when(F.col("reached") * 100 >= F.col("all") * percent, F.col("seconds"))).cast("bigint")
    return (placed.groupBy("event_week").agg(
        F.sum("n").cast("bigint").alias("messages"), F.coalesce(F.sum(answered), F.lit(0)).cast("bigint").alias("answered"),
        shortest(50).alias("median_seconds"), shortest(90).alias("p90_seconds"))
        .transform(sorted_small("event_week")))


REPLY_TIMES_SQL = """
WITH m AS (
    SELECT user_id, receiver_id, time FROM message_actions
    WHERE user_id <> receiver_id AND time < TIMESTAMP '{as_of}'
), r AS (
    SELECT CAST(date_trunc('week', a.time) AS DATE) AS event_week, min(b.time) AS reply, any_value(a.time) AS time
    FROM (SELECT *, row_number() OVER () AS id FROM m) a
    LEFT JOIN m b ON b.user_id = a.receiver_id AND b.receiver_id = a.user_id AND b.time > a.time
    WHERE a.time < date_trunc('week', DATE '{as_of}') GROUP BY a.id, 1
), s AS (SELECT event_week, CAST(floor(epoch_us(reply - time) / 1000000) AS BIGINT) AS seconds FROM r)
SELECT event_week, count(*) AS messages, count(seconds) AS answered,
       quantile_disc(seconds, 0.5) AS median_seconds, quantile_disc(seconds, 0.9) AS p90_seconds
FROM s GROUP BY event_week
"""
