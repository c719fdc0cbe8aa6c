"""Post engagement: views, likes and audiences of posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.dates import DateLike, midnight, monday_of, time_before, week_start
from feedlens.functions.topk import sorted_small, top_n_per_group
from feedlens.sources.activity import FEED


def _feed_posts() -> Column:
    return (F.col("service") == F.lit(FEED)) & F.col("post_id").isNotNull()


def _view() -> Column:
    return F.col("action") == F.lit("view")


def _like() -> Column:
    return F.col("action") == F.lit("like")


def post_engagement(activity: DataFrame) -> DataFrame:
    """Per post over the whole feed log: views, likes, distinct viewers and likers, dates, like rate.

    Computed in two algebraic stages, (post, user) and then post, instead of
    two distinct aggregates (which Spark would evaluate by duplicating every
    row).  Both stages combine on the map side, so neither a viral post nor a
    heavy user concentrates raw rows in one task.  Viewers and likers leave
    out user 0 (logged-out views); views and likes count every row.
    """
    per_user = (activity.where(_feed_posts())
                .groupBy("post_id", "user_id").agg(
                    F.count_if(_view()).alias("views"),
                    F.count_if(_like()).alias("likes"),
                    F.min("event_date").alias("first_date"),
                    F.max("event_date").alias("last_date")))
    real = F.col("user_id") != 0
    per_post = per_user.groupBy("post_id").agg(
        F.sum("views").cast("bigint").alias("views"),
        F.sum("likes").cast("bigint").alias("likes"),
        F.count_if(real & (F.col("views") > 0)).alias("viewers"),
        F.count_if(real & (F.col("likes") > 0)).alias("likers"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"))
    return per_post.withColumn(
        "like_rate", F.try_divide(F.col("likes").cast("double"), F.col("views")))


def top_posts_weekly(activity: DataFrame, as_of: DateLike, n: int = 10) -> DataFrame:
    """The ``n`` posts with the most views plus likes in each complete week, ties by post id."""
    feed = (activity.where(_feed_posts() & time_before(monday_of(as_of)))
            .withColumn("event_week", week_start("event_date")))
    weekly = feed.groupBy("event_week", "post_id").agg(
        F.count_if(_view()).alias("views"), F.count_if(_like()).alias("likes"))
    order = [(F.col("views") + F.col("likes")).desc(), F.col("post_id").asc()]
    ranked = top_n_per_group(weekly, ["event_week"], n, order)
    return (ranked.select("event_week", "rank", "post_id", "views", "likes")
            .transform(sorted_small("event_week", "rank")))


def weekly_publications(posts: DataFrame, activity: DataFrame, as_of: DateLike, days: int = 3) -> DataFrame:
    """Posts published per complete week, their authors, and their reception in the first ``days`` days.

    The feed is reduced to one row per (post, day) before it meets the posts,
    and posts to one row per (week, author) before authors are counted.
    """
    published = (posts.where(F.col("created_at") < midnight(monday_of(as_of)))
                 .select("post_id", "author_id", F.to_date("created_at").alias("publish_date")))
    per_day = (activity.where(_feed_posts() & time_before(as_of)).groupBy("post_id", "event_date").agg(
        F.count_if(_view()).alias("views"), F.count_if(_like()).alias("likes")))
    early = F.date_diff("event_date", "publish_date").between(0, days - 1)
    per_post = (published.join(per_day, "post_id", "left")
                .groupBy("post_id", "author_id", "publish_date").agg(
                    F.sum(F.when(early, F.col("views")).otherwise(0)).alias("views"),
                    F.sum(F.when(early, F.col("likes")).otherwise(0)).alias("likes")))
    per_author = per_post.groupBy(week_start("publish_date").alias("publish_week"), "author_id").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(F.col("views") > 0).alias("viewed_posts"),
        F.sum("views").alias("views"), F.sum("likes").alias("likes"))
    return (per_author.groupBy("publish_week").agg(
        F.sum("posts").alias("posts"), F.count("author_id").alias("authors"),
        *[F.sum(c).alias(c) for c in ("viewed_posts", "views", "likes")])
        .transform(sorted_small("publish_week")))


_SPAN = "user_id IS NOT NULL AND time IS NOT NULL AND post_id IS NOT NULL"

POST_ENGAGEMENT_SQL = f"""
SELECT post_id,
       CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       CAST(count(DISTINCT user_id) FILTER (WHERE action = 'view' AND user_id <> 0) AS BIGINT) AS viewers,
       CAST(count(DISTINCT user_id) FILTER (WHERE action = 'like' AND user_id <> 0) AS BIGINT) AS likers,
       min(CAST(time AS DATE)) AS first_date, max(CAST(time AS DATE)) AS last_date,
       CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS like_rate
FROM feed_actions WHERE {_SPAN} GROUP BY post_id
"""

TOP_POSTS_WEEKLY_SQL = f"""
WITH w AS (
    SELECT CAST(date_trunc('week', CAST(time AS DATE)) AS DATE) AS event_week, post_id,
           CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
           CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes
    FROM feed_actions
    WHERE {_SPAN} AND CAST(time AS DATE) < date_trunc('week', DATE '{{as_of}}')
    GROUP BY event_week, post_id
), r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY event_week ORDER BY views + likes DESC, post_id) AS INTEGER) AS rank
    FROM w
)
SELECT event_week, rank, post_id, views, likes FROM r WHERE rank <= 10 ORDER BY event_week, rank
"""
