"""Posts that a user has not opened yet and is likely to open next.

Most posts are opened within a day or two of their publication.  So posts are
ranked by the users they reached lately: each counts once, by the last time
it opened the post, and half as much every few hours.  On held-out days this
order finds twice as many opened posts as the most popular ones of the week.

No user is compared with all posts.  The positions of what a user has seen
leave gaps in the ranking, and the first ten free positions follow from these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.dates import DateLike, midnight, time_before
from feedlens.session import ensure_checkpointing
from feedlens.sources.activity import FEED

HALF_LIFE_HOURS = 8
#: Positions whose posts are sent to every task; nearly all recommendations are among them.
TOP = 10_000


def trending_posts(seen: DataFrame, as_of: DateLike) -> DataFrame:
    """All posts of ``seen`` by ``position``, from 1, ranked by recent users; ties go to the smaller post_id.

    The ranking is made range by range, so no task orders more than its own part.
    """
    hours = F.timestamp_diff("SECOND", F.col("time"), midnight(as_of)) / 3600
    # Whole numbers add up to the same sum in any order.
    weight = F.round(F.pow(F.lit(2.0), -hours / HALF_LIFE_HOURS) * (1 << 30)).cast("bigint")
    scored = seen.groupBy("post_id").agg((-F.sum(weight)).alias("rank"))
    parts = scored.repartitionByRange("rank", "post_id").withColumn("part", F.spark_partition_id()).checkpoint()
    before = (parts.groupBy("part").agg(F.count("post_id").alias("n"))
              .select("part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before")))
    inside = F.row_number().over(Window.partitionBy("part").orderBy("rank", "post_id"))
    return parts.withColumn("inside", inside).join(before, "part").select("post_id", (F.col("before") + F.col("inside")).alias("position"))


def post_recommendations(activity: DataFrame, as_of: DateLike, n: int = 10) -> DataFrame:
    """The ``n`` highest ranked posts that each user neither viewed nor liked before ``as_of``.

    Users with fewer such posts get all of them; user 0 gets none.
    """
    ensure_checkpointing(activity.sparkSession)
    seen = (activity.where((F.col("service") == FEED) & time_before(as_of) & F.col("post_id").isNotNull())
            .groupBy("user_id", "post_id").agg(F.max("time").alias("time")).checkpoint())
    ranking = trending_posts(seen, as_of).checkpoint()
    posts = ranking.count()
    users = seen.where(F.col("user_id") != 0)
    # Position 0 stands for what lies before the first seen post.
    taken = (users.join(ranking, "post_id").select("user_id", "position")
             .unionByName(users.select("user_id", F.lit(0).cast("bigint").alias("position")).distinct()))
    user = Window.partitionBy("user_id").orderBy("position")
    gaps = taken.select("user_id", "position", (F.col("position") - F.row_number().over(user) + 1).alias("free"),
                        (F.coalesce(F.lead("position").over(user), F.lit(posts + 1)) - 1).alias("last"))
    last = F.least("last", F.col("position") + n - F.col("free"))
    found = (gaps.where((F.col("free") < n) & (F.col("last") > F.col("position")))
             .select("user_id", "free", F.posexplode(F.sequence(F.col("position") + 1, last)).alias("i", "position"))
             .select("user_id", (F.col("free") + F.col("i") + 1).cast("int").alias("place"), "position"))
    named = lambda places, posts: places.join(posts, "position").select("user_id", F.col("place").alias("position"), "post_id")
    return (named(found.where(F.col("position") <= TOP), F.broadcast(ranking.where(F.col("position") <= TOP)))
            .unionByName(named(found.where(F.col("position") > TOP), ranking.where(F.col("position") > TOP))))
