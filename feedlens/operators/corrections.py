"""Daily figures that were published too low because rows arrived after the report had run.

A log is stored in the order of arrival, and a row arrived no earlier than any
row before it in its file.  So a file's rows were there when a report ran up
to the first row whose time lies after that run.  These first rows are found
by one aggregate over the log, and no running maximum has to sort its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.topk import sorted_small


def published_runs(runs: DataFrame) -> DataFrame:
    """``as_of`` and ``run_at``, the latest start of a successful run, of every date that has one."""
    return runs.where("state = 'success'").groupBy("as_of").agg(F.max("started_at").alias("run_at"))


def missing_from(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Per ``file`` and ``as_of``: ``missing_from``, the index of the first row that arrived after the run, or null.

    Only dates of which the file has rows appear.  Times are first cut into
    spans between runs, so a file comes down to a few rows per date.
    """
    by_day = runs.groupBy(F.to_date("run_at").alias("day")).agg(F.collect_set("run_at").alias("runs"))
    last_run = F.array_max(F.filter("runs", lambda run: run < F.col("time")))
    day_before = F.col("day").cast("timestamp_ntz") - F.expr("INTERVAL '0.000001' SECOND")
    spans = (rows.join(by_day, "day", "left").groupBy("file", "day", F.coalesce(last_run, day_before).alias("after"))
             .agg(F.min("row_index").alias("first")))
    marks = spans.join(runs.withColumn("day", F.date_sub("as_of", 1)), "day", "left").select("file", F.inline(F.array(
        F.struct("after", "first", F.lit(None).cast("date").alias("as_of")),
        F.struct(F.col("run_at").alias("after"), F.lit(None).cast("bigint").alias("first"), "as_of"))))
    # Rows of equal order share a frame, so a run also sees the span that begins with it.
    later = Window.partitionBy("file").orderBy(F.desc("after"))
    return (marks.withColumn("missing_from", F.min("first").over(later)).where("as_of IS NOT NULL")
            .select("file", "as_of", "missing_from").distinct())


def report_corrections(positions: DataFrame, runs: DataFrame) -> DataFrame:
    """Actions and users of the day before each reported ``as_of``, as published and as they are now.

    ``positions`` has ``file``, ``row_index``, ``user_id`` and ``time`` of the
    stored rows; those without a user or a time are ignored.  Repeated rows
    count as actions, user 0 doesn't count as a user.  Dates without a
    successful run have no row.
    """
    runs = published_runs(runs)
    rows = (positions.where("user_id IS NOT NULL AND time IS NOT NULL")
            .select("file", "row_index", "user_id", "time", F.to_date("time").alias("day")))
    there = F.col("missing_from").isNull() | (F.col("row_index") < F.col("missing_from"))
    per_user = (rows.select("file", "row_index", "user_id", F.date_add("day", 1).alias("as_of"))
                .join(missing_from(rows, runs), ["file", "as_of"])
                .groupBy("as_of", "user_id").agg(F.count_if(there).alias("published"), F.count("file").alias("final")))
    figures = per_user.groupBy("as_of").agg(
        F.sum("published").alias("published_actions"), F.sum("final").alias("final_actions"),
        F.count_if(F.expr("user_id <> 0 AND published > 0")).alias("published_users"),
        F.count_if(F.expr("user_id <> 0")).alias("final_users"))
    names = ["published_actions", "final_actions", "published_users", "final_users"]
    return (runs.join(figures, "as_of", "left")
            .select("as_of", "run_at", *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in names])
            .transform(sorted_small("as_of")))
