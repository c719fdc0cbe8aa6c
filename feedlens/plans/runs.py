"""The scheduler's run log: which report dates succeeded and which still need a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.topk import sorted_small
from feedlens.sources.logs import read_report_runs


#: The dates for which the scheduler should have made a report.
FIRST_REPORT, LAST_REPORT = "2025-03-04", "2025-04-28"


def report_run_status(runs: DataFrame, first: str | None = None, last: str | None = None) -> DataFrame:
    """One row per date from ``first`` to ``last``, attempted or not; by default the span of the log.

    ``last_state`` is the state of the attempt that started last (ties to the
    larger run id); ``needs_run`` marks dates with no successful attempt that
    are not running now, dates never attempted included.
    """
    per_date = runs.groupBy("as_of").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("state", F.struct("started_at", "run_id")).alias("last_state"),
        F.bool_or(F.col("state") == F.lit("success")).alias("succeeded"))
    span = runs.agg(F.coalesce(F.lit(first).cast("date"), F.min("as_of")).alias("lo"),
                    F.coalesce(F.lit(last).cast("date"), F.max("as_of")).alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("as_of"))
    status = calendar.join(per_date, "as_of", "left").select(
        "as_of",
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        "last_state",
        F.coalesce("succeeded", F.lit(False)).alias("succeeded"))
    return (status.withColumn(
        "needs_run", ~F.col("succeeded") & ~F.coalesce(F.col("last_state") == "running", F.lit(False)))
        .transform(sorted_small("as_of")))


def report_run_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_run_status(read_report_runs(spark, data_dir), FIRST_REPORT, LAST_REPORT)


REPORT_RUN_STATUS_SQL = """
WITH cal AS (
    SELECT CAST(g AS DATE) AS as_of
    FROM (SELECT min(as_of) AS lo, max(as_of) AS hi FROM report_runs), generate_series(lo, hi, INTERVAL 1 DAY) AS t(g)
), d AS (
    SELECT as_of, count(*) AS attempts, arg_max(state, (started_at, run_id)) AS last_state,
           bool_or(state = 'success') AS succeeded
    FROM report_runs GROUP BY as_of
)
SELECT cal.as_of, CAST(coalesce(attempts, 0) AS BIGINT) AS attempts, last_state,
       coalesce(succeeded, false) AS succeeded,
       NOT coalesce(succeeded, false) AND coalesce(last_state, '') <> 'running' AS needs_run
FROM cal LEFT JOIN d USING (as_of) ORDER BY as_of
"""
