"""The daily report job: compute every report table for one date and store it under that date.

The report is a database with one named table per report table, divided by
``as_of``.  A run first writes all its tables into new folders and only then
points the date's partitions there: running a date again replaces exactly that
date, also when the new result is empty, and a run stopped midway leaves the
report as it was.

Tables that feed others (the demographic cube, retention, the audience
overlap) are written first and their dependants are computed from the
stored copy, which also cuts the lineage back to the logs.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.dates import DateLike, as_date, date_lit
from feedlens.functions.topk import sorted_small
from feedlens.operators import audience, demographics, growth, retention
from feedlens.plans.jobs import input_activity, report_date
from feedlens.plans.runs import FIRST_REPORT, LAST_REPORT, report_run_status
from feedlens.session import report_database
from feedlens.sources.logs import read_report_runs
from feedlens.sources.tables import new_load_folder, point_dates

REPORT_TABLES = (
    "audience_overlap", "audience_summary",
    "demographic_cube", "demographic_breakdown", "top_countries", "top_cities",
    "weekly_new_users",
    "retention_ads", "retention_organic", "retention_matrix",
    "weekly_actions", "weekly_active_posts",
)


def read_stored(spark: SparkSession, database: str, table: str, as_of: DateLike) -> DataFrame:
    """A stored report table of one date, with the types it was written with."""
    return spark.table(f"{database}.{table}").where(F.col("as_of") == date_lit(as_of)).drop("as_of")


# Tables whose size grows with the data (one row per observed profile cell); the others
# are bounded by the calendar, a category list or a top-k and are written as one file.
GROWING_TABLES = frozenset({"demographic_cube"})


def write_tables(spark: SparkSession, activity: DataFrame, as_of: DateLike, database: str,
                 tables: Sequence[str] = REPORT_TABLES, parallelism: int = 4,
                 cube: DataFrame | None = None) -> dict[str, str]:
    """Compute ``tables`` of the report for ``as_of`` and write each to a new folder; returns the folders.

    Report tables bounded by the calendar or a category list are written as
    one file each; the demographic cube keeps the partitioning of its final
    aggregation, since its size grows with the data.  ``cube`` is an already
    computed demographic cube, which has no date cutoff.  Independent groups
    of tables are submitted from ``parallelism`` threads, so the cluster runs
    their jobs side by side instead of idling between many small jobs.
    """
    wanted = set(tables)
    unknown = wanted - set(REPORT_TABLES)
    if unknown:
        raise ValueError(f"unknown report tables: {sorted(unknown)}")
    written: dict[str, str] = {}

    def store(name: str, df: DataFrame) -> None:
        folder = new_load_folder(spark, f"{database}.{name}")
        (df if name in GROWING_TABLES else df.coalesce(1)).write.parquet(folder)
        written[name] = folder

    def stored(name: str) -> DataFrame:
        return spark.read.parquet(written[name])

    def audience_group() -> None:
        store("audience_overlap", audience.audience_overlap(activity, as_of))
        if "audience_summary" in wanted:
            store("audience_summary", audience.audience_summary(stored("audience_overlap")))

    def demographic_group() -> None:
        store("demographic_cube", demographics.demographic_cube(activity) if cube is None else cube)
        cells = stored("demographic_cube")
        for name, build in (("demographic_breakdown", demographics.demographic_breakdown),
                            ("top_countries", demographics.top_countries),
                            ("top_cities", demographics.top_cities)):
            if name in wanted:
                store(name, build(cells))

    def retention_group() -> None:
        both = retention.cohort_retention(activity, as_of, ("ads", "organic"))
        store("retention_ads", both.where(F.col("source") == "ads"))
        store("retention_organic", both.where(F.col("source") == "organic"))
        if "retention_matrix" in wanted:
            stacked = stored("retention_ads").unionByName(stored("retention_organic"))
            store("retention_matrix", retention.retention_matrix(stacked))

    groups = []
    if wanted & {"audience_overlap", "audience_summary"}:
        groups.append(audience_group)
    if wanted & {"demographic_cube", "demographic_breakdown", "top_countries", "top_cities"}:
        groups.append(demographic_group)
    if "weekly_new_users" in wanted:
        groups.append(lambda: store("weekly_new_users", growth.weekly_new_users(activity, as_of)))
    if wanted & {"retention_ads", "retention_organic", "retention_matrix"}:
        groups.append(retention_group)
    if "weekly_actions" in wanted:
        groups.append(lambda: store("weekly_actions", growth.weekly_actions(activity, as_of)))
    if "weekly_active_posts" in wanted:
        groups.append(lambda: store("weekly_active_posts", growth.weekly_active_posts(activity, as_of)))
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        for future in [pool.submit(group) for group in groups]:
            future.result()
    return written


def write_report(spark: SparkSession, activity: DataFrame, as_of: DateLike, database: str,
                 tables: Sequence[str] = REPORT_TABLES, cube: DataFrame | None = None) -> None:
    """Store ``tables`` of the report for ``as_of``, in place of what the date held."""
    for name, folder in write_tables(spark, activity, as_of, database, tables, cube=cube).items():
        point_dates(spark, f"{database}.{name}", spark.read.parquet(folder).schema, "as_of", {as_date(as_of): folder})


def stored_row_counts(spark: SparkSession, database: str, as_of: DateLike,
                      tables: Sequence[str] = REPORT_TABLES) -> DataFrame:
    """(report_table, as_of, row_count) read back from storage, one row per table."""
    parts = [read_stored(spark, database, t, as_of).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("report_table"), F.lit(as_date(as_of)).alias("as_of"), "row_count")
             for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def daily_report(spark: SparkSession, data_dir: str, as_of: DateLike,
                 database: str | None = None) -> DataFrame:
    """Run the daily report for ``as_of`` and return what storage holds: one row per table."""
    database = database or report_database(spark)
    write_report(spark, input_activity(spark, data_dir), as_of, database)
    return stored_row_counts(spark, database, as_of)


def backfill(spark: SparkSession, data_dir: str, database: str | None = None,
             first: str | None = None, last: str | None = None) -> DataFrame:
    """Re-run the report for every date from ``first`` to ``last`` without a successful attempt.

    Without these two, the run log's own span counts; dates that it lacks at
    either end would then be missed.

    Only those dates' tables are replaced.  The demographic cube covers all
    dates, so it is computed once.  Returns (as_of, report_table,
    row_count) for the dates run; empty when no date needs a run.  The list
    of dates is a calendar, so collecting it is bounded.
    """
    database = database or report_database(spark)
    status = report_run_status(read_report_runs(spark, data_dir), first, last)
    dates = [r.as_of for r in status.where("needs_run").select("as_of").collect()]
    activity = input_activity(spark, data_dir)
    results, cube = [], None
    for d in sorted(dates):
        write_report(spark, activity, d, database, cube=cube)
        cube = read_stored(spark, database, "demographic_cube", d)
        results.append(stored_row_counts(spark, database, d))
    if not results:
        return spark.createDataFrame([], "as_of date, report_table string, row_count bigint")
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select("as_of", "report_table", "row_count").transform(sorted_small("as_of", "report_table"))


def daily_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_report(spark, data_dir, report_date(spark))


def report_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the dated report, then read the weekly actions table back from storage."""
    as_of = report_date(spark)
    database = report_database(spark)
    write_report(spark, input_activity(spark, data_dir), as_of, database)
    return read_stored(spark, database, "weekly_actions", as_of).transform(sorted_small("event_week"))


def report_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return backfill(spark, data_dir, first=FIRST_REPORT, last=LAST_REPORT)
