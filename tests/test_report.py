"""The dated daily report: storage, re-runs, restarts and round trips."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from feedlens.plans import jobs, report
from feedlens.sources.activity import load_activity
from feedlens.sources.tables import point_dates

AS_OF = jobs.DEFAULT_REPORT_DATE


def new_database(spark, name):
    spark.sql(f"CREATE DATABASE report_{name}")
    return f"report_{name}"


def _counts(df):
    return {r.report_table: r.row_count for r in df.collect()}


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_daily_report_counts_match_queries(spark, small):
    database = new_database(spark, "counts")
    counts = _counts(report.daily_report(spark, small, AS_OF, database))
    assert list(counts) == list(report.REPORT_TABLES)
    direct = {
        "audience_overlap": jobs.audience_overlap_job, "audience_summary": jobs.audience_summary_job,
        "demographic_cube": jobs.demographic_cube_job,
        "demographic_breakdown": jobs.demographic_breakdown_job,
        "top_countries": jobs.top_countries_job, "top_cities": jobs.top_cities_job,
        "weekly_new_users": jobs.weekly_new_users_job, "retention_ads": jobs.retention_ads_job,
        "retention_organic": jobs.retention_organic_job, "retention_matrix": jobs.retention_matrix_job,
        "weekly_actions": jobs.weekly_actions_job, "weekly_active_posts": jobs.weekly_active_posts_job,
    }
    for name, job in direct.items():
        assert counts[name] == job(spark, small).count(), name
    stored = report.read_stored(spark, database, "retention_matrix", AS_OF)
    assert sorted(stored.collect(), key=repr) == sorted(jobs.retention_matrix_job(spark, small).collect(),
                                                       key=repr)


def test_rerun_replaces_only_its_date(spark, data_root, small):
    database = new_database(spark, "rerun")
    other = dt.date(2025, 4, 10)
    report.daily_report(spark, small, other, database)
    before = sorted(report.read_stored(spark, database, "weekly_actions", other).collect())
    report.daily_report(spark, f"{data_root}/odd", AS_OF, database)
    report.daily_report(spark, small, AS_OF, database)
    assert sorted(report.read_stored(spark, database, "weekly_actions", other).collect()) == before
    assert sorted(report.read_stored(spark, database, "weekly_actions", AS_OF).collect()) == \
        sorted(jobs.weekly_actions_job(spark, small).collect())


def test_empty_result_replaces_old_rows(spark, small):
    database = new_database(spark, "empty")
    day = dt.date(2025, 3, 4)
    report.daily_report(spark, small, AS_OF, database)
    # Let an early date hold the later date's weekly actions, then recompute it.
    report.write_report(spark, load_activity(spark, small), AS_OF, database, ["weekly_actions"])
    later = spark.sql(f"DESCRIBE FORMATTED {database}.weekly_actions PARTITION (as_of = DATE'{AS_OF}')")
    folder = later.where("col_name = 'Location'").first().data_type
    point_dates(spark, f"{database}.weekly_actions", spark.read.parquet(folder).schema, "as_of", {day: folder})
    assert report.read_stored(spark, database, "weekly_actions", day).count() > 0
    counts = _counts(report.daily_report(spark, small, day, database))
    assert counts["weekly_actions"] == 0
    assert report.read_stored(spark, database, "weekly_actions", day).count() == 0


def test_restart_after_partial_run_equals_clean_run(spark, small):
    clean = _counts(report.daily_report(spark, small, AS_OF, new_database(spark, "clean")))
    database = new_database(spark, "restart")
    report.write_tables(spark, load_activity(spark, small), AS_OF, database, report.REPORT_TABLES[:5])
    assert not spark.catalog.listTables(database)
    assert _counts(report.daily_report(spark, small, AS_OF, database)) == clean


def test_plain_read_after_two_runs_equals_one(spark, small):
    database = new_database(spark, "twice")
    for _ in range(2):
        report.write_report(spark, load_activity(spark, small), AS_OF, database, ["weekly_actions"])
    assert spark.table(f"{database}.weekly_actions").count() == jobs.weekly_actions_job(spark, small).count()


def test_roundtrip_keeps_types(spark, small):
    database = new_database(spark, "types")
    report.daily_report(spark, small, AS_OF, database)
    back = report.read_stored(spark, database, "weekly_actions", AS_OF)
    assert [(f.name, f.dataType) for f in back.schema.fields] == [
        ("event_week", T.DateType()), ("actions", T.LongType()), ("millions_label", T.StringType())]
    assert sorted(back.collect()) == sorted(jobs.weekly_actions_job(spark, small).collect())


def test_backfill_runs_only_dates_without_success(spark, small):
    database = new_database(spark, "backfill")
    done = dt.date(2025, 3, 4)
    report.daily_report(spark, small, done, database)
    before = sorted(report.read_stored(spark, database, "weekly_new_users", done).collect())
    out = report.backfill(spark, small, database).collect()
    dates = sorted({r.as_of for r in out})
    assert dates == [dt.date(2025, 3, 5), dt.date(2025, 4, 11), dt.date(2025, 4, 26)]
    assert len(out) == 12 * len(dates)
    assert sorted(report.read_stored(spark, database, "weekly_new_users", done).collect()) == before
