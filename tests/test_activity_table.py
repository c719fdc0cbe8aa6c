"""The named activity table: dates replaced on every load, faulty input refused, reports run on it."""

import pytest
from pyspark.sql import functions as F

from feedlens.__main__ import main
from feedlens.plans import jobs
from feedlens.sources import activity_days, load_activity, read_activity, store_activity
from feedlens.sources.logs import SchemaMismatch


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_loading_dates_again_changes_nothing(spark, data_root, folder):
    logs, table = load_activity(spark, f"{data_root}/{folder}"), f"activity_{folder.replace('.', '_')}"
    store_activity(logs, table)
    store_activity(logs.where("event_date BETWEEN '2025-04-14' AND '2025-04-20'"), table)
    assert _rows(read_activity(spark, table)) == _rows(logs)


def test_loading_a_date_replaces_it(spark, data_root):
    logs = load_activity(spark, f"{data_root}/sf0.001")
    store_activity(logs, "activity_replaced")
    store_activity(logs.where("event_date = '2025-04-14'").limit(1), "activity_replaced")
    days = {r.event_date.isoformat(): r.n for r in activity_days(read_activity(spark, "activity_replaced"))
            .groupBy("event_date").agg(F.sum("row_count").alias("n")).collect()}
    assert days["2025-04-14"] == 1 and days["2025-04-15"] > 1


def test_faulty_logs_leave_the_table_unchanged(spark, data_root, tmp_path):
    store_activity(load_activity(spark, f"{data_root}/sf0.001"), "activity_kept")
    before = _rows(read_activity(spark, "activity_kept"))
    for name in ("feed_actions", "message_actions"):
        log = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        log.drop("source").write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(SchemaMismatch):
        store_activity(load_activity(spark, str(tmp_path)), "activity_kept")
    assert _rows(read_activity(spark, "activity_kept")) == before


def test_weekly_actions_from_the_table_skips_dates(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    expected = _rows(jobs.weekly_actions_job(spark, data_dir))
    try:
        main(["store_activity", "--data-dir", data_dir, "--activity-table", "activity_cli"])
        main(["weekly_actions", "--data-dir", data_dir, "--activity-table", "activity_cli", "--out", f"{tmp_path}/out"])
        plan = jobs.weekly_actions_job(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(jobs.ACTIVITY_TABLE_CONF)
    assert _rows(spark.read.parquet(f"{tmp_path}/out")) == expected
    assert "PartitionFilters: [isnotnull(event_date" in plan
