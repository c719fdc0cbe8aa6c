"""The command-line runner stores a job's result where it is told to."""

from feedlens.__main__ import available_jobs, main
from feedlens.plans import jobs


def test_cli_writes_job_result(spark, data_root, scratch):
    out = f"{scratch}/cli-weekly-actions"
    main(["weekly_actions", "--data-dir", f"{data_root}/sf0.001", "--as-of", "2025-04-24", "--out", out])
    stored = sorted(spark.read.parquet(out).collect())
    assert stored == sorted(jobs.weekly_actions_job(spark, f"{data_root}/sf0.001").collect())


def test_cli_knows_every_job():
    names = available_jobs()
    assert {"daily_report", "report_backfill", "weekly_actions", "message_rank"} <= set(names)
