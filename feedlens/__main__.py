"""Command line: run one job over a folder of logs and store or show its result.

    python -m feedlens daily_report --data-dir /data/logs --as-of 2025-04-24

    spark-submit --py-files feedlens.zip feedlens/__main__.py weekly_actions \\
        --data-dir s3a://bucket/logs --as-of 2025-04-24 --out s3a://bucket/results/weekly_actions

Job names are the functions of ``feedlens.plans.jobs`` without their ``_job``
suffix and those of ``feedlens.streaming.jobs``, plus ``daily_report``,
``report_backfill`` and ``report_run_status``.
"""

from __future__ import annotations

import argparse

from feedlens.plans import jobs, report, runs
from feedlens.session import REPORT_DATABASE_CONF, STREAM_RUN_CONF, build_session
from feedlens.streaming import jobs as stream_jobs


def available_jobs() -> dict:
    found = {name[:-4]: getattr(module, name) for module in (jobs, stream_jobs)
             for name in dir(module) if name.endswith("_job")}
    found.update({"daily_report": report.daily_report_job,
                  "report_backfill": report.report_backfill_job,
                  "report_roundtrip": report.report_roundtrip_job,
                  "report_run_status": runs.report_run_status_job})
    return found


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="feedlens", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("--data-dir", required=True, help="folder with feed_actions, message_actions, report_runs")
    parser.add_argument("--as-of", help="report date, YYYY-MM-DD")
    parser.add_argument("--activity-table", help="named activity table to use instead of the logs (store_activity fills it)")
    parser.add_argument("--report-database", help="database of the report tables")
    parser.add_argument("--stream-run", help="name of a streaming run; the same name continues it")
    parser.add_argument("--out", help="write the result as Parquet to this new folder instead of showing it")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master, app_name=f"feedlens-{args.job}")
    for setting, value in ((jobs.AS_OF_CONF, args.as_of), (jobs.ACTIVITY_TABLE_CONF, args.activity_table),
                           (REPORT_DATABASE_CONF, args.report_database), (STREAM_RUN_CONF, args.stream_run)):
        if value:
            spark.conf.set(setting, value)
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
