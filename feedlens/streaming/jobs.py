"""Runnable streaming jobs: process everything available in ``data_dir`` and return the result.

Sinks and checkpoints lie under the stream root (``feedlens.stream.path``, or
a ``feedlens_streams`` folder in ``spark.checkpoint.dir``).  The setting
``feedlens.stream.run`` names a run: calling a job again under the same name
continues with the rows that arrived since.  Without it every call starts anew.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedlens.session import STREAM_RUN_CONF, fresh_run_folder, stream_root
from feedlens.streaming import metrics


def _run(spark: SparkSession, data_dir: str, name: str,
         job: Callable[..., DataFrame]) -> DataFrame:
    run = spark.conf.get(STREAM_RUN_CONF, None)
    folder = f"{stream_root(spark)}/{name}-{run}" if run else fresh_run_folder(stream_root(spark), name)
    return job(spark, data_dir, f"{folder}/table", f"{folder}/checkpoint")


def stream_activity_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, "activity_ingest", metrics.ingest_activity)


def stream_dedup_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, "dedup_activity", metrics.dedup_activity_stream)


def stream_weekly_actions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, "weekly_actions", metrics.weekly_actions_stream)


def stream_daily_active_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, "daily_active_users", metrics.daily_active_users_stream)


def stream_new_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, "new_users", metrics.new_users_stream)


def stream_audience_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, "audience_overlap", metrics.audience_overlap_stream)


def stream_user_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, "user_sessions", metrics.user_sessions_stream)


def stream_post_engagement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, "post_engagement", metrics.post_engagement_stream)


def stream_activity_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly events of both services, with outages and surges flagged."""
    return _run(spark, data_dir, "activity_monitor", metrics.activity_monitor_stream)


def stream_first_message_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """New users who sent their first message within seven days of signing up."""
    return _run(spark, data_dir, "first_message", metrics.first_message_stream)
