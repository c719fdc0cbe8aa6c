"""Streams fed in several arrivals, with a restart between them, against the batch results."""

import datetime as dt
import os
from collections import Counter
from statistics import median

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedlens.operators import audience, engagement, growth, sessions
from feedlens.session import STREAM_RUN_CONF
from feedlens.sources.activity import dedup_activity, load_activity
from feedlens.sources.logs import FEED_SCHEMA, MESSAGE_SCHEMA
from feedlens.streaming import jobs, metrics
from fixtures import HAND_FEED, HAND_MESSAGES, frames


def _split(src_dir, dst_dir, table, parts, reverse):
    """Write ``table`` as ``parts`` files under ``dst_dir/table.parquet/``; returns the file list.

    With ``reverse`` the later rows of the stored log arrive first, so rows
    reach the stream out of time order.
    """
    data = pq.read_table(f"{src_dir}/{table}.parquet")
    folder = f"{dst_dir}/{table}.parquet"
    os.makedirs(folder, exist_ok=True)
    size = -(-data.num_rows // parts)
    chunks = [data.slice(i * size, size) for i in range(parts)]
    if reverse:
        chunks.reverse()
    files = []
    for i, chunk in enumerate(chunks):
        files.append((f"{folder}/part-{i:03d}.parquet", chunk))
    return files


@pytest.fixture(scope="module")
def arrivals(data_root, scratch):
    """Two arrivals of the odd tables: first three of six files, then the rest."""
    src = f"{data_root}/odd"
    dst = f"{scratch}/arrivals"
    feed = _split(src, dst, "feed_actions", 6, reverse=True)
    messages = _split(src, dst, "message_actions", 6, reverse=True)

    def arrive(k):
        for path, chunk in feed[:k] + messages[:k]:
            if not os.path.exists(path):
                pq.write_table(chunk, path)

    return dst, arrive, src


def _run_twice(spark, arrivals, scratch, name, job):
    data_dir, arrive, _ = arrivals
    out = f"{scratch}/stream-{name}"
    arrive(3)
    job(spark, data_dir, f"{out}/table", f"{out}/checkpoint", max_files_per_trigger=1)
    arrive(6)
    return job(spark, data_dir, f"{out}/table", f"{out}/checkpoint", max_files_per_trigger=1)


def _same(a, b):
    return sorted(a.collect(), key=repr) == sorted(b.collect(), key=repr)


def test_ingest_survives_restart(spark, arrivals, scratch):
    got = _run_twice(spark, arrivals, scratch, "ingest", metrics.ingest_activity)
    assert _same(got, load_activity(spark, arrivals[2]))


def test_ingest_takes_a_long_backlog_in_several_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(metrics, "BATCH_BYTES_PER_CORE", 1)
    feed, messages = frames(spark, HAND_FEED, HAND_MESSAGES)
    feed.repartition(3).write.parquet(f"{tmp_path}/feed_actions.parquet")
    messages.coalesce(1).write.parquet(f"{tmp_path}/message_actions.parquet")
    got = metrics.ingest_activity(spark, str(tmp_path), f"{tmp_path}/table", f"{tmp_path}/checkpoint")
    assert _same(got, load_activity(spark, str(tmp_path)))
    assert len([name for name in os.listdir(f"{tmp_path}/checkpoint/commits") if name.isdigit()]) >= 3


def test_dedup_across_arrivals(spark, arrivals, scratch):
    got = _run_twice(spark, arrivals, scratch, "dedup", metrics.dedup_activity_stream)
    expected = dedup_activity(load_activity(spark, arrivals[2]))
    assert got.count() == expected.count()
    assert _same(got, expected)


def test_new_users_with_late_rows(spark, arrivals, scratch):
    got = _run_twice(spark, arrivals, scratch, "new_users", metrics.new_users_stream)
    act = load_activity(spark, arrivals[2])
    expected = growth.daily_new_users(act, "2100-01-01")
    assert _same(got, expected)


def test_daily_active_users(spark, arrivals, scratch):
    got = _run_twice(spark, arrivals, scratch, "dau", metrics.daily_active_users_stream)
    assert _same(got, audience.daily_active_users(load_activity(spark, arrivals[2])))


def test_sessions_merge_across_arrivals(spark, arrivals, scratch):
    got = _run_twice(spark, arrivals, scratch, "sessions", metrics.user_sessions_stream)
    assert _same(got, sessions.user_sessions(load_activity(spark, arrivals[2])))


def test_weekly_actions_and_overlap_across_arrivals(spark, arrivals, scratch):
    act = load_activity(spark, arrivals[2])
    weekly = _run_twice(spark, arrivals, scratch, "weekly", metrics.weekly_actions_stream)
    expected = act.groupBy(F.trunc("event_date", "week").alias("event_week")).agg(
        F.count(F.lit(1)).alias("actions"))
    assert _same(weekly, expected)
    overlap = _run_twice(spark, arrivals, scratch, "overlap", metrics.audience_overlap_stream)
    assert _same(overlap, audience.audience_overlap(act, "2100-01-01"))


def test_post_engagement_across_arrivals(spark, arrivals, scratch):
    act = load_activity(spark, arrivals[2])
    got = _run_twice(spark, arrivals, scratch, "posts", metrics.post_engagement_stream)
    batch = engagement.post_engagement(act).select("post_id", "views", "likes")
    last = act.where(F.col("post_id").isNotNull() & (F.col("service") == "feed")).groupBy("post_id").agg(
        F.max("time").alias("last_time"))
    assert _same(got, batch.join(last, "post_id"))


def test_snapshot_then_more_arrivals(spark, data_root, scratch):
    from feedlens.streaming.incremental import snapshot_changelog

    src = f"{data_root}/odd"
    dst = f"{scratch}/snapshot-arrivals"
    feed = _split(src, dst, "feed_actions", 4, reverse=False)
    messages = _split(src, dst, "message_actions", 4, reverse=False)
    out = f"{scratch}/stream-snapshot"
    for k in (2, 4):
        for path, chunk in feed[:k] + messages[:k]:
            if not os.path.exists(path):
                pq.write_table(chunk, path)
        got = metrics.new_users_stream(spark, dst, f"{out}/table", f"{out}/checkpoint",
                                       max_files_per_trigger=1)
        if k == 2:
            assert snapshot_changelog(spark, f"{out}/table", metrics.FIRST_SEEN_STATE,
                                      ["user_id", "source"], {"reg_date": F.min}) is not None
    assert _same(got, growth.daily_new_users(load_activity(spark, src), "2100-01-01"))


def test_dedup_keeps_no_state_and_drops_late_copies(spark, tmp_path):
    row = dict.fromkeys(FEED_SCHEMA.names) | dict(user_id=1, action="view", time=dt.datetime(2025, 3, 3, 9))
    feed, messages = f"{tmp_path}/feed_actions.parquet", f"{tmp_path}/message_actions.parquet"
    spark.createDataFrame([], MESSAGE_SCHEMA).write.parquet(messages)
    for copies in (2, 1, 3):  # each arrival follows a restart
        spark.createDataFrame([tuple(row.values())] * copies, FEED_SCHEMA).write.mode("append").parquet(feed)
        got = metrics.dedup_activity_stream(spark, str(tmp_path), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        assert got.count() == 1
    assert not os.path.exists(f"{tmp_path}/checkpoint/state")


def _monitored(activity):
    """Hourly alerts worked out hour by hour in Python."""
    counts = Counter((r.service, r.time.replace(minute=0, second=0, microsecond=0)) for r in activity.collect())
    first, last = min(h for _, h in counts), max(h for _, h in counts)
    rows, hour = [], first
    while hour <= last:
        for service in ("feed", "messages"):
            before = [hour - dt.timedelta(days=d) for d in range(1, 8)]
            typical = None if before[-1] < first else median(counts[service, h] for h in before)
            events = counts[service, hour]
            alert = typical is not None and typical >= 20 and not typical / 2 <= events <= 2 * typical
            rows.append((service, hour, events, typical, alert))
        hour += dt.timedelta(hours=1)
    return sorted(rows)


def test_monitor_across_arrivals(spark, arrivals, scratch):
    got = _run_twice(spark, arrivals, scratch, "monitor", metrics.activity_monitor_stream)
    assert got.columns == ["service", "hour_start", "events", "typical", "alert"]
    assert sorted(map(tuple, got.collect())) == _monitored(load_activity(spark, arrivals[2]))


def test_named_run_continues(spark, data_root):
    spark.conf.set(STREAM_RUN_CONF, "continued")
    try:
        first, again = (jobs.stream_activity_monitor_job(spark, f"{data_root}/sf0.001").collect() for _ in range(2))
    finally:
        spark.conf.unset(STREAM_RUN_CONF)
    assert first == again
    assert sorted(map(tuple, first)) == _monitored(load_activity(spark, f"{data_root}/sf0.001"))
