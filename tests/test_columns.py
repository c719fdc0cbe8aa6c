"""Columns and small hand-worked results of metrics that list services or weeks in rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens.models.churn import train_churn_model
from feedlens.models.forecast import weekly_actions_forecast
from feedlens.operators import audience, growth, messaging, retention
from feedlens.sources import stack_logs
from feedlens.sources.logs import FEED_SCHEMA, MESSAGE_SCHEMA, SchemaMismatch, read_feed

MONDAY, NEXT = dt.datetime(2025, 3, 3, 9), dt.datetime(2025, 3, 10, 9)


@pytest.fixture(scope="module")
def small(spark):
    """User 1 is in both services in the first week and in the feed in the second; user 2 only messages."""
    def rows(schema, given):
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in given], schema)
    feed = rows(FEED_SCHEMA, [
        dict(user_id=u, post_id=7, action="view", time=t, source="ads") for u, t in ((1, MONDAY), (1, MONDAY), (1, NEXT), (0, MONDAY))])
    messages = rows(MESSAGE_SCHEMA, [
        dict(user_id=u, receiver_id=r, time=MONDAY, source="ads") for u, r in ((1, 2), (2, 1), (2, 3))])
    return stack_logs(feed, messages)


def test_weekly_active_users_has_a_row_per_service(small):
    got = audience.weekly_active_users(small, "2025-03-20")
    assert got.columns == ["event_week", "service", "users"]
    assert sorted(map(tuple, got.collect())) == [
        (MONDAY.date(), "app", 2), (MONDAY.date(), "feed", 1), (MONDAY.date(), "messages", 2),
        (NEXT.date(), "app", 1), (NEXT.date(), "feed", 1)]


def test_weekly_new_users_by_service(small):
    got = growth.weekly_new_users_by_service(small, "2025-03-20")
    assert got.columns == ["reg_week", "service", "source", "new_users"]
    assert sorted(map(tuple, got.collect())) == [
        (MONDAY.date(), "feed", "ads", 2), (MONDAY.date(), "messages", "ads", 2)]


def test_weekly_cohort_retention(small):
    got = retention.weekly_cohort_retention(small, "2025-03-20")
    assert got.columns == ["cohort_week", "n_weeks", "users", "cohort_size", "rr"]
    assert sorted(map(tuple, got.collect())) == [(MONDAY.date(), 0, 2, 2, 1.0), (MONDAY.date(), 1, 1, 2, 0.5)]


def test_forecast_without_history_is_null(small):
    rows = weekly_actions_forecast(small, "2025-03-12").collect()
    assert {(r.series, r.forecast, r.weeks_used) for r in rows} == {("actions", None, 1), ("posts", None, 1)}


def test_one_labelled_week_gives_no_auc(small):
    model, _ = train_churn_model(small, "2025-03-20")
    assert model.holdout_auc is None


def test_rank_must_converge(small):
    with pytest.raises(RuntimeError):
        messaging.message_rank(small, max_rounds=1)


def test_zoned_times_and_missing_columns_fail(spark, small, tmp_path):
    feed = spark.createDataFrame([], FEED_SCHEMA)
    feed.write.parquet(f"{tmp_path}/good/feed_actions.parquet")
    feed.withColumn("time", F.col("time").cast("timestamp")).write.parquet(f"{tmp_path}/zoned/feed_actions.parquet")
    feed.drop("source").write.parquet(f"{tmp_path}/short/feed_actions.parquet")
    assert read_feed(spark, f"{tmp_path}/good").columns == FEED_SCHEMA.names
    for name in ("zoned", "short"):
        with pytest.raises(SchemaMismatch):
            read_feed(spark, f"{tmp_path}/{name}")
