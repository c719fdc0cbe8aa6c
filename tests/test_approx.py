"""Estimated metrics against the exact ones, within their stated error."""

import pytest
from pyspark.sql import functions as F

from feedlens.operators import approx, growth, users
from feedlens.plans import jobs
from feedlens.sources.activity import load_activity


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def activity(request, spark, data_root):
    return load_activity(spark, f"{data_root}/{request.param}")


def _exact_users(activity, keys):
    real = activity.where(F.col("user_id") != 0)
    per_service = real.groupBy(*keys, "service").agg(F.count_distinct("user_id").alias("users"))
    app = real.groupBy(*keys).agg(F.count_distinct("user_id").alias("users")).withColumn("service", F.lit("app"))
    return {tuple(r[k] for k in keys) + (r.service,): r.users
            for r in per_service.unionByName(app).collect()}


def test_audience_size_within_two_percent(activity):
    exact = _exact_users(activity, [])
    got = {(r.service,): r.users for r in approx.approx_audience_size(activity).collect()}
    assert set(got) == set(exact)
    for key, value in exact.items():
        assert abs(got[key] - value) <= 0.02 * value


def test_daily_active_users_within_tolerance(activity):
    exact = _exact_users(activity, ["event_date"])
    got = {(r.event_date, r.service): r.users for r in approx.approx_daily_active_users(activity).collect()}
    assert set(got) == set(exact)
    for key, value in exact.items():
        assert abs(got[key] - value) <= max(0.03 * value, 3)


def test_weekly_active_posts_within_tolerance(activity):
    as_of = jobs.DEFAULT_REPORT_DATE
    exact = {r.event_week: r.posts for r in growth.weekly_active_posts(activity, as_of).collect()}
    got = {r.event_week: r.posts for r in approx.approx_weekly_active_posts(activity, as_of).collect()}
    assert set(got) == set(exact)
    for week, value in exact.items():
        assert abs(got[week] - value) <= max(0.02 * value, 2)


def test_top_cities_within_error_bounds(activity):
    rows = activity.where(F.col("city").isNotNull())
    exact = {r.city: r["count"] for r in rows.groupBy("city").count().collect()}
    total = sum(exact.values())
    ranked = sorted(exact.values(), reverse=True)
    e15 = ranked[14] if len(ranked) >= 15 else 0
    got = {r.city: r.events for r in approx.approx_top_cities(activity).collect()}
    assert len(got) <= 15
    for city, events in exact.items():
        if events > e15 + 0.001 * total:
            assert city in got
    for city, events in got.items():
        assert exact[city] >= e15 - 0.001 * total
        assert abs(events - exact[city]) <= 0.001 * total


def test_quantiles_within_rank_error(activity):
    real = activity.where(F.col("user_id") != 0)
    counts = real.groupBy("user_id").agg(
        F.count_if(F.col("service") == "feed").alias("feed"),
        F.count_if(F.col("service") == "messages").alias("messages"),
        F.count(F.lit(1)).alias("app")).collect()
    got = {r.service: r for r in approx.approx_events_per_user_quantiles(activity).collect()}
    for service in ("feed", "messages", "app"):
        values = [r[service] for r in counts if r[service] > 0]
        n = len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[service][name]
            assert v in set(values)
            assert sum(1 for x in values if x <= v) >= (q - 0.01) * n
            assert sum(1 for x in values if x >= v) >= (1 - q - 0.01) * n


def test_exact_quantiles_definition(activity):
    exact = {r.service: r for r in users.events_per_user_quantiles(activity).collect()}
    counts = activity.where(F.col("user_id") != 0).groupBy("user_id").count().collect()
    values = sorted(r["count"] for r in counts)
    n = len(values)
    for q in (50, 90, 99):
        smallest = next(c for c in values if sum(1 for x in values if x <= c) * 100 >= q * n)
        assert exact["app"][f"p{q}"] == smallest
    assert exact["app"].max_events == values[-1]
