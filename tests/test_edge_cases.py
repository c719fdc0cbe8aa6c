"""Edge cases of loading, labels, bands and empty input.  All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens.functions.labels import grouped_thousands, millions_label, percent_label
from feedlens.functions.profile import age_band, gender_label
from feedlens.operators import audience, demographics, growth
from feedlens.sources.activity import stack_logs
from feedlens.sources.logs import SchemaMismatch, conform, FEED_SCHEMA

from fixtures import frames

T = dt.datetime
D = dt.date


def _feed(user, time, age=30, gender=0, city="C", os="iOS", source="ads", post=1, action="view"):
    return (user, post, action, time, gender, age, "N", city, os, source)


def _msg(user, time, receiver=9, source="ads"):
    return (user, receiver, time, source, 0, 30, "N", "C", "iOS")


def test_labels_round_half_to_even(spark):
    rows = spark.createDataFrame(
        [(1, 8), (3, 8), (1, 3), (2, 3), (0, 5), (5, 0), (1234567, 1)], "n long, d long")
    out = rows.select(percent_label("n", "d").alias("p"), percent_label("n", "d", 1).alias("p1"),
                      millions_label("n").alias("m"), grouped_thousands("n").alias("g")).collect()
    assert [r.p for r in out] == ["12%", "38%", "33%", "67%", "0%", None, "123456700%"]
    assert [r.p1 for r in out] == ["12.5%", "37.5%", "33.3%", "66.7%", "0.0%", None, "123456700.0%"]
    assert out[-1].m == "1.2" and out[-1].g == "1 234 567"
    more = spark.createDataFrame([(40000,), (1250000,), (1350000,), (1050000,), (999999,)], "n long")
    assert [r.m for r in more.select(millions_label("n").alias("m")).collect()] == \
        ["0.0", "1.2", "1.4", "1.0", "1.0"]


def test_age_bands_and_gender(spark):
    ages = spark.createDataFrame([(a,) for a in (0, 18, 19, 20, 24, 25, 29, 30, 34, 35, 39, 40, 99)]
                                 + [(None,)], "age int")
    bands = [r.b for r in ages.select(age_band().alias("b")).collect()]
    assert bands == ["0-19", "0-19", "0-19", "20-24", "20-24", "25-29", "25-29", "30-34", "30-34",
                     "35-39", "35-39", "40+", "40+", "40+"]
    genders = spark.createDataFrame([(0,), (1,), (2,), (None,)], "gender int")
    assert [r.g for r in genders.select(gender_label().alias("g")).collect()] == \
        ["male", "female", "female", "female"]


def test_schema_mismatch_fails(spark):
    wrong = spark.createDataFrame([(1, "x")], "user_id long, post_id string")
    with pytest.raises(SchemaMismatch):
        conform(wrong, FEED_SCHEMA, "feed_actions")


def test_rows_without_user_or_time_are_dropped(spark):
    feed, messages = frames(spark, [
        _feed(1, T(2024, 1, 2)), _feed(None, T(2024, 1, 2)), _feed(2, None),
    ], [_msg(None, None), _msg(3, T(2024, 1, 3))])
    act = stack_logs(feed, messages)
    assert sorted(r.user_id for r in act.collect()) == [1, 3]


def test_empty_input(spark):
    feed, messages = frames(spark, [], [])
    act = stack_logs(feed, messages)
    overlap = audience.audience_overlap(act, D(2024, 1, 24))
    assert [tuple(r) for r in overlap.collect()] == [(0, 0, 0, 0, None)]
    summary = audience.audience_summary(overlap).collect()
    assert [r.share for r in summary] == [None] * 4
    assert [r.date_label for r in summary] == [None] * 4
    assert growth.weekly_actions(act, D(2024, 1, 24)).count() == 0
    assert demographics.demographic_cube(act).count() == 0


def test_feed_empty_means_messenger_only(spark):
    feed, messages = frames(spark, [], [_msg(1, T(2024, 1, 2)), _msg(2, T(2024, 1, 3))])
    act = stack_logs(feed, messages)
    assert [tuple(r) for r in audience.audience_overlap(act, D(2024, 1, 24)).collect()] == \
        [(0, 0, 2, 2, None)]
    assert growth.weekly_active_posts(act, D(2024, 1, 24)).count() == 0


def test_monday_report_includes_last_week(spark):
    feed, messages = frames(spark, [_feed(1, T(2024, 1, 21, 23, 0)), _feed(1, T(2024, 1, 22, 1, 0))], [])
    act = stack_logs(feed, messages)
    rows = [tuple(r) for r in growth.weekly_actions(act, D(2024, 1, 22)).collect()]
    assert rows == [(D(2024, 1, 15), 1, "0.0")]


def test_new_year_week(spark):
    feed, messages = frames(spark, [_feed(1, T(2025, 1, 1, 12))], [])
    act = stack_logs(feed, messages)
    rows = [tuple(r) for r in growth.weekly_actions(act, D(2025, 1, 10)).collect()]
    assert rows == [(D(2024, 12, 30), 1, "0.0")]


def test_null_city_kept_in_cube_left_out_of_top(spark):
    feed, messages = frames(spark, [_feed(1, T(2024, 1, 2), city=None), _feed(2, T(2024, 1, 2))], [])
    cube = demographics.demographic_cube(stack_logs(feed, messages))
    assert cube.where(F.col("city").isNull()).count() == 1
    assert [r.city for r in demographics.top_cities(cube).collect()] == ["C"]


def test_same_cell_counts_distinct_users(spark):
    feed, messages = frames(spark, [_feed(1, T(2024, 1, 2), age=18), _feed(2, T(2024, 1, 2), age=19),
                                    _feed(2, T(2024, 1, 3), age=19)], [])
    cube = demographics.demographic_cube(stack_logs(feed, messages)).collect()
    assert [(r.age_band, r.users) for r in cube] == [("0-19", 2)]


def test_source_with_quote_is_plain_data(spark):
    feed, messages = frames(spark, [_feed(1, T(2024, 1, 2), source="o'brien")], [])
    rows = growth.weekly_new_users(stack_logs(feed, messages), D(2024, 1, 24)).collect()
    assert [(r.source, r.new_users) for r in rows] == [("o'brien", 1)]


def test_duplicating_every_event_doubles_only_counts(spark):
    rows = [_feed(1, T(2024, 1, 2)), _feed(2, T(2024, 1, 9), post=2)]
    once = stack_logs(*frames(spark, rows, [_msg(1, T(2024, 1, 3))]))
    twice = stack_logs(*frames(spark, rows * 2, [_msg(1, T(2024, 1, 3))] * 2))
    as_of = D(2024, 1, 24)
    a1 = {r.event_week: r.actions for r in growth.weekly_actions(once, as_of).collect()}
    a2 = {r.event_week: r.actions for r in growth.weekly_actions(twice, as_of).collect()}
    assert a2 == {k: 2 * v for k, v in a1.items()}
    assert audience.audience_overlap(once, as_of).collect() == audience.audience_overlap(twice, as_of).collect()
    assert sorted(growth.weekly_new_users(once, as_of).collect()) == \
        sorted(growth.weekly_new_users(twice, as_of).collect())


def test_every_metric_accepts_empty_logs(spark):
    from feedlens.operators import approx, engagement, messaging, retention, sessions, users

    act = stack_logs(*frames(spark, [], []))
    as_of = D(2025, 4, 24)
    results = {
        "approx_audience_size": approx.approx_audience_size(act),
        "approx_daily_active_users": approx.approx_daily_active_users(act),
        "audience_overlap_series": audience.audience_overlap_series(
            act, spark.createDataFrame([(as_of,)], "as_of date")),
        "rolling_weekly_active_users": audience.rolling_weekly_active_users(act),
        "stickiness": audience.stickiness(act),
        "growth_accounting": growth.growth_accounting(act, as_of),
        "acquisition_bursts": growth.acquisition_bursts(act, as_of),
        "retention_matrix": retention.retention_matrix(retention.cohort_retention(act, as_of)),
        "retention_curve": retention.retention_curve(retention.cohort_retention(act, as_of), as_of),
        "top_posts_weekly": engagement.top_posts_weekly(act, as_of),
        "top_active_users": users.top_active_users(act),
        "events_per_user_quantiles": users.events_per_user_quantiles(act),
        "user_sessions": sessions.user_sessions(act),
        "message_components": messaging.message_components(act),
        "message_rank": messaging.message_rank(act),
    }
    counts = {name: df.count() for name, df in results.items()}
    assert counts.pop("approx_audience_size") == 3
    assert counts.pop("audience_overlap_series") == 1
    assert set(counts.values()) == {0}
