"""Further metrics on the thirteen-row hand fixture, with results worked out by hand."""

import datetime as dt

import pytest

from feedlens.operators import audience, engagement, growth, messaging, retention, sessions, users
from feedlens.sources.activity import duplicate_events, stack_logs

from fixtures import HAND_AS_OF, HAND_FEED, HAND_MESSAGES, frames


def d(day):
    return dt.date(2024, 1, day)


def t(day, hour=0, minute=0, second=0):
    return dt.datetime(2024, 1, day, hour, minute, second)


FIRST, SECOND, THIRD = d(1), d(8), d(15)  # the complete weeks

BY_HAND = [
    (audience.daily_active_users, [
        (d(2), 1, 0, 0, 1), (d(3), 2, 0, 0, 2), (d(4), 2, 1, 1, 2), (d(8), 1, 0, 0, 1), (d(21), 0, 1, 0, 1),
        (d(22), 1, 0, 0, 1), (d(23), 0, 1, 0, 1), (d(24), 1, 0, 0, 1)]),
    (audience.rolling_weekly_active_users, list(zip(
        map(d, range(2, 25)), [1] + 8 * [2] + 4 * [1] + 6 * [0] + [1, 2, 2, 3]))),
    (growth.weekly_actions_by_service, [
        (FIRST, "feed", 7), (FIRST, "messages", 1), (SECOND, "feed", 1), (THIRD, "messages", 1)]),
    (growth.weekly_actions_by_type, [
        (FIRST, "view", 5), (FIRST, "like", 2), (FIRST, "message", 1), (SECOND, "view", 1), (THIRD, "message", 1)]),
    (growth.weekly_like_rate, [(FIRST, 5, 2, 0.4), (SECOND, 1, 0, 0.0)]),
    (growth.daily_actions, [
        (d(2), "feed", 1, 1), (d(3), "feed", 2, 2), (d(4), "feed", 3, 2), (d(4), "messages", 1, 1), (d(7), "feed", 1, 0),
        (d(8), "feed", 1, 1), (d(21), "messages", 1, 1), (d(22), "feed", 1, 1), (d(23), "messages", 1, 1),
        (d(24), "feed", 1, 1)]),
    (growth.hourly_activity, [
        ("feed", 2, 10, 1), ("feed", 3, 0, 1), ("feed", 3, 12, 1), ("feed", 4, 9, 1), ("feed", 4, 12, 1), ("feed", 4, 13, 1),
        ("feed", 7, 23, 1), ("feed", 1, 0, 1), ("feed", 1, 8, 1), ("feed", 3, 1, 1),
        ("messages", 4, 9, 1), ("messages", 7, 18, 1), ("messages", 2, 23, 1)]),
    (growth.daily_new_users, [
        (d(2), "ads", 1), (d(3), "ads", 1), (d(7), "organic", 1), (d(8), "organic", 1), (d(21), "organic", 1),
        (d(22), "organic", 1)]),
    (growth.growth_accounting, [(FIRST, 2, 2, 0, 0, 0), (SECOND, 1, 0, 1, 0, 1), (THIRD, 1, 1, 0, 0, 1)]),
    (retention.retention_by_service, [
        ("feed", d(3), 0, 2, 2, 1.0), ("feed", d(3), 1, 2, 2, 1.0), ("feed", d(3), 5, 1, 2, 0.5),
        ("feed", d(7), 0, 1, 1, 1.0), ("feed", d(22), 0, 1, 1, 1.0), ("messages", d(4), 0, 1, 1, 1.0),
        ("messages", d(21), 0, 1, 1, 1.0), ("messages", d(21), 2, 1, 1, 1.0)]),
    (retention.registration_retention, [
        ("ads", d(3), 0, 1, 1, 1.0), ("ads", d(3), 1, 1, 1, 1.0), ("organic", d(7), 0, 1, 1, 1.0),
        ("organic", d(8), 0, 1, 1, 1.0), ("organic", d(21), 0, 1, 1, 1.0), ("organic", d(21), 2, 1, 1, 1.0),
        ("organic", d(22), 0, 1, 1, 1.0)]),
    (engagement.post_engagement, [
        (10, 4, 0, 2, 0, d(2), d(8), 0.0), (11, 1, 2, 1, 2, d(4), d(4), 2.0), (12, 1, 0, 0, 0, d(7), d(7), 0.0),
        (13, 1, 0, 1, 0, d(22), d(22), 0.0), (14, 1, 0, 1, 0, d(24), d(24), 0.0)]),
    (engagement.top_posts_weekly, [
        (FIRST, 1, 10, 3, 0), (FIRST, 2, 11, 1, 2), (FIRST, 3, 12, 1, 0), (SECOND, 1, 10, 1, 0)]),
    (users.top_active_users, [
        (1, 1, 3, 1, 4, 4 / 13), (2, 2, 4, 0, 4, 4 / 13), (3, 3, 0, 2, 2, 2 / 13), (4, 0, 1, 0, 1, 1 / 13),
        (5, 4, 1, 0, 1, 1 / 13), (6, 5, 1, 0, 1, 1 / 13)]),
    (users.user_first_last_seen, [
        (0, d(7), d(7), d(7), None, 1, 1), (1, d(2), d(4), d(2), d(4), 3, 4), (2, d(3), d(8), d(3), None, 3, 4),
        (3, d(21), d(23), None, d(21), 2, 2), (4, d(22), d(22), d(22), None, 1, 1), (5, d(24), d(24), d(24), None, 1, 1)]),
    (users.profile_changes, [(2, 2, 2)]),
    (sessions.user_sessions, [
        (1, t(2, 10), t(2, 10), 1, 1, 0, 0), (1, t(3), t(3), 1, 1, 0, 0), (1, t(4, 9), t(4, 9, 30), 2, 1, 1, 1800),
        (2, t(3, 12), t(3, 12), 1, 1, 0, 0), (2, t(4, 12), t(4, 12), 1, 1, 0, 0), (2, t(4, 13), t(4, 13), 1, 1, 0, 0),
        (2, t(8), t(8), 1, 1, 0, 0), (3, t(21, 18), t(21, 18), 1, 0, 1, 0), (3, t(23, 23, 59, 59), t(23, 23, 59, 59), 1, 0, 1, 0),
        (4, t(22, 8), t(22, 8), 1, 1, 0, 0), (5, t(24, 1), t(24, 1), 1, 1, 0, 0)]),
    (messaging.messages_sent_received, [(1, 1, 2, 2), (2, 0, 1, 1), (3, 2, 0, 1)]),
    (messaging.top_message_receivers, [(1, 1, 2, 1), (2, 2, 1, 1)]),
    (messaging.weekly_message_flow, [(FIRST, 1, 1, 1, 1), (THIRD, 1, 1, 1, 1)]),
]


@pytest.fixture(scope="module")
def activity(spark):
    return stack_logs(*frames(spark, HAND_FEED, HAND_MESSAGES)).cache()


@pytest.mark.parametrize("metric, expected", BY_HAND, ids=[metric.__name__ for metric, _ in BY_HAND])
def test_metric(activity, metric, expected):
    dated = "as_of" in metric.__code__.co_varnames[:metric.__code__.co_argcount]
    got = metric(activity, HAND_AS_OF) if dated else metric(activity)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)


def test_audience_overlap_series(spark, activity):
    dates = spark.createDataFrame([(d(2),), (d(3),), (d(24),), (d(24),)], "as_of date")
    got = audience.audience_overlap_series(activity, dates)
    assert sorted(map(tuple, got.collect())) == [
        (d(2), 0, 0, 0, 0, None), (d(3), 0, 1, 0, 1, d(2)), (d(24), 1, 2, 1, 4, d(22))]


def test_stickiness_on_the_last_day(activity):
    last = max(audience.stickiness(activity).collect())
    assert tuple(last) == (d(24), 1, 3, 5, 1 / 3, 0.2)


def test_duplicate_events(spark):
    feed, messages = frames(spark, HAND_FEED + HAND_FEED[:1], HAND_MESSAGES)
    assert sorted(map(tuple, duplicate_events(feed, messages).collect())) == [
        ("feed", 11, 10, 1, 2), ("messages", 3, 3, 0, 1)]
