"""Sign-ups, publications, profiles over time and suggested contacts, against hand-worked and brute-force results."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from feedlens.operators import engagement, growth, messaging, users
from feedlens.sources import load_activity, stack_logs
from feedlens.sources.logs import FEED_SCHEMA, MESSAGE_SCHEMA, POSTS_SCHEMA, USERS_SCHEMA

AS_OF = "2025-04-24"


def day(month, number, hour=9, minute=0):
    return dt.datetime(2025, month, number, hour, minute)


def activity(spark, feed=(), messages=()):
    """An activity table of made-up rows; columns left out are null."""
    def frame(schema, rows):
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
    return stack_logs(frame(FEED_SCHEMA, feed), frame(MESSAGE_SCHEMA, messages))


def test_signup_funnel(spark):
    signups = spark.createDataFrame([
        (1, day(3, 3, 0), "ads"), (2, day(3, 9, 23), "ads"), (3, day(3, 5), None), (4, day(4, 13), "organic"),
        (5, day(4, 14), "ads"), (6, day(3, 2), "ads")], USERS_SCHEMA)
    feed = [dict(user_id=1, action="view", time=day(3, 3)), dict(user_id=1, action="view", time=day(3, 3)),
            dict(user_id=2, action="like", time=day(3, 15)), dict(user_id=3, action="like", time=day(3, 12)),
            dict(user_id=3, action="view", time=day(3, 4)), dict(user_id=5, action="like", time=day(4, 14)),
            dict(user_id=99, action="like", time=day(3, 3))]
    messages = [dict(user_id=4, receiver_id=1, time=day(4, 19, 23, 59))]
    got = growth.signup_funnel(signups, activity(spark, feed, messages), AS_OF)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted([
        (dt.date(2025, 3, 3), "ads", 2, 2, 1, 0, 1),
        (dt.date(2025, 3, 3), None, 1, 0, 0, 0, 0),
        (dt.date(2025, 4, 7), "organic", 1, 1, 0, 1, 1)], key=repr)


def test_weekly_publications(spark):
    posts = spark.createDataFrame([
        (1, 10, day(4, 14)), (2, 10, day(4, 20, 23)), (3, None, day(4, 15)), (4, 11, day(4, 21)), (5, 12, day(3, 3))],
        POSTS_SCHEMA)
    feed = [dict(user_id=0, post_id=1, action="view", time=day(4, 14, 0)), dict(user_id=10, post_id=1, action="view", time=day(4, 16)),
            dict(user_id=2, post_id=1, action="view", time=day(4, 17)), dict(user_id=2, post_id=1, action="view", time=day(4, 13)),
            dict(user_id=2, post_id=2, action="like", time=day(4, 22)), dict(user_id=2, post_id=2, action="like", time=day(4, 22)),
            dict(user_id=2, post_id=77, action="view", time=day(4, 14)), dict(user_id=2, action="view", time=day(4, 14))]
    got = engagement.weekly_publications(posts, activity(spark, feed), AS_OF)
    assert sorted(map(tuple, got.collect())) == [
        (dt.date(2025, 3, 3), 1, 1, 0, 0, 0), (dt.date(2025, 4, 14), 3, 1, 1, 2, 2)]


def _history(rows):
    """Profile periods of ``rows``, replayed one instant after the other."""
    seen = defaultdict(dict)
    for r in rows:
        for name in (*users.PROFILE, "source") if r.user_id else ():
            value = r[name]
            if value is not None:
                instants = seen[r.user_id, name]
                instants[r.time] = max(instants.get(r.time, value), value)
    out = []
    for (user, name), instants in seen.items():
        runs = []
        for time, value in sorted(instants.items()):
            if not runs or runs[-1][0] != str(value):
                runs.append((str(value), time))
        ends = [start for _, start in runs[1:]] + [None]
        out += [(user, name, value, start, end) for (value, start), end in zip(runs, ends)]
    return sorted(out, key=repr)


def test_profile_history_returning_and_simultaneous_values(spark):
    feed = [dict(user_id=1, time=day(3, 3, 9, minute), city=city, age=age) for minute, city, age in (
        (0, "A", 9), (1, None, 9), (2, "B", 9), (2, "a", 10), (3, "A", None), (4, "A", 10))]
    got = users.profile_history(activity(spark, feed, [dict(user_id=1, time=day(3, 4), city="A", age=10)]))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted([
        (1, "city", "A", day(3, 3, 9, 0), day(3, 3, 9, 2)), (1, "city", "a", day(3, 3, 9, 2), day(3, 3, 9, 3)),
        (1, "city", "A", day(3, 3, 9, 3), None),
        (1, "age", "9", day(3, 3, 9, 0), day(3, 3, 9, 2)), (1, "age", "10", day(3, 3, 9, 2), None)], key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_profile_history_equals_replay(spark, data_root, folder):
    logs = load_activity(spark, f"{data_root}/{folder}")
    got = users.profile_history(logs)
    assert got.columns == ["user_id", "attribute", "value", "valid_from", "valid_to"]
    assert sorted(map(tuple, got.collect()), key=repr) == _history(logs.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_contact_suggestions_equal_brute_force(spark, data_root, folder):
    logs = load_activity(spark, f"{data_root}/{folder}")
    contacts = defaultdict(set)
    for r in messaging.messages(logs).collect():
        if r.receiver_id is not None and r.user_id != r.receiver_id and not {r.user_id, r.receiver_id} & {0, 5}:
            contacts[r.user_id].add(r.receiver_id)
            contacts[r.receiver_id].add(r.user_id)
    expected = []
    for user, known in contacts.items():
        shared = Counter(other for via in known for other in contacts[via] if other != user and other not in known)
        best = sorted(shared.items(), key=lambda item: (-item[1], item[0]))[:10]
        expected += [(user, rank, other, count) for rank, (other, count) in enumerate(best, 1)]
    got = messaging.contact_suggestions(logs, block=3)
    assert sorted(map(tuple, got.collect())) == sorted(expected)
