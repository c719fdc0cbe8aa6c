"""Periods, replies, profiles over time, survival, bounds, paths, cores and shared likes, on rows made up for the tests."""

import datetime as dt
import itertools
import random
import uuid
from collections import Counter, defaultdict

import numpy as np
import pytest

from feedlens.operators import bounds, demographics, paths, periods, recommendations, replies, survival, trend
from feedlens.sources.activity import load_activity, stack_logs
from feedlens.sources.logs import USERS_SCHEMA
from fixtures import frames

T = dt.datetime
MONDAY = T(2024, 1, 1)


def view(user, post, time, action="view", gender=0, age=19, country="A", city="X", os="iOS", source="ads"):
    return user, post, action, time, gender, age, country, city, os, source


def message(user, receiver, time, gender=0, age=19, country="A", city="X", os="iOS", source="ads"):
    return user, receiver, time, source, gender, age, country, city, os


def at(**after):
    return MONDAY + dt.timedelta(**after)


def stored(spark, feed, messages):
    return stack_logs(*frames(spark, feed, messages))


def test_periods_from_summaries_and_a_date_stored_again(spark):
    """Users 1 and 40,000 on three dates; then the second date is delivered anew with another user."""
    table = f"periods_{uuid.uuid4().hex[:8]}"
    periods.store_summaries(stored(spark, [view(1, 7, at()), view(0, 8, at(days=1)), view(40_000, 7, at(days=2)), view(1, 9, at(days=2))],
                                   [message(1, 2, at(days=1)), message(1, 2, at(days=1))]), table)

    def answers():
        found = {(r.date_from.day, r.date_to.day): tuple(r)[2:] for r in periods.audience_by_period(spark, table, "2024-01-01", "2024-01-04").collect()}
        for (first, last), counts in found.items():
            assert tuple(periods.period_counts(spark, table, f"2024-01-0{first}", f"2024-01-0{last}").first()) == counts
        return found

    assert answers() == {(1, 1): (1, 1, 0, 1), (1, 2): (1, 1, 1, 2), (1, 3): (2, 2, 1, 3), (1, 4): (2, 2, 1, 3), (2, 2): (1, 0, 1, 1),
                         (2, 3): (2, 2, 1, 3), (2, 4): (2, 2, 1, 3), (3, 3): (2, 2, 0, 2), (3, 4): (2, 2, 0, 2), (4, 4): (0, 0, 0, 0)}
    periods.store_summaries(stored(spark, [view(3, 9, at(days=1))], []), table)
    again = answers()
    assert (again[1, 1], again[2, 2], again[3, 3], again[1, 3]) == ((1, 1, 0, 1), (1, 1, 0, 1), (2, 2, 0, 2), (3, 3, 0, 2))


def test_replies(spark):
    """Two messages get one answer, one at the same time is none, an answer counts after the week, one never comes."""
    sent = [message(1, 2, at()), message(1, 2, at(seconds=50)), message(2, 1, at(seconds=60.9)), message(3, 4, at(hours=1)), message(4, 3, at(hours=1)),
            message(4, 3, at(days=8)), message(5, 5, at()), message(5, None, at()), message(3, 4, at(days=20))]
    found = [tuple(r) for r in replies.reply_times(stored(spark, [], sent), "2024-01-18").collect()]
    day = 86_400
    assert found == [(MONDAY.date(), 5, 3, 60, 8 * day - 3600), (at(days=7).date(), 1, 0, None, None)]


def test_profiles_valid_at_the_time(spark):
    """A move on Wednesday, an age sent late, a city never sent; user 0 does not count."""
    feed = [view(1, 1, at(hours=1), age=None, city=None), view(1, 1, at(hours=1, minutes=1), age=21, city=None),
            view(1, 1, at(days=2), country="B", age=None, city=None), view(1, 1, at(days=2, minutes=5), country=None, age=None, city=None),
            view(0, 1, at()), view(2, 1, at(days=2), age=45, city="Y"), view(2, 1, at(days=2), age=46, city="Z")]
    found = {(r.dimension, r.category): (r.actions, r.users, r.share) for r in trend.demographic_trend(stored(spark, feed, []), "2024-01-10").collect()}
    assert found == {("gender", "male"): (6, 2, 1.0), ("age", "20-24"): (4, 1, 0.5), ("age", "40+"): (2, 1, 0.5), ("os", "iOS"): (6, 2, 1.0),
                     ("country", "A"): (4, 2, 1.0), ("country", "B"): (2, 1, 0.5), ("city", None): (4, 1, 0.5), ("city", "Z"): (2, 1, 0.5)}


def test_city_spellings_are_merged(spark):
    rows = [view(1, 1, at(), city=c) for c in ("Bonn", " bonn", "BONN ", "BONN", None)] + [view(2, 1, at(), city="Bonn", country=None), view(0, 1, at(), city="Bönn")]
    found = {(r.country, r.city): tuple(r)[2:] for r in demographics.city_names(stored(spark, rows, [])).collect()}
    assert found == {("A", "BONN"): (4, 4, 1), (None, "Bonn"): (1, 1, 1), ("A", "Bönn"): (1, 1, 1)}


def test_survival_worked_out_by_hand(spark):
    """Four ads users leave after 0, 2 and 2 days, one stays; the organic ones leave after 1 day and stay."""
    users = spark.createDataFrame([(i, at(hours=i), "ads" if i < 4 else "organic") for i in range(6)] + [(9, at(), None), (10, T(2023, 1, 1), "ads")], USERS_SCHEMA)
    stays = {1: 2, 2: 2, 3: 29, 4: 1, 5: 28}
    feed = [view(u, 1, at(days=d, hours=12)) for u, d in stays.items()] + [view(0, 1, T(2023, 12, 30))]
    rows = survival.signup_survival(users, stored(spark, feed, []), "2024-01-01", "2024-01-31").collect()
    curve = {(r.source, r.day): (r.at_risk, r.left_users, round(r.survival, 9)) for r in rows}
    assert len(rows) == 30 + 29 and len({r.log_rank for r in rows}) == 1
    assert [curve["ads", d] for d in (0, 1, 2, 3, 29)] == [(4, 1, 0.75), (3, 0, 0.75), (3, 2, 0.25), (1, 0, 0.25), (1, 0, 0.25)]
    assert [curve["organic", d] for d in (0, 1, 2)] == [(2, 0, 1.0), (2, 1, 0.5), (1, 0, 0.5)]
    # Days 0, 1 and 2 with 1, 1 and 2 leaving of 6, 5 and 4, of whom 4, 3 and 3 came by ads.
    expected = 4 / 6 + 3 / 5 + 2 * 3 / 4
    variance = 4 / 6 * 2 / 6 + 3 / 5 * 2 / 5 + 2 * 3 / 4 * 1 / 4 * 2 / 3
    assert rows[0].log_rank == pytest.approx((3 - expected) ** 2 / variance)


def test_bounds_equal_redrawing_users_one_by_one(spark):
    draw = random.Random(1)
    days = {u: [0, *(d for d in range(1, 21) if draw.random() < 0.4 / d)] for u in range(400)}
    rows = [view(u, 1, at(days=d)) for u, active in days.items() for d in active]
    activity = stored(spark, rows, [])
    found = {r.n_days: r for r in bounds.retention_bounds(activity, "2024-01-22").collect()}
    active = np.array([[d in active for d in range(21)] for active in days.values()])
    redrawn = np.array([active[np.random.default_rng(i).integers(0, 400, 400)].mean(axis=0) for i in range(4_000)])
    for n in (1, 2, 3):
        low, high = np.percentile(redrawn[:, n], [2.5, 97.5])
        assert abs(found[n].low - low) < 0.1 * (high - low) and abs(found[n].high - high) < 0.1 * (high - low)
    assert found[0].low == found[0].high == 1
    again = bounds.retention_bounds(activity.repartition(7), "2024-01-22").collect()
    assert {r.n_days: r for r in again} == found


def test_bounds_cover_the_true_rate(spark):
    """Of 60 audiences whose users come back with probability 0.3, about 95% have bounds around 0.3."""
    draw, covered = random.Random(5), 0
    for _ in range(60):
        back = sum(draw.random() < 0.3 for _ in range(300))
        patterns = spark.createDataFrame([("ads", 20, [0, 1], back), ("ads", 20, [0], 300 - back)],
                                         "source string, reach int, offsets array<int>, users long").coalesce(1)
        rates = [r.rate for r in bounds.redrawn_rates(patterns, 500).where("n_days = 1").collect()]
        low, high = np.percentile(rates, [2.5, 97.5])
        covered += low <= 0.3 <= high
    assert covered >= 52


def test_paths_equal_counting_all_subsequences(spark):
    draw, feed, sent, sessions = random.Random(3), [], [], []
    for user in range(1, 60):
        time = at(minutes=user)
        for _ in range(draw.randint(1, 3)):
            steps = []
            for _ in range(draw.choice([1, 2, 4, 9, 40])):
                time += dt.timedelta(seconds=draw.randint(1, 1_800))
                step = draw.choice(["view", "view", "like", "message"])
                steps.append(step)
                (sent.append(message(user, 1, time)) if step == "message" else feed.append(view(user, 1, time, step)))
            sessions.append(steps)
            time += dt.timedelta(seconds=1_801)
    contained = Counter(p for steps in sessions for n in range(2, 6) for p in itertools.product(["view", "like", "message"], repeat=n)
                        if all(step in it for it in [iter(steps)] for step in p))
    found = {r.path: (r.steps, r.sessions, r.share) for r in paths.common_paths(stored(spark, feed + feed[:50], sent), per_mille=200).collect()}
    assert found == {" > ".join(p): (len(p), n, n / len(sessions)) for p, n in contained.items() if n * 5 >= len(sessions)}


def test_recommendations_are_the_first_unseen_posts(spark, monkeypatch):
    """Against a walk down the ranking, also for a user who has seen nearly everything and beyond the broadcast part."""
    monkeypatch.setattr(recommendations, "TOP", 20)
    draw = random.Random(8)
    rows = [view(u, draw.randint(1, 60), at(seconds=draw.randint(0, 800_000))) for u in range(40) for _ in range(draw.randint(1, 50))]
    rows += [view(77, p, at()) for p in range(1, 56)] + [view(1, 99, at(days=11))]
    activity = stored(spark, rows, [])
    seen = defaultdict(dict)
    for user, post, _, time, *_ in rows[:-1]:
        seen[user][post] = max(time, seen[user].get(post, time))
    reached = defaultdict(int)
    for posts in seen.values():
        for post, time in posts.items():
            hours = int((at(days=10) - time).total_seconds()) / 3600
            reached[post] += round(2 ** (-hours / recommendations.HALF_LIFE_HOURS) * 2**30)
    ranking = sorted(reached, key=lambda p: (-reached[p], p))
    expected = {(u, i + 1, p) for u in seen if u for i, p in enumerate([p for p in ranking if p not in seen[u]][:10])}
    assert {tuple(r) for r in recommendations.post_recommendations(activity, "2024-01-11").collect()} == expected


def test_recommendations_beat_the_most_popular_posts(spark, data_root):
    """Hits on the four days after the report date, against the week's most opened posts that a user has not seen."""
    activity = load_activity(spark, f"{data_root}/sf0.01").where("service = 'feed' AND post_id IS NOT NULL AND user_id <> 0")
    seen, later, week = defaultdict(set), defaultdict(set), Counter()
    for user, post, date in activity.select("user_id", "post_id", "event_date").distinct().collect():
        (seen if date < dt.date(2025, 4, 24) else later)[user].add(post)
    for r in activity.where("event_date BETWEEN '2025-04-17' AND '2025-04-23'").groupBy("post_id").agg({"user_id": "approx_count_distinct"}).collect():
        week[r[0]] = r[1]
    popular = sorted(week, key=lambda p: (-week[p], p))
    usual = sum(p in later[u] for u in seen for p in list(itertools.islice((p for p in popular if p not in seen[u]), 10)))
    found = recommendations.post_recommendations(activity, "2025-04-24").collect()
    assert sum(r.post_id in later[r.user_id] for r in found) > 1.5 * usual


def test_trend_shuffles_the_log_once_per_step(spark):
    plan = trend.demographic_trend(stored(spark, [view(1, 1, at())], []), "2024-01-10")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 10
