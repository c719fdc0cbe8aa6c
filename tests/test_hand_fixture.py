"""The report's metrics on a thirteen-row hand fixture with results worked out by hand."""

import datetime as dt

import pytest

from feedlens.operators import audience, demographics, growth, retention
from feedlens.sources.activity import stack_logs

from fixtures import HAND_AS_OF, HAND_FEED, HAND_MESSAGES, frames

D = dt.date


@pytest.fixture(scope="module")
def activity(spark):
    feed, messages = frames(spark, HAND_FEED, HAND_MESSAGES)
    return stack_logs(feed, messages).cache()


def test_audience_overlap(activity):
    row = audience.audience_overlap(activity, HAND_AS_OF).collect()
    assert [tuple(r) for r in row] == [(1, 2, 1, 4, D(2024, 1, 22))]


def test_audience_summary_labels(activity):
    rows = audience.audience_summary(audience.audience_overlap(activity, HAND_AS_OF)).collect()
    assert [r.segment for r in rows] == ["both_services", "only_feed", "only_messages", "all_users"]
    assert [r.share_label for r in rows] == ["25%", "50%", "25.0%", None]
    assert [r.share for r in rows] == [0.25, 0.5, 0.25, None]
    assert {r.date_label for r in rows} == {"22.01.2024"}
    assert [r.users_label for r in rows] == ["1", "2", "1", "4"]


def test_demographic_cube(activity):
    cube = demographics.demographic_cube(activity).collect()
    assert len(cube) == 7
    assert all(r.users == 1 for r in cube)
    two_profiles = [r for r in cube if r.city == "Y"]
    assert sorted(r.os for r in two_profiles) == ["Android", "iOS"]


def test_demographic_breakdown(activity):
    rows = {(r.dimension, r.category): (r.users, r.share_label)
            for r in demographics.demographic_breakdown(demographics.demographic_cube(activity)).collect()}
    assert rows[("gender", "female")] == (4, "57%")
    assert rows[("gender", "male")] == (3, "43%")
    assert rows[("os", "Android")] == (3, "43%")
    assert rows[("os", "iOS")] == (4, "57%")
    assert rows[("age", "20-24")][0] == 2
    assert sorted(k[1] for k in rows if k[0] == "age") == ["0-19", "20-24", "25-29", "30-34", "35-39", "40+"]


def test_top_locations(activity):
    cube = demographics.demographic_cube(activity)
    assert [tuple(r) for r in demographics.top_countries(cube).collect()] == [("B", 4), ("A", 3)]
    assert [tuple(r) for r in demographics.top_cities(cube).collect()] == [("Z", 3), ("X", 2), ("Y", 2)]
    assert [r.city for r in demographics.top_cities(cube, 2).collect()] == ["Z", "X"]


def test_weekly_new_users(activity):
    rows = [tuple(r) for r in growth.weekly_new_users(activity, HAND_AS_OF).collect()]
    assert rows == [(D(2024, 1, 1), "ads", 2), (D(2024, 1, 1), "organic", 1),
                    (D(2024, 1, 8), "organic", 1), (D(2024, 1, 15), "organic", 1)]


def test_retention(activity):
    rows = {(r.source, r.start_date, r.n_days): (r.users, r.cohort_size, r.rr)
            for r in retention.cohort_retention(activity, HAND_AS_OF).collect()}
    assert rows[("ads", D(2024, 1, 3), 0)] == (2, 2, 1.0)
    assert rows[("ads", D(2024, 1, 3), 1)] == (3, 2, 1.5)
    organic = sorted(k[1:] for k in rows if k[0] == "organic")
    assert organic == [(D(2024, 1, 7), 0), (D(2024, 1, 8), 0), (D(2024, 1, 21), 0),
                       (D(2024, 1, 21), 2), (D(2024, 1, 22), 0)]


def test_retention_matrix(activity):
    matrix = retention.retention_matrix(retention.cohort_retention(activity, HAND_AS_OF)).collect()
    assert len(matrix) == 5
    cells = sum(1 for r in matrix for n in range(21) if r[f"d{n}"] is not None)
    assert cells == 7
    row = [r for r in matrix if r.source == "organic" and r.start_date == D(2024, 1, 21)][0]
    assert (row.d0, row.d1, row.d2) == (1.0, None, 1.0)
    assert row.cohort_label == "21.01.2024"


def test_weekly_actions_and_posts(activity):
    actions = [tuple(r) for r in growth.weekly_actions(activity, HAND_AS_OF).collect()]
    assert actions == [(D(2024, 1, 1), 8, "0.0"), (D(2024, 1, 8), 1, "0.0"), (D(2024, 1, 15), 1, "0.0")]
    posts = [tuple(r) for r in growth.weekly_active_posts(activity, HAND_AS_OF).collect()]
    assert posts == [(D(2024, 1, 1), 3), (D(2024, 1, 8), 1)]
