"""Bursts, cubes per service, pooled retention and segment profiles against small cases and plain Python."""

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from feedlens.operators import growth, retention
from feedlens.plans import jobs
from feedlens.sources.activity import stack_logs

from fixtures import frames


def test_bursts_need_more_than_a_few_users(spark):
    # Made-up sign-ups: ads bring 4 users a day and once 13, organic traffic starts again after quiet days.
    new = {("ads", day): 4 for day in range(1, 9)} | {("ads", 6): 13, ("organic", 1): 1, ("organic", 7): 1, ("organic", 8): 12}
    rows, user = [], 100
    for (source, day), n in new.items():
        for user in range(user + 1, user + 1 + n):
            rows.append((user, 1, "view", dt.datetime(2024, 1, day, 9), 0, 30, "A", "X", "iOS", source))
    found = growth.acquisition_bursts(stack_logs(*frames(spark, rows, [])), "2024-01-09").collect()
    assert len(found) == 16
    assert {(r.source, r.reg_date.day, r.baseline) for r in found if r.burst} == {("ads", 6, 4.0), ("organic", 8, 0.0)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_cube_by_service_counts_users_once_per_cell(spark, data_root, scale):
    def band(age):
        return "40+" if age is None or age >= 40 else "0-19" if age < 20 else f"{age // 5 * 5}-{age // 5 * 5 + 4}"

    cells = defaultdict(set)
    for service, log in (("feed", "feed_actions"), ("messages", "message_actions")):
        for r in pq.read_table(f"{data_root}/{scale}/{log}.parquet").to_pylist():
            if r["user_id"] is not None and r["time"] is not None:
                gender = "male" if r["gender"] == 0 else "female"
                cells[service, band(r["age"]), gender, r["os"], r["country"], r["city"]].add(r["user_id"])
    got = {tuple(r)[:-1]: r.users for r in jobs.demographic_cube_by_service_job(spark, f"{data_root}/{scale}").collect()}
    assert got == {cell: len(users) for cell, users in cells.items()}


def test_retention_curve_pools_cohorts_that_could_be_seen(spark):
    # Of the window that ends on the 23rd, the cohort of the 22nd can be seen for one day, that of the 20th for three.
    rows = [("ads", dt.date(2024, 1, 20), 0, 10, 10), ("ads", dt.date(2024, 1, 20), 1, 5, 10), ("ads", dt.date(2024, 1, 20), 3, 2, 10),
            ("ads", dt.date(2024, 1, 22), 0, 30, 30), ("organic", dt.date(2024, 1, 23), 0, 4, 4)]
    table = spark.createDataFrame(rows, "source string, start_date date, n_days int, users bigint, cohort_size bigint")
    assert [tuple(r) for r in retention.retention_curve(table, "2024-01-24").collect()] == [
        ("ads", 0, 40, 40, 1.0), ("ads", 1, 5, 40, 0.125), ("ads", 3, 2, 10, 0.2), ("organic", 0, 4, 4, 1.0)]
