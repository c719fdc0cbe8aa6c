"""Properties every report must have, checked on the tables with nulls and repeated keys."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens.functions.dates import monday_of
from feedlens.operators import audience, demographics, growth, retention
from feedlens.plans import jobs
from feedlens.sources.activity import load_activity


def rows(df):
    return sorted(df.collect(), key=repr)

AS_OF = jobs.DEFAULT_REPORT_DATE


@pytest.fixture(scope="module")
def activity(spark, data_root):
    return load_activity(spark, f"{data_root}/odd")


def test_segments_sum_to_total(activity):
    row = audience.audience_overlap(activity, AS_OF).first()
    assert row.both_services + row.only_feed + row.only_messages == row.all_users
    assert row.max_date < AS_OF


def test_retention_shape(activity):
    rows = retention.cohort_retention(activity, AS_OF).collect()
    assert rows
    assert all(0 <= r.n_days <= 20 for r in rows)
    assert all(r.rr == 1.0 for r in rows if r.n_days == 0)
    first, last = AS_OF - dt.timedelta(days=21), AS_OF - dt.timedelta(days=1)
    assert all(first <= r.start_date <= last for r in rows)
    assert all(r.start_date + dt.timedelta(days=r.n_days) <= last for r in rows)


def test_weeks_are_complete_mondays(activity):
    limit = monday_of(AS_OF)
    for df, col in ((growth.weekly_actions(activity, AS_OF), "event_week"),
                    (growth.weekly_active_posts(activity, AS_OF), "event_week"),
                    (growth.weekly_new_users(activity, AS_OF), "reg_week")):
        for r in df.collect():
            assert r[col].weekday() == 0 and r[col] < limit


def test_breakdown_dimensions_sum_to_cube_total(activity):
    cube = demographics.demographic_cube(activity)
    total = cube.agg(F.sum("users")).first()[0]
    known_os = cube.where(F.col("os").isNotNull()).agg(F.sum("users")).first()[0]
    sums = {r.dimension: r.total for r in demographics.demographic_breakdown(cube)
            .groupBy("dimension").agg(F.sum("users").alias("total")).collect()}
    assert sums == {"gender": total, "age": total, "os": known_os}


def test_partitioning_changes_nothing(spark, activity):
    before = rows(growth.weekly_new_users(activity, AS_OF))
    shuffled = activity.repartition(7, "city").sortWithinPartitions(F.rand(3))
    assert rows(growth.weekly_new_users(shuffled, AS_OF)) == before
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert rows(growth.weekly_new_users(activity, AS_OF)) == before
        assert audience.audience_overlap(shuffled, AS_OF).collect() == \
            audience.audience_overlap(activity, AS_OF).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_duplicated_events_double_actions_only(activity):
    twice = activity.unionByName(activity)
    once_actions = {r.event_week: r.actions for r in growth.weekly_actions(activity, AS_OF).collect()}
    twice_actions = {r.event_week: r.actions for r in growth.weekly_actions(twice, AS_OF).collect()}
    assert twice_actions == {k: 2 * v for k, v in once_actions.items()}
    assert rows(growth.weekly_active_posts(twice, AS_OF)) == \
        rows(growth.weekly_active_posts(activity, AS_OF))
    assert rows(retention.cohort_retention(twice, AS_OF)) == \
        rows(retention.cohort_retention(activity, AS_OF))
    assert rows(demographics.demographic_cube(twice)) == \
        rows(demographics.demographic_cube(activity))


def test_latest_profile_comes_from_a_latest_row(spark, data_root):
    import pandas as pd
    import pyarrow.parquet as pq

    data_dir = f"{data_root}/odd"
    cols = ["user_id", "time", "gender", "age", "os", "country", "city", "source"]
    rows = pd.concat([pq.read_table(f"{data_dir}/{t}.parquet", columns=cols).to_pandas()
                      for t in ("feed_actions", "message_actions")]).dropna(subset=["user_id", "time"])
    last = rows.groupby("user_id")["time"].max()
    candidates = {}
    for r in rows.itertuples(index=False):
        if r.time == last[r.user_id]:
            key = tuple(None if pd.isna(v) else v for v in (r.gender, r.age, r.os, r.country, r.city, r.source))
            candidates.setdefault(int(r.user_id), set()).add(key)
    got = jobs.user_latest_profile_job(spark, data_dir).collect()
    assert len(got) == len(last)
    for r in got:
        assert pd.Timestamp(r.last_time) == last[r.user_id]
        assert (r.gender, r.age, r.os, r.country, r.city, r.source) in candidates[r.user_id]
