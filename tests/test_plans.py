"""Physical plans: date bounds reach the scan, no join of raw events, no Python in any plan."""

import pytest

from feedlens.plans import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir(spark, data_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("job", [jobs.audience_overlap_job, jobs.weekly_actions_job,
                                 jobs.weekly_active_posts_job, jobs.retention_ads_job,
                                 jobs.weekly_new_users_job])
def test_date_bound_reaches_scan(spark, data_dir, job):
    plan = _plan(job(spark, data_dir))
    assert "PushedFilters: [" in plan and "LessThan(time," in plan


def test_overlap_has_no_join(spark, data_dir):
    plan = _plan(jobs.audience_overlap_job(spark, data_dir))
    assert "Join" not in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.weekly_actions_job(spark, data_dir))
    assert "ReadSchema: struct<user_id:bigint,time:timestamp_ntz>" in plan


@pytest.mark.parametrize("name", [n for n in dir(jobs) if n.endswith("_job")
                                  and not n.startswith(("message_", "churn", "user_activity",
                                                        "segment", "weekly_actions_forecast",
                                                        "late_"))])
def test_no_python_in_plans(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir))
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_top_posts_limits_before_shuffle(spark, data_dir):
    plan = _plan(jobs.top_posts_weekly_job(spark, data_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("job", [jobs.retention_ads_job, jobs.user_sessions_job, jobs.demographic_cube_job,
                                 jobs.post_engagement_job, jobs.messages_sent_received_job,
                                 jobs.user_first_last_seen_job])
def test_rows_combine_before_the_first_shuffle(spark, data_dir, job):
    plan = _plan(job(spark, data_dir))
    scan_side = plan.split("Exchange hashpartitioning")[-1]
    assert "partial_" in scan_side or "HashAggregate(keys=" in scan_side


def test_no_expand_for_distinct_counts(spark, data_dir):
    for job in (jobs.post_engagement_job, jobs.profile_changes_job, jobs.weekly_message_flow_job,
                jobs.user_first_last_seen_job):
        assert "Expand" not in _plan(job(spark, data_dir))


@pytest.mark.parametrize("job", [jobs.weekly_message_flow_job, jobs.growth_accounting_job, jobs.stickiness_job])
def test_each_log_is_read_at_most_once(spark, data_dir, job):
    plan = _plan(job(spark, data_dir))
    for log in ("feed_actions", "message_actions"):
        assert plan.count(f"{log}.parquet") <= 1


def test_latest_profile_combines_rows_without_sorting_them(spark, data_dir):
    scan_side = _plan(jobs.user_latest_profile_job(spark, data_dir)).split("Exchange hashpartitioning")[-1]
    assert "HashAggregate" in scan_side and "Sort" not in scan_side


@pytest.mark.parametrize("job", [jobs.duplicate_events_job, jobs.dedup_activity_job])
def test_copies_are_looked_for_after_the_shuffle(spark, data_dir, job):
    scan_side = _plan(job(spark, data_dir)).split("Exchange hashpartitioning")[-1]
    assert "FileScan" in scan_side and "Aggregate" not in scan_side
