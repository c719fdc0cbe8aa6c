"""Every metric with a SQL statement of its result, checked against DuckDB on the same files.

The SQL is written in the literal shape of the metric's definition (joins,
unions, distinct counts), independently of the Spark plan, and runs on the
smallest scale and on the copy of the tables with nulls, repeated rows and
repeated keys.
"""

import math

import duckdb
import pytest

from feedlens.operators import audience, demographics, engagement, growth, retention, sessions, users
from feedlens.operators import messaging, periods, replies, survival, trend
from feedlens.plans import jobs, runs
from feedlens.sources import activity as loading
from feedlens.streaming import metrics as stream_metrics

AS_OF = jobs.DEFAULT_REPORT_DATE.isoformat()

CASES = {
    "audience_overlap_series": (jobs.audience_overlap_series_job, audience.AUDIENCE_OVERLAP_SERIES_SQL),
    "daily_active_users": (jobs.daily_active_users_job, audience.DAILY_ACTIVE_USERS_SQL),
    "rolling_weekly_active_users": (jobs.rolling_weekly_active_users_job,
                                    audience.ROLLING_WEEKLY_ACTIVE_USERS_SQL),
    "stickiness": (jobs.stickiness_job, audience.STICKINESS_SQL),
    "demographic_unique_users": (jobs.demographic_unique_users_job,
                                 demographics.DEMOGRAPHIC_UNIQUE_USERS_SQL),
    "weekly_active_posts": (jobs.weekly_active_posts_job, growth.WEEKLY_ACTIVE_POSTS_SQL),
    "weekly_actions_by_service": (jobs.weekly_actions_by_service_job, growth.WEEKLY_ACTIONS_BY_SERVICE_SQL),
    "weekly_actions_by_type": (jobs.weekly_actions_by_type_job, growth.WEEKLY_ACTIONS_BY_TYPE_SQL),
    "daily_actions": (jobs.daily_actions_job, growth.DAILY_ACTIONS_SQL),
    "hourly_activity": (jobs.hourly_activity_job, growth.HOURLY_ACTIVITY_SQL),
    "daily_new_users": (jobs.daily_new_users_job, growth.DAILY_NEW_USERS_SQL),
    "growth_accounting": (jobs.growth_accounting_job, growth.GROWTH_ACCOUNTING_SQL),
    "acquisition_bursts": (jobs.acquisition_bursts_job, growth.ACQUISITION_BURSTS_SQL),
    "post_engagement": (jobs.post_engagement_job, engagement.POST_ENGAGEMENT_SQL),
    "top_posts_weekly": (jobs.top_posts_weekly_job, engagement.TOP_POSTS_WEEKLY_SQL),
    "top_active_users": (jobs.top_active_users_job, users.TOP_ACTIVE_USERS_SQL),
    "user_first_last_seen": (jobs.user_first_last_seen_job, users.USER_FIRST_LAST_SEEN_SQL),
    "profile_changes": (jobs.profile_changes_job, users.PROFILE_CHANGES_SQL),
    "events_per_user_quantiles": (jobs.events_per_user_quantiles_job, users.EVENTS_PER_USER_QUANTILES_SQL),
    "user_sessions": (jobs.user_sessions_job, sessions.USER_SESSIONS_SQL),
    "messages_sent_received": (jobs.messages_sent_received_job, messaging.MESSAGES_SENT_RECEIVED_SQL),
    "top_message_receivers": (jobs.top_message_receivers_job, messaging.TOP_MESSAGE_RECEIVERS_SQL),
    "activity_rejects": (jobs.activity_rejects_job, loading.ACTIVITY_REJECTS_SQL),
    "duplicate_events": (jobs.duplicate_events_job, loading.DUPLICATE_EVENTS_SQL),
    "report_run_status": (runs.report_run_status_job, runs.REPORT_RUN_STATUS_SQL),
    "weekly_message_flow": (jobs.weekly_message_flow_job, messaging.WEEKLY_MESSAGE_FLOW_SQL),
    "weekly_like_rate": (jobs.weekly_like_rate_job, growth.WEEKLY_LIKE_RATE_SQL),
    "weekly_new_users_by_service": (jobs.weekly_new_users_by_service_job,
                                    growth.WEEKLY_NEW_USERS_BY_SERVICE_SQL),
    "audience_by_period": (jobs.audience_by_period_job, periods.AUDIENCE_BY_PERIOD_SQL),
    "reply_times": (jobs.reply_times_job, replies.REPLY_TIMES_SQL),
    "city_names": (jobs.city_names_job, demographics.CITY_NAMES_SQL),
    "demographic_trend": (jobs.demographic_trend_job, trend.DEMOGRAPHIC_TREND_SQL),
    "signup_survival": (jobs.signup_survival_job, survival.SIGNUP_SURVIVAL_SQL),
    "weekly_active_users": (jobs.weekly_active_users_job, audience.WEEKLY_ACTIVE_USERS_SQL),
    "weekly_cohort_retention": (jobs.weekly_cohort_retention_job, retention.WEEKLY_COHORT_RETENTION_SQL),
}

STREAM_CASES = {
    "stream_weekly_actions": (stream_metrics.weekly_actions_stream,
                              stream_metrics.WEEKLY_ACTIONS_ALL_WEEKS_SQL),
    "stream_daily_active_users": (stream_metrics.daily_active_users_stream,
                                  audience.DAILY_ACTIVE_USERS_SQL),
    "stream_first_message": (stream_metrics.first_message_stream, stream_metrics.FIRST_MESSAGE_SQL),
    "stream_new_users": (stream_metrics.new_users_stream, stream_metrics.NEW_USERS_ALL_DATES_SQL),
    "stream_user_sessions": (stream_metrics.user_sessions_stream, sessions.USER_SESSIONS_SQL),
    "stream_post_engagement": (stream_metrics.post_engagement_stream,
                               stream_metrics.POST_ENGAGEMENT_RUNNING_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def _duck(data_dir, sql):
    con = duckdb.connect()
    for t in ("feed_actions", "message_actions", "report_runs", "users"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    cur = con.execute(sql.replace("{as_of}", AS_OF))
    return [d[0] for d in cur.description], _rows(cur.fetchall())


def _check(df, data_dir, sql):
    cols, expected = _duck(data_dir, sql)
    assert df.columns == cols
    assert _rows(df.collect()) == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, scale, name):
    job, sql = CASES[name]
    data_dir = f"{data_root}/{scale}"
    _check(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("name", sorted(STREAM_CASES))
def test_stream_matches_sql(spark, data_root, scratch, name):
    job, sql = STREAM_CASES[name]
    data_dir = f"{data_root}/odd"
    out = f"{scratch}/oracle-{name}"
    _check(job(spark, data_dir, f"{out}/table", f"{out}/checkpoint"), data_dir, sql)
