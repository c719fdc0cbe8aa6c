"""Runnable jobs: each takes a session and the folder holding the logs.

Every job reads ``feed_actions``, ``message_actions`` (and ``report_runs``
where needed) from ``data_dir`` as Parquet and returns a lazy DataFrame.  The
report date comes from the session setting ``feedlens.report.asOf``
(``YYYY-MM-DD``); when it is unset the jobs use ``DEFAULT_REPORT_DATE``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from feedlens.functions.dates import as_date
from feedlens.operators import (
    approx, audience, bounds, cores, corrections, demographics, engagement, growth, likes, messaging, paths, periods, quality,
    recommendations, replies, retention, sessions, survival, trend, users)
from feedlens.sources.activity import (
    activity_days, activity_rejects, dedup_activity, duplicate_events, load_activity, read_activity, store_activity)
from feedlens.sources.erasure import erase_deleted_accounts
from feedlens.sources.logs import read_feed, read_messages, read_posts, read_report_runs, read_users

AS_OF_CONF = "feedlens.report.asOf"
ACTIVITY_TABLE_CONF = "feedlens.activity.table"
AUDIENCE_TABLE_CONF = "feedlens.audience.table"
# First date of the logs, from which periods and sign-ups are counted.
FIRST_DATE = dt.date(2025, 3, 3)
# Report date used when the session names none.
DEFAULT_REPORT_DATE = dt.date(2025, 4, 24)


def report_date(spark: SparkSession) -> dt.date:
    """The report date: the session setting ``feedlens.report.asOf`` or ``DEFAULT_REPORT_DATE``."""
    value = spark.conf.get(AS_OF_CONF, None)
    return as_date(value) if value else DEFAULT_REPORT_DATE


def input_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The named activity table that ``feedlens.activity.table`` sets, otherwise the logs in ``data_dir``."""
    table = spark.conf.get(ACTIVITY_TABLE_CONF, None)
    return read_activity(spark, table) if table else load_activity(spark, data_dir)


# Loading and data quality

def load_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both logs with their fixed schemas and return the activity table."""
    return load_activity(spark, data_dir)


def store_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logs into the named activity table, date by date, and return its rows and users per day."""
    table = spark.conf.get(ACTIVITY_TABLE_CONF, "feedlens_activity")
    store_activity(load_activity(spark, data_dir), table)
    return activity_days(read_activity(spark, table))


def activity_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that loading drops, counted per log and reason."""
    return activity_rejects(read_feed(spark, data_dir), read_messages(spark, data_dir))


def dedup_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity table with redelivered copies removed."""
    return dedup_activity(input_activity(spark, data_dir))


def duplicate_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows of each raw log, nulls included; always two rows."""
    return duplicate_events(read_feed(spark, data_dir), read_messages(spark, data_dir))


def late_arrivals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per service and lateness class, with their share and the largest delay in the class."""
    return quality.late_arrivals(quality.stored_positions(spark, data_dir))


def report_corrections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reported day's actions and users as published, and as they are with rows that arrived later."""
    return corrections.report_corrections(quality.stored_positions(spark, data_dir), read_report_runs(spark, data_dir))


def erase_deleted_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove deleted accounts from the named activity table; rows changed per day and service.

    Without a table in ``feedlens.activity.table`` the logs are first loaded into a new one.
    """
    table = spark.conf.get(ACTIVITY_TABLE_CONF, None)
    if not table:
        table = f"activity_{uuid.uuid4().hex[:12]}"
        store_activity(load_activity(spark, data_dir), table)
    return erase_deleted_accounts(table, read_users(spark, data_dir))


# Audience

def audience_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time audience segments through the day before ``as_of``: exactly one row."""
    return audience.audience_overlap(input_activity(spark, data_dir), report_date(spark))


def audience_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily message's figures: each segment's count, share and display labels."""
    return audience.audience_summary(audience_overlap_job(spark, data_dir))


def audience_overlap_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``audience_overlap`` for every date in ``report_dates.as_of``, in one pass over the logs."""
    return audience.audience_overlap_series(input_activity(spark, data_dir),
                                            read_report_runs(spark, data_dir))


def daily_active_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users other than 0 per day: in the feed, the messenger, both and either."""
    return audience.daily_active_users(input_activity(spark, data_dir))


def weekly_active_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users other than 0 per complete week before ``as_of``'s week, per service and overall."""
    return audience.weekly_active_users(input_activity(spark, data_dir), report_date(spark))


def rolling_weekly_active_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every date of the log's span, distinct users active in the ``days`` days ending that date."""
    return audience.rolling_weekly_active_users(input_activity(spark, data_dir))


def stickiness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, weekly and monthly active users per date of the log, and how sticky the app is."""
    return audience.stickiness(input_activity(spark, data_dir))


def audience_by_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users and posts of every period up to the day before ``as_of``.

    The dates' summaries are loaded into the table that ``feedlens.audience.table``
    names, otherwise into a new one, and only that table answers the periods.
    """
    table = spark.conf.get(AUDIENCE_TABLE_CONF, None) or f"daily_audience_{uuid.uuid4().hex[:12]}"
    last = report_date(spark) - dt.timedelta(days=1)
    periods.store_summaries(input_activity(spark, data_dir), table)
    return periods.audience_by_period(spark, table, FIRST_DATE, last)


# Demographics

def city_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city once, under its most frequent spelling."""
    return demographics.city_names(input_activity(spark, data_dir))


def demographic_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions and users per complete week and profile category, by the profile valid at the time."""
    return trend.demographic_trend(input_activity(spark, data_dir), report_date(spark))


def demographic_cube_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per profile cell, user 0 included; null os, country or city is a value of its own."""
    return demographics.demographic_cube(input_activity(spark, data_dir))


def demographic_breakdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and shares by gender, by age band and by OS, summed from the cube."""
    return demographics.demographic_breakdown(demographics.cell_users(input_activity(spark, data_dir)))


def top_countries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen countries with the most users summed over profile cells, ties by name."""
    return demographics.top_countries(demographics.cell_users(input_activity(spark, data_dir)))


def top_cities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen cities with the most users summed over profile cells, cities grouped by name alone."""
    return demographics.top_cities(demographics.cell_users(input_activity(spark, data_dir)))


def demographic_cube_by_service_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The demographic cube computed separately for the feed and for the messenger."""
    return demographics.demographic_cube_by_service(input_activity(spark, data_dir))


def demographic_unique_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per category of each dimension, counting a user once per category."""
    return demographics.demographic_unique_users(input_activity(spark, data_dir))


# Activity and acquisition

def weekly_actions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of both logs per complete week, with the count written in millions (one decimal)."""
    return growth.weekly_actions(input_activity(spark, data_dir), report_date(spark))


def weekly_active_posts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts with any feed event per complete week; a post counts in every week it is active."""
    return growth.weekly_active_posts(input_activity(spark, data_dir), report_date(spark))


def weekly_actions_by_service_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per complete week and service; summed over services it equals ``weekly_actions``."""
    return growth.weekly_actions_by_service(input_activity(spark, data_dir), report_date(spark))


def weekly_actions_by_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, likes and messages per complete week: the feed's action as stored, or ``message``."""
    return growth.weekly_actions_by_type(input_activity(spark, data_dir), report_date(spark))


def weekly_like_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed views, likes and likes per view for each complete week."""
    return growth.weekly_like_rate(input_activity(spark, data_dir), report_date(spark))


def daily_actions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct users other than 0 per day and service, over the whole log."""
    return growth.daily_actions(input_activity(spark, data_dir))


def hourly_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per service, ISO weekday (1 = Monday) and hour of day, times read as stored."""
    return growth.hourly_activity(input_activity(spark, data_dir))


def weekly_new_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-seen (user, source) pairs per complete week and source; a null source is its own channel."""
    return growth.weekly_new_users(input_activity(spark, data_dir), report_date(spark))


def daily_new_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-seen (user, source) pairs per day and source, through the day before ``as_of``."""
    return growth.daily_new_users(input_activity(spark, data_dir), report_date(spark))


def weekly_new_users_by_service_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-seen (user, source) pairs per complete week, source and service, each service on its own."""
    return growth.weekly_new_users_by_service(input_activity(spark, data_dir), report_date(spark))


def acquisition_bursts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a channel brought unusually many new users, such as campaign bursts."""
    return growth.acquisition_bursts(input_activity(spark, data_dir), report_date(spark))


def growth_accounting_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly active users split into new, retained and resurrected, plus churned users."""
    return growth.growth_accounting(input_activity(spark, data_dir), report_date(spark))


# Retention

def retention_ads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention of one channel; the channel name is data, never spliced into SQL."""
    return retention.retention_for(input_activity(spark, data_dir), report_date(spark), "ads")


def retention_organic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention of one channel; the channel name is data, never spliced into SQL."""
    return retention.retention_for(input_activity(spark, data_dir), report_date(spark), "organic")


def retention_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The heatmap's data: one row per (channel, cohort), columns d0..dN with rr or null."""
    both = retention.cohort_retention(input_activity(spark, data_dir), report_date(spark))
    return retention.retention_matrix(both)


def retention_by_service_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention measured separately in the feed and in the messenger, with no channel filter."""
    return retention.retention_by_service(input_activity(spark, data_dir), report_date(spark))


def retention_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average retention by offset per channel, pooling cohorts old enough to reach the offset."""
    as_of = report_date(spark)
    both = retention.cohort_retention(input_activity(spark, data_dir), as_of)
    return retention.retention_curve(both, as_of)


def retention_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The retention curve per channel with 95% error bounds."""
    return bounds.retention_bounds(input_activity(spark, data_dir), report_date(spark))


def registration_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention where the cohort is the user's first day of all history in the channel."""
    return retention.registration_retention(input_activity(spark, data_dir), report_date(spark))


def weekly_cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cohorts of first-seen users and the share of each active in each later complete week."""
    return retention.weekly_cohort_retention(input_activity(spark, data_dir), report_date(spark))


# Posts

def post_engagement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post over the whole feed log: views, likes, distinct viewers and likers, dates, like rate."""
    return engagement.post_engagement(input_activity(spark, data_dir))


def top_posts_weekly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``n`` posts with the most views plus likes in each complete week, ties by post id."""
    return engagement.top_posts_weekly(input_activity(spark, data_dir), report_date(spark))


# Users

def top_active_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``n`` users with the most rows in both logs, with their share of all rows."""
    return users.top_active_users(input_activity(spark, data_dir))


def user_first_last_seen_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per acting user: first and last dates overall and per log, active days, rows."""
    return users.user_first_last_seen(input_activity(spark, data_dir))


def user_latest_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's profile as sent on its most recent row in either log."""
    return users.user_latest_profile(input_activity(spark, data_dir))


def profile_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with more than one distinct profile, with their numbers of profiles and sources."""
    return users.profile_changes(input_activity(spark, data_dir))


def events_per_user_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank percentiles of rows per active user, per service and for the app."""
    return users.events_per_user_quantiles(input_activity(spark, data_dir))


def user_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per session of each user other than 0, across both services."""
    return sessions.user_sessions(input_activity(spark, data_dir))


# Messaging

def messages_sent_received_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per id that sends or receives: messages sent, received, and distinct contacts."""
    return messaging.messages_sent_received(input_activity(spark, data_dir))


def top_message_receivers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``n`` ids receiving the most messages, with their distinct senders; ties by id."""
    return messaging.top_message_receivers(input_activity(spark, data_dir))


def weekly_message_flow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per complete week: messages, distinct senders, receivers and sender-receiver pairs."""
    return messaging.weekly_message_flow(input_activity(spark, data_dir), report_date(spark))


def message_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of users who message each other, labelled by their smallest id."""
    return messaging.message_components(input_activity(spark, data_dir))


def message_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank over the directed who-messaged-whom graph (self-messages ignored)."""
    return messaging.message_rank(input_activity(spark, data_dir))


def contact_suggestions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten people each messenger user shares the most contacts with but has not written with."""
    return messaging.contact_suggestions(input_activity(spark, data_dir))


def message_core_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts and core number of every id in the messenger."""
    return cores.message_core(input_activity(spark, data_dir))


def reply_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per complete week: messages, those answered, and how long the answers took."""
    return replies.reply_times(input_activity(spark, data_dir), report_date(spark))


# Behaviour

def common_paths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences of views, likes and messages that at least one session in a thousand contains."""
    return paths.common_paths(input_activity(spark, data_dir))


def post_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten posts for every feed user that it has not opened yet, by how many users they reached lately."""
    return recommendations.post_recommendations(input_activity(spark, data_dir), report_date(spark))


def shared_like_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of accounts that share at least half of the posts they like."""
    return likes.shared_like_accounts(input_activity(spark, data_dir))


# Sign-ups, posts and profiles

def signup_survival_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long sign-ups stay per channel, those still active counted as such, and whether the channels differ."""
    return survival.signup_survival(read_users(spark, data_dir), input_activity(spark, data_dir), FIRST_DATE, report_date(spark))


def signup_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-ups per week and channel that were active, liked, messaged and returned in seven days."""
    return growth.signup_funnel(read_users(spark, data_dir), input_activity(spark, data_dir), report_date(spark))


def weekly_publications_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per complete week, their authors, and how they were received in their first three days."""
    return engagement.weekly_publications(read_posts(spark, data_dir), input_activity(spark, data_dir), report_date(spark))


def profile_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's profile over time, one row per attribute value and period."""
    return users.profile_history(input_activity(spark, data_dir))


# Estimates

def approx_audience_size_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users other than 0 of the feed, the messenger and the app: three rows."""
    return approx.approx_audience_size(input_activity(spark, data_dir))


def approx_daily_active_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users other than 0 per day and service ('feed', 'messages', 'app')."""
    return approx.approx_daily_active_users(input_activity(spark, data_dir))


def approx_weekly_active_posts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct posts with any feed event per complete week."""
    return approx.approx_weekly_active_posts(input_activity(spark, data_dir), report_date(spark))


def approx_top_cities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cities with the most rows and their row counts, in one aggregation pass."""
    return approx.approx_top_cities(input_activity(spark, data_dir))


def approx_events_per_user_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of rows per user, per service and for the app."""
    return approx.approx_events_per_user_quantiles(input_activity(spark, data_dir))


# Models

def churn_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability of every user active in the last complete week, with the held-out AUC."""
    from feedlens.models.churn import churn_scores
    return churn_scores(input_activity(spark, data_dir), report_date(spark))


def user_activity_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour segment of every user other than 0, from k-means over activity and profile."""
    from feedlens.models.segments import user_activity_segments
    return user_activity_segments(input_activity(spark, data_dir))


def weekly_actions_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next week's actions and active posts from a least-squares weekly trend."""
    from feedlens.models.forecast import weekly_actions_forecast
    return weekly_actions_forecast(input_activity(spark, data_dir), report_date(spark))


def segment_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and mean activity of each behaviour segment."""
    from feedlens.models.segments import segment_profiles, user_activity_segments
    return segment_profiles(user_activity_segments(input_activity(spark, data_dir)))
