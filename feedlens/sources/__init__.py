"""Inputs: the feed and messenger logs, the run log, and the activity table built from them."""

from feedlens.sources.activity import (
    ACTIVITY_COLUMNS,
    FEED,
    MESSAGES,
    activity_days,
    activity_rejects,
    dedup_activity,
    duplicate_events,
    load_activity,
    read_activity,
    stack_logs,
    store_activity,
)
from feedlens.sources.logs import (
    FEED_SCHEMA,
    MESSAGE_SCHEMA,
    REPORT_RUNS_SCHEMA,
    SchemaMismatch,
    conform,
    read_feed,
    read_messages,
    read_posts,
    read_report_runs,
    read_users,
)

__all__ = [
    "ACTIVITY_COLUMNS", "FEED", "MESSAGES", "FEED_SCHEMA", "MESSAGE_SCHEMA",
    "REPORT_RUNS_SCHEMA", "SchemaMismatch", "activity_days", "activity_rejects", "conform",
    "dedup_activity", "duplicate_events", "load_activity", "read_feed",
    "read_activity", "read_messages", "read_posts", "read_report_runs", "read_users", "stack_logs", "store_activity",
]
