"""Batch jobs: runnable query jobs, the dated daily report, backfill and run status."""
