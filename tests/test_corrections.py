"""Late rows against a replay of the stored logs, and the erasure of deleted accounts against plain Python."""

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from feedlens.operators.corrections import report_corrections
from feedlens.plans import jobs
from feedlens.sources.logs import REPORT_RUNS_SCHEMA

LOGS = ("feed_actions", "message_actions")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_corrections_equal_a_replay(spark, data_root, scale):
    runs = {}
    for run in pq.read_table(f"{data_root}/{scale}/report_runs.parquet").to_pylist():
        if run["state"] == "success":
            runs[run["as_of"]] = max(run["started_at"], runs.get(run["as_of"], dt.datetime.min))
    final, published = defaultdict(list), defaultdict(list)
    for log in LOGS:
        arrival = dt.datetime.min
        for row in pq.read_table(f"{data_root}/{scale}/{log}.parquet", columns=["user_id", "time"]).to_pylist():
            if row["user_id"] is None or row["time"] is None:
                continue
            arrival, as_of = max(arrival, row["time"]), row["time"].date() + dt.timedelta(days=1)
            final[as_of].append(row["user_id"])
            if as_of in runs and arrival <= runs[as_of]:
                published[as_of].append(row["user_id"])
    expected = [(as_of, run_at, len(published[as_of]), len(final[as_of]),
                 len(set(published[as_of]) - {0}), len(set(final[as_of]) - {0})) for as_of, run_at in sorted(runs.items())]
    assert [tuple(r) for r in jobs.report_corrections_job(spark, f"{data_root}/{scale}").collect()] == expected
    assert any(row[2] < row[3] for row in expected)


def test_each_file_is_a_sequence_of_its_own(spark):
    # Made-up rows. The run starts at midnight: a row of that instant was there, one a microsecond later was not.
    run_at, micro = dt.datetime(2024, 1, 3), dt.timedelta(microseconds=1)
    day = dt.datetime(2024, 1, 2, 12)
    stored = spark.createDataFrame(
        [("a", 0, 1, day), ("a", 1, 2, run_at), ("a", 2, 0, day), ("a", 3, 2, run_at + micro), ("a", 4, 3, day),
         ("b", 0, 4, day), ("b", 1, None, run_at + micro), ("b", 2, 4, day), ("c", 0, 5, run_at + dt.timedelta(days=3)),
         ("c", 1, 1, day)], "file string, row_index bigint, user_id bigint, time timestamp_ntz")
    runs = spark.createDataFrame([(1, run_at.date(), 1, "success", run_at, run_at),
                                  (2, dt.date(2024, 2, 1), 1, "success", run_at, run_at),
                                  (3, dt.date(2024, 1, 4), 1, "failed", run_at, run_at)], REPORT_RUNS_SCHEMA)
    assert [tuple(r) for r in report_corrections(stored, runs).collect()] == [
        (run_at.date(), run_at, 4, 6, 2, 3), (dt.date(2024, 2, 1), run_at, 0, 0, 0, 0)]
