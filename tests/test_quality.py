"""Delivery-quality metrics against brute-force passes over the stored rows."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from feedlens.operators import quality


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_late_arrivals_match_running_maximum(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    expected = {}
    for table, service in (("feed_actions", "feed"), ("message_actions", "messages")):
        times = pq.read_table(f"{data_dir}/{table}.parquet", columns=["time"]).column("time")
        micros = np.array([t.value if t.is_valid else None for t in times], dtype=object)
        mark = None
        for value in micros:
            if value is None:
                continue
            delay = 0 if mark is None or value >= mark else (mark - value) // 1_000_000
            expected.setdefault(service, []).append(delay)
            mark = value if mark is None else max(mark, value)
    got = quality.lateness(quality.stored_positions(spark, data_dir), chunk_rows=1000)
    by_service = {}
    for r in got.select("service", "row_index", "delay_seconds").collect():
        by_service.setdefault(r.service, []).append((r.row_index, r.delay_seconds))
    for service, delays in expected.items():
        assert [d for _, d in sorted(by_service[service])] == delays
    classes = quality.late_arrivals(quality.stored_positions(spark, data_dir)).collect()
    for service, delays in expected.items():
        rows = [r for r in classes if r.service == service]
        assert sum(r.rows for r in rows) == len(delays)
        assert max(r.max_delay_seconds for r in rows) == max(delays)
