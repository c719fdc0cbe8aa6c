"""Graph metrics against brute-force computations in plain Python and numpy."""

import datetime as dt
import uuid
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from feedlens.operators import messaging
from feedlens.plans import jobs
from feedlens.sources.activity import stack_logs

from fixtures import frames

T = dt.datetime(2024, 1, 2, 12)


def _msg(sender, receiver):
    return (sender, receiver, T, "ads", 0, 30, "N", "C", "iOS")


def _message_pairs(data_root):
    table = pq.read_table(f"{data_root}/sf0.001/message_actions.parquet",
                          columns=["user_id", "receiver_id", "time"]).to_pandas()
    table = table.dropna(subset=["user_id", "time", "receiver_id"])
    return [(int(a), int(b)) for a, b in zip(table.user_id, table.receiver_id)]


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    return {v: (min(g), len(g)) for g in groups.values() for v in g}


def test_components_small_graph(spark):
    # Made-up graph: a chain 7-3-9, a pair 4-8, a self message 5-5 and a repeated edge.
    rows = [_msg(7, 3), _msg(3, 9), _msg(9, 3), _msg(4, 8), _msg(8, 4), _msg(5, 5), _msg(7, 3)]
    act = stack_logs(*frames(spark, [], rows))
    got = {r.user_id: (r.component_id, r.component_size)
           for r in messaging.message_components(act).collect()}
    assert got == {3: (3, 3), 7: (3, 3), 9: (3, 3), 4: (4, 2), 8: (4, 2), 5: (5, 1)}


def test_components_match_union_find(spark, data_root):
    expected = _union_find(_message_pairs(data_root))
    got = {r.user_id: (r.component_id, r.component_size)
           for r in jobs.message_components_job(spark, f"{data_root}/sf0.001").collect()}
    assert got == expected


def _pagerank(pairs, damping=0.85):
    edges = sorted({(a, b) for a, b in pairs if a != b})
    ids = sorted({v for e in edges for v in e})
    index = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    out = np.zeros(n)
    for a, _ in edges:
        out[index[a]] += 1
    rank = np.full(n, 1.0 / n)
    for _ in range(1000):
        incoming = np.zeros(n)
        for a, b in edges:
            incoming[index[b]] += rank[index[a]] / out[index[a]]
        dangling = rank[out == 0].sum()
        new = (1 - damping) / n + damping * (incoming + dangling / n)
        if np.abs(new - rank).sum() < 1e-15:
            rank = new
            break
        rank = new
    return dict(zip(ids, rank))


def test_rank_matches_power_iteration(spark, data_root):
    expected = _pagerank(_message_pairs(data_root))
    got = {r.user_id: r.rank for r in jobs.message_rank_job(spark, f"{data_root}/sf0.001").collect()}
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[k] - expected[k]) for k in got) < 1e-9


def test_rank_rounds_do_not_shuffle_the_links(spark):
    """Only the senders' shares and the results are exchanged; the table of links is read bucket by bucket."""
    name, threshold = f"links_{uuid.uuid4().hex[:8]}", spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    messaging.store_by_sender(spark.range(5_000).selectExpr("id % 100 AS src", "id AS dst"), name)
    ranks = spark.range(100).selectExpr("id", "50 AS outdeg", "0.01D AS rank").checkpoint()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        incoming = messaging.incoming_ranks(spark.table(name), ranks)
        assert incoming.count() == 5_000
        plan = incoming._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.sql(f"DROP TABLE {name}")
    # One exchange for the shares; one for the sums by receiver.
    first = plan.split("Final Plan")[-1].split("Initial Plan")[0]
    assert first.count("Exchange hashpartitioning(src") <= 1 and "SelectedBucketsCount: 8 out of 8" in first


def test_a_star_with_most_links(spark):
    """One id writes to thousands; a path and a pair hang on it or stand apart."""
    edges = [(7, i) for i in range(1_000, 5_000)] + [(4_999, 6_000), (6_000, 3), (1, 2), (9_000, 9_001)]
    frame = spark.createDataFrame([(min(e), max(e)) for e in edges], "a long, b long")
    vertices = spark.createDataFrame([(v,) for v in {v for e in edges for v in e} | {55}], "id long")
    labels = {r.id: r.label for r in messaging.connected_components(vertices, frame).collect()}
    assert Counter(labels.values()) == {3: 4_003, 1: 2, 9_000: 2, 55: 1}
