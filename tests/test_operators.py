"""Operators checked against brute-force Python versions on generated rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loglens.operators.graph import pagerank
from loglens.operators.merge import add_counts
from loglens.operators.ranking import frequent_items, global_rank, order_desc, top_k, top_k_per_group
from loglens.operators.sessions import merge_sessions, sessionize

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
BASE = dt.datetime(2026, 3, 1)


def brute_sessions(points, gap):
    by_client = defaultdict(list)
    for client, t in points:
        by_client[client].append(t)
    out = []
    for client, times in by_client.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if (t - prev).total_seconds() > gap:
                out.append((client, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((client, start, prev, n))
    return sorted(out)


# Offsets in seconds: gaps near the 30-minute limit, repeats, and long runs
# that cross many time buckets.
offsets = st.lists(st.tuples(st.sampled_from(["a", "b", "hot"]),
                             st.sampled_from([0, 1, 599, 600, 1799, 1800, 1801, 3600, 7200]) | st.integers(0, 20000)),
                   min_size=1, max_size=60)


@SETTINGS
@given(offsets)
def test_sessionize_matches_brute_force(spark, rows):
    points, t = [], BASE
    for client, step in rows:
        t = t + dt.timedelta(seconds=step)
        points.append((client, t))
    points += [points[0]] * 2  # repeated request
    df = spark.createDataFrame(points, "client string, ts timestamp")
    got = sorted(tuple(r) for r in sessionize(df, "client", "ts", 1800).collect())
    assert got == brute_sessions(points, 1800)


@SETTINGS
@given(offsets, st.integers(1, len("xx")))
def test_merging_in_two_parts_equals_one_pass(spark, rows, cut_every):
    points, t = [], BASE
    for client, step in rows:
        t = t + dt.timedelta(seconds=step)
        points.append((client, t))
    first = [p for i, p in enumerate(points) if i % (cut_every + 1) == 0]
    second = [p for i, p in enumerate(points) if i % (cut_every + 1) != 0]
    df1 = spark.createDataFrame(first, "client string, ts timestamp")
    stored = sessionize(df1, "client", "ts", 1800)
    pts = spark.createDataFrame([(c, x, x, 1) for c, x in second],
                                "client string, session_start timestamp, session_end timestamp, requests long")
    merged = merge_sessions(stored.unionByName(pts), "client", 1800)
    got = sorted(tuple(r) for r in merged.select("client", "session_start", "session_end", "requests").collect())
    assert got == brute_sessions(points, 1800)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["g1", "g2", "g3"]), st.text("abcde", min_size=0, max_size=3),
                          st.integers(0, 5)), min_size=1, max_size=80),
       st.integers(1, 4))
def test_top_k_per_group_matches_brute_force(spark, rows, k):
    best = {}
    for g, key, m in rows:
        best[(g, key)] = max(best.get((g, key), -1), m)
    df = spark.createDataFrame([(g, key, m) for (g, key), m in best.items()], "g string, key string, m long")
    got = sorted(tuple(r) for r in top_k_per_group(df, "g", "m", "key", k).collect())
    want = []
    for g in {g for g, _ in best}:
        ranked = sorted(((key, m) for (gg, key), m in best.items() if gg == g), key=lambda x: (-x[1], x[0]))
        want += [(g, key, m, i + 1) for i, (key, m) in enumerate(ranked[:k])]
    assert got == sorted(want)


@SETTINGS
@given(st.dictionaries(st.text("0123456789.", min_size=1, max_size=5), st.integers(1, 6), min_size=1, max_size=60))
def test_global_rank_is_consecutive_in_total_order(spark, counts):
    df = spark.createDataFrame(list(counts.items()), "ip string, hits long").repartition(5)
    got = [tuple(r) for r in global_rank(df, order_desc("hits", "ip")).collect()]
    want = [(ip, h, i + 1) for i, (ip, h) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0])))]
    assert got == want


def test_top_k_cuts_ties_by_key(spark):
    df = spark.createDataFrame([("c", 2), ("a", 2), ("b", 2)], "k string, n long")
    assert [r.k for r in top_k(df, "n", "k", 2).collect()] == ["a", "b"]


def test_add_counts_keeps_keys_from_both_sides(spark):
    old = spark.createDataFrame([("a", 2), ("b", 1)], "w string, n long")
    new = spark.createDataFrame([("b", 3), ("c", 1)], "w string, n long")
    assert sorted(tuple(r) for r in add_counts(old, new, "w", "n").collect()) == [("a", 2), ("b", 4), ("c", 1)]


def test_pagerank_matches_dense_power_iteration(spark):
    edges = [("a", "b"), ("a", "b"), ("b", "c"), ("c", "a"), ("c", "c"), ("d", "a"), ("a", "e")]
    got = {r.node: r.rank for r in pagerank(spark.createDataFrame(edges, "src string, dst string")).collect()}
    nodes = sorted({x for e in edges for x in e})
    idx = {n: i for i, n in enumerate(nodes)}
    distinct = set(edges)
    out = Counter(s for s, _ in distinct)
    n = len(nodes)
    rank = np.full(n, 1.0 / n)
    for _ in range(500):
        new = np.full(n, 0.15 / n)
        dangling = sum(rank[idx[u]] for u in nodes if out[u] == 0)
        new += 0.85 * dangling / n
        for s, d in distinct:
            new[idx[d]] += 0.85 * rank[idx[s]] / out[s]
        rank = new
    for node in nodes:
        assert abs(got[node] - rank[idx[node]]) <= 1e-6 * rank[idx[node]]
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_frequent_items_among_many_values(spark):
    # Each task meets more values than it may keep, and the frequent ones are spread over all tasks.
    rows = spark.range(0, 400_000, 1, 16).selectExpr(
        "CASE WHEN id % 100 = 7 THEN 'hot' WHEN id % 250 = 8 THEN 'warm' WHEN id % 1000 = 9 THEN NULL ELSE CAST(id AS string) END AS v")
    assert [tuple(r) for r in frequent_items(rows, "v", 0.01, "n").collect()] == [("hot", 4000)]
    assert {r.v for r in frequent_items(rows, "v", 0.002, "n").collect()} == {"hot", "warm"}
    assert frequent_items(rows.where("false"), "v", 0.01, "n").count() == 0
