"""Request limits, reuse distances and heavy networks against plain restatements; all rows are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens.functions import logs as L
from loglens.operators.limits import refused_requests
from loglens.operators.recency import earlier_greater, reuse_distances
from loglens.plans import cdn, cdn_planning
from loglens.sources.tables import read_table
from loglens.streaming import clients
from loglens.streaming.core import StreamRun


def refused(seconds, limit, span):
    allowed, out = [], []
    for s in sorted(seconds):
        if sum(s - a < span for a in allowed) < limit:
            allowed.append(s)
        else:
            out.append(s)
    return len(seconds), len(out), out[0] if out else None


@pytest.mark.parametrize("limit, span", [(3, 10), (1, 1), (0, 5), (5, 60)])
def test_refused_requests(spark, limit, span):
    rng = random.Random(limit)
    seconds = {f"c{i}": [rng.randint(0, 200) for _ in range(rng.choice([1, 5, 80]))] for i in range(40)}
    rows = [(k, s, 1) for k, all_ in seconds.items() for s in all_] + [(None, 5, 1), ("x", None, 1)]
    rng.shuffle(rows)
    found = refused_requests(spark.createDataFrame(rows, "client string, at long, n int"), "client", "at", limit, span)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {k: refused(s, limit, span) for k, s in seconds.items()}


def test_request_limit_on_the_log(spark, sf001):
    v = F.col("value")
    seconds = {}
    for ip, s in read_table(spark, sf001, "cdn_lines").select(
            L.client_ipv4(v).alias("ip"), F.unix_seconds(L.event_instant(v)).alias("second")).dropna().collect():
        seconds.setdefault(ip, []).append(s)
    found = cdn_planning.cdn_request_limit_trial(spark, sf001).withColumn("first_refused", F.unix_seconds("first_refused"))
    assert {r.ip: tuple(r)[1:] for r in found.collect()} == {ip: refused(s, 10, 3600) for ip, s in seconds.items()}
    minute = {r.ip: r.refused for r in cdn_planning.cdn_request_limit_trial(spark, sf001, 2, 60).collect()}
    assert all((minute[r.ip] == 0) == (r.peak_requests <= 2) for r in cdn.cdn_client_bursts(spark, sf001).collect())


def test_earlier_greater():
    for n in (0, 1, 2, 3, 8, 33, 200):
        ranks = np.random.default_rng(n).permutation(n)
        assert earlier_greater(ranks).tolist() == [int((ranks[:i] > ranks[i]).sum()) for i in range(n)]


@pytest.mark.parametrize("block", [7, 64, 100_000])
def test_reuse_distances(spark, block):
    rng = random.Random(block)
    events = sorted({(rng.choice("aab") if rng.random() < 0.9 else "c", rng.randint(0, 150), f"v{int(rng.paretovariate(0.7)) % 60}")
                     for _ in range(900)})
    seen, expected = {}, {}
    for group, at, item in events:
        stack = seen.setdefault(group, [])
        expected[group, at, item] = stack.index(item) if item in stack else None
        stack[:] = [item, *[other for other in stack if other != item]]
    table = spark.createDataFrame(events, "place string, at int, item string").repartition(5)
    found = reuse_distances(table, "place", "at", "item", ["place", "at", "item"], smallest_block=block)
    assert {tuple(r)[:3]: r.distance for r in found.collect()} == expected
    assert reuse_distances(table.limit(0), "place", "at", "item", ["at"]).count() == 0


def test_heavy_networks_account_for_every_request(spark, sf001):
    rows = cdn_planning.cdn_heavy_networks(spark, sf001, share=0.002).collect()
    everything = next(r for r in rows if r.network == "0.0.0.0/0")
    assert sum(r.own_requests for r in rows) == everything.requests
    assert everything.clients == cdn.cdn_unique_ips(spark, sf001).first()[0]


def test_client_activity_resumes(spark, sf0001, scratch):
    run = StreamRun(scratch)
    first = sorted(clients.stream_client_activity(spark, sf0001, run).collect())
    assert first and sorted(clients.stream_client_activity(spark, sf0001, run).collect()) == first
