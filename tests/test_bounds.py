"""Jobs whose output is approximate or not fixed, checked against bounds at sf0.01.

The exact figures come from DuckDB or plain Python over the same tables.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from loglens.catalog import JOBS, expected_sql
from tests.compare import duckdb_rows

IP = expected_sql("cdn_line_fields").split("regexp_extract(value, '")[1].split("', 0)")[0]


def exact(sf, sql):
    return duckdb_rows(sf, sql)[1]


def test_unique_ips_estimate_within_five_percent(spark, sf001):
    d = exact(sf001, expected_sql("cdn_unique_ips"))[0][0]
    est = JOBS["cdn_unique_ips_approx"](spark, sf001).first()[0]
    assert abs(est - d) <= math.ceil(0.05 * d)


def test_heavy_hitter_ips(spark, sf001):
    hits = dict((ip, n) for ip, n, _ in exact(sf001, expected_sql("ip_hit_ranking")))
    total = sum(hits.values())
    got = {r.ip: r.approx_hits for r in JOBS["cdn_top_ips_approx"](spark, sf001).collect()}
    assert {ip for ip, n in hits.items() if n >= 0.01 * total} <= set(got)
    assert all(hits[ip] >= (0.01 - 0.001) * total for ip in got)
    assert all(hits[ip] - 0.001 * total <= got[ip] <= hits[ip] for ip in got)


def test_frequent_words(spark, sf001):
    counts = dict(exact(sf001, expected_sql("word_count")))
    total = sum(counts.values())
    got = {r.word: r.approx_n for r in JOBS["frequent_words_approx"](spark, sf001).collect()}
    assert {w for w, n in counts.items() if n >= 0.005 * total} <= set(got)
    assert all(counts[w] >= (0.005 - 0.0005) * total and counts[w] - 0.0005 * total <= got[w] <= counts[w]
               for w in got)


def test_size_quantiles_within_rank_bound(spark, sf001):
    rows = exact(sf001, """
        SELECT NULLIF(regexp_extract(value, '([0-9]{4}):([0-9]{2}):[0-9]{2}:[0-9]{2}', 2), '') AS hour,
               TRY_CAST(NULLIF(regexp_extract(value, '\\s(?:200|206|304)\\s([0-9]+)(?:\\s|$)', 1), '') AS BIGINT) AS b
        FROM cdn_lines""")
    sizes = {}
    for hour, b in rows:
        if hour is not None and b is not None:
            sizes.setdefault(hour, []).append(b)
    got = {r.hour: (r.p50, r.p90, r.p99) for r in JOBS["response_size_quantiles"](spark, sf001).collect()}
    assert set(got) == set(sizes)
    for hour, values in sizes.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.9, 0.99), got[hour]):
            target = math.ceil(q * n)
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_sampled_traffic_is_repeatable_and_scaled(spark, sf001):
    first = sorted(tuple(r) for r in JOBS["sampled_hourly_traffic"](spark, sf001).collect())
    again = sorted(tuple(r) for r in JOBS["sampled_hourly_traffic"](spark, sf001).collect())
    assert first == again
    full = JOBS["sampled_hourly_traffic"](spark, sf001, fraction=1.0).collect()
    exact_bytes = dict((h, b) for h, b, _ in exact(sf001, expected_sql("cdn_hourly_traffic")))
    assert {r.hour: r.est_bytes for r in full} == {h: float(b) for h, b in exact_bytes.items()}


def test_hourly_unique_ip_estimates(spark, sf001):
    want = dict(exact(sf001, f"""
        WITH l AS (
          SELECT try_strptime(NULLIF(regexp_extract(value, '\\[([0-9]{{2}}/[A-Za-z]{{3}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}})\\]', 1), ''), '%d/%b/%Y:%H:%M:%S %z') AS ts,
                 NULLIF(regexp_extract(value, '{IP}', 0), '') AS ip
          FROM cdn_lines)
        SELECT make_timestamp(epoch_us(ts) - epoch_us(ts) % 3600000000) AS h, count(DISTINCT ip)
        FROM l WHERE ts IS NOT NULL AND ip IS NOT NULL GROUP BY 1"""))
    got = {r.hour_start: r.approx_unique_ips for r in JOBS["stream_hourly_unique_ips_approx"](spark, sf001).collect()}
    assert set(got) == set(want)
    assert all(abs(got[h] - want[h]) <= max(2, 0.05 * want[h]) for h in want)


def test_event_bodies_decode_like_python(spark, sf001):
    bodies = exact(sf001, "SELECT body, collector FROM event_bodies")
    got = Counter((r.value, r.collector) for r in JOBS["event_body_stream"](spark, sf001).collect())
    assert got == Counter((bytes(b).decode("utf-8", "replace"), c) for b, c in bodies)


def test_event_body_pages(spark, sf001):
    import re
    first_request = re.compile(r'^[^"]*"[^" ]+( [^"]*) [^" ]+"')
    pages = Counter()
    for (body,) in exact(sf001, "SELECT body FROM event_bodies"):
        m = first_request.search(bytes(body).decode("utf-8", "replace"))
        if m:
            pages[m.group(1)[1:].rsplit("/", 1)[-1]] += 1
    got = {r.page: r.hits for r in JOBS["stream_event_body_pages"](spark, sf001).collect()}
    assert got == dict(pages)


@pytest.mark.parametrize("k", [3, 4])
def test_ip_clusters_cover_every_ip_once(spark, sf001, k):
    clusters = JOBS["ip_traffic_clusters"](spark, sf001, k=k)
    ips = exact(sf001, expected_sql("cdn_unique_ips"))[0][0]
    assert clusters.count() == ips == clusters.select("ip").distinct().count()
    levels = clusters.groupBy("cluster").avg("requests").orderBy("cluster").collect()
    assert [r.cluster for r in levels] == list(range(k))
    assert all(a[1] <= b[1] for a, b in zip(levels, levels[1:]))
