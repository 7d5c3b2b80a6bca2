"""Promises that tie jobs to each other, checked on the sf0.01 tables."""

from __future__ import annotations

from collections import Counter, defaultdict

from loglens.catalog import JOBS


def rows(spark, sf, name, **params):
    return [tuple(r) for r in JOBS[name](spark, sf, **params).collect()]


def test_hourly_traffic_by_date_sums_to_hourly_traffic(spark, sf001):
    by_hour = defaultdict(int)
    for _, hour, nbytes, _ in rows(spark, sf001, "cdn_hourly_traffic_by_date"):
        by_hour[hour] += nbytes
    assert dict(by_hour) == {h: b for h, b, _ in rows(spark, sf001, "cdn_hourly_traffic")}
    assert sorted(rows(spark, sf001, "stream_cdn_hourly_traffic")) == sorted(rows(spark, sf001, "cdn_hourly_traffic"))


def test_video_jobs_agree(spark, sf001):
    top = rows(spark, sf001, "cdn_top_videos")
    streamed = sorted(rows(spark, sf001, "stream_video_unique_ips"), key=lambda r: (-r[1], r[0]))[:10]
    assert streamed == top
    best = dict(rows(spark, sf001, "stream_video_unique_ips"))
    assert all(n <= best[video] for video, _, n in rows(spark, sf001, "video_hourly_unique_ips"))


def test_quarantine_and_valid_bodies_cover_the_input(spark, sf001):
    from loglens.plans.bodies import event_body_quarantine
    from loglens.session import run_folder
    target = run_folder(spark, "body-check")
    bad = event_body_quarantine(spark, sf001, target=target).count()
    good = spark.read.parquet(f"{target}/table=events").count()
    assert bad + good == spark.read.parquet(f"{sf001}/event_bodies.parquet").count()
