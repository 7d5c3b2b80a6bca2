"""Streaming jobs over landing folders: restarts, new checkpoints and replays.

Each test builds a data folder whose table location is a directory, lands
files into it between runs, and runs the job on the same or a new
checkpoint. Rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F
from loglens.sources.tables import SCHEMAS
from loglens.streaming import cdn as stream_cdn
from loglens.streaming import web as stream_web
from loglens.streaming.core import BLOCK_WINDOWS, StreamRun, sliding_sums

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def land(spark, data_dir, table, rows, part):
    """Write one file of rows into the table's landing directory."""
    path = os.path.join(data_dir, f"{table}.parquet", f"part-{part:04d}")
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(path)
    return path


def table_dir(spark, data_dir, table):
    return spark.read.schema(SCHEMAS[table]).parquet(os.path.join(data_dir, f"{table}.parquet", "*"))


def text_rows(lines, start):
    return [(v, "w00.txt", start + dt.timedelta(seconds=i)) for i, v in enumerate(lines)]


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


def test_incremental_ingest_reads_each_file_once(spark, scratch):
    data = os.path.join(scratch, "data")
    run = StreamRun(os.path.join(scratch, "run"))
    line = '10.0.0.{i} HIT 5 [01/Mar/2026:00:00:0{i} +0800] "GET http://h/v/{i}.mp4 HTTP/1.1" 200 10{i} "-" "a"'
    land(spark, data, "cdn_lines", [(line.format(i=1), "edge01/access-2026030100.log")] * 2, 0)
    assert stream_cdn.cdn_incremental_ingest(spark, data, run_dir=run).count() == 2
    land(spark, data, "cdn_lines", [(line.format(i=2), "edge01/access-2026030101.log")], 1)
    again = stream_cdn.cdn_incremental_ingest(spark, data, run_dir=run)
    assert sorted((r.ip, r.video, r.bytes) for r in again.collect()) == [
        ("10.0.0.1", "1.mp4", 101), ("10.0.0.1", "1.mp4", 101), ("10.0.0.2", "2.mp4", 102)]
    assert stream_cdn.stream_cdn_unique_ips(spark, data, run_dir=StreamRun(os.path.join(scratch, "u"))) \
        .first()[0] == 2


def order_rows(batch):
    # Made-up messages: (topic, partition, offset, timestamp, key, value).
    return [("orders", 0, off, ts, None, value) for off, ts, value in batch]


def repeat_last_batch(run):
    """Forget that the last micro-batch ended, as when the driver fails just before it notes that."""
    commits = os.path.join(run.checkpoint, "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_video_hits_need_time_and_video_and_match_lines_by_pattern(spark, scratch):
    data = os.path.join(scratch, "data")
    line = '10.0.0.1 HIT 5 [01/Mar/2026:08:10:00 +0800] "GET http://h/v/1.mp4 HTTP/1.1" 200 10 "-" "a"'
    odd = [line.replace("01/Mar", "31/Feb"), line.replace("[", ""), line.replace(".mp4", ".MP4"), "", "junk", None]
    land(spark, data, "cdn_lines", [(x, "f") for x in [line, line, line.replace("10.0.0.1", "-"), *odd, *odd]], 0)
    hits = stream_cdn.stream_video_hits_window(spark, data, run_dir=StreamRun(os.path.join(scratch, "run")))
    starts = [T0 + dt.timedelta(minutes=m) for m in (-10, 0, 10)]
    assert as_set(hits) == [(start, start + dt.timedelta(minutes=30), "1.mp4", 3) for start in starts]
    # A filter that extracts the video would do so twice for each line.
    lines = table_dir(spark, data, "cdn_lines")
    found = stream_cdn._fields(spark, data, lines, video=stream_cdn.L.video_file, ip=stream_cdn.L.client_ipv4)
    assert as_set(found) == [("1.mp4", "10.0.0.1")] * 6
    plan = found._jdf.queryExecution().executedPlan().toString().splitlines()
    assert [("regexp_extract" in x, "RLIKE" in x) for x in plan if "Filter (" in x] == [(False, True)]


@pytest.mark.parametrize("length, slide", [(30, 10), (20, 20), (60, 5)])
def test_sliding_sums_shuffle_slices_not_windows(spark, length, slide):
    block = BLOCK_WINDOWS * length
    starts = [k * block + d * slide for k in (-1, 0, 1, 5) for d in (-length // slide, -2, -1, 0, 1, 7)]
    rows = [(start, key, n) for n, start in enumerate(starts, 1) for key in ("a", "", None) if key != "a" or n % 2]
    slices = spark.createDataFrame(rows, "s bigint, word string, n bigint").select(
        F.struct(F.timestamp_seconds("s").alias("start"), F.timestamp_seconds(F.col("s") + slide).alias("end")).alias("window"),
        "word", "n")
    expected = Counter()
    for start, key, n in rows:
        for back in range(0, length, slide):
            expected[start - back, start - back + length, key] += n
    sums = sliding_sums(slices, "word", length, slide, "n")
    got = sums.select(F.unix_seconds("window_start"), F.unix_seconds("window_end"), "word", "n").collect()
    assert len(got) == len(expected) and {tuple(r[:3]): r.n for r in got} == expected
    # The only shuffle comes before slices are copied into windows.
    plan = sums._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index("Exchange")


def test_stream_sessions_merge_late_requests(spark, scratch):
    data = os.path.join(scratch, "data")
    run = StreamRun(os.path.join(scratch, "run"))

    def access(client, when):
        stamp = when.strftime("%d/%b/%Y:%H:%M:%S") + " +0000"
        return (f'{client} - - [{stamp}] "GET /a HTTP/1.1" 200 1', "web1/access.log")

    land(spark, data, "access_lines", [access("c1", T0), access("c1", T0 + dt.timedelta(minutes=50))], 0)
    first = stream_web.stream_web_sessions(spark, data, run_dir=run)
    assert first.count() == 2
    # A late request in the gap joins the two sessions into one.
    land(spark, data, "access_lines", [access("c1", T0 + dt.timedelta(minutes=25)),
                                       access("c2", T0)], 1)
    merged = stream_web.stream_web_sessions(spark, data, run_dir=run)
    assert sorted((r.client, r.requests) for r in merged.collect()) == [("c1", 3), ("c2", 1)]


@pytest.mark.parametrize("job", ["stream_page_hits_running", "stream_logs_by_page"])
def test_page_streams_resume(spark, scratch, job):
    data = os.path.join(scratch, "data")
    run = StreamRun(os.path.join(scratch, "run"))
    line = '1.1.1.1 - - [01/Mar/2026:00:00:00 +0800] "GET /x/{p} HTTP/1.1" 200 1'
    fn = getattr(stream_web, job)
    land(spark, data, "access_lines", [(line.format(p="a.jsp"), "f"), (line.format(p=""), "f")], 0)
    fn(spark, data, run_dir=run)
    land(spark, data, "access_lines", [(line.format(p="a.jsp"), "f")], 1)
    out = fn(spark, data, run_dir=run)
    if job == "stream_page_hits_running":
        assert as_set(out) == [("", 1), ("a.jsp", 2)]
    else:
        assert sorted(r.page for r in out.collect()) == ["", "a.jsp", "a.jsp"]


def test_page_stream_writes_few_files_and_splits_a_large_page(spark, scratch):
    data = os.path.join(scratch, "data")
    line = '1.1.1.{i} - - [01/Mar/2026:00:00:00 +0800] "GET /x/{p} HTTP/1.1" 200 {size}'
    small = [line.format(i=i, p=page, size=1) for page in ("a.jsp", "b.jsp", "") for i in range(40)]
    large = [line.format(i=i, p="large.jsp", size=hashlib.sha512(str(i).encode()).hexdigest()) for i in range(2000)]
    for i in range(4):
        # Repeated lines, and ones without a page or a value.
        land(spark, data, "access_lines", [(x, "f") for x in [*small[i::4], *small[:4], *large[i::4], "junk", None]], i)
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    kept = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        out = stream_web.stream_logs_by_page(spark, data, run_dir=StreamRun(os.path.join(scratch, "run")))
    finally:
        for name, value in kept.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert sorted(r.line for r in out.collect()) == sorted([*small, *small[:4] * 4, *large])
    files = Counter(r.page for r in out.select("page", F.input_file_name()).distinct().collect())
    assert files.pop("large.jsp") > 1
    # A page that shares its task's lines with the large one may be split with it.
    assert sorted(files) == ["", "a.jsp", "b.jsp"] and min(files.values()) == 1


def test_stream_sessions_take_requests_of_any_age(spark, scratch):
    data = os.path.join(scratch, "data")
    run = StreamRun(os.path.join(scratch, "run"))

    def access(client, minutes):
        stamp = (T0 + dt.timedelta(minutes=minutes)).strftime("%d/%b/%Y:%H:%M:%S") + " +0000"
        return (f'{client} - - [{stamp}] "GET /a HTTP/1.1" 200 1', "web1/access.log")

    batches = [[access("c1", 0), access("c1", 20)], [access("c2", 900), access("c1", 910)],
               [access("c1", 930), access("c2", 890), access("c1", 45)]]
    for i, rows in enumerate(batches):
        land(spark, data, "access_lines", rows, i)
        out = stream_web.stream_web_sessions(spark, data, run_dir=run)
    got = sorted((r.client, r.session_start, r.session_end, r.requests) for r in out.collect())
    def m(x):
        return T0 + dt.timedelta(minutes=x)
    assert got == [("c1", m(0), m(45), 3), ("c1", m(910), m(930), 2), ("c2", m(890), m(900), 2)]


def test_late_lines_go_to_the_side_table(spark, scratch):
    data = os.path.join(scratch, "data")
    line = '10.0.0.1 HIT 5 [{stamp}] "GET http://h/v/1.mp4 HTTP/1.1" 200 10 "-" "a"'
    rows = [(line.format(stamp="01/Mar/2026:09:10:00 +0800"), "edge01/access-2026030110.log"),
            (line.format(stamp="01/Mar/2026:08:59:59 +0800"), "edge01/access-2026030110.log"),
            (line.format(stamp="01/Mar/2026:00:30:00 +0000"), "edge01/access-2026030110.log"),
            (line.format(stamp="01/Mar/2026:08:00:00 +0800"), "no-hour.log"),
            ("junk", "edge01/access-2026030110.log")]
    land(spark, data, "cdn_lines", rows, 0)
    run = StreamRun(os.path.join(scratch, "run"))
    late = stream_cdn.stream_late_cdn_lines(spark, data, run_dir=run)
    assert sorted((r.lag_seconds, r.event_time) for r in late.collect()) == [
        (3601, dt.datetime(2026, 3, 1, 0, 59, 59)), (5400, dt.datetime(2026, 3, 1, 0, 30))]
    assert stream_cdn.routed_lines(spark, run, late=False).count() == 3


def test_hourly_ip_sketches_merge_across_batches(spark, scratch):
    data = os.path.join(scratch, "data")
    line = '10.0.{a}.{b} HIT 5 [01/Mar/2026:0{h}:10:00 +0800] "GET http://h/v/1.mp4 HTTP/1.1" 200 10 "-" "a"'
    first = [(line.format(a=a, b=b, h=9), "edge01/access-2026030109.log") for a in range(3) for b in range(40)]
    second = first[:60] + [(line.format(a=9, b=b, h=9), "f") for b in range(5)] + \
        [(line.format(a=1, b=1, h=7), "f")]  # a late line for an earlier hour
    land(spark, data, "cdn_lines", first, 0)
    run = StreamRun(os.path.join(scratch, "run"))
    stream_cdn.stream_hourly_unique_ips_approx(spark, data, run_dir=run)
    land(spark, data, "cdn_lines", second, 1)
    got = {r.hour_start: r.approx_unique_ips
           for r in stream_cdn.stream_hourly_unique_ips_approx(spark, data, run_dir=run).collect()}
    assert got == {dt.datetime(2026, 3, 1, 1, 0): 125, dt.datetime(2026, 2, 28, 23, 0): 1}
