"""Field extractors against Python's re (same leftmost-first semantics) on generated text."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loglens.functions import logs as L

# Fragments that make up log-like lines, including near misses.
FRAGMENTS = ["10.0.0.1", "999.1.1.1", "1.2.3.256", "255.255.255.255", "01.2.3.4", "2001:db8::1", " ", "  ",
             "\t", '"', '"GET /v/12.mp4 HTTP/1.1"', "12.mp4", ".MP4", "xmp4", "/intro.mp4", " 200 ", " 206 ",
             " 304 ", "-", "42", " 1200 77", "[01/Mar/2026:09:41:07 +0800]", "2017:10:11:12", "/x/", "?q=1",
             "a b", "中", "é"]

lines = st.lists(st.sampled_from(FRAGMENTS), min_size=0, max_size=12).map("".join)


def python_fields(line):
    ip = re.search(L.IPV4, line)
    video = re.search(L.VIDEO, line)
    hour = re.search(L.YEAR_HOUR, line)
    size = re.search(L.served_bytes_pattern(), line)
    path = re.search(L.REQUEST_PATH, line)
    page = path.group(1)[1:].rsplit("/", 1)[-1] if path else None
    return (ip.group(0) if ip else None, video.group(0) if video else None, hour.group(2) if hour else None,
            int(size.group(1)) if size else None, page)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(lines, min_size=1, max_size=40))
def test_spark_extractors_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    v = F.col("value")
    got = [tuple(r) for r in df.select(L.client_ipv4(v), L.video_file(v), L.log_hour(v), L.served_bytes(v),
                                       L.request_page(v)).collect()]
    assert got == [python_fields(x) for x in values]
