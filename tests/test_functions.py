"""Edge cases of the column functions, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loglens.functions import (
    body_problem,
    client_ipv4,
    decode_body,
    epoch_seconds,
    event_instant,
    hour_of_day,
    log_day,
    log_hour,
    log_year,
    request_page,
    served_bytes,
    video_file,
)
from loglens.functions.records import lenient_int


def one_column(spark, values, fn, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(fn(F.col(df.columns[0]))).collect()]


def test_ip_is_leftmost_dotted_quad_without_boundaries(spark):
    got = one_column(spark, ["999.1.1.1 x", "a 1.2.3.256", "none", "2001:db8::1 HIT", "", "10.0.0.255z"],
                     client_ipv4)
    assert got == ["99.1.1.1", "1.2.3.25", None, None, None, "10.0.0.255"]


def test_video_needs_digits_and_lower_case_dot_mp4(spark):
    got = one_column(spark, ["/promo/7xmp4/12.mp4", "/intro.mp4", "/v/2026/123.mp4?start=5", "/v/1.MP4",
                             "/v/trailer.mp4"], video_file)
    assert got == ["12.mp4", None, "123.mp4", None, None]


def test_hour_is_the_written_hour_not_the_minute(spark):
    line = '1.1.1.1 [03/Mar/2017:09:41:07 +0800] "GET /a HTTP/1.1" 200 1'
    assert one_column(spark, [line, "no time"], log_hour) == ["09", None]
    assert one_column(spark, [line], log_year) == ["2017"]
    assert one_column(spark, ["x [31/Dec/2025:23:30:00 -0500] y"], log_day) == ["2025-12-31"]


def test_served_bytes_boundaries(spark):
    lines = [
        'x 1200 77 "GET /a HTTP/1.1" 206 500 "-"',
        '"GET /a HTTP/1.1" 200 42',
        '"GET /a HTTP/1.1" 404 42 "-"',
        '"GET /a HTTP/1.1" 304 - "-"',
        '"GET /a HTTP/1.1" 1200 42 "-"',
        '"GET /a HTTP/1.1" 200 42x "-"',
        '"GET /a HTTP/1.1" 200 99999999999999999999999 "-"',
    ]
    assert one_column(spark, lines, served_bytes) == [500, 42, None, None, None, None, None]


def test_request_page_rules(spark):
    lines = [
        '1.1.1.1 - - [t] "GET /x/a.jsp?q=1 HTTP/1.1" 200 1',
        '1.1.1.1 - - [t] "GET /x/ HTTP/1.1" 200 1',
        '1.1.1.1 - - [t] "GET /x/a.jsp HTTP/1.1" 200 1 "http://r/b" "UA 1"',
        '1.1.1.1 - - [t] "GET /docs/a b.html HTTP/1.1" 200 1',
        'no quotes at all',
        '1.1.1.1 - - [t] "-" 408 0',
        '1.1.1.1 - - [t] "\\x16\\x03\\x01" 400 0',
    ]
    assert one_column(spark, lines, request_page) == ["a.jsp?q=1", "", "a.jsp", "a b.html", None, None, None]


def test_event_instant_reads_its_own_offset(spark):
    got = one_column(spark, ["x [31/Dec/2025:23:30:00 -0500] y", "x [01/Mar/2026:00:00:00 +0800] y", "x"],
                     event_instant)
    assert got == [dt.datetime(2026, 1, 1, 4, 30), dt.datetime(2026, 2, 28, 16, 0), None]


@pytest.mark.parametrize("session_tz", ["UTC", "America/New_York"])
def test_epoch_hour_ignores_session_zone(spark, session_tz):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_tz)
    try:
        df = spark.createDataFrame([("1487128633",), ("2524608000.75",), ("null",), (None,), ("12x",),
                                    ("9223372036854775807",)], "v string")
        rows = df.select(epoch_seconds(F.col("v")).alias("e"),
                         hour_of_day(epoch_seconds(F.col("v")), "UTC").alias("utc"),
                         hour_of_day(epoch_seconds(F.col("v")), "Asia/Shanghai").alias("sh")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    # Seconds beyond the timestamp range still have a UTC hour by arithmetic
    # but no local time elsewhere; nothing overflows.
    assert [tuple(r) for r in rows] == [(1487128633, "03", "11"), (2524608000, "00", "08"),
                                        (None, None, None), (None, None, None), (None, None, None),
                                        (9223372036854775807, "15", None)]


def test_white_space_is_more_than_spaces(spark):
    assert [r for r in one_column(spark, ["\t7\n", " 7 ", "7\x0b", "7 7"], lenient_int)] == [7, 7, 7, None]


def test_body_decoding_and_validation(spark):
    # Made-up bodies: valid text, a Latin-1 byte, a cut multi-byte character, empty, trailing newline.
    bodies = [b"a\xff", b"ok", b"a\xe2\x82", b"", b"line\n", b"\xc0\xaf"]
    df = spark.createDataFrame([(b,) for b in bodies], "b binary")
    rows = df.select(decode_body(F.col("b")), body_problem(F.col("b"))).collect()
    assert [r[0] for r in rows] == [b.decode("utf-8", "replace") for b in bodies]
    assert [r[1] for r in rows] == ["bad_utf8", None, "bad_utf8", "empty", None, "bad_utf8"]


def test_bodies_decode_in_any_charset(spark):
    df = spark.createDataFrame([(b"a\xff",), (b"",), (None,)], "b binary")
    assert [r[0] for r in df.select(decode_body(F.col("b"), "US-ASCII")).collect()] == ["a\ufffd", "", None]
    assert [r[0] for r in df.select(decode_body(F.col("b"), "ISO-8859-1")).collect()] == ["a\xff", "", None]
