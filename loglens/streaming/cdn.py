"""Live reports over the raw CDN log read as a stream of landing files.

Event time is the bracketed time stamp read at its own offset. Windows are
epoch-aligned and never close, so late lines count in their own one. Each job
takes any stream with the table's columns as ``lines`` and, with ``every``,
goes on at that interval; calling it again then reads the result so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions import logs as L
from loglens.operators.ranking import top_k_per_group
from loglens.sources.tables import stream_table
from loglens.streaming.core import StreamRun, flatten_window, keep_totals, land, slice_counts, sliding_sums


# Fields that a line has wherever the pattern matches.
PATTERNS = {L.client_ipv4: L.IPV4, L.video_file: L.VIDEO}


def cdn_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "cdn_lines")


def _fields(spark: SparkSession, data_dir: str, lines: DataFrame | None, **fields) -> DataFrame:
    """The named fields of each line that has all of them, tested in the given order.

    A test for null makes Spark extract a field a second time, so matching its
    pattern replaces that test where it says the same.
    """
    lines, v = cdn_stream(spark, data_dir) if lines is None else lines, F.col("value")
    for find in fields.values():
        lines = lines.where(v.rlike(PATTERNS[find]) if find in PATTERNS else find(v).isNotNull())
    return lines.select(*[find(v).alias(name) for name, find in fields.items()])


def cdn_incremental_ingest(spark: SparkSession, data_dir: str, run_dir: StreamRun | None = None,
                           lines: DataFrame | None = None, every: str | None = None) -> DataFrame:
    """Append newly landed log files to a table of extracted fields.

    The file source remembers every file it has read in the checkpoint and
    the Parquet sink commits each micro-batch once, so any sequence of runs,
    stops and restarts on the same checkpoint holds every row exactly once.
    """
    r = run_dir or StreamRun.fresh(spark, "cdn-ingest")
    v = F.col("value")
    fields = (cdn_stream(spark, data_dir) if lines is None else lines).select(
        "log_file", "value", L.client_ipv4(v).alias("ip"), L.video_file(v).alias("video"),
        L.served_bytes(v).alias("bytes"))
    return land(fields, r.output(), r.checkpoint, every=every)


def stream_cdn_unique_ips(spark: SparkSession, data_dir: str, run_dir: StreamRun | None = None,
                          lines: DataFrame | None = None, every: str | None = None) -> DataFrame:
    """Live count of distinct client IPs; each one seen is kept in the state."""
    r = run_dir or StreamRun.fresh(spark, "stream-unique-ips")
    ips = _fields(spark, data_dir, lines, ip=L.client_ipv4).groupBy("ip").agg(F.count(F.lit(1)).alias("hits"))
    return keep_totals(ips, r.checkpoint, every).agg(F.count("ip").alias("unique_ips"))


def stream_video_unique_ips(spark: SparkSession, data_dir: str, run_dir: StreamRun | None = None,
                            lines: DataFrame | None = None, every: str | None = None) -> DataFrame:
    """Exact distinct client IPs per video over the stream; each pair seen is kept in the state."""
    r = run_dir or StreamRun.fresh(spark, "stream-video-ips")
    pairs = (_fields(spark, data_dir, lines, video=L.video_file, ip=L.client_ipv4).groupBy("video", "ip")
             .agg(F.count(F.lit(1)).alias("hits")))
    return keep_totals(pairs, r.checkpoint, every).groupBy("video").agg(F.count("ip").alias("unique_ips"))


def stream_cdn_hourly_traffic(spark: SparkSession, data_dir: str, run_dir: StreamRun | None = None,
                              lines: DataFrame | None = None, every: str | None = None) -> DataFrame:
    """Running served bytes per hour of day (as written), in bytes and GiB."""
    r = run_dir or StreamRun.fresh(spark, "stream-hourly-traffic")
    sums = (_fields(spark, data_dir, lines, hour=L.log_hour, bytes=L.served_bytes).groupBy("hour")
            .agg(F.sum("bytes").alias("bytes")))
    return (keep_totals(sums, r.checkpoint, every)
            .select("hour", "bytes", L.to_gib(F.col("bytes")).alias("gib")).orderBy("hour"))


def stream_hourly_unique_ips_approx(spark: SparkSession, data_dir: str, lg_config_k: int = 14,
                                    run_dir: StreamRun | None = None, lines: DataFrame | None = None,
                                    every: str | None = None) -> DataFrame:
    """HyperLogLog estimate of distinct client IPs per event-time hour.

    One sketch (2^14 buckets, about 0.8% relative error) is kept for each hour.
    """
    r = run_dir or StreamRun.fresh(spark, "stream-hourly-ips")
    events = _fields(spark, data_dir, lines, ts=L.event_instant, ip=L.client_ipv4)
    sketches = events.groupBy(F.window("ts", "1 hour")).agg(F.hll_sketch_agg("ip", lg_config_k).alias("sketch"))
    return flatten_window(keep_totals(sketches, r.checkpoint, every), "hour_start").select(
        "hour_start", F.hll_sketch_estimate("sketch").alias("approx_unique_ips"))


def stream_top_ips_window(spark: SparkSession, data_dir: str, k: int = 10, window: str = "10 minutes",
                          run_dir: StreamRun | None = None, lines: DataFrame | None = None,
                          every: str | None = None) -> DataFrame:
    """Per tumbling event-time window, the k busiest client IPs with their rank.

    The stream keeps the counts; ranking them takes the same two steps as in
    batch reports.
    """
    r = run_dir or StreamRun.fresh(spark, "stream-top-ips")
    hits = (_fields(spark, data_dir, lines, ts=L.event_instant, ip=L.client_ipv4).groupBy(F.window("ts", window), "ip")
            .agg(F.count(F.lit(1)).alias("hits")))
    counts = flatten_window(keep_totals(hits, r.checkpoint, every))
    ranked = top_k_per_group(counts, "window_start", "hits", "ip", k)
    return ranked.select("window_start", "ip", "hits", F.col("rank").cast("int"))


def stream_video_hits_window(spark: SparkSession, data_dir: str, length_seconds: int = 1800, slide_seconds: int = 600,
                             run_dir: StreamRun | None = None, lines: DataFrame | None = None,
                             every: str | None = None) -> DataFrame:
    """Requests per video over sliding event-time windows (30 min every 10 min)."""
    r = run_dir or StreamRun.fresh(spark, "stream-video-window")
    events = _fields(spark, data_dir, lines, video=L.video_file, ts=L.event_instant)
    slices = keep_totals(slice_counts(events, "ts", "video", slide_seconds, "hits"), r.checkpoint, every)
    return sliding_sums(slices, "video", length_seconds, slide_seconds, "hits")


def file_hour_start(log_file):
    """Start of the hour named by 'access-yyyymmddHH' in a file name, read at +08:00."""
    digits = F.nullif(F.regexp_extract(log_file, r"access-([0-9]{10})", 1), F.lit(""))
    return F.try_to_timestamp(F.concat(digits, F.lit(" +0800")), F.lit("yyyyMMddHH Z"))


def split_late_lines(lines: DataFrame, lateness_seconds: int) -> DataFrame:
    """Lines with event_time, lag_seconds and a ``late`` flag against their file hour."""
    v = F.col("value")
    hour = file_hour_start(F.col("log_file"))
    instant = L.event_instant(v)
    lag = F.unix_seconds(hour) - F.unix_seconds(instant)
    late = F.coalesce(lag > F.lit(lateness_seconds), F.lit(False))
    return lines.select("log_file", v.alias("line"), instant.alias("event_time"),
                        lag.alias("lag_seconds"), late.alias("late"))


def stream_late_cdn_lines(spark: SparkSession, data_dir: str, lateness_seconds: int = 3600,
                          run_dir: StreamRun | None = None, lines: DataFrame | None = None,
                          every: str | None = None) -> DataFrame:
    """Route lines written too long before their file's hour to a side table.

    A line is late when its event time is earlier than its file hour minus
    ``lateness_seconds``. The output is one table in two parts, ``late=true``
    and ``late=false``; ``routed_lines`` reads either. Returns the late lines.
    """
    r = run_dir or StreamRun.fresh(spark, "stream-late-lines")
    found = cdn_stream(spark, data_dir) if lines is None else lines
    land(split_late_lines(found, lateness_seconds), r.output(), r.checkpoint, partition_by=["late"], every=every)
    return routed_lines(spark, r, late=True)


def routed_lines(spark: SparkSession, run_dir: StreamRun, late: bool) -> DataFrame:
    """The late or the on-time lines that ``stream_late_cdn_lines`` has written."""
    schema = "log_file string, line string, event_time timestamp, lag_seconds bigint, late boolean"
    return spark.read.schema(schema).parquet(run_dir.output()).where(F.col("late") == F.lit(late)).drop("late")
