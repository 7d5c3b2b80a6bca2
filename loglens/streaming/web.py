"""Live jobs over the web access log read as a stream of landing files.

Each takes any stream with the table's columns as ``lines`` and, with
``every``, goes on at that interval; calling it again reads the result so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions import logs as L
from loglens.operators.sessions import merge_sessions
from loglens.plans.web import page_hits
from loglens.sinks.files import folder_name
from loglens.sources.tables import stream_table
from loglens.streaming.core import StreamRun, keep_totals, land


def access_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "access_lines")


def stream_logs_by_page(spark: SparkSession, data_dir: str, run_dir: StreamRun | None = None,
                        lines: DataFrame | None = None, every: str | None = None) -> DataFrame:
    """Route lines continuously into one output folder per page.

    Spark's file sink lists the files of every finished micro-batch, so a
    batch that is retried adds no line twice. A page gets one file in each
    micro-batch; adaptive execution splits only what is too large for a task.
    Returns (page, line) as stored.
    """
    r = run_dir or StreamRun.fresh(spark, "stream-by-page")
    v = F.col("value")
    rows = ((access_stream(spark, data_dir) if lines is None else lines)
            .select(L.request_page(v).alias("page"), v.alias("line"))
            .where(F.col("page").isNotNull())
            .withColumn("page_key", folder_name(F.col("page")))
            .hint("rebalance", "page_key"))
    return land(rows, r.output(), r.checkpoint, partition_by=["page_key"], every=every).select("page", "line")


def stream_page_hits_running(spark: SparkSession, data_dir: str, run_dir: StreamRun | None = None,
                             lines: DataFrame | None = None, every: str | None = None) -> DataFrame:
    """Running hits per page; a micro-batch touches only the pages whose count changes."""
    r = run_dir or StreamRun.fresh(spark, "stream-page-hits")
    lines = access_stream(spark, data_dir) if lines is None else lines
    return keep_totals(page_hits(lines), r.checkpoint, every)


def stream_web_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30, run_dir: StreamRun | None = None,
                        lines: DataFrame | None = None, every: str | None = None) -> DataFrame:
    """Client sessions (gap > 30 minutes splits) maintained over the access log stream.

    A client's requests within a span as long as the gap are in one session,
    so the stream keeps only the first, last and number of each span; reading
    joins spans that touch. No session is ever closed, so a request finds the
    right one however late it comes.
    """
    r = run_dir or StreamRun.fresh(spark, "stream-sessions")
    v, gap = F.col("value"), gap_minutes * 60
    lines = access_stream(spark, data_dir) if lines is None else lines
    spans = (lines.select(L.first_token(v).alias("client"), L.event_instant(v).alias("ts")).dropna()
             .groupBy("client", F.window("ts", f"{gap} seconds"))
             .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("requests")))
    return merge_sessions(keep_totals(spans, r.checkpoint, every).drop("window"), "client", gap)
