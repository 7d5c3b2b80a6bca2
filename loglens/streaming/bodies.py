"""Streams of collector events carrying raw byte bodies.

Each job takes any stream with the table's columns as ``events`` and, with
``every``, goes on at that interval; calling it again reads the result so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.plans.web import page_hits
from loglens.sources.streams import stream_event_bodies
from loglens.sources.tables import stream_table
from loglens.streaming.core import StreamRun, keep_totals, land


def event_body_stream(spark: SparkSession, data_dir: str, charset: str = "UTF-8",
                      run_dir: StreamRun | None = None, events: DataFrame | None = None,
                      every: str | None = None) -> DataFrame:
    """Decode every event body to text and land it with its receive time and collector.

    Decoding never fails: each ill-formed UTF-8 sequence becomes U+FFFD.
    """
    r = run_dir or StreamRun.fresh(spark, "body-stream")
    events = stream_table(spark, data_dir, "event_bodies") if events is None else events
    return land(stream_event_bodies(events, charset), r.output(), r.checkpoint, every=every)


def stream_event_body_pages(spark: SparkSession, data_dir: str, run_dir: StreamRun | None = None,
                            events: DataFrame | None = None, every: str | None = None) -> DataFrame:
    """Running hits per requested page of decoded event bodies."""
    r = run_dir or StreamRun.fresh(spark, "body-pages")
    events = stream_table(spark, data_dir, "event_bodies") if events is None else events
    return keep_totals(page_hits(stream_event_bodies(events, keep=())), r.checkpoint, every)
