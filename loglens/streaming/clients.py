"""One live table of clients over the web servers, the CDN and the event collectors."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions import logs as L
from loglens.sources.streams import stream_event_bodies
from loglens.sources.tables import stream_table
from loglens.streaming.core import StreamRun, keep_totals

#: Each log's table and the column that counts its rows.
COUNTS = {"access_lines": "web_requests", "cdn_lines": "cdn_requests", "event_bodies": "events"}


def stream_client_activity(spark: SparkSession, data_dir: str, run_dir: StreamRun | None = None,
                           logs: dict[str, DataFrame] | None = None, every: str | None = None) -> DataFrame:
    """Per client IP: when it was first and last seen in any log, and its rows in each.

    The three streams feed one set of counters, one for each client and log, so
    late rows count like others. ``logs`` may give other
    streams by the tables' names. With ``every`` the query goes on at that
    interval; calling again then reads the table as it is.
    """
    r = run_dir or StreamRun.fresh(spark, "client-activity")
    logs = logs or {table: stream_table(spark, data_dir, table) for table in COUNTS}

    def seen(table):
        lines = stream_event_bodies(logs[table], keep=()) if table == "event_bodies" else logs[table]
        v = F.col("value")
        return lines.select(L.client_ipv4(v).alias("ip"), L.event_instant(v).alias("instant"), F.lit(table).alias("log"))

    rows = reduce(DataFrame.unionByName, [seen(table) for table in COUNTS]).dropna()
    counters = rows.groupBy("ip", "log").agg(F.min("instant").alias("first_seen"), F.max("instant").alias("last_seen"),
                                             F.count(F.lit(1)).alias("n"))
    return keep_totals(counters, r.checkpoint, every).groupBy("ip").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        *[F.sum(F.when(F.col("log") == table, F.col("n")).otherwise(0)).alias(name) for table, name in COUNTS.items()])
