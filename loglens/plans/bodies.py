"""Collector events whose payload is raw bytes (table ``event_bodies``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.bodies import body_problem, decode_body
from loglens.session import run_folder
from loglens.sinks.files import read_or_empty
from loglens.sources.tables import read_table


def event_body_quarantine(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Split bodies into decoded valid events and a quarantine of bad ones.

    Valid bodies (non-empty, well-formed UTF-8) go decoded to
    ``<target>/table=events``; empty and malformed ones go unchanged, with
    the reason, to ``<target>/table=quarantine``, which is returned.
    """
    out = target or run_folder(spark, "body-quarantine")
    body, valid = F.col("body"), F.col("reason").isNull()
    (read_table(spark, data_dir, "event_bodies")
     .withColumn("reason", body_problem(body))
     .select("received", "collector", "reason", F.when(valid, decode_body(body)).alias("value"),
             F.when(~valid, body).alias("body"),
             F.when(valid, F.lit("events")).otherwise(F.lit("quarantine")).alias("table"))
     .write.mode("append").partitionBy("table").parquet(out))
    return read_or_empty(spark, os.path.join(out, "table=quarantine"),
                         "received timestamp, collector string, body binary, reason string")
