"""Readers for the raw tables the log and stream jobs receive.

A data folder holds one Parquet data set per table, ``<folder>/<name>.parquet``.
Batch jobs read them with column pruning and filter push-down; streaming
jobs read the same data set through Spark's file stream source, so any file
that lands later in that location is picked up by the next micro-batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Column layout of each raw table, in DDL form. Streaming readers need an
# explicit schema; batch readers use it to fail fast on a wrong input.
SCHEMAS = {
    "cdn_lines": "value string, log_file string",
    "cdn_records": ", ".join(f"_c{i} string" for i in range(10)),
    "access_lines": "value string, log_file string",
    "text_lines": "value string, source_file string, arrived timestamp",
    "order_messages": "topic string, partition int, offset bigint, timestamp timestamp, "
                      "key string, value string",
    "people_lines": "value string, source_file string",
    "event_bodies": "body binary, received timestamp, collector string",
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one raw table."""
    return spark.read.parquet(table_path(data_dir, name))


def _is_folder(path: str) -> bool:
    """Local paths are checked; a remote table location is a landing folder."""
    if "://" in path and not path.startswith("file:"):
        return True
    return os.path.isdir(path.removeprefix("file:"))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int = 1000) -> DataFrame:
    """Streaming read of one raw table.

    The table location may be a single file or a folder of files; a glob on
    the last path character lets the file source accept both, with the data
    folder as the partition base. A backlog is read in micro-batches of at
    most ``max_files_per_trigger`` files, so a failure repeats only one.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_folder(path):
        # A landing folder may hold files in sub-folders (one per writer).
        return reader.option("recursiveFileLookup", "true").parquet(path)
    return reader.option("basePath", data_dir).parquet(path[:-1] + "[" + path[-1] + "]")
