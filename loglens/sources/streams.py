"""Streaming sources: landing folders, sockets, message topics and collectors.

Every source returns a streaming DataFrame; the jobs in ``loglens.streaming``
accept any of them, so a job tested on a landing folder runs unchanged on a
topic. Replayable sources (files, topics) give exactly-once results with a
checkpoint; a socket is not replayable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.bodies import decode_body


def stream_files(spark: SparkSession, path: str, fmt: str = "text", schema: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of files landing in a folder; files already present are read too.

    The file source records every file it has read in the checkpoint, so a
    restarted query neither re-reads nor skips a file.
    """
    reader = spark.readStream.format(fmt)
    if schema:
        reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def stream_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines read from a TCP peer: SDF[value]. Not replayable after a failure."""
    return (spark.readStream.format("socket")
            .option("host", host).option("port", port).load())


def stream_kafka(spark: SparkSession, servers: str, topics: str,
                 starting_offsets: str = "earliest") -> DataFrame:
    """Messages of the given topics with string key and value.

    Needs the Kafka connector on the classpath. The columns match the
    layout of a landed topic (topic, partition, offset, timestamp, key,
    value), so the order jobs accept either.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topics)
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select(
        "topic", "partition", "offset", "timestamp",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def stream_event_bodies(sdf: DataFrame, charset: str = "UTF-8",
                        keep: tuple[str, ...] = ("received", "collector")) -> DataFrame:
    """Decode the ``body`` bytes of collector events to a ``value`` text column."""
    return sdf.select(decode_body(F.col("body"), charset).alias("value"), *keep)


def replay_by_time(rows: DataFrame, time: str, batch_seconds: int, folder: str) -> DataFrame:
    """Play stored rows as a stream whose micro-batches follow each other in time.

    Each epoch-aligned span of ``batch_seconds`` that has rows is one
    micro-batch. The rows are first written to the new folder ``folder``, one
    file for each span; the file source takes the oldest file first, so each
    gets a modification time by its place. Rows without a time are left out.
    """
    spark, span = rows.sparkSession, F.floor(F.unix_seconds(time) / batch_seconds)
    (rows.where(F.col(time).isNotNull()).withColumn("_span", span).repartitionByRange("_span").sortWithinPartitions("_span")
     .write.partitionBy("_span").parquet(folder))
    spans = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = spans.getFileSystem(spark._jsc.hadoopConfiguration())
    folders = {int(s.getPath().getName().partition("=")[2]): s.getPath()
               for s in files.listStatus(spans) if "=" in s.getPath().getName()}
    for place, number in enumerate(sorted(folders)):
        for file in files.listStatus(folders[number]):
            files.setTimes(file.getPath(), (place + 1) * 1000, -1)
    return (spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
            .parquet(folder))
