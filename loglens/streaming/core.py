"""Running streaming queries and reading what they hold.

A stream's result lives where Spark itself keeps it exactly once:

* rows that are only added go to Parquet through Spark's file sink (``land``);
* running counts, sums and the like stay in the query's checkpointed state
  store, which ``running_table`` reads as a table, also while the query runs.

Either way a micro-batch that is repeated after a failure counts once, and a
query started again on the same folder goes on where it stopped. No watermark
ends a window, so late rows always count.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loglens.session import run_folder

# Lengths of a sliding window in one block of time.
BLOCK_WINDOWS = 64
# Sliding sums take so many times the usual partitions: a task holds the sums
# of all windows that its slices lie in, twice while it adds them up.
SUM_PARTITIONS = 3


@dataclass
class StreamRun:
    """Folders of one streaming job: its checkpoint and its outputs."""

    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> "StreamRun":
        return cls(run_folder(spark, purpose))

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "checkpoint")

    def output(self, name: str = "out") -> str:
        return os.path.join(self.root, name)


def query_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the query of a checkpoint; it outlives restarts."""
    return spark.read.schema("id string").json(os.path.join(checkpoint, "metadata")).first()["id"]


def active_query(spark: SparkSession, checkpoint: str) -> StreamingQuery | None:
    """The query that ``run`` has left running on a checkpoint, if any."""
    return next((q for q in spark.streams.active if q.name == checkpoint), None)


def run(writer: DataStreamWriter, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Start a query on ``checkpoint``.

    By default the call returns after all input present at the start has been
    processed, in as many micro-batches as the source allows. With ``every``,
    such as '5 seconds', the query goes on at that interval until it is
    stopped; ``active_query`` finds it.
    """
    writer = writer.option("checkpointLocation", checkpoint).queryName(checkpoint)
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def land(sdf: DataFrame, path: str, checkpoint: str, partition_by: Sequence[str] = (),
         every: str | None = None) -> DataFrame:
    """Append a stream to a Parquet table and return the table as a batch frame.

    The file sink lists the files of each finished micro-batch, so a batch
    repeated after a failure adds no row twice. While a query runs (``every``),
    calling again returns the table as it is by then.
    """
    spark = sdf.sparkSession
    if active_query(spark, checkpoint) is None:
        writer = sdf.writeStream.format("parquet").outputMode("append").option("path", path)
        run(writer.partitionBy(*partition_by) if partition_by else writer, checkpoint, every)
    try:
        return spark.read.schema(sdf.schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], sdf.schema)


def keep_totals(totals: DataFrame, checkpoint: str, every: str | None = None) -> DataFrame:
    """Keep a streaming aggregation up to date and return its current rows.

    ``totals`` groups a stream and takes counts, sums, least and greatest
    values or sketches, which are stored as they are; each kind at most once, as
    the store names values by their kind. Restarting goes on from
    the stored values. While a query runs (``every``), calling again returns
    the rows of its last finished micro-batch.
    """
    spark = totals.sparkSession
    if active_query(spark, checkpoint) is None:
        # The changed rows of a micro-batch need no copy elsewhere.
        run(totals.writeStream.format("noop").outputMode("update"), checkpoint, every)
    state = read_state(spark, checkpoint)
    if state is None:
        return spark.createDataFrame([], totals.schema)
    kinds = state.schema["value"].dataType.names
    if len(set(kinds)) < len(kinds):
        raise ValueError(f"the store cannot tell these values apart: {', '.join(kinds)}")
    return state.select("key.*", "value.*").toDF(*totals.columns)


def read_state(spark: SparkSession, checkpoint: str, variable: str | None = None) -> DataFrame | None:
    """What a stateful query holds after its last finished micro-batch; None before the first."""
    reader = spark.read.format("statestore")
    if variable:
        reader = reader.option("stateVarName", variable)
    try:
        return reader.load(checkpoint)
    except Exception as err:
        if finished_batches(spark, checkpoint):
            raise
        return None


def finished_batches(spark: SparkSession, checkpoint: str) -> int:
    """How many micro-batches a checkpoint records as finished."""
    path = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(checkpoint, "commits"))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return sum(s.getPath().getName().isdigit() for s in files.listStatus(path)) if files.exists(path) else 0


def flatten_window(df: DataFrame, start: str = "window_start", end: str | None = None) -> DataFrame:
    """Replace a ``window`` struct column by its start (and optionally end) columns."""
    cols = [F.col("window.start").alias(start)]
    if end:
        cols.append(F.col("window.end").alias(end))
    return df.select(*cols, *[c for c in df.columns if c != "window"])


def slice_counts(events: DataFrame, time: str, key: str, slide_seconds: int, name: str) -> DataFrame:
    """Streaming counts per ``key`` and slice of ``slide_seconds``, for ``sliding_sums``."""
    return events.groupBy(F.window(time, f"{slide_seconds} seconds"), key).agg(F.count(F.lit(1)).alias(name))


def sliding_sums(slices: DataFrame, key: str, length_seconds: int, slide_seconds: int, name: str) -> DataFrame:
    """Counts per sliding window, each the sum of the slices it covers: window_start, window_end, key, count.

    Rows are thus counted once, not once for each window they lie in. Slices
    are shuffled by key and block of time, and only then copied into their
    windows; a block bounds the slices of a key that one task must take.
    """
    if length_seconds % slide_seconds:
        raise ValueError("the length of a window must be a multiple of its slide")
    reach, block = length_seconds - slide_seconds, BLOCK_WINDOWS * length_seconds
    partitions = SUM_PARTITIONS * int(slices.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    last = F.unix_seconds("window.start")
    first = last - reach
    # A slice whose windows start in two blocks goes to both.
    blocks = F.sequence(first - F.pmod(first, F.lit(block)), last - F.pmod(last, F.lit(block)), F.lit(block).cast("long"))
    dealt = (slices.select(key, name, last.alias("last"), F.explode(blocks).alias("block"))
             .repartition(partitions, key, "block"))
    starts = F.sequence(F.greatest(F.col("last") - reach, "block"), F.least("last", F.col("block") + (block - slide_seconds)),
                        F.lit(slide_seconds).cast("long"))
    return (dealt.select(key, name, "block", F.explode(starts).alias("start"))
            .groupBy(key, "block", "start").agg(F.sum(name).alias(name))
            .select(F.timestamp_seconds("start").alias("window_start"),
                    F.timestamp_seconds(F.col("start") + length_seconds).alias("window_end"), key, name))


def preview_stream(sdf: DataFrame, checkpoint: str, n: int = 20, every: str | None = None) -> StreamingQuery:
    """Print the first ``n`` rows of every micro-batch (console sink)."""
    return run(sdf.writeStream.format("console").option("numRows", n).option("truncate", "false"), checkpoint, every)
