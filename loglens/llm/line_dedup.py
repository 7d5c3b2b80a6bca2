"""Drop lines that many documents share, keeping them in one document each.

Hashes of the longer lines are range-partitioned and sorted by line, document
and position, so one pass over each partition meets a line's holders in turn.
A line that a third of all documents hold spreads over many partitions; what a
partition cannot tell about the lines at its two ends is settled from one short
record each. What comes back are compressed bitmaps of the lines to keep, not
texts.
"""

from __future__ import annotations

import string
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from loglens.llm import arrays
from loglens.session import checkpoint_root

WHITE_SPACE = " \t\n\x0b\f\r"
#: A line of a document to drop. With a hash it is one to settle; with ``docs``, the holders met in one partition.
MARKS = "id long, version long, line int, high long, low long, docs long"


def line_key(line: Column) -> Column:
    """What makes two lines the same: no white space around them, and A-Z in lower case."""
    return F.translate(F.trim(line, F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _judge(least_docs: int):
    """A pass over rows sorted by line, then document with the keeping one first, then position."""
    def settled(batches):
        key, keeper, last, docs, opening, waiting = None, None, None, 0, True, []
        for batch in batches:
            out = []
            for row in zip(*(batch[c].to_pylist() for c in ("high", "low", "id", "version", "line"))):
                high, low, doc, version, line = row
                if (high, low) != key:
                    if key is not None:
                        if opening:  # earlier partitions may hold this line as well
                            out += waiting
                            out.append((keeper, None, None, *key, docs))
                            opening = False
                    key, keeper, last, docs, waiting = (high, low), doc, None, 0, []
                if doc != last:
                    docs, last = docs + 1, doc
                    if docs == least_docs:
                        out += [(*w[:3], None, None, None) for w in waiting]
                        waiting = []
                if docs >= least_docs and docs > 1:
                    out.append((doc, version, line, None, None, None))
                elif docs > 1:
                    waiting.append((doc, version, line, high, low, None))
                elif opening:
                    out.append((doc, version, line, high, low, None))
            yield _marks(out)
        if key is not None:  # later partitions may go on with this line
            yield _marks([*waiting, (keeper, None, None, *key, docs)])
    return settled


def _marks(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    columns = zip(*rows) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      ["id", "version", "line", "high", "low", "docs"])


def dropped_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = 40,
                  least_docs: int = 5) -> DataFrame:
    """(id, version, line) of every line to drop, counted from 0 in its text.

    A line of at least ``least_chars`` characters that at least ``least_docs``
    documents hold stays only in the one with the largest id, where all its
    repeats stay. Rows with the same id count as one document; ``version``, a
    hash of the text, tells them apart. Rows without an id or text are left
    alone.
    """
    checkpoint_root(docs.sparkSession)
    id_, text, key = F.col(id_col).cast("long"), F.col(text_col), line_key(F.col("value"))
    lines = (docs.where(id_.isNotNull() & text.isNotNull())
             .select(id_.alias("id"), F.xxhash64(text).alias("version"), F.posexplode(lines_of(text)).alias("line", "value"))
             .where(F.char_length("value") >= least_chars).withColumn("value", key)
             .where(F.char_length("value") >= least_chars)
             .select(F.xxhash64("value").alias("high"), F.xxhash64(F.lit(1), "value").alias("low"), "id", "version", "line"))
    order = ["high", "low", F.col("id").desc()]
    marks = (lines.repartitionByRange(*order).sortWithinPartitions(*order, "version", "line")
             .mapInArrow(_judge(least_docs), MARKS).checkpoint())
    # Two lines at most for each partition, so few enough to hand to all tasks.
    ends = (marks.where("docs is not null").groupBy("high", "low")
            .agg(F.sum("docs").alias("holders"), F.max("id").alias("keeper")))
    open_ = marks.where("docs is null and high is not null").join(F.broadcast(ends), ["high", "low"])
    return (marks.where("high is null")
            .unionByName(open_.where((F.col("holders") >= least_docs) & (F.col("id") != F.col("keeper"))),
                         allowMissingColumns=True)
            .select("id", "version", "line"))


@F.arrow_udf(BinaryType())
def _bitmap(lines: pa.Array) -> pa.Array:
    out = []
    for dropped in lines:
        dropped = np.asarray(dropped.values)
        keep = np.ones((int(dropped.max()) // 8 + 1) * 8, bool)
        keep[dropped] = False
        out.append(zlib.compress(np.packbits(keep).tobytes()))
    return pa.array(out, pa.binary())


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = 40,
                 least_docs: int = 5) -> DataFrame:
    """(id, version, n_dropped, keep) of each document that loses lines; see ``dropped_lines``.

    ``keep`` is a zlib-compressed bitmap with the first line in the highest
    bit of the first byte: 0 drops the line. Lines beyond its end stay.
    """
    lost = dropped_lines(docs, id_col, text_col, least_chars, least_docs).groupBy("id", "version")
    return (lost.agg(F.collect_set("line").alias("lines"))
            .select("id", "version", F.size("lines").cast("long").alias("n_dropped"), _bitmap("lines").alias("keep")))


@F.arrow_udf(StringType())
def kept_text(text: pa.Array, keep: pa.Array) -> pa.Array:
    """The lines of each text that its bitmap keeps; null where there is no bitmap."""
    out = []
    for value, bitmap in zip(text, keep):
        if bitmap.as_py() is None:
            out.append(None)
            continue
        lines = value.as_py().split("\n")
        bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap.as_py()), np.uint8))
        out.append("\n".join(line for i, line in enumerate(lines) if i >= len(bits) or bits[i]))
    return pa.array(out, pa.string())


def documents_without_shared_lines(spark, data_dir: str) -> DataFrame:
    """``documents`` after shared lines are dropped: how many go, and a digest of the text that stays."""
    docs = arrays.small_batches(spark.read.parquet(f"{data_dir}/documents.parquet")).select("doc_id", "text")
    changes = keep_bitmaps(docs).withColumnRenamed("id", "doc_id")
    joined = docs.withColumn("version", F.xxhash64("text")).join(changes, ["doc_id", "version"], "left")
    kept = F.coalesce(kept_text(F.when(F.col("keep").isNotNull(), F.col("text")), F.col("keep")), F.col("text"), F.lit(""))
    return joined.select("doc_id", F.size(lines_of(F.col("text"))).cast("long").alias("n_lines"),
                         F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
                         F.sha2(kept, 256).alias("kept_sha256"))
