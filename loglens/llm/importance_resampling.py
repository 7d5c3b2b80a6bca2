"""Draw the documents that read most like a target text collection.

Each text is lower-cased, everything between words becomes one space, and an
overlapped scan finds the n-grams as spans, which are counted in a fixed number
of buckets by checksum. A document weighs as much as its n-grams are likelier
in the target than in the corpus; with random noise added that depends on its
id alone, the highest scores are a sample drawn in proportion to the weights.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm import arrays
from loglens.operators.ranking import global_rank
from loglens.session import checkpoint_root

#: Letters, digits and everything beyond ASCII stand for themselves, A-Z for a-z, all else for a space.
WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def ngrams(most: int) -> list[regex.Pattern]:
    """One pattern for each length from 1 to ``most`` words; they match whole words only."""
    return [regex.compile(rb"(?<![^ ])[^ ]+(?: [^ ]+){%d}(?![^ ])" % (n - 1)) for n in range(1, most + 1)]


def feature_buckets(text: bytes, patterns: list[regex.Pattern], buckets: int) -> np.ndarray:
    """The bucket of every n-gram of a text, in any order, repeats included."""
    spaced = b" ".join(text.translate(WORDS).split())
    sums = (zlib.crc32(found[0]) for pattern in patterns for found in pattern.finditer(spaced, overlapped=True))
    return (np.fromiter(sums, np.int64) % buckets).astype(np.min_scalar_type(buckets - 1))


def features(docs: DataFrame, id_col: str | None = None, text_col: str = "text", most: int = 1,
             buckets: int = 10_000) -> DataFrame:
    """(id, n_words, buckets) of every text; a null text has none. Without ``id_col`` the ids are null."""
    def scan(batches):
        patterns = ngrams(most)
        for batch in batches:
            found, words = [], []
            for text in batch["text"]:
                data = (text.as_py() or "").encode()
                found.append(feature_buckets(data, patterns, buckets).tobytes())
                words.append(len(data.translate(WORDS).split()))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(words, pa.int64()), pa.array(found, pa.binary())],
                                             ["id", "n_words", "buckets"])

    id_ = F.col(id_col).cast("long") if id_col else F.lit(None).cast("long")
    return (arrays.small_batches(docs).select(id_.alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(scan, "id long, n_words long, buckets binary"))


def bucket_counts(found: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all texts; one number per bucket comes back, whatever the input."""
    kind = np.min_scalar_type(buckets - 1)

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in batch["buckets"]:
                total += np.bincount(np.frombuffer(part.as_buffer(), kind), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in found.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[row[0]] = row[1]
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much likelier each bucket is in the target, with one more count for all."""
    odds = ((target + 1) * float(corpus.sum() + len(corpus))) / ((corpus + 1) * float(target.sum() + len(target)))
    return np.floor(1000 * np.log(odds)).astype(np.int64)


def noise(id_: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, from a hash of seed and id, so every run draws alike."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(id_.cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.ln(-F.ln((number + 0.5) / 4294967296.0))).cast("long")


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             target_col: str = "text", percent: int = 10, least_words: int = 20, most: int = 1,
             buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """(id, n_features, weight, score, rank) of every document; ``rank`` is null unless it is drawn.

    ``percent`` of the documents with at least ``least_words`` words are drawn
    by highest score, ties by smaller id. Null and empty texts weigh 0 and are
    never drawn; rows that repeat an id take part one by one. An empty target
    says nothing, so rare n-grams then weigh most.
    """
    checkpoint_root(docs.sparkSession)
    found = features(docs, id_col, text_col, most, buckets).checkpoint()  # the scan is what costs time
    gain = gains(bucket_counts(found, buckets), bucket_counts(features(target, None, target_col, most, buckets), buckets))
    kind = np.min_scalar_type(buckets - 1)

    def weigh(batches):
        for batch in batches:
            parts = [np.frombuffer(part.as_buffer(), kind) for part in batch["buckets"]]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["n_words"], pa.array([len(p) for p in parts], pa.int64()),
                 pa.array([int(gain[p].sum()) for p in parts], pa.int64())], ["id", "n_words", "n_features", "weight"])

    scored = (found.mapInArrow(weigh, "id long, n_words long, n_features long, weight long")
              .withColumn("score", F.col("weight") + noise(F.col("id"), seed))
              .withColumn("long_enough", F.col("n_words") >= least_words))
    drawn = percent * scored.where("long_enough").count() // 100
    order = [F.col("long_enough").desc(), F.col("score").desc(), F.col("id").asc()]
    return global_rank(scored, order).select(
        "id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def documents_like_benchmark(spark, data_dir: str) -> DataFrame:
    """A tenth of ``documents``, drawn by likeness to the texts of ``benchmark``; all are returned with their scores."""
    docs, target = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(docs, target).withColumnRenamed("id", "doc_id")
