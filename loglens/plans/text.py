"""Word statistics over landed text lines (table ``text_lines``).

Tokens follow ``loglens.functions.text.tokenize``: split on the single
space only, empty tokens kept except trailing ones, text kept as written.
A hot word is combined inside each task before the shuffle (partial
aggregation), so skewed vocabularies do not overload one reducer.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.text import explode_tokens
from loglens.operators.merge import add_counts
from loglens.operators.ranking import count_by_key, frequent_items, order_desc, top_k
from loglens.session import run_folder
from loglens.sinks.files import write_text
from loglens.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def word_counts(lines: DataFrame) -> DataFrame:
    """DF[word, n]: occurrences of every token over the given lines."""
    return count_by_key(explode_tokens(lines), "word", "n")


def word_count(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Count every token and save the counts as '(word,n)' text lines.

    The counts are computed once, written, and the written table is read
    back and returned as DF[word, n].
    """
    out = target or run_folder(spark, "word-count")
    counts_dir = os.path.join(out, "counts")
    word_counts(_lines(spark, data_dir)).write.mode("errorifexists").parquet(counts_dir)
    counts = spark.read.schema("word string, n bigint").parquet(counts_dir)
    write_text(counts, os.path.join(out, "text"), "(%s,%s)")
    return counts


def top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent tokens with their rank; ties by code point order."""
    best = top_k(word_counts(_lines(spark, data_dir)), "n", "word", k)
    # Numbering the k survivors needs only one small task.
    rank = F.row_number().over(Window.orderBy(*order_desc("n", "word")))
    return best.select("word", "n", rank.cast("int").alias("rank"))


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token occurrence with its file and arrival time."""
    return explode_tokens(_lines(spark, data_dir), keep=("source_file", "arrived"))


def frequent_words_approx(spark: SparkSession, data_dir: str, phi: float = 0.005) -> DataFrame:
    """Words holding at least ``phi`` of all tokens, with their counts, found in bounded memory."""
    return frequent_items(explode_tokens(_lines(spark, data_dir)), "word", phi, "approx_n")


def word_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """tf-idf of every word in every landed file (a file is one document).

    idf = ln((M + 1) / (df + 1)) with M documents; the empty token is
    ignored. Document frequency comes from an aggregation of (file, word)
    pairs, so no step needs a whole document in one place.
    """
    tokens = explode_tokens(_lines(spark, data_dir), keep=("source_file",)).where(F.col("word") != F.lit(""))
    tf = count_by_key(tokens, ["source_file", "word"], "tf")
    df = tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    docs = _lines(spark, data_dir).select(F.count_distinct("source_file")).scalar()
    idf = F.ln((docs + F.lit(1.0)) / (F.col("df") + F.lit(1.0)))
    return (tf.join(df, "word")
            .select("source_file", "word", "tf", "df", (F.col("tf") * idf).alias("tfidf")))


def merge_word_counts(stored: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Add the counts of ``new_lines`` into a stored DF[word, n]."""
    return add_counts(stored, word_counts(new_lines), "word", "n")


def word_count_merge(spark: SparkSession, data_dir: str, cutoff: datetime | str | None = None,
                     target: str | None = None) -> DataFrame:
    """Fold the counts of lines arriving at or after ``cutoff`` into a stored table.

    The stored table is built here from the lines before ``cutoff`` (by
    default the midpoint of the arrival range) and written; the merge adds
    the new counts to it and writes the merged table next to it.
    """
    out = target or run_folder(spark, "word-count-merge")
    lines = _lines(spark, data_dir)
    if cutoff is None:
        bounds = lines.agg(F.min("arrived").alias("lo"), F.max("arrived").alias("hi")).first()
        cutoff = bounds["lo"] + (bounds["hi"] - bounds["lo"]) / 2 if bounds["lo"] else datetime(1970, 1, 1)
    cut = F.lit(cutoff).cast("timestamp")
    stored_dir = os.path.join(out, "stored")
    word_counts(lines.where(F.col("arrived") < cut)).write.parquet(stored_dir)
    stored = spark.read.schema("word string, n bigint").parquet(stored_dir)
    merged_dir = os.path.join(out, "merged")
    merge_word_counts(stored, lines.where(F.col("arrived") >= cut)).write.parquet(merged_dir)
    return spark.read.schema("word string, n bigint").parquet(merged_dir)
