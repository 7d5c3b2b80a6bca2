"""Prepare a text corpus for training: filter, remove copies and leaks, pack.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; ``run``
writes it as Parquet to the shared checkpoint folder and hands it on. All but
the last keep the columns of the documents.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.decontamination import benchmark_matches
from loglens.llm.ngram_join import one_of_each_group
from loglens.llm.packing import pack
from loglens.llm.suffix_dedup import remove_repeated_strings
from loglens.llm.toxicity import fit, score
from loglens.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, by a model of the folder's labels."""
    model = fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score(docs, model).where("score < 0.5").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose 5-word shingles overlap by three quarters or more."""
    return one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut strings of 200 bytes and more that occur before; documents that lose all text go."""
    @F.arrow_udf("string")
    def text_of(kept: pa.Array) -> pa.Array:
        return pa.array([k.decode("utf-8", "ignore") for k in kept.to_pylist()])  # a cut may split a character

    cut = remove_repeated_strings(docs, keep_first=True).where("octet_length(kept) > 0 or n_units = 0")
    changed = F.size("spans") > 0
    columns = {"doc_id": F.col("id"), "text": F.when(~F.col("missing"), text_of("kept"))}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(changed, F.char_length("text")).otherwise(F.col("rest.n_chars"))
    out = cut.withColumn("text", columns["text"])
    return out.select(*[columns[c].alias(c) if c in ("doc_id", "n_chars") else F.col("text") if c == "text"
                        else F.col(f"rest.`{c}`") for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the folder's benchmark."""
    found = benchmark_matches(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.where("size(matches) = 0").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of at most 2048."""
    return pack(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
