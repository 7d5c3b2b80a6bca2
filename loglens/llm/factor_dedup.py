"""Remove word passages that occurred before, by relative Lempel-Ziv parsing.

Documents are parsed greedily into factors copied from indexed reference
blocks. A factor of at least ``window`` words is a duplicate span. The blocks
together index the whole input; a document meets only those that hold one of
its grams (see ``blocks``).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm import arrays, blocks


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 20) -> DataFrame:
    """Cut every word that lies in a run of ``window`` words which also starts earlier.

    Earlier means in a document with a smaller id, or before it in the same
    document. Returns one row a document: ``id``, ``n_units`` (words),
    ``spans`` (removed word ranges), ``kept`` (remaining words joined by one
    space, UTF-8) and ``rest`` (a struct with all other input columns).

    Null texts count as empty and lose nothing, like texts of fewer words
    than a window. Null ids come last. Rows that share an id are separate
    documents in a fixed order, so of repeated rows one keeps its words.
    """
    windows = blocks.Windows(window, max(1, window * 2 // 5), "word")
    n = blocks.block_count(docs, text_col)
    texts = blocks.deal(docs, n, id_col, text_col)
    grams = blocks.repeated_grams(texts, n, windows)

    @arrays.tidy
    def candidates(left: pa.Table, right: pa.Table) -> pa.Table:
        block = blocks.Block(left, windows)
        listed, hot = blocks.gram_lists(right)
        found = [[np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]]
        for base, codes, hashes, chosen in block.pieces():
            at = np.flatnonzero(chosen >= 0)
            gram = hashes[chosen[at]]
            shared = arrays.member(gram, listed)
            at = at[shared]
            for part, values in zip(found, (at + base, arrays.window_hashes(codes, window)[at], gram[shared])):
                part.append(values)
        at, hashes, gram = map(np.concatenate, found)
        is_hot = hot[np.searchsorted(listed, gram)] if len(gram) else np.zeros(0, bool)
        return blocks.window_rows(block, left["block"][0].as_py() if left.num_rows else 0, n,
                                  at, hashes, gram, is_hot, keep_first=True)

    factors = (texts.groupBy("block").cogroup(grams.groupBy("block"))
               .applyInArrow(candidates, blocks.WINDOW_ROWS)
               .groupBy("bucket").applyInArrow(lambda t: blocks.run_table(*blocks.factor_windows(t, keep_first=True)),
                                                   blocks.RUNS))
    return blocks.cut_out(texts, factors, windows)


def first_passages(spark, data_dir: str) -> DataFrame:
    """``documents`` without repeats of 20-word passages: counts and a digest of the kept words."""
    result = remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return result.select(F.col("id").alias("doc_id"), F.col("n_units").alias("n_words"),
                         removed_units().alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def removed_units():
    return F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
