"""Keyed merges of new data into stored tables.

The stored tables are plain Parquet folders, so a merge is expressed with
joins and aggregations: inserted keys are found with an anti-join, counts
are added with a full outer join, and "newest row wins" is a max over a
struct, which Spark aggregates partially before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def add_counts(existing: DataFrame, new: DataFrame, key: str | Sequence[str], count: str) -> DataFrame:
    """Existing counts plus new counts; keys present on either side survive."""
    keys = [key] if isinstance(key, str) else list(key)
    old = existing.select(*keys, F.col(count).alias("_old"))
    add = new.select(*keys, F.col(count).alias("_new"))
    return (old.join(add, keys, "full")
            .select(*keys, (F.coalesce("_old", F.lit(0)) + F.coalesce("_new", F.lit(0))).alias(count)))


def new_keys_only(existing: DataFrame, incoming: DataFrame, key: Sequence[str]) -> DataFrame:
    """Incoming rows whose key is not stored yet, one row per key."""
    return incoming.dropDuplicates(list(key)).join(existing.select(*key), list(key), "left_anti")


def newest_per_key(df: DataFrame, key: str, order: Sequence[Column], value_cols: Sequence[str]) -> DataFrame:
    """One row per key: the row that is greatest in ``order`` (NULLs lowest).

    ``max`` over a struct compares field by field, so the order columns come
    first and the values after; partial aggregation keeps a hot key from
    concentrating in one task.
    """
    order_names = [f"_o{i}" for i in range(len(order))]
    packed = F.struct(*[c.alias(n) for c, n in zip(order, order_names)],
                      *[F.col(c).alias(c) for c in value_cols])
    best = df.groupBy(key).agg(F.max(packed).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in value_cols])
