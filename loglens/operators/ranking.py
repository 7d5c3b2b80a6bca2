"""Counting, top-k and ranking operators.

Aggregations use Spark's partial (map-side) then final hash aggregation,
so a key holding a large share of the rows is combined inside each task
before the shuffle and never lands whole on one reducer. Rankings are
built so that no single task has to see a whole group or the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import checkpoint_root

# Number of hash slices a group's keys are split into before ranking within
# the group; each slice keeps only its own top k, so the final per-group
# ranking sees at most SLICES * k rows per group.
SLICES = 16


def count_by_key(df: DataFrame, key: str | Sequence[str], name: str = "n") -> DataFrame:
    """Rows per key (NULL keys are the caller's to drop)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by_key(df: DataFrame, key: str | Sequence[str], value: str, name: str = "total") -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.sum(value).alias(name))


def count_sum_by_key(df: DataFrame, key: str, value: str, count_name: str = "n",
                     sum_name: str = "total") -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name), F.sum(value).alias(sum_name))


def count_distinct_by_key(df: DataFrame, key: str | Sequence[str], col: str,
                          name: str = "n") -> DataFrame:
    """Exact distinct values of ``col`` per key (two-level aggregation)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count_distinct(col).alias(name))


def order_desc(measure: str, key: str | Sequence[str]) -> list[Column]:
    """Measure descending, then key(s) ascending: a total order for ties."""
    keys = [key] if isinstance(key, str) else list(key)
    return [F.col(measure).desc(), *[F.col(k).asc() for k in keys]]


def top_k(df: DataFrame, measure: str, key: str | Sequence[str], k: int) -> DataFrame:
    """The k rows with the largest measure, ties broken by ascending key.

    Planned as TakeOrderedAndProject: each task keeps its own k best rows
    and only those reach the final merge.
    """
    return df.orderBy(*order_desc(measure, key)).limit(k)


def top_k_per_group(df: DataFrame, group: str | Sequence[str], measure: str, key: str,
                    k: int, rank_col: str = "rank") -> DataFrame:
    """Per group, the k rows with the largest measure and their 1-based rank.

    Two stages keep a group with very many keys from landing in one task:
    first rank within (group, hash slice of key) and keep k per slice, then
    rank the survivors within the group. The result is exact, because the
    group's top k are each in the top k of their own slice.
    """
    groups = [group] if isinstance(group, str) else list(group)
    order = order_desc(measure, key)
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(F.col(key)), F.lit(SLICES)))
    first = (sliced
             .withColumn("_r", F.row_number().over(Window.partitionBy(*groups, "_slice").orderBy(*order)))
             .where(F.col("_r") <= k)
             .drop("_slice", "_r"))
    ranked = first.withColumn(rank_col, F.row_number().over(Window.partitionBy(*groups).orderBy(*order)))
    return ranked.where(F.col(rank_col) <= k)


def number_rows(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """``df`` with the 1-based place of each row in the given total order.

    A window with no partition would pull every row into one task. Instead
    the rows are range-partitioned and sorted by the order and checkpointed
    (which fixes the partitions and cuts the lineage); each row's id then
    encodes its partition and its position in it. Places are the position
    plus the row count of all earlier partitions, from a table of one row
    per partition, so the broadcast is bounded by the partition count.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    numbered = (ordered.withColumn("_id", F.monotonically_increasing_id())
                .withColumn("_part", F.shiftright("_id", 33)))
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"))
    position = F.col("_id") - F.shiftleft(F.col("_part"), 33) + F.lit(1)
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + position).cast("long"))
            .drop("_id", "_part", "_offset"))


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """All rows in the given total order with consecutive 1-based ranks."""
    return number_rows(df, order, rank_col).orderBy(rank_col)


# Distinct values that a task may keep at once; each goes uncounted at most total * 3.5 / 16384 times.
TRACKED = 12_000


def frequent_items(rows: DataFrame, col: str, phi: float, name: str) -> DataFrame:
    """Values that make up at least ``phi`` of all rows, with their number; NULLs are left out.

    A first pass keeps a summary of fixed size in each task and merges them;
    it misses no value this frequent. Only the few values it names are then
    counted exactly, so the rest is never shuffled.
    """
    if phi * TRACKED < 8:
        raise ValueError("phi is too small for the summary")
    given = rows.where(F.col(col).isNotNull())
    found = given.agg(F.expr(f"approx_top_k({col}, {min(TRACKED, int(2 / phi) + 1)}, {TRACKED})").alias("items"),
                      F.count(F.lit(1)).alias("total")).first()
    named = [item["item"] for item in found["items"] or ()]
    return count_by_key(given.where(F.col(col).isin(named)), col, name).where(F.col(name) >= phi * found["total"])
