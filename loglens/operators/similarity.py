"""For every set, the sets most like it by shared members."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.ranking import count_by_key, number_rows, order_desc, top_k_per_group
from loglens.session import checkpoint_root

# A member is busy in two blocks if more than one in BUSIEST of their pairs of sets share it.
BUSIEST = 200
# Sets in a block; two blocks meet in one task.
BLOCK = 1024
# Memberships, about, that a task holds at once.
SLICE = 1 << 18
# Tasks, at most, that the pairs of blocks are dealt to.
TASKS = 2000


def related_sets(members: DataFrame, set_col: str, member_col: str, k: int) -> DataFrame:
    """The k sets with the highest Jaccard similarity to each set: set, related, shared, similarity, rank.

    Only sets with a common member are related; ties go to the smaller name.
    Repeated rows change nothing, and rows without a set or member are left out.

    Sets of like size form blocks, and every two blocks meet in a task, which
    counts the shared members of all their sets in one matrix and keeps the k
    best of each set. So the pairs are never rows, however many members they
    share. Members come in slices, so a task's memory does not grow with them.
    """
    checkpoint_root(members.sparkSession)
    rows = members.select(F.col(set_col).alias("name"), F.col(member_col).alias("member")).dropna().distinct().checkpoint()
    sets = _numbered(count_by_key(rows, "name", "size")).checkpoint()
    total = sets.agg(F.count(F.lit(1)).alias("sets"), F.sum("size").alias("members")).first()
    blocks = max(1, -(-total["sets"] // BLOCK))

    found = _best_of_blocks(_pieces(rows, sets, 1 + (total["members"] or 0) // SLICE), blocks, k)
    found = found.join(sets.select(F.col("id").alias("other"), F.col("name").alias("related")), "other").drop("other")
    best = top_k_per_group(found, "id", "similarity", "related", k)
    return best.join(sets, "id").select(F.col("name").alias(set_col), "related", "shared", "similarity",
                                        F.col("rank").cast("int"))


def _numbered(sizes: DataFrame) -> DataFrame:
    """(id, name, size): block i has the ids from i * BLOCK on, in the order of the names."""
    block = F.floor((F.col("place") - 1) / BLOCK)
    row = F.row_number().over(Window.partitionBy("block").orderBy("name")) - 1
    return (number_rows(sizes, order_desc("size", "name"), "place").withColumn("block", block)
            .select((F.col("block") * BLOCK + row).alias("id"), "name", "size"))


def _pieces(rows: DataFrame, sets: DataFrame, slices: int) -> DataFrame:
    """(slice, block, members, sets): the memberships of a block in a slice of the members, by member."""
    size = BLOCK

    def pack(table: pa.Table) -> pa.Table:
        member = table["member"].combine_chunks().dictionary_encode().indices.to_numpy().astype(np.uint32)
        block, row = np.divmod(table["id"].to_numpy(), size)
        order = np.lexsort((member, block))
        present, starts = np.unique(block[order], return_index=True)
        cut = np.split(order, starts[1:])
        return pa.table({"slice": pa.array([table["slice"][0].as_py()] * len(cut), pa.int32()),
                         "block": pa.array(present, pa.int32()),
                         "members": pa.array([member[c].tobytes() for c in cut], pa.binary()),
                         "sets": pa.array([row[c].astype(np.uint16).tobytes() for c in cut], pa.binary())})

    slice_ = F.pmod(F.xxhash64("member"), F.lit(slices)).cast("int")
    return (rows.join(sets, "name").select(slice_.alias("slice"), "member", "id")
            .groupBy("slice").applyInArrow(pack, "slice int, block int, members binary, sets binary"))


def _best_of_blocks(pieces: DataFrame, blocks: int, k: int) -> DataFrame:
    """(id, other, shared, similarity): of each set, the k most similar ones in every block."""
    size, busiest = BLOCK, BUSIEST

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = (piece for batch in batches for piece in batch.to_pylist())
        for (first, second), met in groupby(every, lambda p: (p["first"], p["second"])):
            shared, sizes = np.zeros((size, size)), np.zeros((2, size))
            for _, part in groupby(met, lambda p: p["slice"]):
                side = {p["block"]: (np.frombuffer(p["members"], np.uint32), np.frombuffer(p["sets"], np.uint16))
                        for p in part}
                for i, block in enumerate((first, second)):
                    if block in side:
                        sizes[i] += np.bincount(side[block][1], minlength=size)
                if first in side and second in side:
                    _add_shared(shared, side[first], side[second], busiest)
            if first == second:
                np.fill_diagonal(shared, 0)
            like = shared / np.maximum(sizes[0][:, None] + sizes[1] - shared, 1)
            yield _best(like, shared, first * size, second * size, k)
            if first != second:
                yield _best(like.T, shared.T, second * size, first * size, k)

    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    met = pieces.withColumn("other", other).select(F.least("block", "other").alias("first"),
                                                   F.greatest("block", "other").alias("second"),
                                                   "slice", "block", "members", "sets")
    return (met.repartition(min(TASKS, blocks * (blocks + 1) // 2), "first", "second")
            .sortWithinPartitions("first", "second", "slice")
            .mapInArrow(compare, "id long, other long, shared long, similarity double"))


def _add_shared(shared: np.ndarray, left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray],
                busiest: int) -> None:
    """Add the number of members that each set on the left shares with each on the right.

    Busy members are columns of two matrices that are multiplied; of the
    others, every pair of sets that share one is counted.
    """
    size = len(shared)
    n = 1 + int(max(left[0][-1], right[0][-1]))
    here, there = np.bincount(left[0], minlength=n), np.bincount(right[0], minlength=n)
    busy = here * there * busiest > size * size
    columns = np.flatnonzero(busy)
    for start in range(0, len(columns), size):
        place = np.full(n, -1)
        place[columns[start:start + size]] = np.arange(len(columns[start:start + size]))
        sides = []
        for member, row in (left, right):
            inside = place[member] >= 0
            sides.append(np.zeros((size, size), np.float32))
            sides[-1][row[inside], place[member[inside]]] = 1
        shared += sides[0] @ sides[1].T

    rest = np.flatnonzero(~busy[left[0]] & (there[left[0]] > 0))
    repeats = there[left[0][rest]]
    begin = (np.cumsum(there) - there)[left[0][rest]]
    ends = np.cumsum(repeats)
    for part in np.split(np.arange(len(rest)), np.searchsorted(ends, np.arange(1 << 21, ends[-1] if len(ends) else 0, 1 << 21))):
        times = repeats[part]
        at = np.arange(times.sum()) + np.repeat(begin[part] - (np.cumsum(times) - times), times)
        cells = np.repeat(left[1][rest[part]].astype(np.int64) * size, times) + right[1][at]
        shared += np.bincount(cells, minlength=size * size).reshape(size, size)


def _best(like: np.ndarray, shared: np.ndarray, first_id: int, first_other: int, k: int) -> pa.RecordBatch:
    """The k highest positive values of each row; of equal ones, those in the first columns."""
    n = like.shape[1]
    kth = np.partition(like, n - min(max(k, 1), n), axis=1)[:, n - min(max(k, 1), n), None]
    above, equal = like > kth, (like == kth) & (like > 0)
    row, column = np.nonzero(above | equal & (np.cumsum(equal, axis=1) <= k - above.sum(axis=1, keepdims=True)))
    return pa.RecordBatch.from_pydict({"id": first_id + row, "other": first_other + column,
                                       "shared": shared[row, column].astype(np.int64), "similarity": like[row, column]})
