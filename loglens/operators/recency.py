"""How many different items were met since an item was last seen."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.ranking import number_rows

#: The rows are dealt to at most so many blocks, none smaller than ``SMALLEST_BLOCK``.
BLOCKS = 1000
SMALLEST_BLOCK = 100_000


def earlier_greater(ranks: np.ndarray) -> np.ndarray:
    """For each of the numbers 0 to n-1, in any order: how many greater ones stand before it.

    The numbers are parted by one binary digit after the other, the highest
    first; two numbers are compared where they part.
    """
    n = len(ranks)
    row, who, places, found = ranks.astype(np.int64), np.arange(n), np.arange(n), np.zeros(n, np.int64)
    for digit in reversed(range(n.bit_length())):
        high = (row >> digit) & 1
        ones = np.concatenate([[0], np.cumsum(high)])
        start = (row >> (digit + 1)) << (digit + 1)  # where the numbers with the same higher digits begin
        before = ones[:-1] - ones[start]
        low = high == 0
        found[who[low]] += before[low]
        to = np.where(low, places - before, start + (1 << digit) + before)
        parted = np.empty((2, n), np.int64)
        parted[:, to] = row, who
        row, who = parted
    return found


def reuse_distances(events: DataFrame, group: str, time: str, item: str, keep: Sequence[str],
                    smallest_block: int = SMALLEST_BLOCK) -> DataFrame:
    """Columns ``keep`` of ``events`` and ``distance``, the number of different other items since the item's last event.

    ``distance`` is NULL for an item's first event in its group. Events are
    ordered by ``time``, then item, and must differ in group, time and item.

    All events are numbered in order. Between an event and the last one of
    its item lie as many different items as events, less those whose own last event
    lies there too. Such pairs of nested stretches are counted in three
    parts: both end in one block of numbers; both begin in one block; neither,
    for which the numbers of stretches between two blocks suffice. An event ends
    one stretch at most and begins one at most, so no block is larger than
    the others, however busy a group or an item is.
    """
    linked = number_rows(events, [F.col(group), F.col(time), F.col(item)], "_end").withColumn(
        "_begin", F.lag("_end").over(Window.partitionBy(group, item).orderBy("_end"))
    ).select(*keep, "_begin", "_end").checkpoint()
    size = max(smallest_block, -(-linked.count() // BLOCKS))
    begin, end = F.expr(f"_begin div {size}"), F.expr(f"_end div {size}")

    def nested(name, by_end):
        def count(table: pa.Table) -> pa.Table:
            begins, ends = table["_begin"].to_numpy(), table["_end"].to_numpy()
            order = np.argsort(ends) if by_end else np.lexsort((begins, ends // size))
            ranks = np.empty(len(order), np.int64)
            ranks[np.argsort(begins[order])] = np.arange(len(order))
            found = np.empty(len(order), np.int64)
            found[order] = earlier_greater(ranks)
            return table.append_column(name, pa.array(found))
        return count

    def between_blocks(tables):
        cells = pa.Table.from_batches(tables)
        if len(cells):
            ends, begins, n = (cells[c].to_numpy() for c in ("_end_block", "_begin_block", "n"))
            grid = np.zeros((ends.max() + 2, begins.max() + 2), np.int64)
            grid[ends + 1, begins] = n  # a row down and read a column on: only blocks before and behind count
            inside = grid.cumsum(axis=0)[:, ::-1].cumsum(axis=1)[:, ::-1]
            yield pa.RecordBatch.from_arrays([cells["_end_block"].combine_chunks(), cells["_begin_block"].combine_chunks(),
                                              pa.array(inside[ends, begins + 1])], ["_end_block", "_begin_block", "_apart"])

    again = linked.where(F.col("_begin").isNotNull())
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in again.schema)
    counted = again.groupBy(end).applyInArrow(nested("_same_end", True), f"{schema}, _same_end long")
    counted = counted.groupBy(begin).applyInArrow(nested("_same_begin", False), f"{schema}, _same_end long, _same_begin long")
    # At most BLOCKS * BLOCKS / 2 rows, so one task adds them up and every task may have the sums.
    cells = (again.groupBy(end.alias("_end_block"), begin.alias("_begin_block")).agg(F.count(F.lit(1)).alias("n"))
             .coalesce(1).mapInArrow(between_blocks, "_end_block long, _begin_block long, _apart long"))
    counted = counted.withColumns({"_end_block": end, "_begin_block": begin}).join(
        F.broadcast(cells), ["_end_block", "_begin_block"])
    distance = F.col("_end") - F.col("_begin") - 1 - F.col("_same_end") - F.col("_same_begin") - F.col("_apart")
    first = linked.where(F.col("_begin").isNull()).select(*keep, F.lit(None).cast("long").alias("distance"))
    return counted.select(*keep, distance.alias("distance")).unionByName(first)
