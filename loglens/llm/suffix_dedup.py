"""Remove byte strings that occur elsewhere, by column-wise suffix sorting.

Fragments around a shared gram are the documents of a collection whose
Burrows-Wheeler order and common prefixes are built column by column: each
round puts one more symbol in front of every fragment's suffix, and a stable
sort by that symbol turns the order of the previous round into the new one.
Equal windows hold the gram at the same distance, so fragments are aligned at
it and a round needs only the column written last. Each column is read and
written once, in sequence; Spark's sorted shuffle files hold the fragments.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm import arrays, blocks
from loglens.llm.factor_dedup import removed_units

_END = 255  # never part of UTF-8, so it ends a fragment on either side
_ROWS = blocks.WINDOW_ROWS + ", grams binary, before binary, bytes binary"


def repeated_starts(symbols: np.ndarray, group: np.ndarray, width: int, columns: int,
                    keep_first: bool) -> np.ndarray:
    """Which fragments repeat ``width`` symbols from each of the first ``columns`` columns.

    ``symbols`` has a row for each column and a fragment in each place;
    fragments are compared inside their ``group`` (ascending numbers under
    65536). With ``keep_first`` the first fragment of equal ones is left out.
    """
    n = symbols.shape[1]
    out = np.zeros((columns, n), bool)
    order = np.arange(n)
    common = np.zeros(n + 1, np.int32)  # with the fragment before it in the order
    group = group.astype(np.uint16)
    edge = np.append(True, group[1:] != group[:-1])  # the groups keep their places
    for x in range(symbols.shape[0] - 1, -1, -1):
        symbol = symbols[x][order]
        moved = np.argsort(symbol, kind="stable")
        moved = moved[np.argsort(group[moved], kind="stable")]
        sorted_symbol = symbol[moved]
        same = np.zeros(n, bool)
        same[1:] = (sorted_symbol[1:] == sorted_symbol[:-1]) & ~edge[1:]
        new = np.zeros(n + 1, np.int32)
        at = np.flatnonzero(same)
        left, right = moved[at - 1], moved[at]
        new[at] = common[right] + 1
        far = np.flatnonzero(right != left + 1)
        if len(far):
            pairs = np.empty(2 * len(far), np.int64)
            pairs[::2], pairs[1::2] = left[far] + 1, right[far] + 1
            new[at[far]] = np.minimum.reduceat(common, pairs)[::2] + 1
        order, common = order[moved], new
        if x < columns:
            joined = common[:n] >= width
            if joined.any():
                run = np.cumsum(~joined) - 1
                if keep_first:
                    first = np.minimum.reduceat(order, np.flatnonzero(~joined))
                    hit = order != first[run]
                else:
                    hit = np.bincount(run)[run] > 1
                out[x, order[hit]] = True
    return out


def compare_fragments(table: pa.Table, width: int, reach: int, keep_first: bool,
                      limit: int = 20000) -> list[np.ndarray]:
    """Runs of repeated windows, as (block, start, length), among the fragments of one bucket.

    ``reach`` is the largest distance from a window's start to its gram.
    Groups of one gram are sorted together, about ``limit`` fragments at a
    time, to bound the memory.
    """
    starts, lengths = blocks.unpacked(table, "starts", np.int32), blocks.unpacked(table, "lengths", np.int32)
    before = blocks.unpacked(table, "before", np.int32).astype(np.int64)
    grams, ids = blocks.unpacked(table, "grams", np.uint64), blocks.unpacked(table, "ids", np.int64)
    data, block = blocks.unpacked(table, "bytes", np.uint8), blocks.rows_of(table, "starts", 4)
    size = lengths.astype(np.int64) + width - 1
    offset = np.cumsum(size) - size
    order = np.lexsort((starts, block, ids, grams))
    number = np.cumsum(np.append(True, grams[order][1:] != grams[order][:-1])[:len(order)]) - 1
    order = order[np.bincount(number)[number] > 1] if len(order) else order
    found = [[np.zeros(0, np.int64)] for _ in range(3)]
    i = 0
    while i < len(order):
        j = min(len(order), i + limit)
        j = i + int(np.searchsorted(grams[order[i:]], grams[order[j - 1]], "right"))
        part = order[i:j]
        i = j
        columns = reach + 1
        symbols = np.full((len(part), columns + width - 1), _END, np.uint8)
        row = np.repeat(np.arange(len(part)), size[part])
        inner = np.arange(len(row)) - np.repeat(np.cumsum(size[part]) - size[part], size[part])
        symbols[row, np.repeat(reach - before[part], size[part]) + inner] = \
            data[np.repeat(offset[part], size[part]) + inner]
        group = np.cumsum(np.append(True, grams[part][1:] != grams[part][:-1])) - 1
        hits = repeated_starts(np.ascontiguousarray(symbols.T), group, width, columns, keep_first)
        place = np.arange(columns)[:, None] - (reach - before[part])
        hits &= (place >= 0) & (place < lengths[part])  # elsewhere only the padding is alike
        flat = np.flatnonzero(np.pad(hits.T, ((0, 0), (0, 1))).ravel())
        first, length = blocks.runs_of(flat)
        which, column = np.divmod(first.astype(np.int64), columns + 1)
        for out, values in zip(found, (block[part[which]],
                                       starts[part[which]] + column - (reach - before[part[which]]), length)):
            out.append(values)
    return [np.concatenate(values) for values in found]


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 200,
                            keep_first: bool = False) -> DataFrame:
    """Cut every byte that lies in a string of ``width`` bytes which also starts elsewhere.

    With ``keep_first`` the first copy, by document id and position, stays.
    Returns one row a document: ``id``, ``n_units`` (bytes), ``spans``
    (removed byte ranges), ``kept`` (remaining bytes), ``missing`` (the text
    was null) and ``rest`` (a struct with all other input columns).

    Null texts count as empty and lose nothing, like texts shorter than
    ``width``. Null ids come last. Rows that share an id are separate
    documents, so repeated rows are copies of each other.
    """
    windows = blocks.Windows(width, max(1, width // 4), "byte")
    reach = width - windows.gram
    n = blocks.block_count(docs, text_col)
    texts = blocks.deal(docs, n, id_col, text_col)
    grams = blocks.repeated_grams(texts, n, windows)

    @arrays.tidy
    def candidates(left: pa.Table, right: pa.Table) -> pa.Table:
        block = blocks.Block(left, windows)
        number = left["block"][0].as_py() if left.num_rows else 0
        listed, hot = blocks.gram_lists(right)
        part = [[np.zeros(0, t)] for t in (np.int64, np.uint64, np.uint64, np.int64)]
        for base, codes, hashes, chosen in block.pieces():
            at = np.flatnonzero(chosen >= 0)
            gram = hashes[chosen[at]]
            shared = arrays.member(gram, listed)
            at, gram = at[shared], gram[shared]
            whole = np.zeros(len(at), np.uint64)
            is_hot = hot[np.searchsorted(listed, gram)] if len(gram) else np.zeros(0, bool)
            if is_hot.any():
                whole[is_hot] = arrays.window_hashes(codes, width)[at[is_hot]]
            for out, values in zip(part, (at + base, gram, whole, chosen[at] + base)):
                out.append(values)
        at, gram, whole, anchor = map(np.concatenate, part)
        is_hot = hot[np.searchsorted(listed, gram)] if len(gram) else np.zeros(0, bool)
        alone = blocks.window_rows(block, number, n, at[is_hot], whole[is_hot], gram[is_hot],
                                   np.ones(int(is_hot.sum()), bool), keep_first)
        none = pa.array([b""] * alone.num_rows, pa.binary())
        for name in ("grams", "before", "bytes"):
            alone = alone.append_column(name, none)
        at, gram, anchor = at[~is_hot], gram[~is_hot], anchor[~is_hot]
        begins = np.ones(len(at), bool)
        begins[1:] = (np.diff(at) != 1) | (np.diff(anchor) != 0)
        first = np.flatnonzero(begins)
        lengths = np.diff(np.append(first, len(at)))
        order, present, edges = arrays.by_bucket((gram[first] % np.uint64(n)).astype(np.int64), n)
        first, lengths = first[order], lengths[order]
        starts = at[first]
        ids = block.ids[np.searchsorted(block.edges[1:], starts, "right")]
        cut = [slice(a, b) for a, b in zip(edges, edges[1:])]
        none = pa.array([b""] * len(cut), pa.binary())
        return pa.concat_tables([alone, pa.table({
            "bucket": pa.array(present, pa.int32()), "block": pa.array([number] * len(cut), pa.int32()),
            "starts": arrays.packed([starts[c].astype(np.int32) for c in cut]),
            "lengths": arrays.packed([lengths[c].astype(np.int32) for c in cut]),
            "ids": arrays.packed([ids[c] for c in cut]), "hashes": none, "done": none,
            "grams": arrays.packed([gram[first[c]] for c in cut]),
            "before": arrays.packed([(anchor[first[c]] - starts[c]).astype(np.int32) for c in cut]),
            "bytes": pa.array([b"".join(block.data[s:s + m + width - 1].tobytes()
                                        for s, m in zip(starts[c], lengths[c])) for c in cut], pa.binary())})])

    @arrays.tidy
    def compare(table: pa.Table) -> pa.Table:
        sorted_here = pc.greater(pc.binary_length(table["grams"]), 0)
        found = zip(compare_fragments(table.filter(sorted_here), width, reach, keep_first),
                    blocks.factor_windows(table.filter(pc.invert(sorted_here)), keep_first))
        return blocks.run_table(*map(np.concatenate, found))

    runs = (texts.groupBy("block").cogroup(grams.groupBy("block")).applyInArrow(candidates, _ROWS)
            .groupBy("bucket").applyInArrow(compare, blocks.RUNS))
    return blocks.cut_out(texts, runs, windows)


def unique_strings(spark, data_dir: str) -> DataFrame:
    """``documents`` without any 200-byte string that occurs twice: counts and a digest of the kept bytes."""
    result = remove_repeated_strings(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return result.select(F.col("id").alias("doc_id"), F.col("n_units").alias("n_bytes"),
                         removed_units().alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                         F.sha2("kept", 256).alias("kept_sha256"))
