"""Long passages that several documents share, found over blocks of documents.

Documents are dealt by hash to blocks of a few megabytes. A window (so many
consecutive bytes or words) is represented by its minimizer, a short gram
chosen by content, so equal windows have equal grams. Each block announces
its distinct grams once; only grams that occur twice go on. A hot gram costs
one entry a block, however many documents hold it.

The steps exchange packed arrays, and the exchange that deals the texts is
the same for all of them, so Spark moves every text once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.llm import arrays

BLOCK_BYTES = 2 << 20
#: Smaller blocks are not worth a task of their own.
LEAST_BLOCK_BYTES = 1 << 18
#: Grams with more occurrences are compared window by window, dealt by the window's own hash.
HOT = 2000


@dataclass(frozen=True)
class Windows:
    """What a window is: ``width`` units, represented by grams of ``gram`` units."""
    width: int
    gram: int
    unit: str  # "byte" or "word"


class Block:
    """The documents of one block in a fixed order, with the minimizer of every window."""

    def __init__(self, table: pa.Table, windows: Windows):
        size = pc.binary_length(table["text"])
        rank = pc.fill_null(table["id"], np.iinfo(np.int64).max)
        order = pc.sort_indices(pa.table({"i": rank, "k": table["key"], "n": size}),
                                [("i", "ascending"), ("k", "ascending"), ("n", "ascending")])
        self.table = table.take(order)
        self.ids = np.asarray(rank.take(order)).astype(np.int64)
        self.data, self.offsets = arrays.text_bytes(self.table["text"])
        if windows.unit == "word":
            parts, base = [], 0
            for a, b in arrays.slices(self.offsets):
                lo, hi = self.offsets[a], self.offsets[b]
                h, first, start, end = arrays.words(self.data[lo:hi], self.offsets[a:b + 1] - lo)
                parts.append((h, first[:-1] + base, start + lo, end + lo))
                base += len(h)
            h, first, self.starts, self.ends = (np.concatenate(x) if parts else np.zeros(0, np.int64)
                                                for x in (zip(*parts) if parts else [[]] * 4))
            self.codes, self.edges = h.astype(np.uint64), np.append(first, base).astype(np.int64)
        else:
            self.codes, self.edges = None, self.offsets
        self.windows = windows

    def pieces(self, size: int = 1 << 18):
        """Runs of window starts: (first start, grams' hashes, minimizer of each window or -1)."""
        w, total = self.windows, int(self.edges[-1])
        ends = self.edges[1:]
        for base in range(0, max(0, total - w.width + 1), size):
            part = slice(base, min(total, base + size + w.width - 1))
            codes = self.codes[part] if self.codes is not None else arrays.byte_codes(self.data[part])
            grams = arrays.window_hashes(codes, w.gram)
            chosen = arrays.minimizers(grams, w.width - w.gram + 1)
            at = np.arange(base, base + len(chosen))
            inside = at + w.width <= ends[np.searchsorted(ends, at, "right")]
            yield base, codes, grams, np.where(inside, chosen, -1)


def block_count(docs: DataFrame, text_col: str) -> int:
    """Blocks of about BLOCK_BYTES, or smaller ones while there are fewer of them than cores.

    Every block may send something to every other, so there are no more than the texts need.
    """
    total = docs.agg(F.sum(F.octet_length(F.col(text_col)))).first()[0] or 0
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return max(1, math.ceil(total / BLOCK_BYTES), min(cores, math.ceil(total / LEAST_BLOCK_BYTES)))


def deal(docs: DataFrame, n: int, id_col: str, text_col: str) -> DataFrame:
    """(block, key, id, text, missing, rest): ``rest`` holds the other columns, ``missing`` marks null texts."""
    filler = "_" * (1 + max(map(len, docs.columns)))  # a struct needs a column, and none may be there twice
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (id_col, text_col)]
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    return arrays.small_batches(docs).select(F.pmod(key, F.lit(n)).cast("int").alias("block"), key.alias("key"),
                       F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                       F.col(text_col).isNull().alias("missing"),
                       F.struct(*others, F.lit(0).alias(filler)).alias("rest"))


def repeated_grams(texts: DataFrame, n: int, windows: Windows) -> DataFrame:
    """(block, grams, hot): the minimizers of a block that occur more than once in all blocks."""
    @arrays.tidy
    def announce(table: pa.Table) -> pa.Table:
        block = Block(table, windows)
        found = [np.zeros(0, np.uint64)]
        for _, _, grams, chosen in block.pieces():
            found.append(grams[np.unique(chosen[chosen >= 0])])
        values, counts = np.unique(np.concatenate(found), return_counts=True)
        order, present, edges = arrays.by_bucket((values % np.uint64(n)).astype(np.int64), n)
        values, counts = values[order], np.minimum(counts[order], 65535).astype(np.uint16)
        cut = [slice(a, b) for a, b in zip(edges, edges[1:])]
        return pa.table({"bucket": pa.array(present, pa.int32()),
                         "block": pa.array(np.full(len(present), table["block"][0].as_py()), pa.int32()),
                         "grams": arrays.packed([values[c] for c in cut]),
                         "counts": arrays.packed([counts[c] for c in cut])})

    @arrays.tidy
    def compare(table: pa.Table) -> pa.Table:
        grams = [np.frombuffer(x, np.uint64) for x in table["grams"].to_pylist()]
        counts = np.concatenate([np.frombuffer(x, np.uint16) for x in table["counts"].to_pylist()]).astype(np.int64)
        row = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        values, inverse = np.unique(np.concatenate(grams), return_inverse=True)
        total = np.bincount(inverse, counts, len(values))[inverse]
        keep = np.flatnonzero(total > 1)
        edges = np.searchsorted(row[keep], np.arange(len(grams) + 1))
        every, hot = np.concatenate(grams)[keep], (total[keep] > HOT)
        rows = [i for i in range(len(grams)) if edges[i] < edges[i + 1]]
        return pa.table({"block": table["block"].take(pa.array(rows, pa.int64())).combine_chunks().cast(pa.int32()),
                         "grams": arrays.packed([every[edges[i]:edges[i + 1]] for i in rows]),
                         "hot": arrays.packed([hot[edges[i]:edges[i + 1]] for i in rows])})

    return (texts.groupBy("block").applyInArrow(announce, "bucket int, block int, grams binary, counts binary")
            .groupBy("bucket").applyInArrow(compare, "block int, grams binary, hot binary"))


def gram_lists(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """A block's repeated grams, ascending, and which of them are hot."""
    grams = np.frombuffer(b"".join(table["grams"].to_pylist()), np.uint64)
    hot = np.frombuffer(b"".join(table["hot"].to_pylist()), bool)
    order = np.argsort(grams)
    return grams[order], hot[order]


RUNS = "block int, starts binary, lengths binary"


def runs_of(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending positions as (start, length) of their unbroken runs."""
    if not len(positions):
        return np.zeros(0, np.int32), np.zeros(0, np.int32)
    cut = np.flatnonzero(np.diff(positions) != 1) + 1
    first = np.append(0, cut)
    return positions[first].astype(np.int32), np.diff(np.append(first, len(positions))).astype(np.int32)


def run_table(block: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Table:
    """Runs grouped into one row a block."""
    order = np.argsort(block, kind="stable")
    present, first = np.unique(block[order], return_index=True)
    edges = np.append(first, len(order))
    cut = [order[a:b] for a, b in zip(edges, edges[1:])]
    return pa.table({"block": pa.array(present, pa.int32()),
                     "starts": arrays.packed([starts[c].astype(np.int32) for c in cut]),
                     "lengths": arrays.packed([lengths[c].astype(np.int32) for c in cut])})


span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
REMOVED = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("n_units", T.LongType()),
    T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()),
                                                    T.StructField("end", T.LongType())]))),
    T.StructField("kept", T.BinaryType()), T.StructField("missing", T.BooleanType())])


def cut_out(texts: DataFrame, runs: DataFrame, windows: Windows) -> DataFrame:
    """Remove the units that flagged windows cover: (id, n_units, spans, kept, missing, rest).

    ``runs`` has the flagged windows of each block as runs of window starts.
    Spans count units from the start of the document and do not touch each
    other; ``kept`` holds the remaining bytes, or the remaining words joined
    by one space.
    """
    @arrays.tidy
    def apply(left: pa.Table, right: pa.Table) -> pa.Table:
        block = Block(left, windows)
        starts = np.frombuffer(b"".join(right["starts"].to_pylist()), np.int32).astype(np.int64)
        ends = starts + np.frombuffer(b"".join(right["lengths"].to_pylist()), np.int32) + windows.width - 1
        total = int(block.edges[-1])
        gone = np.zeros(total, bool)
        for a, b in zip(starts.tolist(), ends.tolist()):
            gone[a:b] = True
        spans, kept, counts = [], [], []
        for a, b in zip(block.edges, block.edges[1:]):
            part = gone[a:b]
            if part.any():
                first, length = runs_of(np.flatnonzero(part))
                spans.append([{"start": int(s), "end": int(s) + int(n)} for s, n in zip(first, length)])
            else:
                spans.append([])
            counts.append(int(b - a))
            if windows.unit == "byte":
                kept.append(block.data[a:b][~part].tobytes())
            else:
                left_over = np.flatnonzero(~part) + a
                kept.append(joined_words(block, left_over))
        return pa.table({"id": block.table["id"], "n_units": pa.array(counts, pa.int64()),
                         "spans": pa.array(spans, span_type),
                         "kept": pa.array(kept, pa.binary()), "missing": block.table["missing"],
                         "rest": block.table["rest"]})

    schema = T.StructType([*REMOVED.fields, texts.schema["rest"]])
    return texts.groupBy("block").cogroup(runs.groupBy("block")).applyInArrow(apply, schema)


def joined_words(block: Block, which: np.ndarray) -> bytes:
    """The bytes of the given words, joined by one space."""
    if not len(which):
        return b""
    starts, lengths = block.starts[which], block.ends[which] - block.starts[which] + 1
    out_start = np.cumsum(lengths) - lengths
    at = np.arange(int(lengths.sum())) + np.repeat(starts - out_start, lengths)
    out = block.data[np.minimum(at, len(block.data) - 1)]
    out[out_start[1:] - 1] = 32
    return out[:-1].tobytes()


WINDOW_ROWS = "bucket int, block int, starts binary, lengths binary, ids binary, hashes binary, done binary"


def window_rows(block: Block, number: int, n: int, at: np.ndarray, hashes: np.ndarray, grams: np.ndarray,
                hot: np.ndarray, keep_first: bool) -> pa.Table:
    """Deal a block's candidate windows (ascending starts ``at``) to buckets where equal ones meet.

    Consecutive windows of one gram travel as one fragment. Windows of hot
    grams travel alone and once a block: the copies inside the block are
    settled here and listed in ``done``.
    """
    done = np.zeros(0, np.int64)
    if hot.any():
        which = np.flatnonzero(hot)
        order = which[np.argsort(hashes[which], kind="stable")]
        new = np.append(True, hashes[order][1:] != hashes[order][:-1])
        if keep_first:
            done = np.sort(at[order[~new]])
        else:
            run = np.cumsum(new) - 1
            done = np.sort(at[order[np.bincount(run)[run] > 1]])
        stay = ~hot
        stay[order[new]] = True
        at, hashes, grams, hot = at[stay], hashes[stay], grams[stay], hot[stay]
    begins = np.ones(len(at), bool)
    begins[1:] = (np.diff(at) != 1) | (grams[1:] != grams[:-1]) | hot[1:] | hot[:-1]
    first = np.flatnonzero(begins)
    lengths = np.diff(np.append(first, len(at)))
    bucket = (np.where(hot, hashes, grams)[first] % np.uint64(n)).astype(np.int64)
    order, present, edges = arrays.by_bucket(bucket, n)
    window_order, _, window_edges = arrays.by_bucket(np.repeat(bucket, lengths), n)
    starts, lengths, hashes = at[first][order], lengths[order], hashes[window_order]
    ids = block.ids[np.searchsorted(block.edges[1:], starts, "right")]
    cut = [slice(a, b) for a, b in zip(edges, edges[1:])]
    none = [b""] * len(cut)
    table = pa.table({
        "bucket": pa.array(present, pa.int32()), "block": pa.array([number] * len(cut), pa.int32()),
        "starts": arrays.packed([starts[c].astype(np.int32) for c in cut]),
        "lengths": arrays.packed([lengths[c].astype(np.int32) for c in cut]),
        "ids": arrays.packed([ids[c] for c in cut]),
        "hashes": arrays.packed([hashes[a:b] for a, b in zip(window_edges, window_edges[1:])]),
        "done": pa.array(none, pa.binary())})
    if len(done):
        empty = [b""]
        table = pa.concat_tables([table, pa.table({
            "bucket": pa.array([number % n], pa.int32()), "block": pa.array([number], pa.int32()),
            "starts": pa.array(empty, pa.binary()), "lengths": pa.array(empty, pa.binary()),
            "ids": pa.array(empty, pa.binary()), "hashes": pa.array(empty, pa.binary()),
            "done": arrays.packed([done.astype(np.int32)])})])
    return table


def unpacked(table: pa.Table, name: str, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), dtype)


def rows_of(table: pa.Table, name: str, size: int) -> np.ndarray:
    """The block of every packed entry of a column."""
    counts = np.asarray(pc.binary_length(table[name])) // size
    return np.repeat(np.asarray(table["block"]), counts)


def factor_windows(table: pa.Table, keep_first: bool) -> list[np.ndarray]:
    """Parse the fragments of one bucket against the windows indexed in it.

    The index holds the first place of each window, by document id, block and
    position. A factor copies consecutive windows from consecutive places;
    where it breaks, the next window is looked up anew, so windows across the
    border of two factors are found as well. Returned are the factors of
    windows to remove as (block, start, length) arrays: those with an earlier place or, unless the first copy
    is kept, with any other.
    """
    done = unpacked(table, "done", np.int32)
    done_block = rows_of(table, "done", 4)
    starts, lengths = unpacked(table, "starts", np.int32), unpacked(table, "lengths", np.int32)
    ids, hashes = unpacked(table, "ids", np.int64), unpacked(table, "hashes", np.uint64)
    block = rows_of(table, "starts", 4)
    offset = np.cumsum(lengths) - lengths
    order = np.lexsort((starts, block, ids))
    starts, lengths, block, offset = starts[order], lengths[order], block[order], offset[order]
    fragment = np.repeat(np.arange(len(starts)), lengths)
    inner = np.arange(len(fragment)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    hashes = hashes[np.repeat(offset, lengths) + inner]
    by_hash = np.argsort(hashes, kind="stable")
    new = np.append(True, hashes[by_hash][1:] != hashes[by_hash][:-1])[:len(by_hash)]
    run = np.cumsum(new) - 1
    source = np.empty(len(hashes), np.int64)
    source[by_hash] = by_hash[np.flatnonzero(new)][run] if len(run) else by_hash
    copied = source != np.arange(len(source))
    if not keep_first and len(run):
        copied[by_hash] |= np.bincount(run)[run] > 1
    goes_on = np.zeros(len(source), bool)
    goes_on[1:] = (fragment[1:] == fragment[:-1]) & copied[:-1] & (np.diff(source) == 1)
    first = np.flatnonzero(copied & ~goes_on)
    factor = np.cumsum(copied & ~goes_on)[copied] - 1
    size = np.bincount(factor, minlength=len(first))
    return [np.concatenate([block[fragment[first]], done_block]),
            np.concatenate([starts[fragment[first]] + inner[first], done]),
            np.concatenate([size, np.ones(len(done), np.int64)])]
