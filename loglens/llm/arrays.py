"""Numpy views of Arrow text columns: words, rolling hashes and minimizers.

Texts are handled as one byte buffer with document offsets, so a batch of
documents costs a few vectorised passes instead of a Python loop over words.
Words are runs of bytes other than space and the controls 0x09-0x0D.
"""

from __future__ import annotations

import ctypes
import inspect
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

U64 = np.uint64
_RNG = np.random.default_rng(20240501)
_BYTE_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) | U64(1)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_GRAM_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) | U64(1)
_BASE = U64(0x9E3779B97F4A7C17)
_BASE_INVERSE = U64(pow(0x9E3779B97F4A7C17, -1, 2**64))
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
# For words without punctuation: everything but letters, digits and bytes above ASCII.
_MARKS = np.ones(256, bool)
_MARKS[48:58] = _MARKS[65:91] = _MARKS[97:123] = _MARKS[128:] = False


def small_batches(rows: DataFrame, most: int = 2000) -> DataFrame:
    """The same rows, with Spark told to hand texts to Python in batches that stay small in memory."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(rows.sparkSession.conf.get(name)) <= most:
        rows.sparkSession.conf.set(name, str(most))
    return rows


def tidy(work: Callable) -> Callable:
    """``work`` on batches, a table or a pair of tables, after which free memory goes back to the system.

    Spark keeps a Python worker for later tasks, with all the memory it ever
    needed, while other stages want theirs.
    """
    def give_back():
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
            trim(0)

    def batches_in(batches):
        yield from work(batches)
        give_back()

    def table_in(table):
        out = work(table)
        give_back()
        return out

    def tables_in(left, right):
        out = work(left, right)
        give_back()
        return out

    if inspect.isgeneratorfunction(work):
        return batches_in
    return table_in if len(inspect.signature(work).parameters) == 1 else tables_in


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the whole range (one to one)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> U64(30)
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after another, and the offset of each; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string() if not pa.types.is_binary(column.type) else pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8) if len(column) \
        else np.zeros(1, np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, size: int = 1 << 18):
    """Split documents into runs of about ``size`` bytes; a longer document stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, min(last, n)
        first = last


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def table(base):
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return table(_BASE), table(_BASE_INVERSE)


def _prefix_hash(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << max(12, int(len(codes)).bit_length())
    powers, inverse = _powers(size)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers[:len(codes)], out=sums[1:])
    return sums, inverse


def window_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` consecutive codes."""
    if len(codes) < width:
        return np.zeros(0, np.uint64)
    sums, inverse = _prefix_hash(codes)
    n = len(codes) - width + 1
    return mix((sums[width:] - sums[:-width]) * inverse[:n])


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _BYTE_CODES[data]


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = False, bare: bool = False):
    """Hash every word: (hashes, first word of each document, word starts, word ends).

    ``lower`` hashes A-Z like a-z; ``bare`` leaves punctuation out of words.
    """
    inside = ~(_MARKS if bare else _SPACE)[data]
    begins, ends = inside.copy(), inside.copy()
    if len(data):
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        begins[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = span_hashes(data, start, end, lower)
    return hashes, np.searchsorted(start, offsets), start, end


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans come in order of their starts."""
    codes, hashes, i = _LOWER_CODES if lower else _BYTE_CODES, np.zeros(len(start), np.uint64), 0
    while i < len(start):
        lo, j = start[i], int(np.searchsorted(start, start[i] + (1 << 18)))
        sums, inverse = _prefix_hash(codes[data[lo:end[i:j].max()]])
        hashes[i:j] = mix((sums[end[i:j] - lo] - sums[start[i:j] - lo]) * inverse[start[i:j] - lo])
        i = j
    return hashes


def shingles(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` consecutive words and each document's offset among them.

    A document with fewer words (but at least one) has its whole sequence as
    its only shingle; one without words has none.
    """
    counts = np.diff(first)
    sizes = np.where(counts >= width, counts - width + 1, (counts > 0).astype(np.int64))
    offsets = np.zeros(len(first), np.int64)
    np.cumsum(sizes, out=offsets[1:])
    at = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - first[:-1], sizes)
    if not len(at):
        return np.zeros(0, np.uint64), offsets
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    length = np.repeat(np.minimum(counts, width), sizes)
    out = length.astype(np.uint64)
    for k in range(width):
        out += np.where(k < length, padded[at + k] * _GRAM_CODES[k], U64(0))
    return mix(out), offsets


def minimizers(grams: np.ndarray, count: int) -> np.ndarray:
    """For every run of ``count`` consecutive grams, the position of its smallest (leftmost on ties).

    The choice depends on the run's content alone, so equal runs choose the
    same gram wherever they stand.
    """
    n = len(grams) - count + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    out = np.empty(n, np.int64)
    step, low = (1 << 20) - count, U64((1 << 20) - 1)
    for base in range(0, n, step):
        part = grams[base:base + step + count - 1]
        best = (part & ~low) | np.arange(len(part), dtype=np.uint64)
        span = 1
        while span * 2 <= count:
            best = np.minimum(best[:-span], best[span:])
            span *= 2
        if span < count:
            best = np.minimum(best[:len(best) - (count - span)], best[count - span:])
        out[base:base + len(best)] = (best & low).astype(np.int64) + base
    return out


def member(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values occur in the ascending array ``ordered``."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    at = np.searchsorted(ordered, values)
    return ordered[np.minimum(at, len(ordered) - 1)] == values


def packed(parts: list[np.ndarray]) -> pa.Array:
    """A binary column with one array's bytes a row."""
    return pa.array([p.tobytes() for p in parts], pa.binary())


def by_bucket(buckets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A stable order that groups entries by bucket; the buckets that have any; their edges in it."""
    order = np.argsort(buckets.astype(np.uint16) if n <= 65536 else buckets, kind="stable")
    present, starts = np.unique(buckets[order], return_index=True)
    return order, present, np.append(starts, len(order))
