"""Find benchmark items in documents by SimHash over item-sized windows.

A fingerprint has a bit for the majority in each of 64 hash bits of the
window's word pairs. Fingerprints are cut into four blocks; two within the
radius agree in some block up to a quarter of it, so looking up every block
value near an item's misses none. Candidates are verified by the exact overlap
of weighted shingles.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm import arrays

RADIUS = 15
#: Benchmark items sent to the tasks at once; more take several passes.
ITEMS = 20_000
#: Longer items are looked up by sections of so many words, one every SECTION_STEP words.
LONGEST, SECTION_STEP = 200, 50


def window_sizes() -> list[int]:
    """Window lengths in words, each about an eighth longer than the one before."""
    sizes = [1]
    while sizes[-1] < LONGEST:
        sizes.append(min(LONGEST, max(sizes[-1] + 1, sizes[-1] * 9 // 8)))
    return sizes


def _pairs(words: np.ndarray) -> np.ndarray:
    """A hash for each word and its successor; the last word pairs with nothing."""
    return arrays.mix(words + np.append(words[1:], np.uint64(0)) * np.uint64(0x9E3779B97F4A7C15))


def fingerprints(pairs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """SimHash of the pair hashes from each start to its end, at most 255 of them."""
    bits = np.unpackbits(pairs.view(np.uint8).reshape(-1, 8), axis=1)
    return _from_sums(_sums(bits), starts, ends)


def _sums(bits: np.ndarray) -> np.ndarray:
    sums = np.zeros((len(bits) + 1, 64), np.uint8)  # differences stay exact modulo 256
    np.cumsum(bits, axis=0, dtype=np.uint8, out=sums[1:])
    return sums


def _from_sums(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    ones = sums[ends] - sums[starts]
    return np.packbits(ones > ((ends - starts) // 2).astype(np.uint8)[:, None], axis=1).view(np.uint64).ravel()


def document_windows(first: np.ndarray, size: int, step: int):
    """Windows of ``size`` words, one every ``step`` words: (document, place in it, first word, end).

    A document may begin or end within an item, so up to a quarter of a window
    may lie outside and is cut off; no window reaches into another document. A
    shorter document is one window, unless it has less than half the words.
    """
    lengths, beyond = np.diff(first), size // 4
    spare = lengths - size + 2 * beyond
    counts = np.where(spare >= 0, -(-spare // step) + 1, 2 * lengths >= size) * (lengths > 0)
    doc = np.repeat(np.arange(len(lengths)), counts)
    number = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
    place = np.minimum(number * step, np.maximum(spare[doc], 0)) - beyond
    short = spare[doc] < 0
    place[short] = 0
    return doc, place, first[doc] + np.maximum(place, 0), first[doc] + np.minimum(place + size, lengths[doc])


class ItemIndex:
    """The fingerprints, near block values and weighted shingles of a set of items."""

    def __init__(self, ids: list, texts: list, width: int):
        data, offsets = arrays.text_bytes(pa.array(texts, pa.large_string()))
        words, first, _, _ = arrays.words(data, offsets, lower=True)
        grams, edges = arrays.shingles(words, first, width)
        self.ids, self.width = ids, width
        self.lengths = np.diff(first)
        self.sets = [np.unique(grams[a:b]) for a, b in zip(edges, edges[1:])]
        values, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.sets]), return_counts=True)
        self.known, self.weights = values, 1 / counts  # a phrase of many items says little about one
        sizes = np.array(window_sizes())
        group = sizes[np.searchsorted(sizes, np.minimum(self.lengths, LONGEST), "right") - 1]
        near = np.array([v for v in range(65536) if v.bit_count() <= RADIUS // 4], np.uint16)
        self.groups = []
        for size in np.unique(group[self.lengths > 0]):
            items = np.flatnonzero((group == size) & (self.lengths > 0))
            span = max(1, size - 1)  # pairs inside the window
            last = self.lengths[items] - size if size == LONGEST else np.zeros(len(items), np.int64)
            places = [np.append(np.arange(0, n, SECTION_STEP), n) for n in last]
            items, places = np.repeat(items, [len(p) for p in places]), np.concatenate(places)
            begins = first[items] + places
            prints = words[begins] if size == 1 else fingerprints(_pairs(words), begins, begins + span)
            tables = np.zeros((4, 65536), bool)
            for k in range(4):
                block = (prints >> np.uint64(16 * k)).astype(np.uint16)
                tables[k, (block[:, None] ^ near).ravel()] = True
            self.groups.append((int(size), items, places, prints, tables))

    def weight(self, grams: np.ndarray) -> np.ndarray:
        if not len(self.known):
            return np.ones(len(grams))
        at = np.minimum(np.searchsorted(self.known, grams), len(self.known) - 1)
        return np.where(self.known[at] == grams, self.weights[at], 1.0)

    def similarity(self, words: np.ndarray, start: int, item: int, slack: int) -> tuple[float, int]:
        """The best weighted overlap of item-sized windows that start within ``slack`` words, and its start."""
        length, own = int(self.lengths[item]), self.sets[item]
        low, high = max(0, start - slack), min(len(words), start + slack + length)
        width = min(self.width, length)  # a shorter item is a single shingle
        grams, _ = arrays.shingles(words[low:high], np.array([0, high - low]), width)
        weights, shared = self.weight(grams), arrays.member(grams, own)
        if not shared.any():
            return 0.0, low
        total, best = self.weight(own).sum(), (0.0, low)
        count = length - width + 1
        for a in range(max(1, len(grams) - count + 1)):
            part = slice(a, a + count)
            _, once = np.unique(grams[part], return_index=True)
            both = weights[part][once][shared[part][once]].sum()
            best = max(best, (both / (total + weights[part][once].sum() - both), low + a))
        return best

    def search(self, words: np.ndarray, first: np.ndarray, least: float):
        """(document, item, similarity, first word) of the best match of each document and item."""
        found, tried = {}, set()
        if not len(words):
            return found
        sums = _sums(np.unpackbits(_pairs(words).view(np.uint8).reshape(-1, 8), axis=1))
        for size, items, places, prints, tables in self.groups:
            step = max(1, size // 8)
            docs, places_in, starts, ends = document_windows(first, size, step)
            windows = words[starts] if size == 1 else _from_sums(sums, starts, ends - 1)  # a single word has no pair
            blocks = windows.view(np.uint16).reshape(-1, 4)
            near = np.flatnonzero(tables[0][blocks[:, 0]] | tables[1][blocks[:, 1]]
                                  | tables[2][blocks[:, 2]] | tables[3][blocks[:, 3]])
            for lo in range(0, len(near), 65536):
                part = near[lo:lo + 65536]
                for k, own in enumerate(prints):
                    for w in part[np.bitwise_count(windows[part] ^ own) <= RADIUS]:
                        doc = int(docs[w])
                        key = (doc, int(items[k]))
                        if found.get(key, (0, 0))[0] >= 0.999:
                            continue
                        start = int(places_in[w] - places[k])  # where the whole item would begin
                        if (key, start) in tried:
                            continue
                        tried.add((key, start))
                        inside = words[first[doc]:first[doc + 1]]
                        best = self.similarity(inside, start, key[1], step)
                        if best[0] >= least and best > found.get(key, (0, 0)):
                            found[key] = best
        return found


MATCHES = "array<struct<item_id:long,similarity:double,first_word:long>>"


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text", width: int = 5, least: float = 0.75) -> DataFrame:
    """(row, matches) of every document; ``row`` is a struct with all its columns.

    ``matches`` lists the items that some item-sized window overlaps by
    ``least`` or more: the weight of common shingles of ``width`` words over
    that of all, where a shingle found in k items weighs 1/k. Null and empty
    texts and items match nothing. An item listed twice counts once.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("words")).where(
        "item is not null and words is not null").distinct()
    passes = max(1, math.ceil(items.count() / ITEMS))
    columns = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    out = arrays.small_batches(docs).select(columns, F.array().cast(MATCHES).alias("matches"))
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == k).orderBy("item", "words").collect()
        index = ItemIndex([r.item for r in rows], [r.words for r in rows], width)

        @arrays.tidy
        def search(batches, index=index):
            for batch in batches:
                data, offsets = arrays.text_bytes(pc.struct_field(batch["row"], text_col))
                found = batch["matches"].to_pylist()
                for a, b in arrays.slices(offsets, 1 << 17):
                    words, first, _, _ = arrays.words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a],
                                                      lower=True)
                    for (doc, item), (similarity, start) in sorted(index.search(words, first, least).items()):
                        found[a + doc].append({"item_id": index.ids[item], "similarity": similarity,
                                               "first_word": start})
                yield pa.RecordBatch.from_arrays([batch["row"], pa.array(found, batch["matches"].type)],
                                                 ["row", "matches"])

        out = out.mapInArrow(search, out.schema)
    return out


def leaked_items(spark, data_dir: str) -> DataFrame:
    """Every (document, benchmark item) match between ``documents`` and ``benchmark``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = benchmark_matches(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("row.doc_id", F.inline("matches")).groupBy("doc_id", "item_id").agg(
        F.max("similarity").alias("similarity"), F.min("first_word").alias("first_word"))
