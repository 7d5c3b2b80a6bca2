"""Pack documents into training sequences of equal attention cost."""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm import arrays, tokens

#: Tokens that are packed together; bounds a task's memory.
POOL = 2_000_000
PIECES = ("id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, `offset` long")


def assign(lengths: list[int], capacity: int, linear: float = 1.0, quadratic: float = 1 / 1024,
           tries: int = 8) -> list[tuple[int, int, int, int, int]]:
    """Deal documents to sequences: (document, start, length, sequence, offset) of every piece.

    A piece of n tokens costs ``linear * n + quadratic * n * n``. Documents
    are taken from long to short and go to the cheapest sequence with room;
    if none of the ``tries`` cheapest has room for all of it, the cheapest
    one takes what it can. Whole sequences are cut off documents longer than
    one. The tokens beyond the last full sequence fill sequences whose sizes
    are powers of two, so none is padded.
    """
    pieces, rest, sequence = [], [], 0
    for doc, length in enumerate(lengths):
        whole = length // capacity
        for k in range(whole):
            pieces.append((doc, k * capacity, capacity, sequence, 0))
            sequence += 1
        if length % capacity:
            rest.append((length % capacity, doc, whole * capacity))
    total = sum(r[0] for r in rest)
    rooms = [capacity] * (total // capacity) + [1 << b for b in range(capacity.bit_length() - 1, -1, -1)
                                                if total % capacity >> b & 1]
    # A small sequence starts as if its missing room were filled at the linear cost.
    heap = [(linear * (capacity - room), sequence + i, room, 0) for i, room in enumerate(rooms)]
    heapq.heapify(heap)
    for length, doc, start in sorted(rest, key=lambda r: (-r[0], r[1])):
        while length:
            seen = []
            while heap and len(seen) < tries:
                seen.append(heapq.heappop(heap))
                if seen[-1][2] >= length:
                    break
            chosen = len(seen) - 1 if seen[-1][2] >= length else 0
            cost, number, room, offset = seen.pop(chosen)
            for other in seen:
                heapq.heappush(heap, other)
            n = min(room, length)
            pieces.append((doc, start, n, number, offset))
            start, length = start + n, length - n
            if room > n:
                heapq.heappush(heap, (cost + linear * n + quadratic * n * n, number, room - n, offset + n))
    return pieces


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048,
         end_id: int = 1, vocabulary: str | None = None) -> DataFrame:
    """One row for each piece of a document in a sequence of at most ``capacity`` tokens.

    A document's tokens are followed by ``end_id``; a null or empty text has
    that one alone. ``token_ids`` holds the piece's ids as little-endian
    unsigned 32-bit numbers. Every row is packed, repeated ones too. Each
    task packs its own documents, so nothing is shuffled. ``capacity`` must
    be a power of two.
    """
    path = tokens.vocabulary_path(vocabulary)

    def write(pool, sequence):
        lengths = [len(ids) for _, ids in pool]
        pieces = assign(lengths, capacity)
        parts = [pool[d][1][s:s + n].tobytes() for d, s, n, _, _ in pieces]
        columns = list(zip(*pieces))
        batch = pa.RecordBatch.from_arrays([
            pa.array([pool[d][0] for d in columns[0]], pa.int64()), pa.array(columns[1], pa.int64()),
            pa.array(columns[2], pa.int64()), pa.array(parts, pa.binary()),
            pa.array([lengths[d] for d in columns[0]], pa.int64()),
            pa.array([sequence + s for s in columns[3]], pa.int64()), pa.array(columns[4], pa.int64())],
            ["id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"])
        return batch, sequence + 1 + max(columns[3])

    @arrays.tidy
    def fill(batches):
        encode = tokens.encoder(path)[0]
        pool, size, sequence = [], 0, TaskContext.get().partitionId() << 40
        for batch in batches:
            for doc, text in zip(batch["id"].to_pylist(), batch["text"]):
                pool.append((doc, np.array([*encode(text.as_py() or ""), end_id], np.uint32)))
                size += len(pool[-1][1])
                if size >= POOL:
                    out, sequence = write(pool, sequence)
                    yield out
                    pool, size = [], 0
        if pool:
            yield write(pool, sequence)[0]

    return arrays.small_batches(docs).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(fill, PIECES)


def packed_documents(spark, data_dir: str) -> DataFrame:
    """``documents`` in sequences of 2048 tokens: where each piece lies, with a checksum of its ids."""
    pieces = pack(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
