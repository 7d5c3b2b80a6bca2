"""Token counts that follow edits without encoding the whole text again.

Each document has a segment tree: its leaves are runs of tokenizer pieces, its
inner nodes the sums below them. An edit encodes only the leaves it touches,
from the last safe border before it to the next one behind it, and updates the
sums above.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm import arrays, tokens

LEAF_PIECES = 16
EDITS = "array<struct<start:int,removed:int,inserted:string>>"


def build_tree(counts: np.ndarray) -> np.ndarray:
    """Sums in heap order: the root is at 1, the leaves fill the second half."""
    width = 1 << max(0, int(len(counts) - 1).bit_length())
    tree = np.zeros(2 * width, np.int64)
    tree[width:width + len(counts)] = counts
    while width > 1:
        width //= 2
        tree[width:2 * width] = tree[2 * width:4 * width:2] + tree[2 * width + 1:4 * width:2]
    return tree


def set_leaf(tree: np.ndarray, leaf: int, count: int) -> None:
    node = len(tree) // 2 + leaf
    change = count - tree[node]
    while node:
        tree[node] += change
        node //= 2


def token_trees(docs: DataFrame, text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Add ``token_tree``: ``starts`` (each leaf's first byte) and ``sums`` (the tree; its root is the count).

    A null or empty text has one leaf without tokens.
    """
    path = tokens.vocabulary_path(vocabulary)
    schema = "starts array<int>, sums array<int>"

    @F.pandas_udf(schema)
    def trees(texts):
        import pandas as pd
        data, offsets = arrays.text_bytes(pa.array(texts, pa.large_string(), from_pandas=True))
        rows = []
        for a, b in arrays.slices(offsets):
            edges = offsets[a:b + 1] - offsets[a]
            _, before, borders = tokens.encode(path, data[offsets[a]:offsets[b]], edges)
            first = np.searchsorted(borders, edges)
            for i in range(b - a):
                leaf = np.arange(first[i], max(first[i + 1], first[i] + 1), LEAF_PIECES)
                ends = np.append(leaf[1:], first[i + 1])
                empty = edges[i] == edges[i + 1]
                rows.append(([0], [0, 0]) if empty else
                            ((borders[leaf] - edges[i]).tolist(), build_tree(before[ends] - before[leaf]).tolist()))
        return pd.DataFrame(rows, columns=["starts", "sums"])

    return arrays.small_batches(docs).withColumn("token_tree", trees(F.col(text_col)))


def recount(text: str, starts: np.ndarray, sums: np.ndarray, edits, encode) -> tuple[int, int]:
    """Apply edits to a document's tree in place: (tokens of the edited text, bytes encoded for it).

    Edits give code points of the original text, in ascending order and
    without overlap; what lies beyond its end is cut to it.
    """
    encoded, i = 0, 0
    edits = [(min(e["start"], len(text)), min(e["start"] + e["removed"], len(text)), e["inserted"] or "")
             for e in edits]
    data = text.encode("utf-8", "replace")
    ascii_only = len(data) == len(text)
    place = (lambda c: c) if ascii_only else (lambda c: len(text[:c].encode("utf-8", "replace")))
    edits = [(place(a), place(b), t.encode("utf-8", "replace")) for a, b, t in edits]
    while i < len(edits):
        # What makes a border must stay, so a leaf that starts just before the edit is not enough.
        first = max(0, int(np.searchsorted(starts, edits[i][0] - tokens.BORDER_BYTES, "right")) - 1)
        parts, at = [], int(starts[first])
        while True:
            a, b, inserted = edits[i]
            parts += [data[at:a], inserted]
            at, i = b, i + 1
            last = max(first + 1, int(np.searchsorted(starts, b)))  # the first leaf that begins behind the edit
            end = int(starts[last]) if last < len(starts) else len(data)
            if i == len(edits) or edits[i][0] - tokens.BORDER_BYTES >= end and last < len(starts):
                break
        parts.append(data[at:end])
        piece = b"".join(parts)
        encoded += len(piece)
        set_leaf(sums, first, len(encode(piece.decode("utf-8", "replace"))))
        for leaf in range(first + 1, last):
            set_leaf(sums, leaf, 0)
    return int(sums[1]), encoded


def counts_after_edits(trees: DataFrame, id_col: str = "doc_id", text_col: str = "text", edits_col: str = "edits",
                       vocabulary: str | None = None) -> DataFrame:
    """(id, n_tokens, n_tokens_edited, n_bytes, n_bytes_encoded) of documents with trees and edits.

    ``edits_col`` is an array of (start, removed, inserted) as ``recount``
    takes them; null means none. Null texts count as empty.
    """
    path = tokens.vocabulary_path(vocabulary)

    def apply(batches):
        encode = tokens.encoder(path)[0]
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text, sums = row["text"] or "", np.array(row["sums"], np.int64)
                before = int(sums[1])
                after, encoded = recount(text, np.array(row["starts"]), sums, row["edits"] or [], encode)
                rows.append((row["id"], before, after, len(text.encode("utf-8", "replace")), encoded))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else
                                             [pa.array([], pa.int64())] * 5,
                                             ["id", "n_tokens", "n_tokens_edited", "n_bytes", "n_bytes_encoded"])

    return trees.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                        F.col(edits_col).alias("edits"), "token_tree.starts", "token_tree.sums").mapInArrow(
        apply, "id long, n_tokens long, n_tokens_edited long, n_bytes long, n_bytes_encoded long")
