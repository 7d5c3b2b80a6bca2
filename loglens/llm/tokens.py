"""Byte-level BPE over whole batches: every distinct space-led piece is encoded once.

The tokenizer's split never joins text across a space that is followed by a
visible character, so texts may be cut there and the pieces encoded apart. Only
its own mark for the end of a text parts from the space before it.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken

VOCABULARY = "byte_bpe_50k.json"
# How the tokenizer splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Written out in a text, this is one token, and the text before it is split as if it ended there.
END_MARK = "<|endoftext|>"
# Whether a space is a border depends on so many bytes from it on.
BORDER_BYTES = 1 + len(END_MARK)
_REMEMBERED = 60_000

# A space is no border before a control, a space or the first byte of a wide space (U+0085 to U+3000).
_VISIBLE = np.ones(256, bool)
_VISIBLE[:33] = False
_VISIBLE[[0xC2, 0xE1, 0xE2, 0xE3]] = False


def vocabulary_path(path: str | None = None) -> str:
    """The given tokenizer file, or the 50k byte-level one in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@lru_cache(maxsize=2)
def encoder(path: str) -> tuple[Callable[[str], list[int]], list[dict[bytes, bytes]]]:
    """What turns a text into ids by a tokenizer file, and the pieces this process has met lately, newer and older ones."""
    with open(path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    vocabulary = tokenizer["model"]["vocab"]
    marks = {token["content"]: token["id"] for token in tokenizer["added_tokens"] if token["content"] == END_MARK}
    # The file writes printable bytes as themselves and the others as characters from U+0100 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {bytes(byte_of[c] for c in token): rank for token, rank in vocabulary.items()
             if all(c in byte_of for c in token) and token != END_MARK}
    encoding = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=marks)

    def encode_text(text: str) -> list[int]:
        return encoding.encode(text, allowed_special="all") if END_MARK in text else encoding.encode_ordinary(text)

    return encode_text, [{}, {}]


def borders(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Ascending byte positions where pieces begin, document starts included."""
    space = np.flatnonzero((data[:-1] == 32) & _VISIBLE[data[1:]]) if len(data) else np.zeros(0, np.int64)
    space = space[~np.isin(space + 1, offsets)]
    marked = space[data[space + 1] == ord("<")]
    marked = [at for at in marked.tolist() if data[at + 1:at + BORDER_BYTES].tobytes() == END_MARK.encode()]
    space = space[~np.isin(space, marked)]
    return np.unique(np.concatenate([offsets[:-1], space]))


def encode(path: str, data: np.ndarray, offsets: np.ndarray):
    """Token ids of all documents: (ids, tokens before each piece, piece borders)."""
    cuts = borders(data, offsets)
    cuts = cuts[cuts < len(data)]
    ends = np.append(cuts, len(data)).astype(np.int64)
    pieces = pa.Array.from_buffers(pa.large_binary(), len(cuts),
                                   [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))])
    distinct = pieces.dictionary_encode()
    encode_text, known = encoder(path)
    if len(known[0]) > _REMEMBERED:
        known[:] = {}, known[0]
    new, old = known
    tokens = []
    for piece in distinct.dictionary.to_pylist():
        ids = new.get(piece)
        if ids is None:
            ids = new[piece] = old.get(piece) or array(
                "I", encode_text(piece.decode("utf-8", "replace"))).tobytes()
        tokens.append(ids)
    sizes = np.array([len(t) // 4 for t in tokens], np.int64)
    first = np.cumsum(sizes) - sizes
    flat = np.frombuffer(b"".join(tokens), np.uint32)
    code = np.asarray(distinct.indices)
    before = np.zeros(len(code) + 1, np.int64)
    np.cumsum(sizes[code], out=before[1:])
    at = np.arange(before[-1]) + np.repeat(first[code] - before[:-1], sizes[code])
    return flat[at], before, ends
