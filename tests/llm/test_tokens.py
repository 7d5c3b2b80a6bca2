"""Token counts, edits and packing against the tokenizer itself; all texts are made up for the tests."""

from __future__ import annotations

import collections
import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from loglens.llm import arrays, packing, tokens
from loglens.llm.edit_counts import EDITS, counts_after_edits, token_trees

PARTS = ["the", " ", "  ", "\n", "\n\n ", "\t", "it's", " 'll", "é", "日本", " ", "　", "123", " 45", "%%%",
         "word", " other", "<|endoftext|>", "<|endof", "text|>", "🙂", "-", ".", "\x1f", " ", " a"]


def own_tokenizer():
    tokenizer = Tokenizer.from_file(tokens.vocabulary_path())
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def made_up_texts(n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 60))) for _ in range(n)]


def test_pieces_encode_like_whole_texts():
    texts = made_up_texts(1500, 1) + [None, ""]
    data, offsets = arrays.text_bytes(pa.array(texts))
    ids, before, borders = tokens.encode(tokens.vocabulary_path(), data, offsets)
    cut = before[np.searchsorted(borders, offsets)]
    encode = own_tokenizer()
    for i, text in enumerate(texts):
        assert ids[cut[i]:cut[i + 1]].tolist() == encode(text or "")


def test_edited_counts_equal_counts_of_edited_texts(spark):
    rng, encode, rows, expected = random.Random(2), own_tokenizer(), [], {}
    for i, text in enumerate(made_up_texts(300, 3) + ["", " the word" * 3000]):
        at, edits, out, last = 0, [], "", 0
        for _ in range(rng.randint(0, 4)):
            at = rng.randint(at, max(at, len(text)))
            removed = rng.randint(0, max(0, min(9, len(text) - at)))
            inserted = rng.choice(PARTS + [""])
            edits.append((at, removed, inserted))
            out += text[last:at] + inserted
            at = last = at + removed
        rows.append((i, text, edits, "x"))
        expected[i] = (len(encode(text)), len(encode(out + text[last:])))
    rows.append((len(rows), None, None, None))
    expected[len(rows) - 1] = (0, 0)
    docs = spark.createDataFrame(rows, f"doc_id long, text string, edits {EDITS}, sums string").repartition(3)
    found = counts_after_edits(token_trees(docs)).collect()
    assert {r.id: (r.n_tokens, r.n_tokens_edited) for r in found} == expected
    long = next(r for r in found if r.id == 301)
    assert long.n_bytes_encoded < long.n_bytes / 10


def test_packing_holds_every_token_once_without_padding(spark):
    texts = made_up_texts(200, 4) + [" the word" * 4000, None, "", ""]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    pieces = packing.pack(docs.repartition(2), capacity=256).collect()
    encode = own_tokenizer()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        by_doc[p.id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in enumerate(texts):
        ids = np.array(encode(text or "") + [1], "<u4")
        assert b"".join(bytes(p.token_ids) for p in sorted(by_doc[i], key=lambda p: p.start)) == ids.tobytes()
        assert {p.doc_tokens for p in by_doc[i]} == {len(ids)}
    for sequence in by_sequence.values():
        end = 0
        for p in sorted(sequence, key=lambda p: p.offset):
            assert p.offset == end
            end += p.length
        assert end <= 256 and end & (end - 1) == 0


def test_costs_are_even():
    rng = random.Random(1)
    lengths = [rng.choice([5, 50, 300, 900]) for _ in range(4000)]
    cost = collections.Counter()
    for _, _, n, sequence, _ in packing.assign(lengths, 2048):
        cost[sequence] += n + n * n / 1024
    full = sorted(cost.values())[12:]
    assert max(full) < 1.25 * min(full)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], f"doc_id long, text string, edits {EDITS}")
    assert packing.pack(docs).count() == 0
    assert counts_after_edits(token_trees(docs)).count() == 0
    assert zlib.crc32(b"") == 0
