"""Repeated words and strings against brute force; all texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from loglens.llm import blocks
from loglens.llm.factor_dedup import remove_repeated_passages
from loglens.llm.suffix_dedup import remove_repeated_strings


def made_up_rows(seed: int, n: int = 60) -> list[tuple]:
    rng = random.Random(seed)
    vocabulary = ["ab", "çé", "x", "lorem", "ipsum", "dolor", "a"] + [f"w{i}" for i in range(300)]
    passages = [" ".join(rng.choices(vocabulary, k=rng.randint(15, 60))) for _ in range(8)]
    rows = []
    for i in range(n):
        parts = []
        for _ in range(rng.randint(0, 6)):
            parts.append(rng.choice(passages) if rng.random() < 0.4
                         else " ".join(rng.choices(vocabulary, k=rng.randint(1, 50))))
        rows.append((i, rng.choice([" ", "\n", "  "]).join(parts), "s"))
    rows += [(n, None, "s"), (n + 1, "", None), (n + 2, "a " * 400, "s"), (n + 3, "\x00" * 500, "s"),
             (n + 4, rows[3][1], "s")]
    return rows


def removed_words(rows, width=20):
    seen, out = set(), {}
    for i, text, _ in sorted(rows, key=lambda r: r[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for s in range(len(words) - width + 1):
            window = tuple(words[s:s + width])
            if window in seen:
                gone[s:s + width] = [True] * width
            seen.add(window)
        out[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g).encode())
    return out


def removed_bytes(rows, width, keep_first):
    places, out = {}, {}
    texts = {i: (text or "").encode() for i, text, _ in rows}
    for i, data in sorted(texts.items()):
        for s in range(len(data) - width + 1):
            places.setdefault(data[s:s + width], []).append((i, s))
    for i, data in texts.items():
        gone = [False] * len(data)
        for s in range(len(data) - width + 1):
            found = places[data[s:s + width]]
            if len(found) > 1 and not (keep_first and found[0] == (i, s)):
                gone[s:s + width] = [True] * width
        out[i] = (len(data), sum(gone), bytes(b for b, g in zip(data, gone) if not g))
    return out


def collected(result):
    return {r.id: (r.n_units, sum(s.end - s.start for s in r.spans), bytes(r.kept)) for r in result.collect()}


@pytest.mark.parametrize("hot", [2000, 3])
def test_repeated_words_like_brute_force(spark, monkeypatch, hot):
    monkeypatch.setattr(blocks, "HOT", hot)
    rows = made_up_rows(hot)
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string").repartition(5)
    assert collected(remove_repeated_passages(docs)) == removed_words(rows)


@pytest.mark.parametrize("hot,keep_first", [(2000, False), (2000, True), (3, False), (3, True)])
def test_repeated_strings_like_brute_force(spark, monkeypatch, hot, keep_first):
    monkeypatch.setattr(blocks, "HOT", hot)
    rows = made_up_rows(hot + keep_first)
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string").repartition(5)
    assert collected(remove_repeated_strings(docs, keep_first=keep_first)) == removed_bytes(rows, 200, keep_first)


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_repeated_strings])
def test_empty_tables_null_ids_and_repeated_rows(spark, operator):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert operator(empty).count() == 0
    text = " ".join(f"word{i}" for i in range(60))
    rows = operator(spark.createDataFrame([(None, text), (None, text), (4, text), (4, text), (4, "short")],
                                          "doc_id long, text string")).collect()
    assert len(rows) == 5
    untouched = [r for r in rows if not r.spans]
    assert len(untouched) == (2 if operator is remove_repeated_passages else 1)
