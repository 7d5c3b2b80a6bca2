"""Benchmark items hidden in documents; all texts are made up for the tests."""

from __future__ import annotations

import random

from loglens.llm.decontamination import RADIUS, benchmark_matches, fingerprints
from loglens.llm import decontamination

import numpy as np


def test_planted_items_are_found_and_others_left_alone(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEMS", 15)  # several passes
    rng = random.Random(6)
    vocabulary = [f"v{i}" for i in range(3000)] + ["the", "of", "and"] * 300
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(3, 260)))) for i in range(40)]
    rows, expected = [], set()
    for i in range(200):
        words = rng.choices(vocabulary, k=rng.randint(0, 400))
        if i % 4 == 0:
            item, text = rng.choice(items)
            copy = text.split()
            if i % 8 == 0 and len(copy) > 80:
                copy[len(copy) // 2] = "edited"
            at = rng.randint(0, len(words))
            words[at:at] = copy
            expected.add((i, item))
        rows.append((i, " ".join(words).upper() if i % 3 else "\n".join(words), "m"))
    rows += [(500, None, "m"), (501, "", None)]
    items += [(items[0][0], items[0][1]), (90, None), (91, ""), (None, "lone words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, matches string")
    found = benchmark_matches(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == len(rows)
    assert {(r.row.doc_id, m.item_id) for r in found for m in r.matches} == expected


def test_long_items_with_another_or_no_opening(spark):
    rng = random.Random(8)
    vocabulary = [f"v{i}" for i in range(3000)]
    items = [(i, rng.choices(vocabulary, k=1000)) for i in range(12)]
    rows = []
    for i, words in items:
        opening = rng.choices(vocabulary, k=110 if i % 2 else 0)
        around = [rng.choices(vocabulary, k=rng.choice([0, 70, 300])) for _ in range(2)]
        rows.append((i, " ".join(around[0] + opening + words[110:] + around[1])))
    found = benchmark_matches(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(
        [(i, " ".join(words)) for i, words in items], "item_id long, text string")).collect()
    assert all([m.item_id for m in r.matches] == [r.row.doc_id] for r in found)


def test_items_shorter_than_a_shingle(spark):
    text = "some words stand before one two three four and others after"
    items = ["before", "before one", "One two three", "one two three four", "one three", "absent", "four others"]
    found = benchmark_matches(spark.createDataFrame([(1, text)], "doc_id long, text string"), spark.createDataFrame(
        list(enumerate(items)), "item_id long, text string")).first()
    assert {m.item_id: m.first_word for m in found.matches} == {0: 3, 1: 3, 2: 4, 3: 4}


def test_matches_do_not_depend_on_other_documents(spark):
    rng = random.Random(9)
    vocabulary = [f"v{i}" for i in range(3000)]
    items = [rng.choices(vocabulary, k=60) for _ in range(20)]
    # A document may be a part of an item, or begin or end within one.
    rows = []
    for i, words in enumerate(items):
        other = rng.choices(vocabulary, k=rng.randrange(40, 90))
        rows.append((i, " ".join([words[5:55], words[8:] + other, other + words[:52], other + words][i % 4])))
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)], "item_id long, text string")
    for partitions in (1, 20):
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions, "doc_id")
        found = benchmark_matches(docs, benchmark).collect()
        assert all([m.item_id for m in r.matches] == [r.row.doc_id] for r in found), partitions


def test_near_fingerprints_share_a_block():
    rng = np.random.default_rng(2)
    pairs = rng.integers(0, 2**63, 40, dtype=np.uint64)
    one = fingerprints(pairs, np.array([0]), np.array([40]))[0]
    for _ in range(200):
        other = one
        for bit in rng.choice(64, RADIUS, replace=False):
            other ^= np.uint64(1) << np.uint64(bit)
        assert any((int(one ^ other) >> 16 * k & 65535).bit_count() <= RADIUS // 4 for k in range(4))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.matches for r in benchmark_matches(docs, none).collect()] == [[]]
    assert benchmark_matches(docs.limit(0), none).count() == 0
