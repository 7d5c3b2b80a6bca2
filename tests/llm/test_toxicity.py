"""Toxicity scores: segments against brute force, held-out accuracy; all texts and labels are made up."""

from __future__ import annotations

import random

import numpy as np

from loglens.llm.toxicity import fit, held_out, score, segments, significant_segments


def test_best_segment_like_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(60):
        sizes = rng.integers(0, 12, 6)
        first = np.append(0, np.cumsum(sizes))
        scores = rng.integers(-4, 5, first[-1]).astype(float)
        doc, start, end, best = segments(scores, first)
        for d in range(6):
            part = scores[first[d]:first[d + 1]]
            most = max([0] + [part[i:j].sum() for i in range(len(part)) for j in range(i + 1, len(part) + 1)])
            assert max([0, *best[doc == d]]) == most
        assert all(np.isclose(scores[a:b].sum(), s) for a, b, s in zip(start, end, best))


def test_every_significant_segment_is_found():
    scores = np.array([-1, 5, 5, -8, 6, -1, 6, -30, 9, -1.0])
    found = significant_segments(scores, np.array([0, 10]), np.array([9.0]))
    assert sorted((a, b) for _, a, b, _ in found) == [(1, 7), (8, 9)]


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(4)
    plain, rude = [f"plain{i}" for i in range(200)], ["grobian", "dolt", "nitwit", "oaf"]
    rows, labels = [], []
    for i in range(900):
        toxic = i % 3 == 0
        words = rng.choices(plain, k=rng.randint(20, 200))
        for _ in range(4 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(rude))
        rows.append((i, " ".join(words), i))
        labels.append((i, int(toxic)))
    rows += [(900, None, None), (901, "", 1), (None, "dolt", 1), (0, rows[0][1], 0)]
    labels += [(None, 1), (1, None), (5, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    result = score(docs, fit(docs, labels.where(~held_out()))).select("row.*", held_out("row.doc_id").alias("h"),
                                                                     "passages", (score_column := "score")).collect()
    assert len(result) == len(rows) and score_column
    right = [(r[-1] >= 0.5) == (r.doc_id % 3 == 0) for r in result if r.h and r.doc_id is not None and r.doc_id < 900]
    assert len(right) > 100 and np.mean(right) > 0.95
    assert all(r[-1] < 0.5 for r in result if r.doc_id in (900, 901))
    assert all(r.passages for r in result if r.doc_id == 0)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert score(docs, fit(docs, labels)).count() == 0
    some = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert score(some, fit(some, labels)).count() == 2
