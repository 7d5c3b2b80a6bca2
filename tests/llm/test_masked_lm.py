"""The masked word network on a made-up language with fixed word order."""

from __future__ import annotations

import math
import random

import pytest

from loglens.llm import masked_lm
from loglens.llm.masked_lm import score, train


def test_ordered_texts_beat_shuffled_ones(spark):
    rng = random.Random(2)
    triples = [(f"a{i}", f"b{i}", f"c{i}") for i in range(12)]

    def text():
        return [w for _ in range(80) for w in rng.choice(triples)]

    docs = spark.createDataFrame([(i, " ".join(text())) for i in range(400)], "doc_id long, text string")
    model = train(docs)
    rows = []
    for i in range(40):
        words = text()
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(rng.sample(words, len(words))))]
    rows += [(1000, None), (1001, " "), (None, "a1")]
    found = {r.id: r for r in score(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert sum(found[2 * i].per_word > found[2 * i + 1].per_word + 0.3 for i in range(40)) == 40
    assert found[0].n_words == 240 and found[None].n_words == 1
    assert all((found[i].n_words, found[i].log_likelihood, found[i].per_word) == (0, 0, None) for i in (1000, 1001))


@pytest.mark.parametrize("held", [1 << 16, 500])
def test_every_word_has_its_own_probability(spark, monkeypatch, held):
    monkeypatch.setattr(masked_lm, "HELD", held)
    rng = random.Random(4)
    words = [f"w{i}" for i in range(3000)]
    texts = [rng.choices(words, [1 / (i + 5) for i in range(3000)], k=100) for _ in range(400)]
    model = train(spark.createDataFrame([(" ".join(t),) for t in texts], "text string"))
    seen = sorted({w for t in texts for w in t})
    assert len(seen) > 4 * masked_lm.CLASSES
    alone = spark.createDataFrame([(int(w[1:]), w) for w in seen] + [(9999, "unseen")], "doc_id long, text string")
    found = {r.id: r.log_likelihood for r in score(alone, model).collect()}
    assert 0.9 < sum(math.exp(found[int(w[1:])]) for w in seen) <= 1.0001


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert score(docs, train(docs)).count() == 0
