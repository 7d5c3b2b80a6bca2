"""Scores and draws equal those of a plain count over all texts."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

from loglens.llm.importance_resampling import documents_like_benchmark, feature_buckets, ngrams, resample
from tests.conftest import data_root

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def by_hand(docs, target, percent=10, least_words=20, most=1, buckets=10_000, seed=2024):
    def features(text):
        words = WORD.findall((text or "").translate(LOWER))
        return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets
                            for n in range(1, most + 1) for i in range(len(words) - n + 1)]

    found = {doc: features(text) for doc, text in docs}
    corpus = Counter(b for _, parts in found.values() for b in parts)
    wanted = Counter(b for text in target for b in features(text)[1])
    s_all, t_all = corpus.total(), wanted.total()
    rows = {}
    for doc, (words, parts) in found.items():
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s_all + buckets) / ((corpus[b] + 1) * (t_all + buckets))))
                     for b in parts)
        h = int(hashlib.sha256(f"{seed}:{doc}".encode()).hexdigest()[:8], 16)
        rows[doc] = [len(parts), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((doc for doc in rows if found[doc][0] >= least_words), key=lambda d: (-rows[d][2], d))
    for rank, doc in enumerate(able[:percent * len(able) // 100], 1):
        rows[doc][3] = rank
    return {doc: tuple(row) for doc, row in rows.items()}


def result(table):
    return {r[0]: tuple(r)[1:] for r in table.collect()}


def test_overlapping_ngrams():
    grams = ["a", "b", "c", "dé", "a b", "b c", "c dé", "a b c", "b c dé"]
    found = feature_buckets("a-B  c\n_(dé)".encode(), ngrams(3), 1 << 32)
    assert sorted(found) == sorted(zlib.crc32(g.encode()) for g in grams)


def test_small_collection(spark):
    docs = [(i, f"Word{i % 7} and {'more words ' * (i % 5)}{i}_x é") for i in range(60)] + [(90, None), (91, ""), (92, "?! ")]
    docs += [(93, "same " * 5000), (94, "tie words here"), (95, "tie words here")]
    target = ["more words and more", None, "é é"]
    tables = (spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as rank", "2 as score"),
              spark.createDataFrame([(t,) for t in target], "text string"))
    for most in (1, 2):
        got = result(resample(*tables, percent=30, least_words=3, most=most, buckets=500))
        assert got == by_hand(docs, target, 30, 3, most, 500)
    assert resample(tables[0].where("false"), tables[1]).count() == 0
    twice = resample(tables[0].union(tables[0]), tables[1], percent=50, least_words=3).where("rank is not null")
    assert sorted(r["rank"] for r in twice.collect()) == list(range(1, twice.count() + 1))


def test_whole_tables(spark):
    folder = f"{data_root()}/sf0.001"
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    target = [r[0] for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("text").collect()]
    assert result(documents_like_benchmark(spark, folder)) == by_hand(docs, target)
