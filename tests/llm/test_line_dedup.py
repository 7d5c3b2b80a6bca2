"""Shared lines are dropped as a plain loop over all documents drops them."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from loglens.llm.line_dedup import documents_without_shared_lines, dropped_lines, keep_bitmaps, kept_text
from tests.conftest import data_root

SPACE = " \t\n\x0b\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_hand(rows, least_chars, least_docs):
    """doc_id -> (number of lines, dropped, kept text)"""
    holders = defaultdict(set)
    lines = {doc: [(line, line.strip(SPACE).translate(LOWER)) for line in (text or "").split("\n")] for doc, text in rows}
    for doc, parts in lines.items():
        for _, key in parts:
            if len(key) >= least_chars:
                holders[key].add(doc)
    out = {}
    for doc, parts in lines.items():
        kept = [line for line, key in parts if len(holders[key]) < least_docs or max(holders[key]) == doc]
        out[doc] = (len(parts), len(parts) - len(kept), "\n".join(kept))
    return out


@pytest.fixture
def partitions(spark):
    """Many small partitions, so that common lines cross their borders."""
    names = {"spark.sql.shuffle.partitions": "23", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_lines_common_to_many_documents(spark, partitions):
    rows = [(i, "\n".join([f"own line {i}", " Common LINE\t", *(["half of us"] * (1 + i % 3) if i % 2 else []),
                           f"one of {i % 97}", "Ärger", "ärger", "", ""])) for i in range(400)]
    rows += [(400, None), (401, ""), (402, "common line\n" * 3000), (-5, "common line"), (403, "\n\n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    changes = keep_bitmaps(docs, least_chars=5, least_docs=5).withColumnRenamed("id", "doc_id")
    cut = docs.join(changes, "doc_id", "left").withColumn("kept", kept_text("text", "keep"))
    got = {r.doc_id: (r.n_dropped or 0, r.text if r.kept is None else r.kept) for r in cut.collect()}
    for doc, (_, dropped, text) in by_hand(rows, 5, 5).items():
        assert got[doc] == (dropped, text if dropped else dict(rows)[doc]), doc


def test_repeated_ids_nulls_and_extra_columns(spark):
    rows = [(1, "shared line", 0), (1, "shared line", 0), (1, "other\nshared line", 0), (2, "shared line", 0),
            (None, "shared line", 0), (3, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line int")
    assert dropped_lines(docs, least_chars=5, least_docs=3).count() == 0  # two documents only
    lost = dropped_lines(docs, least_chars=5, least_docs=2)
    assert {(r.id, r.line) for r in lost.collect()} == {(1, 0), (1, 1)}
    assert sorted(r.n_dropped for r in keep_bitmaps(docs, least_chars=5, least_docs=2).collect()) == [1, 1]
    assert keep_bitmaps(docs.where("false")).count() == 0


def test_whole_table(spark):
    folder = f"{data_root()}/sf0.001"
    table = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    expected = {doc: (n, dropped, hashlib.sha256(text.encode()).hexdigest())
                for doc, (n, dropped, text) in by_hand([tuple(r) for r in table], 40, 5).items()}
    assert {r[0]: tuple(r)[1:] for r in documents_without_shared_lines(spark, folder).collect()} == expected
