"""The corpus pipeline on made-up documents with known faults."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_fault_is_removed_and_clean_documents_stay(spark, tmp_path):
    rng = random.Random(8)
    vocabulary = [f"word{i}" for i in range(2000)]

    def text(n):
        return " ".join(rng.choices(vocabulary, k=n))

    rows = [(i, text(150) + (" vile brute" * 6 if i % 10 == 0 else "")) for i in range(300)]
    item, shared = text(40), text(60)
    rows += [(300, rows[1][1]), (301, rows[2][1] + " tail"), (302, text(50) + " " + item + " " + text(50)),
             (303, text(90) + " " + shared), (304, shared + " " + text(90)), (305, None), (306, ""), (307, None)]
    rows = [(i, t, "en", len(t or "")) for i, t in rows]
    folder = str(tmp_path / "data")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept) == {i for i in range(308) if not (i < 300 and i % 10 == 0)} - {300, 301, 302}
    assert kept[303].endswith(shared) and shared not in kept[304] and len(kept[304]) > 400
    assert all(kept[i] == t for i, t, _, _ in rows if i in kept and i != 304)
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(kept)
