"""Near copies among embeddings, found by lattice hashing.

Several random projections to eight dimensions are decoded to points of the E8
lattice. A vector joins the cell of its nearest point and of the next ones, so
close vectors share a cell in some table; there the exact cosine decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm import arrays
from loglens.llm.components import components
from loglens.session import checkpoint_root

TABLES = 5
CELLS = 3
#: Lattice unit: vectors of cosine 0.98 lie about a third of it apart in a projection of 64 dimensions.
UNIT = 1.6
#: Cells with more vectors are dealt to blocks of about this size; a task compares two blocks.
CELL_BLOCK = 4000
#: So many large cells are sent to every task.
FEW_CELLS = 100_000


def nearest_points(x: np.ndarray, count: int = CELLS) -> np.ndarray:
    """The nearest E8 points of each row, doubled to integers: (rows, count, 8).

    E8 joins the integer points of even sum with the same points moved by one
    half. Of either kind, the nearest point and the one after changing its
    least certain coordinates are candidates.
    """
    found, distances = [], []
    for shift in (0.0, 0.5):
        y = x - shift
        rounded = np.rint(y)
        rest = y - rounded
        other = np.where(rest >= 0, 1.0, -1.0)
        order = np.argsort(-np.abs(rest), axis=1)
        rows, odd = np.arange(len(x)), rounded.sum(1) % 2 != 0
        # An odd point must change one coordinate, an even one none; the next best change one or two others.
        for changes_odd, changes_even in (((0,), ()), ((1,), (0, 1)), ((2,), (0, 2))):
            point = rounded.copy()
            for changes, which in ((changes_odd, odd), (changes_even, ~odd)):
                for c in changes:
                    at = order[which, c]
                    point[rows[which], at] += other[rows[which], at]
            found.append(point + shift)
            distances.append(((x - point - shift) ** 2).sum(1))
    best = np.argsort(np.stack(distances, 1), axis=1, kind="stable")[:, :count]
    return (np.stack(found, 1)[np.arange(len(x))[:, None], best] * 2).astype(np.int64)


def cells(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The cells of unit vectors in all tables, as hashes that differ between labels: (rows, TABLES * CELLS)."""
    out, rng, size = [], np.random.default_rng(8), vectors.shape[1]
    scale = np.sqrt(size) / UNIT
    for table in range(TABLES):
        directions = np.linalg.qr(rng.normal(size=(max(size, 8), 8)))[0][:size]
        points = nearest_points(vectors @ directions * scale + rng.uniform(-1, 1, 8))
        code = arrays.mix(labels.view(np.uint64) + np.uint64(table + 1))[:, None].repeat(CELLS, 1)
        for k in range(8):
            code = arrays.mix(code * np.uint64(31) + points[:, :, k].astype(np.uint64))
        out.append(code)
    return np.concatenate(out, 1)


def _forest(group: np.ndarray, p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Positions of pairs (p, q) that join all groups which any pair joins, without a ring; updates ``group``."""
    chosen, left = [np.zeros(0, np.int64)], np.arange(len(p))
    while True:
        a, b = group[p[left]], group[q[left]]
        apart = a != b
        if not apart.any():
            return np.concatenate(chosen)
        left, a, b = left[apart], a[apart], b[apart]
        high, one = np.unique(np.maximum(a, b), return_index=True)
        chosen.append(left[one])
        parent = np.arange(len(group))
        parent[high] = np.minimum(a, b)[one]
        while (parent[parent] != parent).any():
            parent = parent[parent]
        group[:] = parent[group]


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", least: float = 0.98) -> DataFrame:
    """(id, n_links, component) of every vector.

    Vectors with equal labels are linked when their cosine, in double
    precision, is ``least`` or more. ``n_links`` counts the other vectors
    linked directly, ``component`` is the smallest id reachable. A null label
    or vector, a zero vector and one with a null or non-finite component link
    with nothing. Equal vectors are compared once and counted as often as
    they occur; repeated rows are such copies.
    """
    values = F.transform(F.col(vector_col), lambda v: v.cast("double"))
    rows = arrays.small_batches(vectors).select(F.col(id_col).cast("long").alias("id"),
                                                F.xxhash64(F.col(label_col).cast("string")).alias("label"),
                                                values.alias("v"), F.col(label_col).isNotNull().alias("named"))
    usable = (F.col("named") & F.col("v").isNotNull() & F.exists("v", lambda x: x != 0)
              & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = rows.withColumn("node", F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("label", "v")))
    distinct = (rows.where("node is not null").groupBy("node", "label", "v").agg(F.count("*").alias("copies")))
    buckets = 4 * int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def placed(batches):
        for batch in batches:
            lengths = np.asarray(pc.list_value_length(batch["v"]))
            for size in np.unique(lengths):  # vectors of unequal length never meet
                part = batch.filter(pa.array(lengths == size))
                x = np.asarray(part["v"].flatten()).reshape(-1, size)
                x = x / np.abs(x).max(1, keepdims=True)
                x = x / np.sqrt((x * x).sum(1, keepdims=True))
                yield part, x, cells(x, np.asarray(part["label"]) + size)

    def count(batches):
        for _, _, found in placed(batches):
            cell, many = np.unique(found, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cell.view(np.int64)), pa.array(many)], ["cell", "many"])

    def spread(batches):
        for part, x, found in placed(batches):
            order = np.repeat(np.arange(len(x)), found.shape[1])
            binary = arrays.packed(list(x)), arrays.packed(list(found))
            yield pa.RecordBatch.from_arrays(
                [pa.array((found.ravel() % np.uint64(buckets)).astype(np.int64)),
                 pa.array(found.ravel().view(np.int64)), part["node"].take(pa.array(order)),
                 part["copies"].take(pa.array(order)), binary[0].take(pa.array(order)),
                 binary[1].take(pa.array(order))], ["bucket", "cell", "node", "copies", "x", "cells"])

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cell", "ascending"), ("node", "ascending")])
        cell, node, copies = (np.asarray(table[c]) for c in ("cell", "node", "copies"))
        edges = np.append(np.flatnonzero(np.append(True, cell[1:] != cell[:-1])), len(cell))
        vectors, every = table["x"].combine_chunks(), table["cells"].combine_chunks()
        total, links, home = np.zeros(len(cell), np.int64), [], np.asarray(table["home"])
        across = table["low"][0].as_py() != table["high"][0].as_py() if len(cell) else False
        for a, b in zip(edges, edges[1:]):
            if b - a < 2:
                continue
            x = np.frombuffer(b"".join(vectors[a:b].to_pylist())).reshape(b - a, -1)
            own = np.frombuffer(b"".join(every[a:b].to_pylist()), np.uint64).reshape(b - a, -1)
            group = np.arange(b - a)
            # Two blocks are compared with each other, a single one with itself.
            ours = home[a:b] == home[a:b].min() if across else np.ones(b - a, bool)
            mine, others = np.flatnonzero(ours), np.flatnonzero(~ours if across else ours)
            theirs = x[others].T
            for low in range(0, len(mine), 500):
                i, j = np.nonzero(x[mine[low:low + 500]] @ theirs >= least)
                i, j = mine[i + low], others[j]
                if not across:
                    i, j = i[i < j], j[i < j]
                for k in range(0, len(i), 20000):  # a pair counts in the smallest of its common cells
                    p, q = i[k:k + 20000], j[k:k + 20000]
                    one = _forest(group, p, q)
                    links.append(np.stack([node[a + p[one]], node[a + q[one]]], 1))
                    both = (own[p][:, :, None] == own[q][:, None, :]).any(2)
                    once = np.where(both, own[p], np.uint64(2**64 - 1)).min(1) == cell[a:a + 1].view(np.uint64)
                    p, q = p[once], q[once]
                    np.add.at(total, a + p, copies[a + q])
                    np.add.at(total, a + q, copies[a + p])
        some = np.flatnonzero(total)
        links = np.concatenate([np.zeros((0, 2), np.int64), *links])
        return pa.table({"a": np.concatenate([node[some], links[:, 0]]),
                         "b": pa.concat_arrays([pa.nulls(len(some), pa.int64()), pa.array(links[:, 1])]),
                         "n": np.concatenate([total[some], np.zeros(len(links), np.int64)])})

    checkpoint_root(vectors.sparkSession)
    large = (distinct.mapInArrow(count, "cell long, many long").groupBy("cell").agg(F.sum("many").alias("many"))
             .where(F.col("many") > CELL_BLOCK)
             .select("cell", F.ceil(F.col("many") / CELL_BLOCK).alias("blocks")).checkpoint())
    if large.count() <= FEW_CELLS:
        large = F.broadcast(large)
    home, other = F.pmod(F.xxhash64("node"), F.coalesce("blocks", F.lit(1))), F.col("other")
    found = (distinct.mapInArrow(spread, "bucket long, cell long, node long, copies long, x binary, cells binary")
             .join(large, "cell", "left")
             .select(F.when(F.col("blocks").isNull(), F.col("bucket")).otherwise(F.col("cell")).alias("part"),
                     "cell", "node", "copies", "x", "cells", home.alias("home"),
                     F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("blocks", F.lit(1)) - 1)).alias("other"))
             .withColumns({"low": F.least("home", other), "high": F.greatest("home", other)})
             .groupBy("part", "low", "high").applyInArrow(compare, "a long, b long, n long").checkpoint())
    counts = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    joined = components(found.where("b is not null").select("a", "b"))
    rows = (rows.select("id", "node").join(distinct.select("node", "copies"), "node", "left")
            .join(counts, "node", "left").join(joined, "node", "left")
            .select("id", F.coalesce(F.col("copies") - 1 + F.coalesce("n", F.lit(0)), F.lit(0)).alias("n_links"),
                    F.coalesce("component", "node").alias("c")).checkpoint())
    names = rows.where("c is not null").groupBy("c").agg(F.min("id").alias("component"))
    return rows.join(names, "c", "left").select(
        "id", "n_links", F.when(F.col("c").isNull(), F.col("id")).otherwise(F.col("component")).alias("component"))


def vector_groups(spark, data_dir: str) -> DataFrame:
    """All ``embeddings`` with the number of their near copies, their group and whether they represent it."""
    found = similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))
