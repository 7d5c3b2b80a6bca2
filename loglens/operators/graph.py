"""Link analysis over a directed graph given as an edge table."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import checkpoint_root


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", damping: float = 0.85,
             tol: float = 1e-11, max_iter: int = 300, checkpoint_every: int = 10) -> DataFrame:
    """Stationary PageRank of every node on an edge: DF[node, rank].

    rank(v) = (1-d)/N + d * (sum over distinct edges u->v of rank(u)/outdeg(u)
    + sum over nodes u without out-edges of rank(u)/N). Repeated edges count
    once and self-loops are kept. Power iteration runs until the L1 change
    of the rank vector falls below ``tol``. Each step is one distributed
    join and aggregation; the lineage is cut with ``checkpoint()`` so a lost
    executor recomputes at most ``checkpoint_every`` steps.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).distinct()
    outdeg = links.groupBy("src").agg(F.count(F.lit(1)).alias("_out"))
    weighted = (links.join(outdeg, "src")
                .select("src", "dst", (F.lit(1.0) / F.col("_out")).alias("_w"))
                .persist(StorageLevel.MEMORY_AND_DISK))
    nodes = (links.select(F.col("src").alias("node")).union(links.select(F.col("dst").alias("node")))
             .distinct()
             .join(outdeg.select(F.col("src").alias("node"), F.lit(False).alias("_has_out")),
                   "node", "left")
             .select("node", F.col("_has_out").isNull().alias("_dangling"))
             .checkpoint())
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    base = (1.0 - damping) / n
    ranks = nodes.select("node", "_dangling", F.lit(1.0 / n).alias("rank")).checkpoint()
    dangling_mass = ranks.where("_dangling").agg(F.sum("rank")).first()[0] or 0.0
    for step in range(1, max_iter + 1):
        contrib = (ranks.select(F.col("node").alias("src"), "rank")
                   .join(weighted, "src")
                   .groupBy("dst").agg(F.sum(F.col("rank") * F.col("_w")).alias("_in")))
        spread = damping * dangling_mass / n
        new = (nodes.join(contrib.withColumnRenamed("dst", "node"), "node", "left")
               .select("node", "_dangling",
                       (F.lit(base + spread) + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0)))
                       .alias("rank")))
        new = new.checkpoint() if step % checkpoint_every == 0 else new.persist(StorageLevel.MEMORY_AND_DISK)
        stats = (new.alias("n").join(ranks.alias("o"), "node")
                 .agg(F.sum(F.abs(F.col("n.rank") - F.col("o.rank"))).alias("diff"),
                      F.sum(F.when(F.col("n._dangling"), F.col("n.rank")).otherwise(0.0)).alias("dm"))
                 .first())
        ranks.unpersist()
        ranks = new
        dangling_mass = stats["dm"] or 0.0
        if stats["diff"] < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {stats['diff']} after {max_iter} steps")
    weighted.unpersist()
    return ranks.select("node", "rank")
