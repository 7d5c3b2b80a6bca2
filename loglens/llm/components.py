"""Connected components of a link table, in alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node on a link (columns ``a``, ``b``, long): its smallest reachable node.

    Each node hands its neighbours on to the smallest node it knows, first the
    larger neighbours, then the smaller ones, until nothing changes. That takes
    about log(n) rounds; a round moves every link once or twice, and each is
    written to the shared checkpoint folder. Links with a null end and from a
    node to itself are ignored.
    """
    checkpoint_root(links.sparkSession)
    links = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())

    def state(table: DataFrame):
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    before = state(links)
    while before[0]:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        links = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = (links.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b"))
                                               .alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct().checkpoint())
        now = state(links)
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
