"""Events that are followed by events of another log within a time limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def followed_within(events: DataFrame, followers: DataFrame, key: str, second: str, limit: int) -> DataFrame:
    """``events`` with ``followed``: whether its key has a follower at the same second or up to ``limit`` later.

    Time is cut into spans of ``limit`` seconds. A follower in time is then
    the last one of the event's own span or the first one of the next, so the
    followers shrink to two numbers for each key and span before anything is
    joined, and a busy key is spread over its spans. Each event stays one row.
    """
    length = max(limit, 1)
    at = F.col(second)
    span = F.floor(at / length)
    known = followers.groupBy(key, span.alias("_span")).agg(F.min(at).alias("_first"), F.max(at).alias("_last"))
    ahead = known.select(key, F.explode(F.array(
        F.struct(F.col("_span"), F.col("_last"), F.lit(None).cast("long").alias("_next")),
        F.struct((F.col("_span") - 1).alias("_span"), F.lit(None).cast("long").alias("_last"), F.col("_first").alias("_next")),
    )).alias("_f")).select(key, "_f.*")
    ahead = ahead.groupBy(key, "_span").agg(F.max("_last").alias("_last"), F.min("_next").alias("_next"))
    followed = (F.col("_last") >= at) | (F.col("_next") <= at + limit)
    return (events.withColumn("_span", span).join(ahead, [key, "_span"], "left")
            .withColumn("followed", F.coalesce(followed, F.lit(False))).drop("_span", "_last", "_next"))
