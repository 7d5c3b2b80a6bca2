"""Reports over the raw CDN log for billing, sizing and protecting the network.

Fields follow the same rules as in ``loglens.plans.cdn``; time stamps are read
at their own offset.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions import logs as L
from loglens.functions.records import wall_clock
from loglens.operators.limits import refused_requests
from loglens.operators.ranking import count_by_key
from loglens.operators.recency import reuse_distances
from loglens.session import checkpoint_root
from loglens.sources.tables import read_table

# Host of the absolute URL in the first quoted field.
SITE = r'^[^"]*"[^" ]+ https?://([^/:? "]+)'
SLOT_SECONDS = 300


def cdn_bandwidth_95th(spark: SparkSession, data_dir: str, tz: str = "Asia/Shanghai") -> DataFrame:
    """Per site and month in ``tz``: the 95th percentile of its five-minute traffic, the bandwidth that is billed.

    Slots without traffic count as 0. A month has at most 8,928 slots, so
    those of a site fit in one row once they are summed.
    """
    v = F.col("value")
    second = F.unix_seconds(L.event_instant(v))
    slots = (read_table(spark, data_dir, "cdn_lines")
             .select(F.nullif(F.lower(F.regexp_extract(v, SITE, 1)), F.lit("")).alias("site"),
                     F.floor(second / SLOT_SECONDS).alias("slot"), L.served_bytes(v).alias("bytes"))
             .dropna().groupBy("site", "slot").agg(F.sum("bytes").alias("bytes")))
    month = F.date_trunc("month", wall_clock(F.col("slot") * SLOT_SECONDS, tz)).cast("timestamp_ntz")
    months = slots.groupBy("site", month.alias("start")).agg(
        F.sum("bytes").alias("total_bytes"), F.max("bytes").alias("peak_bytes"),
        F.sort_array(F.collect_list("bytes"), asc=False).alias("largest"))

    def first_slot(local):
        utc = F.convert_timezone(F.lit(tz), F.lit("UTC"), local)
        return F.ceil(F.timestamp_diff("SECOND", F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")), utc) / SLOT_SECONDS)

    n = first_slot(F.timestamp_add("MONTH", F.lit(1), F.col("start"))) - first_slot(F.col("start"))
    above = n - F.ceil(n * 95 / 100)  # so many slots are larger or come after it
    billed = F.coalesce(F.get("largest", above.cast("int")), F.lit(0)).cast("long")
    return months.select("site", F.date_format("start", "yyyy-MM").alias("month"), "total_bytes", "peak_bytes",
                         billed.alias("p95_bytes"), (billed * 8 / SLOT_SECONDS / 1000000).alias("p95_mbps"))


def cdn_heavy_networks(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Address ranges with at least ``share`` of all requests beside those of smaller ranges listed.

    Requests are counted per address once. Each level then adds up the one
    below it and passes on only what no listed network has.
    """
    checkpoint_root(spark)
    ips = read_table(spark, data_dir, "cdn_lines").select(L.client_ipv4(F.col("value")).alias("ip")).dropna()
    counts = count_by_key(ips, "ip", "requests").checkpoint()
    least = Fraction(str(share)) * (counts.agg(F.sum("requests")).first()[0] or 0)
    heavy = F.col("own_requests") >= -(-least.numerator // least.denominator)
    level = counts.select("ip", F.col("requests").alias("own_requests"), "requests", F.lit(1).cast("long").alias("clients"))
    listed = [level.where(heavy).withColumn("network", F.concat("ip", F.lit("/32")))]
    for octets in (3, 2, 1, 0):
        kept = [F.substring_index("ip", ".", octets)] if octets else []
        parent = F.concat_ws(".", *kept, *[F.lit("0")] * (4 - octets))
        level = (level.withColumn("own_requests", F.when(heavy, 0).otherwise(F.col("own_requests")))
                 .groupBy(parent.alias("ip")).agg(*[F.sum(c).alias(c) for c in ("own_requests", "requests", "clients")]))
        listed.append((level.where(heavy) if octets else level).withColumn(
            "network", F.concat("ip", F.lit(f"/{8 * octets}"))))
    return reduce(DataFrame.unionByName, listed).select("network", "own_requests", "requests", "clients")


def cdn_request_limit_trial(spark: SparkSession, data_dir: str, limit: int = 10, span_seconds: int = 3600) -> DataFrame:
    """Per client IP: how many requests a limit of ``limit`` in any ``span_seconds`` would have refused, and from when on."""
    v = F.col("value")
    requests = read_table(spark, data_dir, "cdn_lines").select(
        L.client_ipv4(v).alias("ip"), F.unix_seconds(L.event_instant(v)).alias("second"))
    judged = refused_requests(requests, "ip", "second", limit, span_seconds)
    return judged.withColumn("first_refused", F.timestamp_seconds("first_refused"))


def cdn_cache_size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per edge server and cache size: the share of video requests that a cache of the last videos would answer.

    A request is answered by every cache that holds more videos than were
    asked for since the same one. Sizes double up to the first that holds all
    videos of the edge. Repeats within a second are answered by any cache.
    """
    v = F.col("value")
    requests = (read_table(spark, data_dir, "cdn_lines").where(L.has_video(v))
                .select(F.substring_index("log_file", "/", 1).alias("edge"), L.video_file(v).alias("video"),
                        F.unix_seconds(L.event_instant(v)).alias("second")).dropna(subset=["video", "second"])
                .groupBy("edge", "second", "video").agg(F.count(F.lit(1)).alias("n")))
    found = reuse_distances(requests, "edge", "second", "video", keep=["edge", "n"])
    doublings = F.when(F.col("distance") == 0, 0).otherwise(F.length(F.bin("distance")))
    # At most 64 sizes an edge; a video's first request is answered by none.
    answered = found.groupBy("edge", doublings.alias("doublings")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum(F.col("n") - 1).alias("repeats"))
    edges = answered.groupBy("edge").agg(
        F.sum(F.col("requests") + F.col("repeats")).alias("requests"), F.sum("repeats").alias("repeats"),
        F.sum(F.when(F.col("doublings").isNull(), F.col("requests"))).alias("videos"),
        F.collect_list(F.struct("doublings", "requests")).alias("answered"))
    largest = F.when(F.col("videos") == 1, 0).otherwise(F.length(F.bin(F.col("videos") - 1)))
    hits = F.aggregate(F.filter("answered", lambda a: a["doublings"] <= F.col("size")), F.col("repeats"),
                       lambda total, a: total + a["requests"])
    return (edges.withColumn("size", F.explode(F.sequence(F.lit(0), largest))).withColumn("hits", hits)
            .select("edge", F.expr("shiftleft(1L, size)").alias("cache_videos"), "requests", "hits",
                    (F.col("hits") / F.col("requests")).alias("hit_share")))
