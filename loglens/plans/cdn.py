"""Reports over the raw CDN access log (table ``cdn_lines``: value, log_file).

Each line holds a client address, a bracketed time stamp, the request, a
status and a size. Field rules (see ``loglens.functions.logs``):

* ip: leftmost dotted quad with octets 0-255, no word boundaries;
* video: leftmost '<digits>.mp4' (lower case, literal dot);
* hour: 'HH' of the first 'yyyy:HH:mm:ss' as written, zone ignored;
* bytes: size after a served status (200, 206, 304) when it is digits.

Every job is one Spark plan: the text scan, regex extraction and partial
aggregation run in one code-generated stage, followed by a single shuffle
on the report key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions import logs as L
from loglens.operators.cluster import kmeans_profiles
from loglens.operators.ranking import (
    count_by_key,
    frequent_items,
    global_rank,
    order_desc,
    top_k,
    top_k_per_group,
)
from loglens.operators.similarity import related_sets
from loglens.session import run_folder
from loglens.sinks.files import read_partitioned, spread_by_key
from loglens.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cdn_lines")


def line_fields(lines: DataFrame) -> DataFrame:
    """line, ip, video, hour, bytes for every line (NULL where a field is missing)."""
    v = F.col("value")
    return lines.select(
        v.alias("line"),
        L.client_ipv4(v).alias("ip"),
        L.video_file(v).alias("video"),
        L.log_hour(v).alias("hour"),
        L.served_bytes(v).alias("bytes"),
    )


def cdn_line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client IP, video, hour and served bytes of every raw log line."""
    return line_fields(_lines(spark, data_dir))


def _ips(spark: SparkSession, data_dir: str) -> DataFrame:
    ip = L.client_ipv4(F.col("value"))
    return _lines(spark, data_dir).select(ip.alias("ip")).where(F.col("ip").isNotNull())


def cdn_unique_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct client IPv4 addresses (lines without one are skipped)."""
    return _ips(spark, data_dir).agg(F.count_distinct("ip").alias("unique_ips"))


def cdn_unique_ips_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct client IPs in one pass.

    With relative standard deviation 1% the 5% error bound is five standard
    deviations; each task keeps a fixed-size sketch whatever the input size.
    """
    return _ips(spark, data_dir).agg(F.approx_count_distinct("ip", rsd).alias("approx_unique_ips"))


def ip_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per client IP (DF[ip, hits])."""
    return count_by_key(_ips(spark, data_dir), "ip", "hits")


def cdn_top_ips(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k busiest client IPs by requests; ties by ascending IP text."""
    return top_k(ip_hits(spark, data_dir), "hits", "ip", k)


def cdn_top_ips_approx(spark: SparkSession, data_dir: str, phi: float = 0.01) -> DataFrame:
    """Heavy-hitter IPs: every IP with at least ``phi`` of the requests, found in bounded memory."""
    return frequent_items(_ips(spark, data_dir), "ip", phi, "approx_hits")


def ip_hit_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every client IP with its hits and consecutive rank (hits desc, ip asc)."""
    return global_rank(ip_hits(spark, data_dir), order_desc("hits", "ip"))


def _video_ip(spark: SparkSession, data_dir: str, with_hour: bool = False) -> DataFrame:
    v = F.col("value")
    cols = [L.video_file(v).alias("video"), L.client_ipv4(v).alias("ip")]
    if with_hour:
        cols.append(L.log_hour(v).alias("hour"))
    required = ["video", "ip", "hour"] if with_hour else ["video", "ip"]
    return _lines(spark, data_dir).select(*cols).dropna(subset=required)


def video_unique_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct client IPs per video (DF[video, unique_ips])."""
    return (_video_ip(spark, data_dir).groupBy("video")
            .agg(F.count_distinct("ip").alias("unique_ips")))


def cdn_top_videos(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k videos requested by the most distinct client IPs."""
    return top_k(video_unique_ips(spark, data_dir), "unique_ips", "video", k)


def video_unique_ips_approx(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct client IPs for every video, within about 0.8%.

    Sketches grow with what they have seen, so rarely watched videos cost little.
    """
    return (_video_ip(spark, data_dir).groupBy("video")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("ip", lg_config_k)).alias("approx_unique_ips")))


def video_hourly_unique_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct client IPs per video and hour of day."""
    return (_video_ip(spark, data_dir, with_hour=True).groupBy("video", "hour")
            .agg(F.count_distinct("ip").alias("unique_ips")))


def top_videos_per_hour(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For each hour of day, the k videos with the most distinct client IPs."""
    per_hour = video_hourly_unique_ips(spark, data_dir)
    ranked = top_k_per_group(per_hour, "hour", "unique_ips", "video", k)
    return ranked.select("hour", "video", "unique_ips", F.col("rank").cast("int"))


def _served(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    v = F.col("value")
    df = _lines(spark, data_dir).select(L.log_hour(v).alias("hour"), L.served_bytes(v).alias("bytes"),
                                        L.log_year(v).alias("year"))
    df = df.where(F.col("hour").isNotNull() & F.col("bytes").isNotNull())
    if year is not None:
        df = df.where(F.col("year") == F.lit(f"{int(year):04d}"))
    return df


def cdn_hourly_traffic(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Served bytes per hour of day over all dates, in bytes and fractional GiB."""
    sums = _served(spark, data_dir, year).groupBy("hour").agg(F.sum("bytes").alias("bytes"))
    return sums.select("hour", "bytes", L.to_gib(F.col("bytes")).alias("gib")).orderBy("hour")


def cdn_hourly_traffic_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served bytes per calendar day and hour of the first written time stamp."""
    v = F.col("value")
    df = (_lines(spark, data_dir)
          .select(L.log_day(v, bracketed=False).alias("day"), L.log_day_hour(v, bracketed=False).alias("hour"),
                  L.served_bytes(v).alias("bytes"))
          .dropna(subset=["day", "hour", "bytes"]))
    sums = df.groupBy("day", "hour").agg(F.sum("bytes").alias("bytes"))
    return sums.select("day", "hour", "bytes", L.to_gib(F.col("bytes")).alias("gib")).orderBy("day", "hour")


def cdn_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: requests, distinct IPs, distinct videos and served bytes."""
    v = F.col("value")
    df = (_lines(spark, data_dir)
          .select(L.log_day(v).alias("day"), L.client_ipv4(v).alias("ip"),
                  L.video_file(v).alias("video"), L.served_bytes(v).alias("bytes"))
          .where(F.col("day").isNotNull()))
    return (df.groupBy("day")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_distinct("ip").alias("unique_ips"),
                 F.count_distinct("video").alias("unique_videos"),
                 F.coalesce(F.sum("bytes"), F.lit(0).cast("long")).alias("served_bytes"))
            .orderBy("day"))


def ip_video_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client IP: requests, distinct videos and served bytes."""
    v = F.col("value")
    df = (_lines(spark, data_dir)
          .select(L.client_ipv4(v).alias("ip"), L.video_file(v).alias("video"),
                  L.served_bytes(v).alias("bytes"))
          .where(F.col("ip").isNotNull()))
    return df.groupBy("ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("video").alias("videos"),
        F.coalesce(F.sum("bytes"), F.lit(0).cast("long")).alias("served_bytes"))


def response_size_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of served response sizes per hour of day.

    ``percentile_approx`` keeps a bounded quantile summary per task and
    merges them; its rank error is at most n / accuracy.
    """
    pct = F.percentile_approx("bytes", [0.5, 0.9, 0.99], accuracy)
    q = _served(spark, data_dir).groupBy("hour").agg(pct.alias("q"))
    return q.select("hour", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")).orderBy("hour")


def sampled_hourly_traffic(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                           seed: int = 42) -> DataFrame:
    """Served bytes per hour estimated from a Bernoulli sample of lines.

    Each line is kept with probability ``fraction``, by a hash of the seed,
    its file and its row number there, so the same input gives the same
    sample on any cluster; the kept bytes are scaled by 1 / fraction.
    Sampling happens before parsing, so only kept lines pay for the regular
    expressions.
    """
    place = F.xxhash64(F.lit(seed), "_metadata.file_path", "_metadata.row_index")
    kept = _lines(spark, data_dir).where(F.pmod(place, F.lit(1 << 30)) < F.lit(fraction * (1 << 30)))
    v = F.col("value")
    served = (kept.select(L.log_hour(v).alias("hour"), L.served_bytes(v).alias("bytes"))
              .where(F.col("hour").isNotNull() & F.col("bytes").isNotNull()))
    return (served.groupBy("hour")
            .agg(F.count(F.lit(1)).alias("sampled_lines"),
                 (F.sum("bytes") / F.lit(fraction)).alias("est_bytes"))
            .orderBy("hour"))


def served_requests(spark: SparkSession, data_dir: str, statuses: tuple[int, ...] = L.SERVED_STATUSES) -> DataFrame:
    """Lines of served requests (status followed by a numeric size) with that size."""
    v = F.col("value")
    df = _lines(spark, data_dir).select(v.alias("line"), "log_file",
                                        L.served_bytes(v, statuses).alias("bytes"))
    return df.where(F.col("bytes").isNotNull())


def video_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that request a numbered '.mp4' video."""
    return (_lines(spark, data_dir).where(L.has_video(F.col("value")))
            .select(F.col("value").alias("line"), "log_file"))


def lines_of_year(spark: SparkSession, data_dir: str, year: int = 2026) -> DataFrame:
    """Lines whose first written 'yyyy:HH:mm:ss' is in ``year`` (zone ignored)."""
    return (_lines(spark, data_dir).where(L.log_year(F.col("value")) == F.lit(f"{int(year):04d}"))
            .select(F.col("value").alias("line"), "log_file"))


# A request status: a double-quoted field, a space and three digits.
QUOTED_STATUS = r'"[^"]*" [0-9]{3}'
# Any 'dd/Mon/yyyy:HH:mm:ss' time stamp.
ANY_TIME = r"[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}"


def bad_line_reason(line):
    """'no_ip', 'no_time' or 'no_status' for the first failing check, else NULL."""
    return (F.when(L.client_ipv4(line).isNull(), F.lit("no_ip"))
            .when(~line.rlike(ANY_TIME), F.lit("no_time"))
            .when(~line.rlike(QUOTED_STATUS), F.lit("no_status")))


def cdn_bad_lines(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Quarantine lines that lack a client IP, a time stamp or a request status.

    The failing lines are written to a quarantine table (Parquet) and the
    table is returned.
    """
    target = quarantine_dir or os.path.join(run_folder(spark, "cdn-bad-lines"), "quarantine")
    bad = (_lines(spark, data_dir)
           .select("log_file", F.col("value").alias("line"), bad_line_reason(F.col("value")).alias("reason"))
           .where(F.col("reason").isNotNull()))
    bad.write.mode("append").parquet(target)
    return spark.read.schema("log_file string, line string, reason string").parquet(target)


def file_day(log_file):
    """'yyyy-mm-dd' from the eight digits after 'access-' in a log file name."""
    digits = F.nullif(F.regexp_extract(log_file, r"access-([0-9]{8})", 1), F.lit(""))
    return F.concat(F.substring(digits, 1, 4), F.lit("-"), F.substring(digits, 5, 2), F.lit("-"),
                    F.substring(digits, 7, 2))


def cdn_lines_by_day_export(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Export lines into one sub-folder per log day and read the export back.

    Rows whose file name holds no date go to the NULL-day folder. The folder
    is read back with an explicit string schema, so days keep their text and
    a filter on ``day`` prunes folders.
    """
    out = target or os.path.join(run_folder(spark, "cdn-by-day"), "export")
    rows = _lines(spark, data_dir).select(file_day(F.col("log_file")).alias("day"), "value", "log_file")
    spread_by_key(rows, "day").write.mode("errorifexists").partitionBy("day").parquet(out)
    return read_partitioned(spark, out, "value string, log_file string, day string") \
        .select("day", "value", "log_file")


# Agents of automated clients: crawlers, bots and command-line fetchers.
AUTOMATED_AGENT = r"(?i)bot|crawler|spider|curl|wget"
# Status code that closes the quoted request.
REQUEST_STATUS = r'"[^"]*" ([0-9]{3})'


def ip_profiles(lines: DataFrame) -> DataFrame:
    """Traffic profile per client IP: volume, breadth, partial and failed requests."""
    v = F.col("value")
    status = F.regexp_extract(v, REQUEST_STATUS, 1)
    rows = lines.select(
        L.client_ipv4(v).alias("ip"), L.video_file(v).alias("video"), L.served_bytes(v).alias("bytes"),
        L.log_hour(v).alias("hour"), status.alias("status"), v.rlike(AUTOMATED_AGENT).alias("automated"),
    ).where(F.col("ip").isNotNull())
    return rows.groupBy("ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("video").alias("videos"),
        F.coalesce(F.sum("bytes"), F.lit(0).cast("long")).alias("served_bytes"),
        F.count_distinct("hour").alias("active_hours"),
        F.avg((F.col("status") == "206").cast("double")).alias("partial_share"),
        F.avg(F.col("status").rlike("^[45]").cast("double")).alias("error_share"),
        F.avg(F.col("automated").cast("double")).alias("automated_share"),
    )


def ip_traffic_clusters(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster client IPs by traffic profile (k-means over standardised features).

    Crawlers (automated agents, many distinct videos, few partial
    requests), heavy players (many bytes, many 206 range requests) and
    ordinary viewers separate along these features. Clusters are numbered
    by mean request count, 0 being the lightest.
    """
    profiles = ip_profiles(_lines(spark, data_dir))
    features = ["requests", "videos", "served_bytes", "active_hours", "partial_share", "error_share",
                "automated_share"]
    return kmeans_profiles(profiles, features, k=k, seed=seed,
                           log_scaled=["requests", "videos", "served_bytes", "active_hours"])


# Cache result: the second space-delimited field of a raw CDN line.
CACHE_RESULT = r"^[^ ]+ ([A-Z]+) [0-9]+ \["
# Edge server of a log file name 'edgeNN/access-...'.
EDGE = r"^([^/]+)/access-"


def cdn_cache_hit_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of day (as written) and cache result: requests, served bytes and request share.

    The share is the cache result's fraction of the hour's requests with a
    cache result; the hour totals come from the same grouped rows through
    a window over at most a few rows per hour.
    """
    v = F.col("value")
    rows = (_lines(spark, data_dir)
            .select(L.log_hour(v).alias("hour"),
                    F.nullif(F.regexp_extract(v, CACHE_RESULT, 1), F.lit("")).alias("cache"),
                    L.served_bytes(v).alias("bytes"))
            .dropna(subset=["hour", "cache"]))
    counts = rows.groupBy("hour", "cache").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("bytes"), F.lit(0).cast("long")).alias("served_bytes"))
    share = F.col("requests") / F.sum("requests").over(Window.partitionBy("hour"))
    return counts.withColumn("request_share", share).orderBy("hour", "cache")


def cdn_edge_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per edge server and log day (from the file name): requests, served bytes, distinct IPs."""
    v = F.col("value")
    rows = (_lines(spark, data_dir)
            .select(F.nullif(F.regexp_extract("log_file", EDGE, 1), F.lit("")).alias("edge"),
                    file_day(F.col("log_file")).alias("day"),
                    L.client_ipv4(v).alias("ip"), L.served_bytes(v).alias("bytes"))
            .dropna(subset=["edge", "day"]))
    return rows.groupBy("edge", "day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("bytes"), F.lit(0).cast("long")).alias("served_bytes"),
        F.count_distinct("ip").alias("unique_ips"))


def cdn_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and served bytes per hour of day (as written) and response status."""
    v = F.col("value")
    rows = (_lines(spark, data_dir)
            .select(L.log_hour(v).alias("hour"),
                    F.nullif(F.regexp_extract(v, REQUEST_STATUS, 1), F.lit("")).alias("status"),
                    L.served_bytes(v).alias("bytes"))
            .dropna(subset=["hour", "status"]))
    return (rows.groupBy("hour", "status")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.coalesce(F.sum("bytes"), F.lit(0).cast("long")).alias("served_bytes"))
            .orderBy("hour", "status"))


# Second quoted field of a line: the referer.
REFERER = r'^[^"]*"[^"]*"[^"]*"([^"]*)"'
# Host of an absolute URL.
URL_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)"


def cdn_referer_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and distinct client IPs per referring site (host of the quoted referer).

    Lines whose referer is '-', missing or not an absolute URL have no site
    and are left out.
    """
    v = F.col("value")
    referer = F.regexp_extract(v, REFERER, 1)
    site = F.nullif(F.lower(F.regexp_extract(referer, URL_HOST, 1)), F.lit(""))
    rows = _lines(spark, data_dir).select(site.alias("site"), L.client_ipv4(v).alias("ip")) \
        .where(F.col("site").isNotNull())
    return rows.groupBy("site").agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("ip").alias("unique_ips"))


def cdn_client_bursts(spark: SparkSession, data_dir: str, span_seconds: int = 60) -> DataFrame:
    """Per client IP: its requests, and the most that fall into ``span_seconds`` from one of them on.

    Requests are counted per second first. Each hour of a client is looked at
    apart, with a copy of the seconds that bursts begun before it reach into,
    so a scraper's traffic is spread over many tasks.
    """
    v, second = F.col("value"), F.col("second")
    length = max(3600, span_seconds)
    counts = (_lines(spark, data_dir)
              .select(L.client_ipv4(v).alias("ip"), F.unix_seconds(L.event_instant(v)).alias("second")).dropna()
              .groupBy("ip", "second").agg(F.count(F.lit(1)).alias("n")))
    hour = F.floor(second / length)
    hours = F.when(F.pmod(second, F.lit(length)) < span_seconds, F.array(hour, hour - 1)).otherwise(F.array(hour))
    ahead = Window.partitionBy("ip", "hour").orderBy("second").rangeBetween(0, span_seconds - 1)
    bursts = (counts.withColumn("hour", F.explode(hours)).withColumn("burst", F.sum("n").over(ahead))
              .where(F.col("hour") == hour))
    peak = F.max(F.struct("burst", (-second).alias("start")))
    return (bursts.groupBy("ip").agg(F.sum("n").alias("requests"), peak.alias("peak"))
            .select("ip", "requests", F.col("peak.burst").alias("peak_requests"),
                    F.timestamp_seconds(-F.col("peak.start")).alias("peak_start")))


def related_videos(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every video, the k videos whose viewers (distinct client IPs) overlap most with its own, as suggestions."""
    v = F.col("value")
    views = _lines(spark, data_dir).where(L.has_video(v)).select(L.video_file(v).alias("video"), L.client_ipv4(v).alias("ip"))
    return related_sets(views, "video", "ip", k).select(
        "video", F.col("related").alias("related_video"), F.col("shared").alias("shared_viewers"), "similarity", "rank")
