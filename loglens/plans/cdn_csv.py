"""Reports over the headerless CDN CSV export (table ``cdn_records``).

The ten columns keep the CSV reader's positional names: _c0 request id,
_c1 client IP, _c2 cache result, _c3 response ms, _c4 epoch seconds,
_c5 method, _c6 URL, _c7 status, _c8 bytes, _c9 agent. All are nullable
strings. Copies of the header line (_c0 = 'req_id') are never data.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions import logs as L
from loglens.functions import records as R
from loglens.operators.ranking import count_by_key, top_k
from loglens.session import run_folder
from loglens.sources.tables import read_table

CSV_COLUMNS = [f"_c{i}" for i in range(10)]


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cdn_records")


def is_header(c0: Column) -> Column:
    """True for a copy of the header line."""
    return F.coalesce(R.strip(c0) == F.lit("req_id"), F.lit(False))


def _data_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _records(spark, data_dir).where(~is_header(F.col("_c0")))


def client_address(c1: Column) -> Column:
    """Trimmed client address; NULL for null, '' and '-'."""
    ip = R.blank_to_null(c1)
    return F.when(ip != F.lit("-"), ip)


def _addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return (_data_rows(spark, data_dir).select(client_address(F.col("_c1")).alias("ip"))
            .where(F.col("ip").isNotNull()))


def csv_unique_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct client addresses of the export (IPv6 included, as written)."""
    return _addresses(spark, data_dir).agg(F.count_distinct("ip").alias("unique_ips"))


def csv_top_ips(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k busiest client addresses of the export."""
    return top_k(count_by_key(_addresses(spark, data_dir), "ip", "hits"), "hits", "ip", k)


def csv_epoch_hours(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Epoch seconds of every row and its two-digit hour of day in ``tz``."""
    epoch = R.epoch_seconds(F.col("_c4"))
    return _records(spark, data_dir).select(
        F.col("_c0").alias("req_id"), epoch.alias("epoch"), R.hour_of_day(epoch, tz).alias("hour"))


def _digits(c: Column) -> Column:
    """Trimmed value as a long when it is decimal digits only."""
    text = R.strip(c)
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("long"))


def csv_hourly_traffic(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Response bytes per hour of day in ``tz``, any status, in bytes and whole GiB."""
    epoch = R.epoch_seconds(F.col("_c4"))
    rows = (_data_rows(spark, data_dir)
            .select(R.hour_of_day(epoch, tz).alias("hour"), _digits(F.col("_c8")).alias("bytes"))
            .dropna(subset=["hour", "bytes"]))
    sums = rows.groupBy("hour").agg(F.sum("bytes").alias("bytes"))
    return sums.select("hour", "bytes", L.to_gib(F.col("bytes"), whole=True).alias("gib")).orderBy("hour")


def typed_records(records: DataFrame) -> DataFrame:
    """Named, typed columns of export rows; bad values become NULL in place."""
    return records.select(
        R.blank_to_null(F.col("_c0")).alias("req_id"),
        client_address(F.col("_c1")).alias("ip"),
        R.blank_to_null(F.col("_c2")).alias("cache"),
        R.lenient_int(F.col("_c3"), "int").alias("ms"),
        R.instant_from_epoch(R.epoch_seconds(F.col("_c4"))).alias("ts"),
        R.blank_to_null(F.col("_c5")).alias("method"),
        R.blank_to_null(F.col("_c6")).alias("url"),
        R.lenient_int(F.col("_c7"), "int").alias("status"),
        R.lenient_int(F.col("_c8"), "long").alias("bytes"),
        R.blank_to_null(F.col("_c9")).alias("agent"),
    )


def cdn_csv_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export with named columns cast to types; header copies dropped."""
    return typed_records(_data_rows(spark, data_dir))


def bad_row_reason() -> Column:
    """First failing check of an export row, or NULL for a usable row."""
    t = {c: R.strip(F.col(c)) for c in CSV_COLUMNS}
    return (F.when(F.coalesce(t["_c0"] == F.lit("req_id"), F.lit(False)), F.lit("header"))
            .when(t["_c1"].isNull() | t["_c1"].isin("", "-"), F.lit("no_ip"))
            .when(~F.coalesce(t["_c4"].rlike(R.EPOCH_SECONDS), F.lit(False)), F.lit("bad_time"))
            .when(~F.coalesce(t["_c7"].rlike(r"^[0-9]{3}\z"), F.lit(False)), F.lit("bad_status"))
            .when(~F.coalesce(t["_c8"].rlike(r"^[0-9]+\z")
                              | ((t["_c8"] == F.lit("-")) & (t["_c7"] == F.lit("304"))), F.lit(False)),
                  F.lit("bad_bytes")))


def cdn_csv_bad_rows(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Quarantine export rows unusable for traffic reports, with the reason.

    Rows are written unchanged plus ``reason`` to a quarantine table, which
    is returned.
    """
    target = quarantine_dir or os.path.join(run_folder(spark, "csv-bad-rows"), "quarantine")
    bad = (_records(spark, data_dir).select(*CSV_COLUMNS, bad_row_reason().alias("reason"))
           .where(F.col("reason").isNotNull()))
    bad.write.mode("append").parquet(target)
    schema = ", ".join(f"{c} string" for c in CSV_COLUMNS) + ", reason string"
    return spark.read.schema(schema).parquet(target)


def cdn_log_csv_reconcile(spark: SparkSession, data_dir: str, tz: str = "Asia/Shanghai") -> DataFrame:
    """Requests and bytes per hour of day from the raw log against the CSV export.

    Both sides are reduced to at most 24 rows before they meet, so the
    final join is tiny whatever the input size.
    """
    v = F.col("value")
    log = (read_table(spark, data_dir, "cdn_lines")
           .select(L.log_hour(v).alias("hour"), L.served_bytes(v).alias("bytes"))
           .where(F.col("hour").isNotNull())
           .groupBy("hour")
           .agg(F.count(F.lit(1)).alias("log_requests"),
                F.coalesce(F.sum("bytes"), F.lit(0).cast("long")).alias("log_bytes")))
    served = _digits(F.col("_c8"))
    status_ok = R.strip(F.col("_c7")).isin("200", "206", "304")
    csv = (_data_rows(spark, data_dir)
           .select(R.hour_of_day(R.epoch_seconds(F.col("_c4")), tz).alias("hour"),
                   F.when(status_ok, served).alias("bytes"))
           .where(F.col("hour").isNotNull())
           .groupBy("hour")
           .agg(F.count(F.lit(1)).alias("csv_requests"),
                F.coalesce(F.sum("bytes"), F.lit(0).cast("long")).alias("csv_bytes")))
    zero = F.lit(0).cast("long")
    both = log.join(csv, "hour", "full")
    return both.select(
        "hour",
        F.coalesce("log_requests", zero).alias("log_requests"),
        F.coalesce("csv_requests", zero).alias("csv_requests"),
        (F.coalesce("log_requests", zero) - F.coalesce("csv_requests", zero)).alias("diff_requests"),
        F.coalesce("log_bytes", zero).alias("log_bytes"),
        F.coalesce("csv_bytes", zero).alias("csv_bytes"),
    ).orderBy("hour")


def csv_top_videos(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k videos of the CSV export requested by the most distinct client addresses.

    The video is the leftmost '<digits>.mp4' of the URL column, as in the
    raw-log report, so the two rankings can be compared.
    """
    rows = (_data_rows(spark, data_dir)
            .select(L.video_file(F.col("_c6")).alias("video"), client_address(F.col("_c1")).alias("ip"))
            .dropna(subset=["video", "ip"]))
    per_video = rows.groupBy("video").agg(F.count_distinct("ip").alias("unique_ips"))
    return top_k(per_video, "unique_ips", "video", k)
