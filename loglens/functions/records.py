"""Typed fields of CSV exports, space-separated records and JSON messages.

Bad values become NULL in their own column; a row is never rejected by a
cast, so dirty exports do not fail a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds: decimal digits, optionally a fraction that is dropped.
EPOCH_SECONDS = r"^([0-9]+)(?:\.[0-9]+)?\z"
# A whole number as text: optional sign, then decimal digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A 32-bit person field: optional '-', then decimal digits only.
SIGNED_DIGITS = r"^-?[0-9]+\z"


WHITE_SPACE = " \t\n\x0b\f\r"


def strip(value: Column) -> Column:
    """Text without surrounding white space of any kind, not only spaces."""
    return F.trim(value, F.lit(WHITE_SPACE))


def blank_to_null(value: Column) -> Column:
    """Trim surrounding white space and turn '' into NULL."""
    return F.nullif(strip(value), F.lit(""))


def epoch_seconds(value: Column) -> Column:
    """Whole epoch seconds of a trimmed text value, or NULL when malformed."""
    digits = F.nullif(F.regexp_extract(strip(value), EPOCH_SECONDS, 1), F.lit(""))
    return digits.try_cast("long")


def instant_from_epoch(seconds: Column) -> Column:
    """Timestamp of an epoch-second count; NULL outside years 0001-9999."""
    in_range = seconds.between(F.lit(MIN_EPOCH_SECONDS), F.lit(MAX_EPOCH_SECONDS))
    return F.when(in_range, F.timestamp_seconds(seconds))


# Epoch seconds of 0001-01-01 and 9999-12-31 23:59:59 UTC, the timestamp range.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799
UTC_NAMES = {"UTC", "Z", "GMT", "ETC/UTC", "ETC/GMT", "+00:00"}


def wall_clock(seconds: Column, tz: str) -> Column:
    """Local date-time of an epoch instant in zone ``tz``, as TIMESTAMP_NTZ.

    Pure arithmetic from the epoch followed by an explicit zone conversion,
    so the session and machine time zones play no part. Seconds outside the
    timestamp range give NULL instead of an overflow error.
    """
    epoch = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    in_range = seconds.between(F.lit(MIN_EPOCH_SECONDS), F.lit(MAX_EPOCH_SECONDS))
    utc = F.timestamp_add("SECOND", F.when(in_range, seconds), epoch)
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def hour_of_day(seconds: Column, tz: str = "UTC") -> Column:
    """Two-digit hour '00'-'23' of an epoch instant as shown in ``tz``.

    In UTC the hour is plain modular arithmetic on the seconds, valid for
    any 64-bit value; other zones go through ``wall_clock``.
    """
    if tz.upper() in UTC_NAMES:
        hour = F.floor(F.pmod(seconds, F.lit(86400)) / F.lit(3600)).cast("int")
        return F.lpad(hour.cast("string"), 2, "0")
    return F.date_format(wall_clock(seconds, tz), "HH")


def integer_field(value: Column, type_name: str = "int", pattern: str = SIGNED_DIGITS) -> Column:
    """Integer of a text field when it is digits only; NULL otherwise or on overflow."""
    return F.when(value.rlike(pattern), value.try_cast(type_name))


def lenient_int(value: Column, type_name: str = "int") -> Column:
    """Trimmed text read as an integer type; NULL when not a valid number or out of range."""
    return integer_field(strip(value), type_name, INTEGER_TEXT)


def format_record(template: str, *cols: Column) -> Column:
    """Render a text record such as '(%s,%s)'; NULL values render as 'null'."""
    return F.format_string(template, *cols)
