"""Column expressions that pull fields out of raw web and CDN log lines.

Every function takes a string Column holding one log line and returns a
Column, so the same expression serves a batch table and a stream. All of
them run inside the JVM (regular expressions compiled once per task) and
return NULL when the field is absent rather than failing the job.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# One IPv4 octet, 0-255, tried longest-first so '255' wins over '25'.
OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
# Four dot-separated octets anywhere in the line, with no word boundaries:
# '999.1.1.1' yields '99.1.1.1' and '1.2.3.256' yields '1.2.3.25'.
IPV4 = rf"(?:{OCTET}\.){{3}}{OCTET}"
# A numbered video file: digits directly followed by a literal lower-case '.mp4'.
VIDEO = r"[0-9]+\.mp4"
# 'yyyy:HH:mm:ss' as written in a log time stamp; group 1 is the year, 2 the hour.
YEAR_HOUR = r"([0-9]{4}):([0-9]{2}):[0-9]{2}:[0-9]{2}"
# 'dd/Mon/yyyy:HH:mm:ss'; group 1 is the date part, group 2 the hour.
DAY_HOUR = r"([0-9]{2}/[A-Za-z]{3}/[0-9]{4}):([0-9]{2}):[0-9]{2}:[0-9]{2}"
# The same, opening a bracketed time stamp.
BRACKET_DAY_HOUR = r"\[" + DAY_HOUR
# Bracketed 'dd/Mon/yyyy:HH:mm:ss +hhmm]'; group 1 is the full stamp with offset.
BRACKET_INSTANT = r"\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]"
# Default statuses of a served request.
SERVED_STATUSES = (200, 206, 304)
# First quoted field shaped 'METHOD path PROTOCOL'. Group 1 is ' path', kept
# with its leading space so that a match is never empty and '' means no match.
REQUEST_PATH = r'^[^"]*"[^" ]+( [^"]*) [^" ]+"'


def served_bytes_pattern(statuses: Iterable[int] = SERVED_STATUSES) -> str:
    """Pattern for 'whitespace, status, whitespace, digits, whitespace or end'.

    Group 1 holds the response size. A size of '-' never matches, and the
    leading whitespace stops a status from being the tail of a longer number.
    """
    alternatives = "|".join(str(int(s)) for s in statuses)
    return rf"\s(?:{alternatives})\s([0-9]+)(?:\s|$)"


def _group_or_null(line: Column, pattern: str, group: int) -> Column:
    """regexp_extract returns '' on a miss; turn that into NULL.

    Only valid for groups that can never match the empty string.
    """
    return F.nullif(F.regexp_extract(line, pattern, group), F.lit(""))


def client_ipv4(line: Column) -> Column:
    """Leftmost dotted quad with octets 0-255, or NULL."""
    return F.regexp_substr(line, F.lit(IPV4))


def video_file(line: Column) -> Column:
    """Leftmost '<digits>.mp4', extension included, or NULL."""
    return F.regexp_substr(line, F.lit(VIDEO))


def has_video(line: Column) -> Column:
    """True when the line holds a numbered '.mp4' anywhere."""
    return line.rlike(VIDEO)


def log_hour(line: Column) -> Column:
    """Hour 'HH' of the first 'yyyy:HH:mm:ss', as written, ignoring the zone."""
    return _group_or_null(line, YEAR_HOUR, 2)


def log_year(line: Column) -> Column:
    """Year 'yyyy' of the first 'yyyy:HH:mm:ss', as written."""
    return _group_or_null(line, YEAR_HOUR, 1)


def served_bytes(line: Column, statuses: Iterable[int] = SERVED_STATUSES) -> Column:
    """Size that follows a served status, as a long; NULL when not served.

    A size too large for a long gives NULL instead of an error.
    """
    return _group_or_null(line, served_bytes_pattern(statuses), 1).try_cast("long")


def log_day(line: Column, bracketed: bool = True) -> Column:
    """Date 'yyyy-mm-dd' of the first (bracketed) 'dd/Mon/yyyy:HH:mm:ss', as written."""
    written = _group_or_null(line, BRACKET_DAY_HOUR if bracketed else DAY_HOUR, 1)
    return F.date_format(F.try_to_date(written, "dd/MMM/yyyy"), "yyyy-MM-dd")


def log_day_hour(line: Column, bracketed: bool = True) -> Column:
    """Hour 'HH' of the first (bracketed) 'dd/Mon/yyyy:HH:mm:ss', as written."""
    return _group_or_null(line, BRACKET_DAY_HOUR if bracketed else DAY_HOUR, 2)


def event_instant(line: Column) -> Column:
    """The bracketed time stamp read at its own offset, as a UTC instant.

    The result does not depend on the session time zone because the offset
    is part of the parsed text.
    """
    written = _group_or_null(line, BRACKET_INSTANT, 1)
    return F.try_to_timestamp(written, F.lit("dd/MMM/yyyy:HH:mm:ss Z"))


def request_path(line: Column) -> Column:
    """Path of the first quoted field 'METHOD path PROTOCOL', or NULL.

    The path is everything between the first and last space of the field,
    so it may hold spaces.
    """
    spaced = _group_or_null(line, REQUEST_PATH, 1)
    return F.substring(spaced, 2, 1 << 30)


def request_page(line: Column) -> Column:
    """Text after the last '/' of the request path, query string included.

    A path ending in '/' gives the empty page ''; a line with no parseable
    request gives NULL.
    """
    return F.substring_index(request_path(line), "/", -1)


def first_token(line: Column) -> Column:
    """First space-delimited token (the client of an access log line), or NULL."""
    return _group_or_null(line, r"^([^ ]+)", 1)


def strip_query(path: Column) -> Column:
    """Path with its query string ('?' and after) removed."""
    return F.substring_index(path, "?", 1)


def to_gib(nbytes: Column, whole: bool = False) -> Column:
    """Bytes in GiB (2^30): fractional by default, rounded down when whole."""
    if whole:
        return F.floor(nbytes / F.lit(1 << 30)).cast("long")
    return nbytes / F.lit(float(1 << 30))
