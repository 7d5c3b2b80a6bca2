"""Column expressions shared by batch and streaming jobs."""

from loglens.functions.bodies import body_problem, decode_body
from loglens.functions.logs import (
    client_ipv4,
    event_instant,
    first_token,
    has_video,
    log_day,
    log_day_hour,
    log_hour,
    log_year,
    request_page,
    request_path,
    served_bytes,
    strip_query,
    to_gib,
    video_file,
)
from loglens.functions.records import (
    blank_to_null,
    epoch_seconds,
    format_record,
    hour_of_day,
    instant_from_epoch,
    integer_field,
    lenient_int,
    wall_clock,
)

__all__ = [
    "body_problem", "decode_body", "client_ipv4", "event_instant", "first_token", "has_video",
    "log_day", "log_day_hour", "log_hour", "log_year", "request_page", "request_path",
    "served_bytes", "strip_query", "to_gib", "video_file",
    "blank_to_null", "epoch_seconds", "format_record", "hour_of_day", "instant_from_epoch",
    "integer_field", "lenient_int", "wall_clock",
]
