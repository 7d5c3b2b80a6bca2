"""Batch and streaming readers."""
from loglens.sources.streams import stream_event_bodies, stream_files, stream_kafka, stream_socket
from loglens.sources.tables import SCHEMAS, read_table, stream_table, table_path

__all__ = [
     "stream_event_bodies",
    "stream_files", "stream_kafka", "stream_socket", "SCHEMAS", "read_table", "stream_table",
    "table_path",
]
