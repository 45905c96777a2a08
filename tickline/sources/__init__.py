"""Readers with fixed schemas for every input feed, plus quarantine splits."""

from tickline.sources.schemas import SCHEMAS, read_table, stream_table
from tickline.sources.feeds import read_access_log, read_heartbeats, read_messages, read_observations, with_tempk
from tickline.sources.loaders import (
    load_access_log,
    load_heartbeats,
    decode_records,
    load_series_points,
    write_table,
)

__all__ = [
    "SCHEMAS",
    "read_table",
    "stream_table",
    "load_access_log",
    "load_heartbeats",
    "decode_records",
    "load_series_points",
    "write_table",
    "read_access_log",
    "read_messages",
    "read_observations",
    "read_heartbeats",
    "with_tempk",
]
