"""Readers for stored tables and landed streams, always with declared schemas."""

from thermoline.sources.streams import (
    PLANT_TOPICS,
    source_lines,
    source_topic,
    stream_files,
    stream_readings,
    stream_table,
)
from thermoline.sources.tables import read_path, read_table, scan_table, table_files, table_path

__all__ = [
    "PLANT_TOPICS",
    "source_lines",
    "source_topic",
    "stream_files",
    "stream_readings",
    "stream_table",
    "read_path",
    "read_table",
    "scan_table",
    "table_files",
    "table_path",
]
