"""Structured Streaming pipelines: idempotent sinks, ingest, running
aggregates and the standing monitor."""

from thermoline.streaming.aggregates import start_running_aggregate
from thermoline.streaming.ingest import (
    Landing,
    start_archive_ingest,
    start_copy,
    start_envelope_ingest,
    start_fan_out,
    start_feed_ingest,
)
from thermoline.streaming.monitor import run_tick, start_monitor
from thermoline.streaming.sinks import (
    compact_readings,
    read_landed,
    read_latest,
    write_batch,
    write_epoch,
)

__all__ = [
    "Landing",
    "compact_readings",
    "read_landed",
    "read_latest",
    "run_tick",
    "start_archive_ingest",
    "start_copy",
    "start_envelope_ingest",
    "start_fan_out",
    "start_feed_ingest",
    "start_monitor",
    "start_running_aggregate",
    "write_batch",
    "write_epoch",
]
