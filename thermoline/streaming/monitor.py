"""The standing monitor: live reports re-evaluated on a fixed period.

A running aggregate cannot take back an expired reading, so the monitor
recomputes its reports in full over the live rows at every tick. A ``rate``
stream serves as the heartbeat: it produces a row every second whether or
not readings arrive, so with a processing-time trigger the monitor keeps
reporting while input is idle (an expired maximum disappears even if no new
reading comes). Each tick reopens the readings table, so rows committed by
ingest jobs since the last tick are seen.

The clock is injectable: ``clock()`` returns the tick's instant as epoch
microseconds, which makes ticks reproducible in tests. Over history, the
batch equivalents in :mod:`thermoline.operators.retention`
(``standing_band_count`` and friends) compute every tick in one job.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermoline.operators import reports
from thermoline.operators.retention import DEFAULT_TTL, live_readings
from thermoline.streaming.sinks import write_batch

MONITOR_INTERVAL = "4 seconds"

Report = Callable[[DataFrame], DataFrame]

# The reports of the threshold monitor and of the live-table poll.
THRESHOLD_REPORTS: dict[str, Report] = {"band_count_by_sensor": reports.band_count_by_sensor}
POLL_REPORTS: dict[str, Report] = {
    "count": reports.count_rows,
    "all_rows": reports.select_readings,
    "max_by_sensor": reports.max_by_sensor,
}


def wall_clock() -> int:
    """The current time in epoch microseconds."""
    return time.time_ns() // 1_000


def run_tick(
    open_readings: Callable[[], DataFrame],
    report_set: Mapping[str, Report],
    sink: str,
    tick: int,
    as_of: int,
    ttl: timedelta | int = DEFAULT_TTL,
) -> None:
    """Evaluate every report over the rows live at ``as_of``; write them."""
    live = live_readings(open_readings(), as_of, ttl)
    stamp = F.timestamp_micros(F.lit(as_of)).alias("as_of")
    for name, report in report_set.items():
        result = report(live)
        write_batch(result.select(stamp, *result.columns), f"{sink}/{name}", tick)


def start_polls(
    spark: SparkSession, poll: Callable[[int], None], checkpoint: str, interval: str = MONITOR_INTERVAL
) -> StreamingQuery:
    """Call ``poll`` with the number of the tick every ``interval``, input or not."""
    heartbeat = spark.readStream.format("rate").option("rowsPerSecond", "1").load()
    return (
        heartbeat.writeStream.foreachBatch(lambda _beats, tick: poll(tick))
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=interval)
        .start()
    )


def start_monitor(
    spark: SparkSession,
    open_readings: Callable[[], DataFrame],
    sink: str,
    checkpoint: str,
    report_set: Mapping[str, Report] = THRESHOLD_REPORTS,
    ttl: timedelta | int = DEFAULT_TTL,
    interval: str = MONITOR_INTERVAL,
    clock: Callable[[], int] = wall_clock,
) -> StreamingQuery:
    """Start the monitor: every ``interval``, write each report as of ``clock()``."""
    poll = lambda tick: run_tick(open_readings, report_set, sink, tick, clock(), ttl)
    return start_polls(spark, poll, checkpoint, interval)
