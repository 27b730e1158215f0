"""Running per-sensor aggregates over a stream of readings.

The aggregate is kept in Spark's state store (one row per sensor, or a
single row for a count), updated by each micro-batch after a map-side
partial aggregation, and emitted in full (``complete`` mode) after every
batch. No expiry applies: these are totals since the start of the stream.
The checkpoint holds the state, so a stopped query resumes with its totals
intact and counts no row twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermoline.operators.reports import in_band
from thermoline.streaming.sinks import write_epoch

REPORT_INTERVAL = "1 second"


def band_count(readings: DataFrame) -> DataFrame:
    """In-band readings per sensor."""
    return (
        readings.where(in_band(F.col("temp")))
        .groupBy("sensor_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def stats(readings: DataFrame) -> DataFrame:
    """Highest and lowest temperature and count per sensor."""
    return readings.groupBy("sensor_id").agg(
        F.max("temp").alias("max_temp"),
        F.min("temp").alias("min_temp"),
        F.count(F.lit(1)).alias("n"),
    )


def highest(readings: DataFrame) -> DataFrame:
    """Highest temperature per sensor."""
    return readings.groupBy("sensor_id").agg(F.max("temp").alias("max_temp"))


def row_count(readings: DataFrame) -> DataFrame:
    """Number of readings."""
    return readings.agg(F.count(F.lit(1)).alias("n"))


def start_running_aggregate(
    readings: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    sink: str,
    checkpoint: str,
    once: bool = False,
    interval: str = REPORT_INTERVAL,
) -> StreamingQuery:
    """Keep ``aggregate(readings)`` current; write the full result each batch.

    Results go to ``<sink>/epoch=<batch id>``; read the newest with
    :func:`thermoline.streaming.sinks.read_latest`.
    """

    def handle(result: DataFrame, epoch: int) -> None:
        write_epoch(result, sink, epoch)

    writer = (
        aggregate(readings)
        .writeStream.outputMode("complete")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    return writer.start()
