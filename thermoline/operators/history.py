"""A lasting history of readings that expire from the live table.

Each run moves what has expired into the history: it adds up the readings of
each sensor and 30-second bucket and writes these sums as its own part. Sums of
several parts are combined when the history is read, so a late delivery
corrects a bucket although its earlier readings are gone, and no part is ever
rewritten.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoline.functions.identity import floor_div
from thermoline.operators.retention import DEFAULT_TTL, span_micros, to_micros
from thermoline.schemas import READING_COLUMNS
from thermoline.sources.tables import WRITE_OPTIONS, write_readings_version
from thermoline.streaming.sinks import batch_folder, is_complete, read_complete

BUCKET = timedelta(seconds=30)
HISTORY = "sensor_id long, bucket_start timestamp, n long, n_late long, min_temp float, max_temp float"


def _sums(readings: DataFrame, late: bool) -> DataFrame:
    width = span_micros(BUCKET)
    start = F.timestamp_micros(floor_div(F.unix_micros("ts"), width) * F.lit(width))
    n = F.count(F.lit(1))
    return readings.groupBy("sensor_id", start.alias("bucket_start")).agg(
        n.alias("n"), (n if late else F.lit(0).cast("long")).alias("n_late"),
        F.min("temp").alias("min_temp"), F.max("temp").alias("max_temp"),
    )


def move_expired(
    readings: DataFrame,
    history: str,
    live: str,
    run: str,
    as_of: datetime | int,
    ttl: timedelta | int = DEFAULT_TTL,
    late: bool = False,
) -> None:
    """Add readings with ``ts <= as_of - ttl`` to ``history``; write the rest to ``live``.

    ``run`` names this delivery of readings. If it fails, run it again under
    the same name with a new ``live`` folder: a part that is already complete
    isn't added again, and an incomplete one is never read. ``late`` marks
    readings that were delivered after the first run over their time.
    """
    spark = readings.sparkSession
    expired = F.col("ts") <= F.timestamp_micros(F.lit(to_micros(as_of) - span_micros(ttl)))
    if not is_complete(spark, batch_folder(history, "*", run)):
        part = batch_folder(history, uuid.uuid4().hex, run)
        _sums(readings.where(expired), late).write.options(**WRITE_OPTIONS).parquet(part)
    write_readings_version(readings.where(~expired).select(*READING_COLUMNS), live)


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """One row per sensor and bucket, over all complete parts."""
    schema = spark.createDataFrame([], HISTORY).schema
    return read_complete(spark, history, schema).groupBy("sensor_id", "bucket_start").agg(
        F.sum("n").alias("n"), F.sum("n_late").alias("n_late"), F.min("min_temp").alias("min_temp"), F.max("max_temp").alias("max_temp")
    )


# Reference statement: one pass over both deliveries.
EXPIRED_HISTORY_SQL = """
WITH delivered AS (
  SELECT sensor_id, ts, temp, 0 AS late FROM landed_readings
  UNION ALL SELECT sensor_id, ts, temp, 1 AS late FROM buffered_readings
)
SELECT sensor_id, make_timestamptz(epoch_us(ts) // 30000000 * 30000000) AS bucket_start, count(*) AS n,
  CAST(sum(late) AS BIGINT) AS n_late, min(temp) AS min_temp, max(temp) AS max_temp
FROM delivered WHERE epoch_us(ts) <= epoch_us(TIMESTAMPTZ '2026-03-02 08:59:00+00')
GROUP BY ALL
"""
