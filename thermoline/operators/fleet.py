"""The fleet as a whole: what each sensor usually reports, and what stands out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoline.operators.joins import join_per_key
from thermoline.schemas import READING_COLUMNS

FACTOR = 5.0


def weighted_median(counts: DataFrame, value: str, name: str) -> DataFrame:
    """``sensor_id``, the exact median of ``value`` as ``name``, and ``rows``.

    ``counts`` has one row per sensor and distinct value, ``n`` times present.
    The median of an even number of values is the mean of the middle two.
    """
    upto = F.sum("n").over(Window.partitionBy("sensor_id").orderBy(value))
    rows = F.sum("n").over(Window.partitionBy("sensor_id"))
    at = lambda place: F.min(F.when(F.col("upto") >= place, F.col(value).cast("double")))
    return (
        counts.select("sensor_id", value, upto.alias("upto"), rows.alias("rows"))
        .groupBy("sensor_id", "rows")
        .agg(((at(F.expr("(rows + 1) DIV 2")) + at(F.expr("rows DIV 2 + 1"))) / 2).alias(name))
    )


def _temperature_counts(readings: DataFrame) -> DataFrame:
    """``sensor_id``, ``temp`` and ``n``: finite readings, copies once."""
    finite = readings.where(F.abs("temp") < float("inf")).select(*READING_COLUMNS)
    return finite.distinct().groupBy("sensor_id", "temp").agg(F.count(F.lit(1)).alias("n"))


def typical_temperatures(readings: DataFrame) -> DataFrame:
    """``sensor_id`` and ``typical``, the median of its finite temperatures."""
    return weighted_median(_temperature_counts(readings), "temp", "typical").drop("rows")


def unusual_readings(readings: DataFrame, factor: float = FACTOR) -> DataFrame:
    """Readings far from what their own sensor usually reports.

    ``typical`` is the median of a sensor's temperatures and ``spread`` the
    median distance from it; a reading is unusual beyond ``factor`` times the
    spread. Copies count once, NaN and infinite temperatures not at all.

    Both medians come from counts of each distinct temperature, so no task
    holds the readings of a sensor.
    """
    finite = readings.where(F.abs("temp") < float("inf")).select(*READING_COLUMNS)
    counts = _temperature_counts(readings)
    typical = weighted_median(counts, "temp", "typical")
    distance = F.abs(F.col("temp").cast("double") - F.col("typical"))
    distances = (
        counts.join(typical, "sensor_id")
        .groupBy("sensor_id", "typical", distance.alias("distance")).agg(F.sum("n").alias("n"))
    )
    usual = weighted_median(distances, "distance", "spread").join(typical.drop("rows"), "sensor_id")
    joined = join_per_key(finite, usual, "sensor_id", "rows")
    return joined.where(distance > factor * F.col("spread")).select(
        "uuid", "sensor_id", "ts", "temp", "typical", "spread"
    ).distinct()


def fleet_status(sensors: DataFrame, readings: DataFrame) -> DataFrame:
    """Every sensor that is registered or reports, with its latest reading.

    The latest one has the highest ``uuid`` among those of the latest ``ts``. It
    is chosen before the shuffle, so the join sees one row per sensor.
    """
    latest = readings.groupBy("sensor_id").agg(F.max(F.struct("ts", "uuid", "temp")).alias("latest"))
    known = sensors.select(F.col("id").alias("sensor_id"), "name", "latitude", "longitude")
    return known.join(latest, "sensor_id", "full").select(
        "sensor_id", "name", "latitude", "longitude", "latest.ts", "latest.temp"
    )


# Reference statements over the same tables.
UNUSUAL_READINGS_SQL = """
WITH once AS (SELECT DISTINCT uuid, sensor_id, ts, temp FROM readings WHERE isfinite(temp)),
typical AS (SELECT *, median(CAST(temp AS DOUBLE)) OVER (PARTITION BY sensor_id) AS typical FROM once),
spread AS (SELECT *, median(abs(temp - typical)) OVER (PARTITION BY sensor_id) AS spread FROM typical)
SELECT uuid, sensor_id, ts, temp, typical, spread FROM spread WHERE abs(temp - typical) > 5 * spread
"""

FLEET_STATUS_SQL = """
WITH latest AS (
  SELECT sensor_id, max(ts) AS ts, arg_max(temp, (ts, uuid)) AS temp FROM readings GROUP BY sensor_id
)
SELECT coalesce(s.id, l.sensor_id) AS sensor_id, s.name, s.latitude, s.longitude, l.ts, l.temp
FROM sensors s FULL JOIN latest l ON s.id = l.sensor_id
"""
