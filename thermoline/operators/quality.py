"""Data-quality reports over the feeds and tables.

These answer operational questions about the sensor fleet: which sensors
report without being registered, which gateways send malformed messages,
and how far behind event time the edge envelopes arrive. Each aggregates
before anything is joined, so a join sees one row per sensor, not one per
reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoline.functions.identity import epoch_ms
from thermoline.operators.reports import in_band, window_start


def sensor_band_summary(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per sensor with in-band readings: its name, in-band count and highest
    in-band temperature, ordered by sensor. Sensors without a row in the
    sensor table get a null name."""
    per_sensor = (
        readings.where(in_band(F.col("temp")))
        .groupBy("sensor_id")
        .agg(F.count(F.lit(1)).alias("n"), F.max("temp").alias("max_temp"))
    )
    names = sensors.select(F.col("id").alias("sensor_id"), "name")
    return (
        per_sensor.join(names, "sensor_id", "left")
        .select("sensor_id", "name", "n", "max_temp")
        .orderBy("sensor_id")
    )


def unregistered_sensors(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Sensor ids that send readings but have no row in the sensor table:
    ``sensor_id, n, first_ts, last_ts``."""
    per_sensor = readings.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    known = sensors.select(F.col("id").alias("sensor_id"))
    return per_sensor.join(known, "sensor_id", "left_anti")


def quarantine_rate_by_source(decoded_feed: DataFrame) -> DataFrame:
    """Per source and arrival hour: rows, rejected rows and the rejected share.

    ``decoded_feed`` is a decoded feed (``source``, ``ts``, ``reason``).
    """
    hour = window_start(F.col("ts"), 3600).alias("hour")
    return (
        decoded_feed.groupBy("source", hour)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.col("reason")).alias("rejected"),
        )
        .withColumn("rejected_share", F.col("rejected") / F.col("rows"))
    )


def envelope_lateness(envelopes: DataFrame) -> DataFrame:
    """Per sensor: decoded envelopes, how many arrived more than a 30-second
    bucket after their event time, and the largest delay in milliseconds.

    Delay is arrival minus event time; events from clocks running ahead give
    negative delays. A delay beyond 64 bits counts as the largest number.
    """
    delay = F.coalesce(F.try_subtract(epoch_ms(F.col("arrival_ts")), F.col("event_ms")), F.lit(2**63 - 1))
    return (
        envelopes.withColumn("delay_ms", delay)
        .groupBy("sensor_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(F.col("delay_ms") > 30_000, F.lit(1))).alias("late"),
            F.max("delay_ms").alias("max_delay_ms"),
        )
    )


# Values a faulty sensor reports instead of a temperature.
FAULT_VALUES = (850.0, -40.0)
TOP_SENSORS = 20


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """The readings with replayed copies collapsed: one row per ``uuid``.

    Rows with the same ``uuid`` are the same reading, so a distinct over all
    four columns is exact. It combines map-side, so many copies of one row
    never travel to one task.
    """
    return readings.select("sensor_id", "ts", "uuid", "temp").distinct()


def fault_readings_by_sensor(readings: DataFrame, faults=FAULT_VALUES) -> DataFrame:
    """Per sensor with at least one fault: NaN readings, readings equal to
    each fault value, and all its readings. Columns: ``sensor_id, n, nan,
    fault_<value>...``."""
    counts = [F.count(F.lit(1)).alias("n"), F.count(F.when(F.isnan("temp"), 1)).alias("nan")]
    for value in faults:
        name = f"fault_{int(value)}".replace("-", "minus_")
        counts.append(F.count(F.when(F.col("temp") == F.lit(value).cast("float"), 1)).alias(name))
    per_sensor = readings.groupBy("sensor_id").agg(*counts)
    fault_columns = [c for c in per_sensor.columns if c not in ("sensor_id", "n")]
    any_fault = sum((F.col(c) for c in fault_columns[1:]), F.col(fault_columns[0])) > 0
    return per_sensor.where(any_fault)


def busiest_sensors(readings: DataFrame, sensors: DataFrame, top: int = TOP_SENSORS) -> DataFrame:
    """The ``top`` sensors by reading count (ties by id), with their names.

    The per-sensor counts combine map-side; the top rows are then picked
    per task and merged, without sorting every sensor.
    """
    per_sensor = readings.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n"))
    leaders = per_sensor.orderBy(F.col("n").desc(), F.col("sensor_id")).limit(top)
    names = sensors.select(F.col("id").alias("sensor_id"), "name")
    return (
        leaders.join(names, "sensor_id", "left")
        .select("sensor_id", "name", "n")
        .orderBy(F.col("n").desc(), F.col("sensor_id"))
    )


def band_count_by_cell(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """In-band readings and reporting sensors per 1-degree cell of the
    sensors' placements (``cell_lat``, ``cell_lon``: latitude and longitude
    rounded down). Unplaced sensors (at 0, 0) and sensors without a row are
    left out.

    Readings are counted per sensor first, so the join sees one row per
    sensor on each side, and its strategy is left to adaptive execution.
    """
    per_sensor = (
        readings.where(in_band(F.col("temp")))
        .groupBy("sensor_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    placed = sensors.where((F.col("latitude") != 0) | (F.col("longitude") != 0)).select(
        F.col("id").alias("sensor_id"),
        F.floor("latitude").alias("cell_lat"),
        F.floor("longitude").alias("cell_lon"),
    )
    return (
        per_sensor.join(placed, "sensor_id")
        .groupBy("cell_lat", "cell_lon")
        .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("sensors"))
    )


def hourly_rollup(readings: DataFrame) -> DataFrame:
    """Per sensor and epoch-aligned hour: reading count, lowest and highest
    temperature (NaN ranks highest). Hours without readings are absent.

    The grouping key includes the hour, so a busy sensor spreads over as many
    groups as it has hours, and the aggregate combines map-side.
    """
    return readings.groupBy("sensor_id", window_start(F.col("ts"), 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
    )


# Reference statements over the tables ``readings`` and ``sensors``.
SENSOR_BAND_SUMMARY_SQL = """
SELECT r.sensor_id, s.name, count(*) AS n, max(r.temp) AS max_temp
FROM readings r LEFT JOIN sensors s ON s.id = r.sensor_id
WHERE r.temp > 70 AND r.temp < 100
GROUP BY r.sensor_id, s.name
ORDER BY r.sensor_id
"""

UNREGISTERED_SENSORS_SQL = """
SELECT sensor_id, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts
FROM readings WHERE sensor_id NOT IN (SELECT id FROM sensors)
GROUP BY sensor_id
"""

DEDUPE_READINGS_SQL = "SELECT DISTINCT sensor_id, ts, uuid, temp FROM readings"

# DuckDB's isnan() misses the NaN values stored in these FLOAT columns, so
# NaN is recognised by its text.
FAULT_READINGS_BY_SENSOR_SQL = """
WITH r AS (SELECT sensor_id, temp, CAST(temp AS VARCHAR) ILIKE '%nan%' AS is_nan FROM readings)
SELECT sensor_id, count(*) AS n, count(*) FILTER (WHERE is_nan) AS nan,
       count(*) FILTER (WHERE NOT is_nan AND temp = 850) AS fault_850,
       count(*) FILTER (WHERE NOT is_nan AND temp = -40) AS fault_minus_40
FROM r GROUP BY sensor_id
HAVING count(*) FILTER (WHERE is_nan OR temp = 850 OR temp = -40) > 0
"""

BUSIEST_SENSORS_SQL = """
SELECT t.sensor_id, s.name, t.n FROM (
  SELECT sensor_id, count(*) AS n FROM readings GROUP BY sensor_id
  ORDER BY n DESC, sensor_id LIMIT 20
) t LEFT JOIN sensors s ON s.id = t.sensor_id
ORDER BY t.n DESC, t.sensor_id
"""

HOURLY_ROLLUP_SQL = """
SELECT sensor_id, date_trunc('hour', ts) AS hour_start, count(*) AS n,
       min(temp) AS min_temp, max(temp) AS max_temp
FROM readings GROUP BY sensor_id, date_trunc('hour', ts)
"""

BAND_COUNT_BY_CELL_SQL = """
SELECT CAST(floor(s.latitude) AS BIGINT) AS cell_lat, CAST(floor(s.longitude) AS BIGINT) AS cell_lon,
       CAST(sum(r.n) AS BIGINT) AS n, count(*) AS sensors
FROM (SELECT sensor_id, count(*) AS n FROM readings WHERE temp > 70 AND temp < 100 GROUP BY sensor_id) r
JOIN sensors s ON s.id = r.sensor_id
WHERE s.latitude <> 0 OR s.longitude <> 0
GROUP BY 1, 2
"""
