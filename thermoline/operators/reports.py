"""Reports over the readings table ``(sensor_id, ts, uuid, temp)``.

Every aggregate here is decomposable, so Spark combines it map-side before
the shuffle (``partial_count`` / ``partial_max`` in the plan). A sensor that
sends a third of all readings therefore costs one partial row per task, not
a third of the table in one task.

Temperatures are compared as 32-bit floats: the band bounds are cast to
FLOAT, so a value that rounds to 70 or 100 in 32 bits is out of band. Spark
orders NaN above every number, so a NaN reading is never in band, and a
sensor with any NaN reading has a NaN maximum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoline.functions.identity import floor_div
from thermoline.schemas import READING_COLUMNS

# The monitor's default alert band (both bounds exclusive) and preview size.
BAND_LOW = 70.0
BAND_HIGH = 100.0
PREVIEW_ROWS = 20


def in_band(temp: Column, lo: float = BAND_LOW, hi: float = BAND_HIGH) -> Column:
    """``lo < temp < hi`` as 32-bit floats; NaN is never in band."""
    return (temp > F.lit(lo).cast("float")) & (temp < F.lit(hi).cast("float"))


def filter_band(readings: DataFrame, lo: float = BAND_LOW, hi: float = BAND_HIGH) -> DataFrame:
    """Readings strictly inside the band, columns unchanged, repeats kept."""
    return readings.where(in_band(F.col("temp"), lo, hi)).select(*READING_COLUMNS)


def select_readings(readings: DataFrame) -> DataFrame:
    """Every column of every reading, unordered."""
    return readings.select(*READING_COLUMNS)


def count_rows(df: DataFrame) -> DataFrame:
    """Exactly one row ``n``: the number of rows (0 for an empty table)."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def band_count_by_sensor(
    readings: DataFrame, lo: float = BAND_LOW, hi: float = BAND_HIGH
) -> DataFrame:
    """In-band readings per sensor, ordered by sensor; sensors with none absent."""
    return (
        readings.where(in_band(F.col("temp"), lo, hi))
        .groupBy("sensor_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("sensor_id")
    )


def count_by_sensor(readings: DataFrame) -> DataFrame:
    """Readings per sensor (NaN readings included), ordered by sensor."""
    return readings.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n")).orderBy("sensor_id")


def max_by_sensor(readings: DataFrame) -> DataFrame:
    """Highest temperature per sensor, unordered; NaN ranks highest."""
    return readings.groupBy("sensor_id").agg(F.max("temp").alias("max_temp"))


def stats_by_sensor(readings: DataFrame) -> DataFrame:
    """Highest and lowest temperature and reading count per sensor, unordered."""
    return readings.groupBy("sensor_id").agg(
        F.max("temp").alias("max_temp"),
        F.min("temp").alias("min_temp"),
        F.count(F.lit(1)).alias("n"),
    )


def order_by_sensor(readings: DataFrame) -> DataFrame:
    """All readings in ascending sensor order.

    The order inside one sensor is free, so ``ts``, ``uuid`` and finally a
    per-row id follow as tie-breakers: they let the range partitioner split
    a hot sensor's rows, and even many exact copies of one row, over many
    tasks instead of one.
    """
    return (
        readings.select(*READING_COLUMNS)
        .withColumn("__row", F.monotonically_increasing_id())
        .orderBy("sensor_id", "ts", "uuid", "__row")
        .drop("__row")
    )


def preview(report: DataFrame, key: str = "sensor_id", rows: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``rows`` rows of a report in ascending ``key`` order.

    ``orderBy(...).limit(n)`` plans as a per-task top-n followed by a final
    top-n, so no full sort happens.
    """
    return report.orderBy(key).limit(rows)


def preview_readings(readings: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``rows`` readings ordered by sensor, time and id."""
    return readings.select(*READING_COLUMNS).orderBy("sensor_id", "ts", "uuid").limit(rows)


def window_start(ts: Column, seconds: int = 1) -> Column:
    """Start of the epoch-aligned window of ``seconds`` holding ``ts``."""
    if seconds <= 0:
        raise ValueError("a window must last at least one second")
    width = seconds * 1_000_000
    return F.timestamp_micros(floor_div(F.unix_micros(ts), width) * F.lit(width))


def count_per_window(rows: DataFrame, ts: str = "arrival_ts", seconds: int = 1) -> DataFrame:
    """Rows per epoch-aligned arrival window; empty windows are absent."""
    return rows.groupBy(window_start(F.col(ts), seconds).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n")
    )


# Reference statements over the table ``readings``, for checking the reports
# above against an independent SQL engine.
FILTER_BAND_SQL = "SELECT sensor_id, ts, uuid, temp FROM readings WHERE temp > 70 AND temp < 100"
SELECT_READINGS_SQL = "SELECT sensor_id, ts, uuid, temp FROM readings"
COUNT_ROWS_SQL = "SELECT count(*) AS n FROM readings"
BAND_COUNT_BY_SENSOR_SQL = (
    "SELECT sensor_id, count(*) AS n FROM readings WHERE temp > 70 AND temp < 100 "
    "GROUP BY sensor_id ORDER BY sensor_id"
)
COUNT_BY_SENSOR_SQL = (
    "SELECT sensor_id, count(*) AS n FROM readings GROUP BY sensor_id ORDER BY sensor_id"
)
MAX_BY_SENSOR_SQL = "SELECT sensor_id, max(temp) AS max_temp FROM readings GROUP BY sensor_id"
STATS_BY_SENSOR_SQL = (
    "SELECT sensor_id, max(temp) AS max_temp, min(temp) AS min_temp, count(*) AS n "
    "FROM readings GROUP BY sensor_id"
)
ORDER_BY_SENSOR_SQL = "SELECT sensor_id, ts, uuid, temp FROM readings ORDER BY sensor_id"
PREVIEW_SQL = (
    "SELECT sensor_id, count(*) AS n FROM readings WHERE temp > 70 AND temp < 100 "
    "GROUP BY sensor_id ORDER BY sensor_id LIMIT 20"
)
PREVIEW_READINGS_SQL = (
    "SELECT sensor_id, ts, uuid, temp FROM readings ORDER BY sensor_id, ts, uuid LIMIT 20"
)
COUNT_SENSORS_SQL = "SELECT count(*) AS n FROM sensors"
