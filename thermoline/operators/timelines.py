"""What sensors did over time: episodes in the band, absences, places, series.

Each function reads the readings table and works in slices of time (see
:mod:`thermoline.operators.ordered`), so a sensor that sends a large share of
all readings is spread over many tasks.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoline.functions.identity import floor_div
from thermoline.operators.keyed import valid_placement
from thermoline.operators.ordered import SLICE, SLICE_ROWS, carry, slice_width, sliced
from thermoline.operators.reports import in_band
from thermoline.operators.retention import DEFAULT_TTL, latest_instant, span_micros
from thermoline.schemas import READING_COLUMNS

SERIES_STEP = timedelta(seconds=30)


def band_episodes(readings: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """From when to when each sensor stayed in the band, and how hot it got.

    Readings of a sensor at one ``ts`` count as one instant, which is in the
    band when all of them are; replayed copies count once. An episode is an
    unbroken run of such instants. Silence doesn't end it.
    """
    # Dealt once for everything that follows, down to the carried state.
    rows = sliced(readings.select(*READING_COLUMNS), slice_width(readings, rows=slice_rows)).repartition("sensor_id", SLICE)
    once = rows.groupBy("sensor_id", SLICE, "ts", "uuid").agg(F.max("temp").alias("temp"))
    instants = once.groupBy("sensor_id", SLICE, "ts").agg(
        F.count(F.lit(1)).alias("n"), F.max("temp").alias("temp"), F.min(in_band(F.col("temp"))).alias("inside")
    )
    # All instants of an episode have the same last instant out of the band.
    ended = carry(instants, F.when(~F.col("inside"), F.col("ts")), "last_outside")
    return (
        ended.where("inside")
        .groupBy("sensor_id", "last_outside")
        .agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            F.sum("n").alias("n"),
            F.max("temp").alias("max_temp"),
        )
        .drop("last_outside")
    )


def sensor_absences(
    readings: DataFrame, ttl: timedelta | int = DEFAULT_TTL, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Periods in which every reading of a sensor had expired.

    ``gone_at`` is when the last one did, ``back_at`` the next reading; null
    for sensors that had not returned by the latest reading of the table.
    """
    lifetime = F.make_dt_interval(secs=F.lit(span_micros(ttl) / 1e6).cast("decimal(18, 6)"))
    rows = carry(
        sliced(readings.select("sensor_id", "ts"), slice_width(readings, rows=slice_rows)),
        F.col("ts"), "previous", before=True,
    )
    gone = (F.col("previous") + lifetime).alias("gone_at")
    returned = rows.select("sensor_id", gone, F.col("ts").alias("back_at")).where("back_at > gone_at")
    end = F.timestamp_micros(F.lit(latest_instant(readings)).cast("long"))
    away = readings.groupBy("sensor_id").agg(F.max("ts").alias("previous")).select("sensor_id", gone)
    return returned.unionByName(away.where(F.col("gone_at") <= end).withColumn("back_at", F.lit(None).cast("timestamp")))


def place_readings(
    readings: DataFrame, registrations: DataFrame, sensors: DataFrame, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Each reading with the place where its sensor stood at that time.

    That is the latest valid registration up to the reading's ``ts``, the
    highest ``reg_id`` of several at one time; before the first one, the
    sensor's row in the sensor table. Later moves change no earlier reading.
    """
    place = lambda placed_ts: F.struct("latitude", "longitude", placed_ts.cast("timestamp").alias("placed_ts")).alias("place")
    moves = registrations.where(valid_placement(F.col("latitude"), F.col("longitude"))).select(
        "sensor_id", F.col("registered_ts").alias("ts"), F.lit(0).alias("kind"), "reg_id", place(F.col("registered_ts"))
    )
    # The sensor table says where sensors stood before any registration.
    first = sensors.select(
        F.col("id").alias("sensor_id"), F.timestamp_seconds(F.lit(-62_135_596_800)).alias("ts"),
        F.lit(0).alias("kind"), F.lit(None).cast("long").alias("reg_id"), place(F.lit(None)),
    )
    rows = readings.select(*READING_COLUMNS, F.lit(1).alias("kind"))
    timeline = rows.unionByName(moves.unionByName(first), allowMissingColumns=True)
    placed = carry(
        sliced(timeline, slice_width(readings, rows=slice_rows)), F.col("place"), "standing", ties=("kind", "reg_id")
    )
    return placed.where("kind = 1").select(*READING_COLUMNS, "standing.latitude", "standing.longitude", "standing.placed_ts")


def regular_series(
    readings: DataFrame, step: timedelta | int = SERIES_STEP, ttl: timedelta | int = DEFAULT_TTL
) -> DataFrame:
    """Each sensor's latest live reading at every multiple of ``step``.

    A reading is live for ``ttl``, so it stands at a fixed number of instants;
    the latest one at each is chosen before the shuffle.
    """
    step, ttl = span_micros(step), span_micros(ttl)
    us = F.unix_micros("ts")
    first, last = -floor_div(-us, step), -floor_div(-(us + F.lit(ttl)), step) - 1
    instants = F.explode(F.when(first <= last, F.sequence(first, last))).alias("k")
    latest = F.max(F.struct("ts", "uuid", "temp")).alias("latest")
    return (
        readings.select("sensor_id", "ts", "uuid", "temp", instants)
        .groupBy("sensor_id", "k").agg(latest)
        .select(
            "sensor_id", F.timestamp_micros(F.col("k") * F.lit(step)).alias("at"), "latest.temp", F.col("latest.ts").alias("read_at")
        )
    )


# Reference statements over the same tables, with the default parameters.
BAND_EPISODES_SQL = """
WITH once AS (SELECT DISTINCT sensor_id, ts, uuid, temp FROM readings),
instants AS (
  SELECT sensor_id, ts, count(*) AS n, max(temp) AS temp, bool_and(temp > 70 AND temp < 100) AS inside
  FROM once GROUP BY ALL
), numbered AS (
  SELECT *, count(*) FILTER (NOT inside) OVER (PARTITION BY sensor_id ORDER BY ts) AS episode FROM instants
)
SELECT sensor_id, min(ts) AS started_at, max(ts) AS ended_at, CAST(sum(n) AS BIGINT) AS n, max(temp) AS max_temp
FROM numbered WHERE inside GROUP BY sensor_id, episode
"""

SENSOR_ABSENCES_SQL = """
WITH following AS (
  SELECT sensor_id, ts + INTERVAL 60 SECOND AS gone_at, lead(ts) OVER (PARTITION BY sensor_id ORDER BY ts) AS back_at
  FROM readings
)
SELECT sensor_id, gone_at, back_at FROM following
WHERE back_at > gone_at OR (back_at IS NULL AND gone_at <= (SELECT max(ts) FROM readings))
"""

PLACE_READINGS_SQL = """
WITH moves AS (
  SELECT sensor_id, registered_ts, arg_max(latitude, reg_id) AS latitude, arg_max(longitude, reg_id) AS longitude
  FROM sensor_registrations
  WHERE latitude > -90 AND latitude <= 90 AND longitude > -180 AND longitude <= 180
  GROUP BY ALL
)
SELECT r.sensor_id, r.ts, r.uuid, r.temp,
  CASE WHEN m.sensor_id IS NULL THEN s.latitude ELSE m.latitude END AS latitude,
  CASE WHEN m.sensor_id IS NULL THEN s.longitude ELSE m.longitude END AS longitude, m.registered_ts AS placed_ts
FROM readings r ASOF LEFT JOIN moves m ON r.sensor_id = m.sensor_id AND r.ts >= m.registered_ts
LEFT JOIN sensors s ON r.sensor_id = s.id
"""

REGULAR_SERIES_SQL = """
WITH spread AS (
  SELECT sensor_id, ts, uuid, temp, unnest(range(
    CAST(ceil(epoch_ms(ts) / 30000) AS BIGINT), CAST(ceil((epoch_ms(ts) + 60000) / 30000) AS BIGINT))) AS k
  FROM readings
)
SELECT sensor_id, make_timestamptz(k * 30000000) AS at, arg_max(temp, (ts, uuid)) AS temp, max(ts) AS read_at
FROM spread GROUP BY sensor_id, k
"""
