"""Keyed writes into the readings and sensor tables.

Readings are keyed by ``(sensor_id, second)``, the second being the epoch
milliseconds of ``ts`` divided by 1,000 and rounded down; a ``seq`` column
(the source message id) decides between new rows of one key. Sensors are
keyed by ``id``.

Winners are chosen with ``min``/``max`` over a struct whose first fields are
the ranking columns. Those aggregates combine map-side, and the result does
not depend on how the input is partitioned, unlike "first row" picks.

The existing readings table can be far larger than a batch of new rows. A
new key can only collide with existing rows from the same seconds, so the
existing side is split by the time span of the new rows: rows outside it
pass through without a shuffle, and only the overlapping slice takes part
in the anti-join. The span predicate is a literal range on ``ts``, so it
reaches the Parquet scan and skips row groups outside it. Whether the
remaining join broadcasts is left to adaptive execution, which measures the
sides at run time.

The new rows are read more than once (for their span, then for the
winners); when they come from an expensive plan such as decoding, persist
them first, as the jobs in ``thermoline.plans.jobs`` do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoline.functions.identity import floor_div
from thermoline.schemas import READING_COLUMNS
from thermoline.sources.tables import HOUR, hour_of

KEY = ("sensor_id", "second")


def second_of(ts: Column) -> Column:
    """Epoch seconds of ``ts``, rounded down."""
    return floor_div(F.unix_micros(ts), 1_000_000)


def _with_key(df: DataFrame) -> DataFrame:
    return df.withColumn("second", second_of(F.col("ts")))


def _new_span(new: DataFrame) -> tuple[int, int] | None:
    """Epoch seconds ``[lo, hi]`` covered by the new rows (one scalar action)."""
    row = new.agg(
        F.min(second_of(F.col("ts"))).alias("lo"), F.max(second_of(F.col("ts"))).alias("hi")
    ).first()
    if row is None or row["lo"] is None:
        return None
    return row["lo"], row["hi"]


def _in_span(span: tuple[int, int]) -> Column:
    lo, hi = span
    return (F.col("ts") >= F.timestamp_seconds(F.lit(lo))) & (
        F.col("ts") < F.timestamp_seconds(F.lit(hi + 1))
    )


def _pick(new: DataFrame, seq: str, newest: bool) -> DataFrame:
    """One new row per key: lowest (or highest) ``seq``, then earliest (latest) ts."""
    ranked = F.struct(F.col(seq), F.col("ts"), F.col("uuid"), F.col("temp"))
    best = F.max(ranked) if newest else F.min(ranked)
    return (
        _with_key(new)
        .groupBy(*KEY)
        .agg(best.alias("w"))
        .select(*KEY, F.col("w.ts"), F.col("w.uuid"), F.col("w.temp"))
    )


def rows_to_insert(existing: DataFrame, new: DataFrame, seq: str = "seq") -> DataFrame:
    """The rows an insert-if-absent adds: one per key of ``new`` that
    ``existing`` lacks, the earliest (lowest ``seq``, then earliest ts).

    An insert never changes existing rows, so on a table stored as a
    directory these rows can be appended as one more folder instead of
    rewriting the table: the work is proportional to the new rows and the
    overlapping slice of the table, not to the table.
    """
    existing = existing.select(*READING_COLUMNS)
    span = _new_span(new)
    if span is None:
        return existing.limit(0)
    winners = _pick(new, seq, newest=False)
    # Distinct keys combine map-side, so a key with many existing rows sends
    # one row per task to the join.
    taken = _with_key(existing.where(_in_span(span))).select(*KEY).distinct()
    return winners.join(taken, list(KEY), "left_anti").select(*READING_COLUMNS)


def insert_if_absent(existing: DataFrame, new: DataFrame, seq: str = "seq") -> DataFrame:
    """Existing rows win; among new rows of a key the earliest (lowest seq) wins.

    Returns every existing row unchanged (repeats and same-key rows
    included) plus one new row for each key absent from ``existing``
    (see :func:`rows_to_insert`).
    """
    return existing.select(*READING_COLUMNS).unionByName(rows_to_insert(existing, new, seq))


def upsert(existing: DataFrame, new: DataFrame, seq: str = "seq") -> DataFrame:
    """The newest new row of each key replaces every existing row of that key.

    Existing rows of keys absent from ``new`` are kept unchanged.
    """
    existing = existing.select(*READING_COLUMNS)
    span = _new_span(new)
    if span is None:
        return existing
    winners = _pick(new, seq, newest=True)
    overlap = _in_span(span)
    untouched = existing.where(~overlap)
    candidates = _with_key(existing.where(overlap))
    survivors = candidates.join(winners.select(*KEY), list(KEY), "left_anti")
    return (
        untouched.unionByName(survivors.select(*READING_COLUMNS))
        .unionByName(winners.select(*READING_COLUMNS))
    )


def upsert_hours(
    existing: DataFrame, new: DataFrame, seq: str = "seq"
) -> tuple[DataFrame, list[int]]:
    """An upsert limited to the hours it changes, on a table laid out by hour.

    ``existing`` must carry the ``hour`` partition column (see
    ``sources.tables.read_readings``). Only the hours that hold new rows can
    change, so only those partitions are read (partition pruning) and
    upserted. Returns their new contents, to be written with
    ``write_readings_version``, and the list of hours they replace; the
    other hours of the table stay as they are. The work is proportional to
    the touched hours, not to the table.
    """
    hours = sorted(
        r[0] for r in new.select(hour_of(F.col("ts")).alias("h")).distinct().collect()
    )
    if not hours:
        return existing.select(*READING_COLUMNS).limit(0), []
    touched = existing.where(F.col(HOUR).isin(hours)).select(*READING_COLUMNS)
    return upsert(touched, new, seq), hours


# ---------------------------------------------------------------------------
# Sensors
# ---------------------------------------------------------------------------

SENSOR_COLUMNS = ("id", "name", "latitude", "longitude")


def valid_placement(latitude: Column, longitude: Column) -> Column:
    """Latitude in (-90, 90] and longitude in (-180, 180], neither null."""
    return (
        latitude.isNotNull()
        & longitude.isNotNull()
        & (latitude > -90.0)
        & (latitude <= 90.0)
        & (longitude > -180.0)
        & (longitude <= 180.0)
    )


def sensor_name(sensor_id: Column) -> Column:
    """The standard display name ``sensor_<id>``."""
    return F.concat(F.lit("sensor_"), sensor_id.cast("string"))


def _placements(registrations: DataFrame, latest: bool) -> DataFrame:
    """One valid placement per sensor: the earliest (or latest) registration,
    ties broken by the lowest (or highest) ``reg_id``."""
    ranked = F.struct("registered_ts", "reg_id", "latitude", "longitude")
    best = F.max(ranked) if latest else F.min(ranked)
    return (
        registrations.where(valid_placement(F.col("latitude"), F.col("longitude")))
        .groupBy("sensor_id")
        .agg(best.alias("p"))
        .select(
            F.col("sensor_id").alias("id"),
            sensor_name(F.col("sensor_id")).alias("name"),
            F.col("p.latitude").alias("latitude"),
            F.col("p.longitude").alias("longitude"),
        )
    )


def load_sensors(sensors: DataFrame, registrations: DataFrame) -> DataFrame:
    """Existing sensors unchanged plus new sensors at their first valid placement."""
    sensors = sensors.select(*SENSOR_COLUMNS)
    new = _placements(registrations, latest=False).join(
        sensors.select("id"), "id", "left_anti"
    )
    return sensors.unionByName(new)


def upsert_sensors(sensors: DataFrame, registrations: DataFrame) -> DataFrame:
    """One row per sensor: its latest valid placement, else its row unchanged."""
    sensors = sensors.select(*SENSOR_COLUMNS)
    moved = _placements(registrations, latest=True)
    unchanged = sensors.join(moved.select("id"), "id", "left_anti")
    return unchanged.unionByName(moved)


# Reference statements for the sensor-table writes.
LOAD_SENSORS_SQL = """
WITH valid AS (
  SELECT * FROM sensor_registrations
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    AND latitude > -90 AND latitude <= 90 AND longitude > -180 AND longitude <= 180
), first AS (
  SELECT sensor_id, arg_min(latitude, (registered_ts, reg_id)) AS latitude,
         arg_min(longitude, (registered_ts, reg_id)) AS longitude
  FROM valid GROUP BY sensor_id
)
SELECT id, name, latitude, longitude FROM sensors
UNION ALL
SELECT sensor_id AS id, 'sensor_' || CAST(sensor_id AS VARCHAR) AS name, latitude, longitude
FROM first WHERE sensor_id NOT IN (SELECT id FROM sensors)
"""

UPSERT_SENSORS_SQL = """
WITH valid AS (
  SELECT * FROM sensor_registrations
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    AND latitude > -90 AND latitude <= 90 AND longitude > -180 AND longitude <= 180
), latest AS (
  SELECT sensor_id, arg_max(latitude, (registered_ts, reg_id)) AS latitude,
         arg_max(longitude, (registered_ts, reg_id)) AS longitude
  FROM valid GROUP BY sensor_id
)
SELECT id, name, latitude, longitude FROM sensors WHERE id NOT IN (SELECT sensor_id FROM latest)
UNION ALL
SELECT sensor_id AS id, 'sensor_' || CAST(sensor_id AS VARCHAR) AS name, latitude, longitude
FROM latest
"""

UPSERT_CHANGED_HOURS_SQL = """
WITH stored AS (
  SELECT sensor_id, ts, uuid, temp, epoch_ms(ts) // 1000 AS second, epoch_ms(ts) // 3600000 AS hour FROM landed_readings
), late AS (
  SELECT *, epoch_ms(ts) // 1000 AS second, epoch_ms(ts) // 3600000 AS hour FROM buffered_readings
), winners AS (
  SELECT * FROM late QUALIFY row_number() OVER (PARTITION BY sensor_id, second ORDER BY seq DESC) = 1
)
SELECT hour, sensor_id, ts, uuid, temp FROM stored
WHERE hour IN (SELECT hour FROM late) AND (sensor_id, second) NOT IN (SELECT (sensor_id, second) FROM late)
UNION ALL SELECT hour, sensor_id, ts, uuid, temp FROM winners
"""
