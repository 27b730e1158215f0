"""Retention: which readings are live, purging the rest, and standing reports.

A reading is live at instant ``as_of`` when ``as_of - ttl < ts <= as_of``:
one exactly ``ttl`` old has expired and one after ``as_of`` is not yet
visible. Reading a row does not extend its life. Instants are passed
explicitly, so every report is repeatable.

Standing reports re-evaluate a live report at regular ticks
``t0 + offset + k * period``. Instead of filtering the table once per tick,
each reading is assigned the contiguous range of ticks ``[k_lo, k_hi]`` in
which it is live. Readings with the same range are interchangeable, so they
are first aggregated per ``(sensor, k_lo, k_hi)``; only those partial
aggregates are then spread over their ticks (``ttl / period`` of them) and
combined per ``(tick, sensor)``, a block of ticks in one row. The spread
happens after the data has shrunk to at most one row per sensor and tick,
and the spread rows are combined where they are made, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoline.functions.identity import floor_div
from thermoline.operators.reports import in_band
from thermoline.schemas import READING_COLUMNS
from thermoline.sources.tables import HOUR, read_readings, write_readings_version

# Retention time of the live table, and the monitor's tick period and first
# tick offset.
DEFAULT_TTL = timedelta(seconds=60)
TICK_PERIOD = timedelta(seconds=4)
TICK_OFFSET = timedelta(seconds=1)
BLOCK = 16  # ticks of a sensor that are combined in one row
TASK_READINGS = 250_000  # whose ticks one task combines at most, on average

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_micros(instant: datetime | int) -> int:
    """Epoch microseconds of an instant; naive datetimes are taken as UTC."""
    if isinstance(instant, int):
        return instant
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=timezone.utc)
    delta = instant - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def span_micros(span: timedelta | int) -> int:
    """Microseconds of a duration given as a timedelta or as microseconds."""
    if isinstance(span, int):
        return span
    return (span.days * 86_400 + span.seconds) * 1_000_000 + span.microseconds


def _instant(us: int) -> Column:
    return F.timestamp_micros(F.lit(us))


def is_live(ts: Column, as_of: datetime | int, ttl: timedelta | int = DEFAULT_TTL) -> Column:
    """``as_of - ttl < ts <= as_of``; folds to literals that reach the scan."""
    end = to_micros(as_of)
    return (ts > _instant(end - span_micros(ttl))) & (ts <= _instant(end))


def _hours_between(first_us: int, last_us: int) -> Column:
    """Partition predicate on ``hour`` covering the instants first..last."""
    hour = 3_600_000_000
    return F.col(HOUR).between(first_us // hour, last_us // hour)


def live_readings(
    readings: DataFrame, as_of: datetime | int, ttl: timedelta | int = DEFAULT_TTL
) -> DataFrame:
    """The readings live at ``as_of``, columns unchanged, repeats kept.

    On a table laid out by hour (see ``sources.tables.write_readings_version``)
    only the one or two hour folders that can hold live rows are read.
    """
    end = to_micros(as_of)
    live = is_live(F.col("ts"), end, ttl)
    if HOUR in readings.columns:
        live = live & _hours_between(end - span_micros(ttl), end)
    return readings.where(live).select(*READING_COLUMNS)


def latest_instant(readings: DataFrame, column: str = "ts") -> int | None:
    """Epoch microseconds of the latest ``column`` value.

    On a table laid out by hour, only the newest hour's times are read.
    """
    if column == "ts" and HOUR in readings.columns:
        newest = readings.agg(F.max(HOUR)).first()[0]
        readings = readings.where(F.col(HOUR) == newest)
    row = readings.agg(F.max(F.unix_micros(F.col(column))).alias("t")).first()
    return None if row is None else row["t"]


@dataclass(frozen=True)
class PurgeResult:
    kept: int
    purged: int
    path: str


def purge_expired(
    readings: DataFrame,
    dest: str,
    as_of: datetime | int,
    ttl: timedelta | int = DEFAULT_TTL,
) -> PurgeResult:
    """Write the rows with ``ts > as_of - ttl`` to ``dest`` and count both sides.

    ``dest`` must be a new location: the table being read is never
    overwritten, and retiring the old version is left to the caller. The new
    version is laid out by hour and sorted by sensor and time, so the write
    doubles as compaction. Both counts come from Parquet footers (the table
    and the version written), not from a second pass over the data.
    """
    spark = readings.sparkSession
    cutoff_us = to_micros(as_of) - span_micros(ttl)
    keep = F.col("ts") > _instant(cutoff_us)
    if HOUR in readings.columns:
        keep = keep & (F.col(HOUR) >= cutoff_us // 3_600_000_000)
    rows = readings.count()
    write_readings_version(readings.where(keep).select(*READING_COLUMNS), dest)
    kept = read_readings(spark, dest).count()
    return PurgeResult(kept=kept, purged=rows - kept, path=dest)


# ---------------------------------------------------------------------------
# Standing reports
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class Ticks:
    """Ticks ``first + k * period`` for ``k = 0 .. last`` (all in µs)."""

    first: int
    period: int
    last: int
    ttl: int
    readings: int = 0  # in the table that they were planned for

    def instant(self, k: Column) -> Column:
        return F.timestamp_micros(F.lit(self.first) + k * F.lit(self.period))


def plan_ticks(
    readings: DataFrame,
    period: timedelta | int = TICK_PERIOD,
    offset: timedelta | int = TICK_OFFSET,
    ttl: timedelta | int = DEFAULT_TTL,
) -> Ticks | None:
    """Ticks from ``t0 + offset`` (t0: earliest ts) up to and including the
    first tick at or after the latest ts. None for an empty table."""
    p = span_micros(period)
    if p <= 0 or span_micros(ttl) < 0:
        raise ValueError("the tick period must be positive and the retention time not negative")
    row = readings.agg(
        F.min(F.unix_micros("ts")).alias("lo"),
        F.max(F.unix_micros("ts")).alias("hi"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    if row is None or row["lo"] is None:
        return None
    first = row["lo"] + span_micros(offset)
    last = max(0, -((first - row["hi"]) // p))
    return Ticks(first=first, period=p, last=last, ttl=span_micros(ttl), readings=row["n"])


def _ceil_div(value: Column, divisor: int) -> Column:
    return -floor_div(-value, divisor)


def with_tick_range(readings: DataFrame, ticks: Ticks) -> DataFrame:
    """Add ``k_lo, k_hi``: the ticks at which each reading is live.

    Live at tick k: ``ts <= first + k*p`` and ``ts > first + k*p - ttl``.
    Readings live at no tick are dropped.
    """
    rel = F.unix_micros("ts") - F.lit(ticks.first)
    k_lo = F.greatest(_ceil_div(rel, ticks.period), F.lit(0).cast("bigint"))
    k_hi = F.least(
        _ceil_div(rel + F.lit(ticks.ttl), ticks.period) - 1, F.lit(ticks.last).cast("bigint")
    )
    return (
        readings.withColumn("k_lo", k_lo)
        .withColumn("k_hi", k_hi)
        .where(F.col("k_lo") <= F.col("k_hi"))
    )


def _spread(panes: DataFrame) -> DataFrame:
    return panes.withColumn("k", F.explode(F.sequence("k_lo", "k_hi"))).drop("k_lo", "k_hi")


def _per_tick(panes: DataFrame, ticks: Ticks, value: str, combine: Callable[[Column], Column]) -> DataFrame:
    """``sensor_id, k`` and the combined ``value`` of the panes live at tick ``k``.

    After pre-aggregation a sensor has at most one pane per tick however
    many readings it sends, so hashing the panes by sensor cannot skew.
    The aggregate that follows then needs no shuffle of its own: only the
    panes cross the network, not their copies. It keeps one row for each
    sensor and ``BLOCK`` ticks, with a value for each tick, since a row for
    every tick would need several times the memory. These rows are much
    larger than the shuffled panes, so on larger tables the number of tasks
    follows from the number of readings, not from the bytes shuffled.
    """
    tasks = 1 + ticks.readings // TASK_READINGS
    by_sensor = panes.repartition(tasks, "sensor_id") if tasks > 1 else panes.repartition("sensor_id")
    blocks = by_sensor.withColumn(
        "block", F.explode(F.sequence(floor_div(F.col("k_lo"), BLOCK), floor_div(F.col("k_hi"), BLOCK)))
    )
    live = [(F.col("block") * BLOCK + i).between(F.col("k_lo"), F.col("k_hi")) for i in range(BLOCK)]
    combined = blocks.groupBy("sensor_id", "block").agg(
        # Bit i is set if any pane is live at tick i, whatever its value.
        F.bit_or(sum((F.when(here, 1 << i).otherwise(0) for i, here in enumerate(live)), F.lit(0))).alias("ticks"),
        *[combine(F.when(here, F.col(value))).alias(f"v{i}") for i, here in enumerate(live)],
    )
    spread = combined.select(
        "sensor_id", "block", "ticks", F.posexplode(F.array(*[f"v{i}" for i in range(BLOCK)])).alias("i", value)
    )
    return spread.where(F.getbit("ticks", F.col("i")) == 1).select(
        "sensor_id", (F.col("block") * BLOCK + F.col("i")).alias("k"), value
    )


def standing_band_count(
    readings: DataFrame, ticks: Ticks, lo: float = 70.0, hi: float = 100.0
) -> DataFrame:
    """Per tick and sensor, the live in-band readings: ``as_of, sensor_id, n``."""
    panes = (
        with_tick_range(readings.where(in_band(F.col("temp"), lo, hi)), ticks)
        .groupBy("sensor_id", "k_lo", "k_hi")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_tick = _per_tick(panes, ticks, "n", F.sum)
    return per_tick.select(ticks.instant(F.col("k")).alias("as_of"), "sensor_id", "n")


def standing_max(readings: DataFrame, ticks: Ticks) -> DataFrame:
    """Per tick and sensor, the highest live temperature (NaN ranks highest)."""
    panes = (
        with_tick_range(readings, ticks)
        .groupBy("sensor_id", "k_lo", "k_hi")
        .agg(F.max("temp").alias("max_temp"))
    )
    per_tick = _per_tick(panes, ticks, "max_temp", F.max)
    return per_tick.select(ticks.instant(F.col("k")).alias("as_of"), "sensor_id", "max_temp")


def standing_count(spark: SparkSession, readings: DataFrame, ticks: Ticks) -> DataFrame:
    """Live readings at every tick, ticks without live readings included."""
    panes = with_tick_range(readings, ticks).groupBy("k_lo", "k_hi").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_tick = _spread(panes).groupBy("k").agg(F.sum("n").alias("n"))
    all_ticks = spark.range(0, ticks.last + 1).withColumnRenamed("id", "k")
    return all_ticks.join(per_tick, "k", "left").select(
        ticks.instant(F.col("k")).alias("as_of"), F.coalesce("n", F.lit(0)).alias("n")
    )


# Reference statements for the live reports, over the table ``readings`` with
# the latest reading's time as the instant and a 60 second retention time.
_LIVE_CTE = (
    "WITH live AS (SELECT * FROM readings WHERE ts > (SELECT max(ts) FROM readings) "
    "- INTERVAL 60 SECOND AND ts <= (SELECT max(ts) FROM readings)) "
)
LIVE_READINGS_SQL = _LIVE_CTE + "SELECT sensor_id, ts, uuid, temp FROM live"
LIVE_COUNT_SQL = _LIVE_CTE + "SELECT count(*) AS n FROM live"
LIVE_BAND_COUNT_BY_SENSOR_SQL = (
    _LIVE_CTE + "SELECT sensor_id, count(*) AS n FROM live WHERE temp > 70 AND temp < 100 "
    "GROUP BY sensor_id ORDER BY sensor_id"
)
LIVE_STATS_BY_SENSOR_SQL = (
    _LIVE_CTE + "SELECT sensor_id, max(temp) AS max_temp, min(temp) AS min_temp, "
    "count(*) AS n FROM live GROUP BY sensor_id"
)
LIVE_MAX_BY_SENSOR_SQL = (
    _LIVE_CTE + "SELECT sensor_id, max(temp) AS max_temp FROM live GROUP BY sensor_id"
)
LIVE_COUNT_BY_SENSOR_SQL = (
    _LIVE_CTE + "SELECT sensor_id, count(*) AS n FROM live GROUP BY sensor_id ORDER BY sensor_id"
)
PURGE_EXPIRED_SQL = (
    "SELECT count(*) FILTER (WHERE ts > (SELECT max(ts) FROM readings) - INTERVAL 60 SECOND) "
    "AS kept, count(*) FILTER (WHERE ts <= (SELECT max(ts) FROM readings) - INTERVAL 60 SECOND) "
    "AS purged FROM readings"
)
_TICKS_CTE = (
    "WITH bounds AS (SELECT min(ts) AS t0, max(ts) AS t1 FROM readings), "
    "ticks AS (SELECT t0 + INTERVAL 1 SECOND + k * INTERVAL 4 SECOND AS as_of "
    "FROM bounds, range(0, 1 + greatest(0, CAST(ceil((epoch_us(t1) - epoch_us(t0) - 1000000) "
    "/ 4000000.0) AS BIGINT))) AS r(k)) "
)
STANDING_COUNT_SQL = (
    _TICKS_CTE + "SELECT t.as_of, count(r.ts) AS n FROM ticks t LEFT JOIN readings r "
    "ON r.ts > t.as_of - INTERVAL 60 SECOND AND r.ts <= t.as_of GROUP BY t.as_of"
)
STANDING_REPORT_SQL = (
    _TICKS_CTE + "SELECT t.as_of, r.sensor_id, count(*) AS n FROM ticks t JOIN readings r "
    "ON r.ts > t.as_of - INTERVAL 60 SECOND AND r.ts <= t.as_of "
    "WHERE r.temp > 70 AND r.temp < 100 GROUP BY t.as_of, r.sensor_id"
)
STANDING_MAX_BY_SENSOR_SQL = (
    _TICKS_CTE + "SELECT t.as_of, r.sensor_id, max(r.temp) AS max_temp FROM ticks t "
    "JOIN readings r ON r.ts > t.as_of - INTERVAL 60 SECOND AND r.ts <= t.as_of "
    "GROUP BY t.as_of, r.sensor_id"
)

LIVE_BAND_COUNT_AT_SQL = """
SELECT sensor_id, count(*) AS n FROM readings
WHERE ts > TIMESTAMPTZ '2026-03-02 08:29:00+00' AND ts <= TIMESTAMPTZ '2026-03-02 08:30:00+00' AND temp > 70 AND temp < 100
GROUP BY sensor_id ORDER BY sensor_id
"""
