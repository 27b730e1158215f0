"""End-to-end batch jobs over a table folder.

Each job takes a SparkSession and the folder holding the tables
(``readings``, ``messages``, ``socket_lines``, ``sensors`` and
``sensor_registrations``, each as ``<table>.parquet``) and returns the
result as a DataFrame, lazily where it can. Jobs whose purpose is to write
(a quarantine, a new table version, an archive) write into a fresh folder
under the session's shared folder and return what they wrote, read back.

Reports over live readings take the instant of the latest stored reading as
"now" unless an instant is passed.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thermoline.operators import (
    archive,
    archive_use,
    decoders,
    enrich,
    feeds,
    fleet,
    history,
    keyed,
    messages,
    neighbours,
    quality,
    reports,
    retention,
    timelines,
)
from thermoline.operators.stamp import stamp_readings as _stamp
from thermoline.plans.sql import BAND_REPORT, SENSOR_BAND_SUMMARY, run_sql, statement
from thermoline.schemas import ARCHIVE, QUARANTINE, READINGS, SENSORS, TABLES
from thermoline.session import run_folder
from thermoline.sources.streams import PLANT_TOPICS
from thermoline.sources.tables import (
    HOUR,
    WRITE_OPTIONS,
    hour_of,
    read_path,
    read_readings,
    read_table,
    stored,
    table_files,
    write_readings_version,
)

CSV_TOPIC = "legacy/csv"
ENVELOPE_TOPIC = "edge/envelope"


log = logging.getLogger(__name__)


def _write(spark: SparkSession, df: DataFrame, job: str, schema: StructType) -> DataFrame:
    """Write ``df`` as a new table version; log its row count; read it back.

    The count is observed during the write itself, not by a second scan.
    """
    path = run_folder(spark, job)
    written = Observation(job)
    observed = df.observe(written, F.count(F.lit(1)).alias("rows"))
    observed.write.options(**WRITE_OPTIONS).parquet(path)
    log.info("%s: wrote %d rows to %s", job, written.get["rows"], path)
    return read_path(spark, path, schema)


def _write_readings(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write readings as a new version laid out by hour; log and read it back."""
    path = run_folder(spark, job)
    write_readings_version(df, path)
    version = read_readings(spark, path)
    log.info("%s: wrote %d rows to %s", job, version.count(), path)
    return version.select(*READINGS.fieldNames())


def _topic(spark: SparkSession, folder: str, *topics: str) -> DataFrame:
    """Messages of the given topics."""
    return read_table(spark, folder, "messages").where(F.col("topic").isin(*topics))


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    """The line feed."""
    return read_table(spark, folder, "socket_lines")


# ---------------------------------------------------------------------------
# Decoding
# ---------------------------------------------------------------------------


def decode_space(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded lines of the line feed: ``line_id, sensor_id, temp``."""
    lines = _lines(spark, folder)
    return decoders.decoded(lines, decoders.SPACE, text="line").select("line_id", "sensor_id", "temp")


def decode_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded CSV messages: ``message_id, arrival_ts, sensor_id, temp``."""
    rows = decoders.decoded(_topic(spark, folder, CSV_TOPIC), decoders.CSV)
    return rows.select("message_id", "arrival_ts", "sensor_id", "temp")


def json_samples(
    spark: SparkSession, folder: str, topics: Sequence[str] = PLANT_TOPICS
) -> DataFrame:
    """Decoded JSON messages of the plant topics, message columns kept."""
    return decoders.decoded(_topic(spark, folder, *topics), decoders.JSON)


def decode_json(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded JSON messages: ``message_id, topic, arrival_ts, sensor_id, temp``."""
    return json_samples(spark, folder).select("message_id", "topic", "arrival_ts", "sensor_id", "temp")


def decode_json_strict(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`decode_json`, but the job fails on the first malformed message."""
    rows = decoders.decoded_strict(
        _topic(spark, folder, *PLANT_TOPICS), decoders.JSON, row_id="message_id"
    )
    return rows.select("message_id", "topic", "arrival_ts", "sensor_id", "temp")


def envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded envelopes with message columns kept."""
    return decoders.decoded(_topic(spark, folder, ENVELOPE_TOPIC), decoders.ENVELOPE)


def decode_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded envelopes: ids, inner topic, event time and temperature."""
    return envelopes(spark, folder).select(
        "message_id", "arrival_ts", "sensor_id", "event_topic", "event_ms", "temp"
    )


def stamp_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Stored readings made from the decoded JSON messages."""
    return _stamp(json_samples(spark, folder))


def _feeds(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.all_feeds(read_table(spark, folder, "messages"), read_table(spark, folder, "socket_lines"))


def reject_malformed(spark: SparkSession, folder: str) -> DataFrame:
    """Write every row that fails decoding to a quarantine table; return it."""
    quarantine = feeds.quarantine_rows(feeds.decode_feed(_feeds(spark, folder)))
    return _write(spark, quarantine, "quarantine", QUARANTINE)


def reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows per source and reason."""
    return feeds.reject_counts(feeds.quarantine_rows(feeds.decode_feed(_feeds(spark, folder))))


def merge_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed decoded by its own format, combined, duplicates kept."""
    return feeds.decoded_readings(feeds.decode_feed(_feeds(spark, folder)))


def dedupe_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per message with its first arrival and delivery count."""
    return messages.dedupe_redeliveries(read_table(spark, folder, "messages"))


# ---------------------------------------------------------------------------
# Envelope enrichment
# ---------------------------------------------------------------------------


def time_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """30-second event-time bucket of each decoded envelope."""
    return enrich.time_bucket(envelopes(spark, folder)).select(
        "message_id", "arrival_ts", "event_ms", "bucket_ms", "bucket_end_ms"
    )


def record_key(spark: SparkSession, folder: str) -> DataFrame:
    """Record key of each decoded envelope."""
    return enrich.with_record_key(envelopes(spark, folder)).select(
        "message_id", "arrival_ts", "record_key"
    )


def group_key(spark: SparkSession, folder: str) -> DataFrame:
    """Group key of each decoded envelope."""
    return enrich.with_group_key(envelopes(spark, folder)).select(
        "message_id", "arrival_ts", "group_key"
    )


def enrich_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each decoded envelope's document with its keys and bucket set."""
    return enrich.enrich_envelopes(envelopes(spark, folder)).select(
        "message_id", "arrival_ts", "doc"
    )


def stats_by_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Count and extremes per sensor and event-time bucket of the envelopes."""
    return enrich.stats_by_bucket(envelopes(spark, folder))


# ---------------------------------------------------------------------------
# Reports over the stored readings
# ---------------------------------------------------------------------------


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readings")


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """The readings table as currently committed."""
    return _readings(spark, folder)


def filter_band(spark: SparkSession, folder: str) -> DataFrame:
    """Readings strictly between 70 and 100."""
    return reports.filter_band(_readings(spark, folder))


def select_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored reading."""
    return reports.select_readings(_readings(spark, folder))


def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Number of stored readings."""
    return reports.count_rows(_readings(spark, folder))


def band_count_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """The threshold report: in-band readings per sensor, by sensor."""
    return reports.band_count_by_sensor(_readings(spark, folder))


def count_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per sensor, by sensor."""
    return reports.count_by_sensor(_readings(spark, folder))


def max_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Highest temperature per sensor."""
    return reports.max_by_sensor(_readings(spark, folder))


def stats_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Extremes and count per sensor."""
    return reports.stats_by_sensor(_readings(spark, folder))


def order_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """All readings in ascending sensor order."""
    return reports.order_by_sensor(_readings(spark, folder))


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 rows of the threshold report."""
    return reports.preview(reports.band_count_by_sensor(_readings(spark, folder)))


def preview_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 readings by sensor, time and id."""
    return reports.preview_readings(_readings(spark, folder))


def count_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded JSON messages per one-second arrival window."""
    return reports.count_per_window(json_samples(spark, folder), "arrival_ts", 1)


def count_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Number of rows of the sensor table."""
    return reports.count_rows(read_table(spark, folder, "sensors"))


def sql_query(spark: SparkSession, folder: str, text: str = SENSOR_BAND_SUMMARY) -> DataFrame:
    """Run SQL text over the folder's tables, which it names as in ``TABLES``
    (``readings``, ``sensors``, ``messages`` and so on)."""
    tables = {name: read_table(spark, folder, name) for name in TABLES if name in text}
    return run_sql(spark, text, tables)


def sql_band_report(spark: SparkSession, folder: str) -> DataFrame:
    """The monitor's own threshold statement, run as SQL text."""
    return run_sql(spark, statement(BAND_REPORT), {"readings": _readings(spark, folder)})


# ---------------------------------------------------------------------------
# Retention and live reports
# ---------------------------------------------------------------------------


# An instant: a datetime (naive means UTC), epoch microseconds, or None for
# the time of the latest stored reading.
Instant = datetime | int | None


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    """The readings table with its ``hour``, if it is laid out by hour."""
    return read_readings(spark, table_files(folder, "readings"))


def _now(readings: DataFrame, as_of: Instant) -> int:
    if as_of is not None:
        return retention.to_micros(as_of)
    latest = retention.latest_instant(readings)
    return 0 if latest is None else latest


def live_readings(
    spark: SparkSession, folder: str, as_of: Instant = None, ttl: timedelta = retention.DEFAULT_TTL
) -> DataFrame:
    """Readings live at ``as_of`` (default: the latest reading's time)."""
    readings = _stored(spark, folder)
    return retention.live_readings(readings, _now(readings, as_of), ttl)


def live_count(
    spark: SparkSession, folder: str, as_of: Instant = None, ttl: timedelta = retention.DEFAULT_TTL
) -> DataFrame:
    """Number of live readings."""
    return reports.count_rows(live_readings(spark, folder, as_of, ttl))


def live_band_count_by_sensor(
    spark: SparkSession, folder: str, as_of: Instant = None, ttl: timedelta = retention.DEFAULT_TTL
) -> DataFrame:
    """One monitor tick: live in-band readings per sensor, by sensor."""
    return reports.band_count_by_sensor(live_readings(spark, folder, as_of, ttl))


# The registered run of the repeatable report looks at this instant.
REPORT_INSTANT = datetime(2026, 3, 2, 8, 30, tzinfo=timezone.utc)


def live_band_count_at(
    spark: SparkSession,
    folder: str,
    as_of: datetime | int = REPORT_INSTANT,
    ttl: timedelta = retention.DEFAULT_TTL,
) -> DataFrame:
    """The monitor's report at a named instant, whatever has been stored since.

    The instant never comes from the table or the clock, so a report can be
    repeated, and an alarm explained, long after its time.
    """
    readings = _stored(spark, folder)
    return reports.band_count_by_sensor(retention.live_readings(readings, as_of, ttl))


def live_stats_by_sensor(
    spark: SparkSession, folder: str, as_of: Instant = None, ttl: timedelta = retention.DEFAULT_TTL
) -> DataFrame:
    """Extremes and count per sensor over the live readings."""
    return reports.stats_by_sensor(live_readings(spark, folder, as_of, ttl))


def live_max_by_sensor(
    spark: SparkSession, folder: str, as_of: Instant = None, ttl: timedelta = retention.DEFAULT_TTL
) -> DataFrame:
    """Highest live temperature per sensor."""
    return reports.max_by_sensor(live_readings(spark, folder, as_of, ttl))


def live_count_by_sensor(
    spark: SparkSession, folder: str, as_of: Instant = None, ttl: timedelta = retention.DEFAULT_TTL
) -> DataFrame:
    """Live readings per sensor, by sensor."""
    return reports.count_by_sensor(live_readings(spark, folder, as_of, ttl))


def purge_expired(
    spark: SparkSession, folder: str, as_of: Instant = None, ttl: timedelta = retention.DEFAULT_TTL
) -> DataFrame:
    """Write the unexpired readings as a new table version; report both counts."""
    readings = _stored(spark, folder)
    result = retention.purge_expired(
        readings, run_folder(spark, "readings-retained"), _now(readings, as_of), ttl
    )
    return spark.createDataFrame([(result.kept, result.purged)], "kept bigint, purged bigint")


def _ticks(readings: DataFrame) -> retention.Ticks | None:
    return retention.plan_ticks(readings)


def standing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Live in-band readings per sensor at every 4-second tick."""
    readings = _readings(spark, folder)
    ticks = _ticks(readings)
    if ticks is None:
        return spark.createDataFrame([], "as_of timestamp, sensor_id bigint, n bigint")
    return retention.standing_band_count(readings, ticks)


def standing_count(spark: SparkSession, folder: str) -> DataFrame:
    """Live readings at every 4-second tick."""
    readings = _readings(spark, folder)
    ticks = _ticks(readings)
    if ticks is None:
        return spark.createDataFrame([], "as_of timestamp, n bigint")
    return retention.standing_count(spark, readings, ticks)


def standing_max_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Highest live temperature per sensor at every 4-second tick."""
    readings = _readings(spark, folder)
    ticks = _ticks(readings)
    if ticks is None:
        return spark.createDataFrame([], "as_of timestamp, sensor_id bigint, max_temp float")
    return retention.standing_max(readings, ticks)


# ---------------------------------------------------------------------------
# Keyed writes
# ---------------------------------------------------------------------------


def stamped_with_seq(samples: DataFrame) -> DataFrame:
    """Stamped readings carrying ``seq``, the source message id."""
    return _stamp(samples.withColumn("seq", F.col("message_id")), extra=("seq",))


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed insert of the stamped JSON readings as a new table version."""
    # The new rows are read once for their time span and again for the
    # merge; keeping them spares a second decode of the messages.
    new = stamped_with_seq(json_samples(spark, folder)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        merged = keyed.insert_if_absent(_readings(spark, folder), new, seq="seq")
        return _write_readings(spark, merged, "readings-inserted")
    finally:
        new.unpersist()


def upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed upsert of the stamped JSON readings as a new table version."""
    new = stamped_with_seq(json_samples(spark, folder)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        merged = keyed.upsert(_readings(spark, folder), new, seq="seq")
        return _write_readings(spark, merged, "readings-upserted")
    finally:
        new.unpersist()


def upsert_changed_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Fold late readings into the stored day by rewriting only their hours.

    Returns the new contents of the touched hours with their ``hour``, written
    as one folder per hour; the log names the hours that they replace. Putting
    them in place of the old ones is left to the caller.
    """
    stored_day = read_table(spark, folder, "landed_readings").withColumn(HOUR, hour_of(F.col("ts")))
    changed, hours = keyed.upsert_hours(stored_day, read_table(spark, folder, "buffered_readings"))
    path = run_folder(spark, "readings-changed-hours")
    write_readings_version(changed, path)
    log.info("rewrote hours %s in %s", hours, path)
    return _with_hour(read_readings(spark, path))


def compact_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the micro-batches of landed readings as one version by hour.

    Every row is kept. The micro-batches stay where they are.
    """
    path = run_folder(spark, "readings-compacted")
    batches = read_table(spark, folder, "landed_readings").select(*READINGS.fieldNames())
    write_readings_version(batches, path, ordered=True)
    return _with_hour(read_readings(spark, path))


def _with_hour(version: DataFrame) -> DataFrame:
    # A version without rows has no hour folders, and so no such column.
    hour = F.col(HOUR) if HOUR in version.columns else F.lit(None)
    return version.select(hour.cast("long").alias(HOUR), *READINGS.fieldNames())


def load_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Load new sensors from the registrations as a new sensor-table version."""
    table = keyed.load_sensors(
        read_table(spark, folder, "sensors"), read_table(spark, folder, "sensor_registrations")
    )
    return _write(spark, table, "sensors-loaded", SENSORS)


def upsert_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Move sensors to their latest valid placement, as a new table version."""
    table = keyed.upsert_sensors(
        read_table(spark, folder, "sensors"), read_table(spark, folder, "sensor_registrations")
    )
    return _write(spark, table, "sensors-upserted", SENSORS)


# ---------------------------------------------------------------------------
# Archive
# ---------------------------------------------------------------------------


def sink_archive(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Append every JSON object of the plant topics to an archive; all of it.

    ``table`` is where the archive lies, a new place unless given. Each run
    adds the documents of all messages in ``folder``; to add only those that
    are new, use ``streams.archive_ingest`` with a landing folder.
    """
    table = table or run_folder(spark, "archive")
    docs = archive.archive_documents(_topic(spark, folder, *PLANT_TOPICS))
    docs.write.options(**WRITE_OPTIONS).mode("append").parquet(table)
    return read_path(spark, table, ARCHIVE)


def archive_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every field path of the plant topics' documents, with its types."""
    return archive_use.profile(sink_archive(spark, folder))


def backfill_from_archive(spark: SparkSession, readings: str, archived: DataFrame) -> DataFrame:
    """Append what the archive has and the table at ``readings`` lacks.

    Returns the repaired table with ``restored``, which is true for the rows
    added. A second run adds nothing.
    """
    before = read_path(spark, readings, READINGS)
    # Stored first, so that what is appended cannot change what is missing.
    missing = stored(archive_use.missing_readings(before, archived), "missing-readings")
    missing.write.options(**WRITE_OPTIONS).mode("append").parquet(readings)
    return before.withColumn("restored", F.lit(False)).unionByName(missing.withColumn("restored", F.lit(True)))


# ---------------------------------------------------------------------------
# Data quality
# ---------------------------------------------------------------------------


def sensor_band_summary(spark: SparkSession, folder: str) -> DataFrame:
    """In-band count and highest temperature per sensor, with its name."""
    return quality.sensor_band_summary(_readings(spark, folder), read_table(spark, folder, "sensors"))


def unregistered_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors that send readings without a row in the sensor table."""
    return quality.unregistered_sensors(_readings(spark, folder), read_table(spark, folder, "sensors"))


def quarantine_rate_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, rejects and rejected share per source and arrival hour."""
    return quality.quarantine_rate_by_source(feeds.decode_feed(_feeds(spark, folder)))


def envelope_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """How far envelopes arrive behind their event time, per sensor."""
    return quality.envelope_lateness(envelopes(spark, folder))


def dedupe_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The readings with replayed copies collapsed, one row per reading id."""
    return quality.dedupe_readings(_readings(spark, folder))


def fault_readings_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """NaN and fault-value readings per sensor, for sensors that report any."""
    return quality.fault_readings_by_sensor(_readings(spark, folder))


def busiest_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 sensors with the most readings, with their names."""
    return quality.busiest_sensors(_readings(spark, folder), read_table(spark, folder, "sensors"))


def hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Reading count and extremes per sensor and hour."""
    return quality.hourly_rollup(_readings(spark, folder))


def band_count_by_cell(spark: SparkSession, folder: str) -> DataFrame:
    """In-band readings and reporting sensors per 1-degree placement cell."""
    return quality.band_count_by_cell(_readings(spark, folder), read_table(spark, folder, "sensors"))


# ---------------------------------------------------------------------------
# Sensors over time
# ---------------------------------------------------------------------------


def band_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """From when to when each sensor stayed in the band, and how hot it got."""
    return timelines.band_episodes(_readings(spark, folder))


def sensor_absences(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which every reading of a sensor had expired."""
    return timelines.sensor_absences(_readings(spark, folder))


def place_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading with the place where its sensor stood at that time."""
    return timelines.place_readings(
        _readings(spark, folder), read_table(spark, folder, "sensor_registrations"), read_table(spark, folder, "sensors")
    )


def regular_series(spark: SparkSession, folder: str) -> DataFrame:
    """One value per sensor every 30 seconds, short gaps filled."""
    return timelines.regular_series(_readings(spark, folder))


def unusual_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings far from what their own sensor usually reports."""
    return fleet.unusual_readings(_readings(spark, folder))


def fleet_status(spark: SparkSession, folder: str) -> DataFrame:
    """Every known or reporting sensor with its place and latest reading."""
    return fleet.fleet_status(read_table(spark, folder, "sensors"), _readings(spark, folder))


def neighbour_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """What each sensor usually reports beside what its neighbours do."""
    return neighbours.neighbour_comparison(_readings(spark, folder), read_table(spark, folder, "sensors"))


# Readings a lifetime older than this go into the history unless another instant is passed.
HISTORY_AS_OF = datetime(2026, 3, 2, 9, tzinfo=timezone.utc)


def expired_history(spark: SparkSession, folder: str, as_of: datetime = HISTORY_AS_OF) -> DataFrame:
    """Move expired readings into a 30-second history, then late ones too.

    Returns the history after both deliveries. The readings that stay live are
    written as a new version after each.
    """
    root = run_folder(spark, "expired-history")
    for run, late in (("landed", False), ("buffered", True)):
        history.move_expired(
            read_table(spark, folder, f"{run}_readings"), f"{root}/history", f"{root}/live-{run}", run, as_of, late=late
        )
    return history.read_history(spark, f"{root}/history")
