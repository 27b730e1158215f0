"""End-to-end streaming jobs over a table folder.

Each job streams the landed tables of ``folder`` through one pipeline of
:mod:`thermoline.streaming`, in run-once mode (all available input, then
stop), and returns what the pipeline wrote, read back. The same pipelines run
continuously when started with ``once=False``.

Without a ``landing`` (or ``root``) a job writes into a fresh folder under the
session's shared folder. Given one, it keeps its progress there: the next run
with the same folder takes up only what has arrived since.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from thermoline.operators.decoders import JSON, TOPIC_FORMATS
from thermoline.operators.feeds import all_feeds, lines_feed, messages_feed
from thermoline.operators.reports import band_count_by_sensor
from thermoline.operators.retention import latest_instant
from thermoline.schemas import (
    ARCHIVE,
    ARCHIVE_RUNS,
    BAND_COUNTS,
    ENRICHED_EVENTS,
    LANDED_LINES,
    LANDED_READINGS,
    MESSAGES,
    MONITOR_REPORT,
    READINGS,
    ROW_COUNT,
    SENSOR_MAXIMA,
    SENSOR_STATS,
    SOCKET_LINES,
)
from thermoline.session import run_folder
from thermoline.sources.streams import PLANT_TOPICS, source_lines as _source_lines
from thermoline.sources.streams import source_topic as _source_topic
from thermoline.sources.streams import stream_readings, stream_table
from thermoline.sources.tables import read_table, write_readings_version
from thermoline.streaming import aggregates, ingest, monitor
from thermoline.streaming.ingest import Landing
from thermoline.streaming.sinks import batch_folder, read_complete, read_landed, read_latest, write_batch

ENVELOPE_TOPIC = "edge/envelope"
FAN_OUT_TOPIC = "plant2/temp"
JSON_TOPICS = {topic: JSON for topic in PLANT_TOPICS}


def _await(query: StreamingQuery) -> None:
    query.awaitTermination()
    failure = query.exception()
    if failure is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {failure}")


def _landing(spark: SparkSession, job: str) -> Landing:
    return Landing.under(run_folder(spark, job))


def start_topic_ingest(
    spark: SparkSession,
    folder: str,
    landing: Landing,
    consumer: str,
    topic_formats: Mapping[str, str] = JSON_TOPICS,
    once: bool = True,
) -> StreamingQuery:
    """Start landing message-log topics, each decoded by its own format."""
    feed = messages_feed(_source_topic(spark, folder, list(topic_formats)), topic_formats)
    return ingest.start_feed_ingest(feed, landing, consumer, ingest.MESSAGE_IDENTITY, once=once)


def _run_topic_ingest(spark: SparkSession, folder: str, job: str, consumer: str, landing: Landing | None) -> DataFrame:
    landing = landing or _landing(spark, job)
    _await(start_topic_ingest(spark, folder, landing, consumer))
    return read_landed(spark, landing.readings, READINGS)


def stream_ingest(spark: SparkSession, folder: str, landing: Landing | None = None) -> DataFrame:
    """JSON plant topics decoded, stamped and landed; the landed readings."""
    return _run_topic_ingest(spark, folder, "stream-ingest", "plant-json", landing)


def _await_polling(
    spark: SparkSession, query: StreamingQuery, poll: Callable[[int], None], checkpoint: str, interval: str
) -> int:
    """Poll every ``interval`` while ``query`` runs, and once after its end.

    Returns the number of the last poll.
    """
    polls = monitor.start_polls(spark, poll, checkpoint, interval)
    try:
        _await(query)
    finally:
        polls.stop()
    if polls.exception() is not None:
        raise RuntimeError(f"polling failed: {polls.exception()}")
    last = 1 + max((progress["batchId"] for progress in polls.recentProgress), default=-1)
    poll(last)
    return last


def _live_poll(open_readings: Callable[[], DataFrame], sink: str, reports: Mapping) -> Callable[[int], None]:
    """A poll of the live rows, as of the table's latest reading."""

    def poll(tick: int) -> None:
        latest = latest_instant(open_readings())
        if latest is not None:
            monitor.run_tick(open_readings, reports, sink, tick, latest)

    return poll


def topic_json_ingest(
    spark: SparkSession, folder: str, landing: Landing | None = None, interval: str = monitor.MONITOR_INTERVAL
) -> DataFrame:
    """The plant-topic JSON ingest with quarantine; the readings it landed.

    While they land, a poll every ``interval`` reports the row count, all rows
    and the maximum per sensor of the live readings under
    ``<landing>/readings-polls``.
    """
    landing = landing or _landing(spark, "topic-json-ingest")
    query = start_topic_ingest(spark, folder, landing, "topic-json")
    table = lambda: read_complete(spark, landing.readings, READINGS)
    poll = _live_poll(table, f"{landing.readings}-polls", monitor.POLL_REPORTS)
    _await_polling(spark, query, poll, landing.checkpoint("topic-json-polls"), interval)
    return read_landed(spark, landing.readings, READINGS)


def sink_append(spark: SparkSession, folder: str, landing: Landing | None = None) -> DataFrame:
    """Stamped readings appended per micro-batch; the appended rows."""
    return _run_topic_ingest(spark, folder, "sink-append", "appender", landing)


def socket_feed_ingest(spark: SparkSession, folder: str, landing: Landing | None = None) -> DataFrame:
    """The line feed decoded, stamped and landed; the landed readings."""
    landing = landing or _landing(spark, "socket-ingest")
    lines = stream_table(spark, folder, "socket_lines", SOCKET_LINES)
    _await(ingest.start_feed_ingest(lines_feed(lines), landing, "socket", ingest.LINE_IDENTITY, once=True))
    return read_landed(spark, landing.readings, READINGS)


def all_feeds_ingest(spark: SparkSession, folder: str, landing: Landing | None = None) -> DataFrame:
    """Every topic and the line feed landed by one query; the landed readings."""
    landing = landing or _landing(spark, "all-feeds-ingest")
    messages = stream_table(spark, folder, "messages", MESSAGES)
    lines = stream_table(spark, folder, "socket_lines", SOCKET_LINES)
    feed = all_feeds(messages, lines, TOPIC_FORMATS)
    _await(ingest.start_feed_ingest(feed, landing, "all-feeds", ingest.FEED_IDENTITY, once=True))
    return read_landed(spark, landing.readings, READINGS)


def archive_ingest(
    spark: SparkSession,
    folder: str,
    landing: Landing | None = None,
    consumer: str = "archiver",
    topics: Iterable[str] = PLANT_TOPICS,
    interval: str = monitor.MONITOR_INTERVAL,
) -> DataFrame:
    """The durable archive consumer of the plant topics; the archive.

    Run again with the same landing folder and name, it adds what has arrived
    since to the same archive. While it runs, a poll every ``interval`` reports
    the live row count of the folder's readings table under
    ``<landing>/archive-polls``.
    """
    landing = landing or _landing(spark, "archive-ingest")
    query = ingest.start_archive_ingest(_source_topic(spark, folder, topics), landing, consumer, once=True)
    reports = {"count": monitor.POLL_REPORTS["count"]}
    poll = _live_poll(lambda: read_table(spark, folder, "readings"), f"{landing.archive}-polls", reports)
    _await_polling(spark, query, poll, landing.checkpoint(f"{consumer}-polls"), interval)
    return read_landed(spark, landing.archive, ARCHIVE)


def archive_runs(
    spark: SparkSession, folder: str, landing: Landing, consumer: str = "archiver", topics: Iterable[str] = PLANT_TOPICS
) -> DataFrame:
    """One run of a named archive consumer; the whole archive after it.

    ``run`` says which run added each row. A run adds only what is new.
    """
    messages = _source_topic(spark, folder, topics)
    _await(ingest.start_archive_ingest(messages, landing, consumer, once=True))
    return read_landed(spark, landing.archive, ARCHIVE_RUNS)


def monitored_ingest(
    spark: SparkSession,
    folder: str,
    landing: Landing | None = None,
    interval: str = monitor.MONITOR_INTERVAL,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Land every feed while the monitor polls the readings; its last report.

    The table is the folder's readings and all that has landed. Each report has
    the in-band count of each sensor and the table's row count. A poll opens
    the table once and both figures come from there, so they describe one
    state, made of whole micro-batches. Reports are kept under
    ``<landing>/readings-reports``.
    """
    landing = landing or _landing(spark, "monitored-ingest")
    options = {"max_files_per_trigger": max_files_per_trigger}
    messages = stream_table(spark, folder, "messages", MESSAGES, **options)
    lines = stream_table(spark, folder, "socket_lines", SOCKET_LINES, **options)
    feed = all_feeds(messages, lines, TOPIC_FORMATS)
    query = ingest.start_feed_ingest(feed, landing, "monitored", ingest.FEED_IDENTITY, once=True)
    reported = f"{landing.readings}-reports"

    def poll(tick: int) -> None:
        table = read_table(spark, folder, "readings").unionByName(read_complete(spark, landing.readings, READINGS))
        total = F.lit(table.count()).cast("long").alias("total")
        write_batch(band_count_by_sensor(table).select("sensor_id", "n", total), reported, tick)

    last = _await_polling(spark, query, poll, landing.checkpoint("monitor"), interval)
    return read_landed(spark, batch_folder(reported, last), MONITOR_REPORT).orderBy("sensor_id")


def envelope_upsert(spark: SparkSession, folder: str, landing: Landing | None = None) -> DataFrame:
    """Keep the readings current while envelopes stream in; the table.

    The newest envelope of a sensor and second replaces its stored readings.
    ``ingest.upserted_readings`` opens the table in between, up to date with
    every finished micro-batch.
    """
    landing = landing or _landing(spark, "envelope-upsert")
    _await(ingest.start_envelope_ingest(_source_topic(spark, folder, [ENVELOPE_TOPIC]), landing, "upserter", once=True))
    return ingest.upserted_readings(read_table(spark, folder, "readings"), landing)


def fan_out(
    spark: SparkSession, folder: str, topic: str = FAN_OUT_TOPIC, landing: Landing | None = None
) -> DataFrame:
    """One topic landed into both the readings table and the archive.

    Returns the routed rows: ``target`` is ``readings`` or ``archive``.
    """
    landing = landing or _landing(spark, "fan-out")
    _await(ingest.start_fan_out(_source_topic(spark, folder, [topic]), landing, "fan-out", once=True))
    readings = read_landed(spark, landing.readings, LANDED_READINGS).select(
        F.lit("readings").alias("target"),
        F.col("source_id").alias("message_id"),
        F.col("ts").alias("arrival_ts"),
        "sensor_id",
        "temp",
        F.lit(None).cast("string").alias("doc"),
    )
    documents = read_landed(spark, landing.archive, ARCHIVE).select(
        F.lit("archive").alias("target"),
        "message_id",
        "arrival_ts",
        F.lit(None).cast("bigint").alias("sensor_id"),
        F.lit(None).cast("float").alias("temp"),
        "doc",
    )
    return readings.unionByName(documents)


def envelope_ingest(spark: SparkSession, folder: str, landing: Landing | None = None) -> DataFrame:
    """Envelopes decoded, bucketed, keyed and enriched; the enriched events.

    The readings table with the envelope readings upserted is written as a
    new version beside them.
    """
    landing = landing or _landing(spark, "envelope-ingest")
    messages = _source_topic(spark, folder, [ENVELOPE_TOPIC])
    _await(ingest.start_envelope_ingest(messages, landing, "envelopes", once=True))
    upserted = ingest.upserted_readings(read_table(spark, folder, "readings"), landing)
    write_readings_version(upserted, f"{landing.readings}-upserted/version-{uuid.uuid4().hex[:12]}")
    return read_landed(spark, landing.events, ENRICHED_EVENTS)


def source_lines(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The line feed read as a stream and landed unchanged."""
    root = root or run_folder(spark, "source-lines")
    query = ingest.start_copy(
        _source_lines(spark, folder), f"{root}/lines", f"{root}/checkpoint", "lines", once=True
    )
    _await(query)
    return read_landed(spark, f"{root}/lines", LANDED_LINES)


def source_topic(
    spark: SparkSession,
    folder: str,
    topics: Iterable[str] = PLANT_TOPICS,
    consumer: str = "topics",
    root: str | None = None,
) -> DataFrame:
    """Messages of the named topics read as a stream and landed unchanged."""
    root = root or run_folder(spark, "source-topic")
    table = f"{root}/messages/{consumer}"
    stream = _source_topic(spark, folder, topics)
    _await(ingest.start_copy(stream, table, f"{root}/checkpoints/{consumer}", consumer, once=True))
    return read_landed(spark, table, MESSAGES)


def source_resume(
    spark: SparkSession,
    folder: str,
    topics: Iterable[str] = PLANT_TOPICS,
    consumer: str = "resumable",
    root: str | None = None,
) -> DataFrame:
    """A named consumer of the topics; everything it has landed so far.

    Run again with the same ``root`` and ``consumer`` it continues behind its
    last committed micro-batch.
    """
    return source_topic(spark, folder, topics, consumer, root or run_folder(spark, "source-resume"))


def _running(
    spark: SparkSession, folder: str, job: str, aggregate, schema: StructType, root: str | None
) -> DataFrame:
    root = root or run_folder(spark, job)
    query = aggregates.start_running_aggregate(
        stream_readings(spark, folder), aggregate, f"{root}/result", f"{root}/checkpoint", once=True
    )
    _await(query)
    return read_latest(spark, f"{root}/result", schema)


def stream_band_count_by_sensor(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Running in-band count per sensor, final state, by sensor."""
    result = _running(spark, folder, "stream-band-count", aggregates.band_count, BAND_COUNTS, root)
    return result.orderBy("sensor_id")


def stream_stats_by_sensor(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Running extremes and count per sensor, final state."""
    return _running(spark, folder, "stream-stats", aggregates.stats, SENSOR_STATS, root)


def stream_max_by_sensor(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Running highest temperature per sensor, final state."""
    return _running(spark, folder, "stream-max", aggregates.highest, SENSOR_MAXIMA, root)


def stream_count_rows(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Running row count of the readings stream, final state."""
    return _running(spark, folder, "stream-count", aggregates.row_count, ROW_COUNT, root)
