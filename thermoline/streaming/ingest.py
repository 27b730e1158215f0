"""Streaming ingest: decode, quarantine, stamp and land micro-batches.

Every pipeline is one Structured Streaming query whose ``foreachBatch``
handler decodes the batch once (cached), then writes each output from that
cache: stamped readings to the readings table, failing rows with their
reason to the quarantine, and the batch's decoded count to a batch-count
table. All writes are per-batch folders in overwrite mode (see
:mod:`thermoline.streaming.sinks`), so a batch replayed after a failure
replaces its earlier output and nothing is written twice.

Progress is kept in a checkpoint folder per consumer name. A consumer that
stops, even in the middle of a write, resumes after its last committed
batch; a consumer with another name starts from the beginning on its own.

Triggers: one micro-batch per second by default, or ``once=True`` to take
everything available in one run and stop (backfills and tests).
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from thermoline.operators.archive import archive_documents
from thermoline.operators.decoders import ENVELOPE, JSON, decode
from thermoline.operators.enrich import enrich_envelopes
from thermoline.operators.feeds import decode_feed, quarantine_rows
from thermoline.operators.keyed import upsert
from thermoline.operators.stamp import stamp_readings
from thermoline.sources.tables import HOUR, hour_of
from thermoline.schemas import ARCHIVE_RUNS, READINGS, UPSERT_LOG
from thermoline.streaming.sinks import batch_folder, is_complete, read_complete, read_landed, write_batch

log = logging.getLogger(__name__)

INGEST_INTERVAL = "1 second"

# Identity of a source row, from which its reading id is derived.
MESSAGE_IDENTITY = ("source_id", "ts")
LINE_IDENTITY = ("source_id",)
FEED_IDENTITY = ("source", "source_id", "ts")


@dataclass(frozen=True)
class Landing:
    """The tables an ingest job writes, and where consumers keep progress."""

    readings: str
    quarantine: str
    checkpoints: str
    archive: str
    batch_counts: str
    events: str
    upserts: str

    @classmethod
    def under(cls, root: str) -> "Landing":
        root = root.rstrip("/")
        return cls(
            readings=f"{root}/readings",
            quarantine=f"{root}/quarantine",
            checkpoints=f"{root}/checkpoints",
            archive=f"{root}/archive",
            batch_counts=f"{root}/batch_counts",
            events=f"{root}/events",
            upserts=f"{root}/upserts",
        )

    def checkpoint(self, consumer: str) -> str:
        return f"{self.checkpoints}/{consumer}"


def _start(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    once: bool,
    interval: str,
    name: str | None = None,
) -> StreamingQuery:
    writer: DataStreamWriter = stream.writeStream.foreachBatch(handler).option(
        "checkpointLocation", checkpoint
    )
    active = {q.name for q in stream.sparkSession.streams.active}
    if name and name not in active:
        writer = writer.queryName(name)
    if once:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def _record_count(batch: DataFrame, landing: Landing, batch_id: int, consumer: str, n: int) -> None:
    log.info("consumer %s batch %d: %d decoded", consumer, batch_id, n)
    counts = batch.sparkSession.createDataFrame(
        [(batch_id, n)], "batch_id bigint, decoded bigint"
    ).withColumnRenamed("batch_id", "batch")
    write_batch(counts, landing.batch_counts, batch_id, consumer)


Transform = Callable[[DataFrame], DataFrame]


def land_readings(
    decoded_feed: DataFrame,
    landing: Landing,
    batch_id: int,
    consumer: str,
    identity: Sequence[str],
    transform: Transform | None = None,
) -> int:
    """Write the stamped readings and the quarantine of one decoded batch.

    Landed readings carry ``source`` and ``source_id`` after the four
    reading columns, as lineage, and sit in ``hour=<n>`` folders inside the
    batch folder so that live reads prune by hour. ``transform``, when given, is applied to
    the stamped readings before they are written (for example to drop a
    retired sensor or convert units); it must keep those columns. Returns
    the number of readings written.

    A replayed batch whose readings are complete keeps them as they are: they
    would come out the same, and reports must not see them vanish meanwhile.
    """
    write_batch(quarantine_rows(decoded_feed), landing.quarantine, batch_id, consumer)
    spark, folder = decoded_feed.sparkSession, batch_folder(landing.readings, batch_id, consumer)
    if is_complete(spark, folder):
        return spark.read.schema(READINGS).parquet(folder).count()
    good = decoded_feed.where(F.col("reason").isNull())
    readings = stamp_readings(good, ts="ts", identity=identity, extra=("source", "source_id"))
    if transform is not None:
        readings = readings.transform(transform)
    seen = Observation(f"landed-{consumer}-{batch_id}")
    laid_out = readings.withColumn(HOUR, hour_of(F.col("ts"))).observe(seen, F.count(F.lit(1)).alias("n"))
    write_batch(laid_out, landing.readings, batch_id, consumer, partition_by=HOUR)
    return seen.get["n"]


def start_feed_ingest(
    feed: DataFrame,
    landing: Landing,
    consumer: str,
    identity: Sequence[str] = FEED_IDENTITY,
    once: bool = False,
    interval: str = INGEST_INTERVAL,
    transform: Transform | None = None,
) -> StreamingQuery:
    """Land a feed-shaped stream (``source, source_id, ts, text, fmt``).

    Each row is decoded by its own format, so one query can land several
    feeds (see :func:`thermoline.operators.feeds.all_feeds`). ``transform``
    is the caller's own step on the stamped readings (see
    :func:`land_readings`).
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded_batch = decode_feed(batch).persist()
        try:
            n = land_readings(decoded_batch, landing, batch_id, consumer, identity, transform)
            _record_count(batch, landing, batch_id, consumer, n)
        finally:
            decoded_batch.unpersist()

    return _start(feed, handle, landing.checkpoint(consumer), once, interval, consumer)


def start_archive_ingest(
    messages: DataFrame,
    landing: Landing,
    consumer: str,
    once: bool = False,
    interval: str = INGEST_INTERVAL,
) -> StreamingQuery:
    """Archive every JSON object of a message stream and count decodable readings.

    Each start of a consumer that finds something new is a run of its own;
    its number is stored with the rows it archives.
    """
    spark = messages.sparkSession
    earlier = read_landed(spark, f"{landing.archive}/consumer={consumer}", ARCHIVE_RUNS)
    run = 1 + (earlier.agg(F.max("run")).first()[0] or 0)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            documents = archive_documents(batch).withColumn("run", F.lit(run))
            write_batch(documents, landing.archive, batch_id, consumer)
            n = decode(batch, JSON).where(F.col("reason").isNull()).count()
            _record_count(batch, landing, batch_id, consumer, n)
        finally:
            batch.unpersist()

    return _start(messages, handle, landing.checkpoint(consumer), once, interval, consumer)


def start_fan_out(
    messages: DataFrame,
    landing: Landing,
    consumer: str,
    once: bool = False,
    interval: str = INGEST_INTERVAL,
) -> StreamingQuery:
    """One pass over a JSON topic feeding both the readings table and the archive.

    The micro-batch is read once and decoded once, and both are cached.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            feed = batch.select(
                F.col("topic").alias("source"),
                F.col("message_id").alias("source_id"),
                F.col("arrival_ts").alias("ts"),
                F.col("payload").alias("text"),
                F.lit(JSON).alias("fmt"),
            )
            decoded_batch = decode_feed(feed).persist()
            try:
                n = land_readings(decoded_batch, landing, batch_id, consumer, MESSAGE_IDENTITY)
            finally:
                decoded_batch.unpersist()
            write_batch(archive_documents(batch), landing.archive, batch_id, consumer)
            _record_count(batch, landing, batch_id, consumer, n)
        finally:
            batch.unpersist()

    return _start(messages, handle, landing.checkpoint(consumer), once, interval, consumer)


def start_envelope_ingest(
    messages: DataFrame,
    landing: Landing,
    consumer: str,
    once: bool = False,
    interval: str = INGEST_INTERVAL,
) -> StreamingQuery:
    """Decode, bucket, key and enrich envelopes; log new readings for upsert.

    Per batch: the enriched events go to ``landing.events``, failing rows to
    the quarantine, the stamped readings with ``seq`` (the message id) to
    the upsert log ``landing.upserts``, and the decoded count to the batch
    counts. The upserted readings table is the
    base table with the log applied by
    :func:`thermoline.operators.keyed.upsert`: writes stay proportional to
    the batch, and the newest message wins whatever the batch boundaries.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded_batch = decode(batch, ENVELOPE).persist()
        try:
            good = decoded_batch.where(F.col("reason").isNull()).drop("reason")
            events = enrich_envelopes(good).select(
                "message_id", "arrival_ts", "sensor_id", "temp", "event_topic", "event_ms",
                "bucket_ms", "bucket_end_ms", "record_key", "group_key", "doc",
            )
            seen = Observation(f"enriched-{consumer}-{batch_id}")
            counted = events.observe(seen, F.count(F.lit(1)).alias("n"))
            write_batch(counted, landing.events, batch_id, consumer)
            rejects = decoded_batch.where(F.col("reason").isNotNull()).select(
                F.col("topic").alias("source"),
                F.col("message_id").alias("source_id"),
                "payload",
                "reason",
            )
            write_batch(rejects, landing.quarantine, batch_id, consumer)
            stamped = stamp_readings(
                good.withColumn("seq", F.col("message_id")), extra=("seq",)
            )
            write_batch(stamped, landing.upserts, batch_id, consumer)
            _record_count(batch, landing, batch_id, consumer, seen.get["n"])
        finally:
            decoded_batch.unpersist()

    return _start(messages, handle, landing.checkpoint(consumer), once, interval, consumer)


def upserted_readings(existing: DataFrame, landing: Landing) -> DataFrame:
    """The readings table as the envelopes taken in so far leave it.

    The log keeps the message id of each row, so the newest message of a
    sensor and second wins however late an older one is read. A micro-batch
    counts from the moment that its log is complete; opened again, the table
    is up to date without having been rewritten.
    """
    log = read_complete(existing.sparkSession, landing.upserts, UPSERT_LOG)
    return upsert(existing, log, seq="seq")


def start_copy(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    consumer: str,
    once: bool = False,
    interval: str = INGEST_INTERVAL,
) -> StreamingQuery:
    """Land a stream unchanged, one idempotent folder per micro-batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id, consumer)

    return _start(stream, handle, checkpoint, once, interval, consumer)
