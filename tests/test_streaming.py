"""Streaming pipelines: the stream equals the batch job however the input is
split, a restart resumes without loss, and a micro-batch replayed after a
failure mid-write adds nothing twice."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import folder_of
from thermoline.operators import feeds
from thermoline.operators.decoders import JSON
from thermoline.plans import jobs
from thermoline.plans import streams as stream_jobs
from thermoline.schemas import MESSAGES, READINGS
from thermoline.sources.streams import PLANT_TOPICS, source_topic, stream_readings
from thermoline.sources.tables import read_table
from thermoline.streaming import aggregates, ingest, monitor
from thermoline.streaming.ingest import Landing
from thermoline.streaming.sinks import read_landed, read_latest

JSON_TOPICS = {t: JSON for t in PLANT_TOPICS}


def _stage(src_folder: str, table: str, dest: Path, parts: int, upto: int | None = None) -> None:
    """Split a table into ``parts`` files ``<table>-<i>.parquet`` with rising mtimes."""
    frame = pq.read_table(f"{src_folder}/{table}.parquet")
    dest.mkdir(parents=True, exist_ok=True)
    size = math.ceil(frame.num_rows / parts)
    for i in range(parts if upto is None else upto):
        path = dest / f"{table}-{i}.parquet"
        if not path.exists():
            pq.write_table(frame.slice(i * size, size), path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _norm(df, cols):
    rows = df.select(*cols).collect()
    return Counter(tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in rows)


def _topic_ingest(spark, staged: Path, landing: Landing, consumer: str):
    feed = feeds.messages_feed(
        source_topic(spark, str(staged), PLANT_TOPICS, max_files_per_trigger=1), JSON_TOPICS
    )
    query = ingest.start_feed_ingest(feed, landing, consumer, ingest.MESSAGE_IDENTITY, once=True)
    query.awaitTermination()
    assert query.exception() is None


@pytest.fixture
def small(data_root):
    return folder_of(data_root, "odd")


def test_topic_ingest_equals_batch(spark, small, tmp_path):
    staged = tmp_path / "in"
    _stage(small, "messages", staged, parts=3)
    landing = Landing.under(str(tmp_path / "out"))
    _topic_ingest(spark, staged, landing, "c1")
    landed = read_landed(spark, landing.readings, READINGS)
    assert _norm(landed, READINGS.fieldNames()) == _norm(
        jobs.stamp_readings(spark, small), READINGS.fieldNames()
    )
    counts = spark.read.parquet(landing.batch_counts).orderBy("batch").collect()
    assert [r.batch for r in counts] == [0, 1, 2]
    assert sum(r.decoded for r in counts) == landed.count()
    quarantine = spark.read.parquet(landing.quarantine)
    expected = jobs.reject_counts(spark, small).where(F.col("source").startswith("plant"))
    assert quarantine.count() == expected.agg(F.sum("n")).first()[0]


def test_restart_and_replay_add_nothing_twice(spark, small, tmp_path):
    staged = tmp_path / "in"
    landing = Landing.under(str(tmp_path / "out"))
    _stage(small, "messages", staged, parts=3, upto=2)
    _topic_ingest(spark, staged, landing, "c1")
    _stage(small, "messages", staged, parts=3)
    # Simulate a failure after the last batch wrote its files but before it
    # committed: drop its commit record so the restart runs it again.
    commits = sorted(Path(landing.checkpoint("c1"), "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    commits[-1].unlink()
    sidecar = commits[-1].with_name(f".{commits[-1].name}.crc")
    if sidecar.exists():
        sidecar.unlink()
    _topic_ingest(spark, staged, landing, "c1")
    landed = read_landed(spark, landing.readings, READINGS)
    assert _norm(landed, READINGS.fieldNames()) == _norm(
        jobs.stamp_readings(spark, small), READINGS.fieldNames()
    )
    # Another consumer starts from the beginning on its own.
    _topic_ingest(spark, staged, landing, "c2")
    assert read_landed(spark, landing.readings, READINGS).count() == 2 * landed.count()


def test_all_feeds_in_one_query(spark, small, tmp_path):
    staged = tmp_path / "in"
    _stage(small, "messages", staged, parts=2)
    _stage(small, "socket_lines", staged, parts=2)
    from thermoline.sources.streams import stream_table
    from thermoline.schemas import SOCKET_LINES

    feed = feeds.all_feeds(
        stream_table(spark, str(staged), "messages", MESSAGES, max_files_per_trigger=1),
        stream_table(spark, str(staged), "socket_lines", SOCKET_LINES, max_files_per_trigger=1),
    )
    landing = Landing.under(str(tmp_path / "out"))
    query = ingest.start_feed_ingest(feed, landing, "all", ingest.FEED_IDENTITY, once=True)
    query.awaitTermination()
    landed = read_landed(spark, landing.readings, READINGS)
    merged = jobs.merge_feeds(spark, small)
    assert landed.count() == merged.count()
    assert _norm(landed, ["sensor_id", "temp", "ts"]) == _norm(merged, ["sensor_id", "temp", "ts"])
    assert landed.select("uuid").distinct().count() == merged.select(
        "source", "source_id", "ts"
    ).distinct().count()


@pytest.mark.parametrize(
    "aggregate,batch",
    [
        (aggregates.band_count, jobs.band_count_by_sensor),
        (aggregates.stats, jobs.stats_by_sensor),
        (aggregates.highest, jobs.max_by_sensor),
        (aggregates.row_count, jobs.count_rows),
    ],
)
def test_running_aggregate_resumes(spark, small, tmp_path, aggregate, batch):
    staged = tmp_path / "in"
    sink, checkpoint = str(tmp_path / "result"), str(tmp_path / "checkpoint")
    expected = batch(spark, small)

    def run():
        q = aggregates.start_running_aggregate(
            stream_readings(spark, str(staged), max_files_per_trigger=1), aggregate, sink, checkpoint, once=True
        )
        q.awaitTermination()

    _stage(small, "readings", staged, parts=3, upto=2)
    run()
    _stage(small, "readings", staged, parts=3)
    run()
    result = read_latest(spark, sink, expected.schema)
    assert _norm(result, expected.columns) == _norm(expected, expected.columns)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_registered_stream_jobs_equal_batch_jobs(spark, data_root, scale):
    folder = folder_of(data_root, scale)
    cols = READINGS.fieldNames()
    assert _norm(stream_jobs.stream_ingest(spark, folder), cols) == _norm(jobs.stamp_readings(spark, folder), cols)
    lines = stream_jobs.socket_feed_ingest(spark, folder)
    assert _norm(lines, ["sensor_id", "temp"]) == _norm(jobs.decode_space(spark, folder), ["sensor_id", "temp"])
    docs = ["message_id", "topic", "arrival_ts", "doc"]
    assert _norm(stream_jobs.archive_ingest(spark, folder), docs) == _norm(jobs.sink_archive(spark, folder), docs)
    events = stream_jobs.envelope_ingest(spark, folder)
    assert _norm(events, ["message_id", "doc"]) == _norm(jobs.enrich_json(spark, folder), ["message_id", "doc"])
    routed = stream_jobs.fan_out(spark, folder)
    plant2 = jobs.decode_json(spark, folder).where(F.col("topic") == "plant2/temp")
    assert _norm(routed.where("target = 'readings'"), ["message_id", "sensor_id", "temp"]) == _norm(
        plant2, ["message_id", "sensor_id", "temp"]
    )
    assert routed.where("target = 'archive'").count() == jobs.sink_archive(spark, folder).where(
        F.col("topic") == "plant2/temp"
    ).count()
    source = stream_jobs.source_lines(spark, folder)
    table = read_table(spark, folder, "socket_lines").withColumnRenamed("line", "value")
    assert _norm(source, ["line_id", "value"]) == _norm(table, ["line_id", "value"])
    topics = stream_jobs.source_topic(spark, folder)
    assert topics.count() == read_table(spark, folder, "messages").where(F.col("topic").isin(*PLANT_TOPICS)).count()


def test_monitor_tick_with_injected_clock(spark, small, tmp_path):
    readings = read_table(spark, small, "readings")
    latest = readings.agg(F.max(F.unix_micros("ts"))).first()[0]
    sink = str(tmp_path / "reports")
    monitor.run_tick(lambda: read_table(spark, small, "readings"), monitor.POLL_REPORTS, sink, 0, latest)
    count = spark.read.parquet(f"{sink}/count").first().n
    assert count == jobs.live_count(spark, small).first().n
    maxima = spark.read.parquet(f"{sink}/max_by_sensor").drop("batch_id", "as_of")
    assert _norm(maxima, ["sensor_id", "max_temp"]) == _norm(
        jobs.live_max_by_sensor(spark, small), ["sensor_id", "max_temp"]
    )


def test_monitor_keeps_reporting_while_idle(spark, small, tmp_path):
    ticks = iter(range(10**9))
    base = 1_772_438_400_000_000

    def clock():
        return base + next(ticks) * 4_000_000

    query = monitor.start_monitor(
        spark,
        lambda: read_table(spark, small, "readings"),
        str(tmp_path / "reports"),
        str(tmp_path / "checkpoint"),
        interval="1 second",
        clock=clock,
    )
    try:
        import time

        deadline = time.time() + 60
        while time.time() < deadline and len(list((tmp_path / "reports" / "band_count_by_sensor").glob("batch_id=*"))) < 2:
            time.sleep(0.5)
    finally:
        query.stop()
    assert len(list((tmp_path / "reports" / "band_count_by_sensor").glob("batch_id=*"))) >= 2


def test_compaction_keeps_every_landed_row(spark, small, tmp_path):
    from thermoline.streaming.sinks import compact_readings

    staged = tmp_path / "in"
    _stage(small, "messages", staged, parts=3)
    landing = Landing.under(str(tmp_path / "out"))
    _topic_ingest(spark, staged, landing, "c1")
    compacted = compact_readings(spark, landing.readings, str(tmp_path / "compacted"))
    cols = READINGS.fieldNames()
    assert _norm(compacted, cols) == _norm(read_landed(spark, landing.readings, READINGS), cols)
    assert "hour" in compacted.columns


def test_caller_transform_runs_before_landing(spark, small, tmp_path):
    staged = tmp_path / "in"
    _stage(small, "messages", staged, parts=1)
    landing = Landing.under(str(tmp_path / "out"))
    feed = feeds.messages_feed(source_topic(spark, str(staged), PLANT_TOPICS), JSON_TOPICS)
    query = ingest.start_feed_ingest(
        feed, landing, "hot-only", ingest.MESSAGE_IDENTITY, once=True,
        transform=lambda df: df.where(F.col("sensor_id") == 777),
    )
    query.awaitTermination()
    landed = read_landed(spark, landing.readings, READINGS)
    expected = jobs.stamp_readings(spark, small).where(F.col("sensor_id") == 777)
    assert landed.count() == expected.count() > 0
    counts = spark.read.parquet(landing.batch_counts).agg(F.sum("decoded")).first()[0]
    assert counts == landed.count()


def test_named_consumer_resumes_without_loss_or_repeats(spark, small, tmp_path):
    staged = tmp_path / "in"
    table, checkpoints = str(tmp_path / "copy"), tmp_path / "checkpoints"

    def consume(name):
        stream = source_topic(spark, str(staged), PLANT_TOPICS, max_files_per_trigger=1)
        q = ingest.start_copy(stream, table, str(checkpoints / name), name, once=True)
        q.awaitTermination()
        assert q.exception() is None

    _stage(small, "messages", staged, parts=3, upto=1)
    consume("alpha")
    _stage(small, "messages", staged, parts=3)
    # Undo the commit of the latest batch, as if the consumer stopped mid-write.
    consume("alpha")
    commits = sorted((checkpoints / "alpha" / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    commits[-1].unlink()
    sidecar = commits[-1].with_name(f".{commits[-1].name}.crc")
    if sidecar.exists():
        sidecar.unlink()
    consume("alpha")
    cols = MESSAGES.fieldNames()
    alpha = spark.read.parquet(f"{table}/consumer=alpha")
    expected = read_table(spark, small, "messages").where(F.col("topic").isin(*PLANT_TOPICS))
    assert _norm(alpha, cols) == _norm(expected, cols)
    consume("beta")
    beta = spark.read.parquet(f"{table}/consumer=beta")
    assert _norm(beta, cols) == _norm(expected, cols)


def test_landed_readings_prune_by_hour(spark, small, tmp_path):
    from thermoline.operators.retention import live_readings
    from thermoline.sources.tables import read_readings

    staged = tmp_path / "in"
    _stage(small, "messages", staged, parts=2)
    landing = Landing.under(str(tmp_path / "out"))
    _topic_ingest(spark, staged, landing, "c1")
    landed = read_readings(spark, landing.readings)
    assert "hour" in landed.columns
    as_of = landed.agg(F.max(F.unix_micros("ts"))).first()[0]
    live = live_readings(landed, as_of)
    assert "PartitionFilters" in live._jdf.queryExecution().executedPlan().toString()
    cols = READINGS.fieldNames()
    assert _norm(live, cols) == _norm(live_readings(read_landed(spark, landing.readings, READINGS), as_of), cols)


def test_empty_input_lands_an_empty_table(spark, tmp_path):
    staged = tmp_path / "in"
    staged.mkdir()
    landing = Landing.under(str(tmp_path / "out"))
    _topic_ingest(spark, staged, landing, "idle")
    assert read_landed(spark, landing.readings, READINGS).count() == 0


def test_running_aggregate_over_nothing_is_empty(spark, tmp_path):
    staged = tmp_path / "in"
    staged.mkdir()
    sink, checkpoint = str(tmp_path / "result"), str(tmp_path / "checkpoint")
    q = aggregates.start_running_aggregate(
        stream_readings(spark, str(staged)), aggregates.band_count, sink, checkpoint, once=True
    )
    q.awaitTermination()
    from thermoline.schemas import BAND_COUNTS

    assert read_latest(spark, sink, BAND_COUNTS).count() == 0


def test_envelope_batches_are_counted(spark, small, tmp_path):
    staged = tmp_path / "in"
    _stage(small, "messages", staged, parts=2)
    landing = Landing.under(str(tmp_path / "out"))
    stream = source_topic(spark, str(staged), ["edge/envelope"], max_files_per_trigger=1)
    query = ingest.start_envelope_ingest(stream, landing, "envelopes", once=True)
    query.awaitTermination()
    counts = spark.read.parquet(landing.batch_counts)
    assert counts.count() == 2
    assert counts.agg(F.sum("decoded")).first()[0] == jobs.decode_envelope(spark, small).count()


def test_files_of_one_two_three_with_a_failure_after_the_second(spark, tmp_path):
    staged = tmp_path / "in"
    staged.mkdir()
    base = datetime(2026, 3, 2, 8, 0, tzinfo=timezone.utc)

    def land(index, count, first_id):
        # Made-up plant messages for the test.
        ids = list(range(first_id, first_id + count))
        table = pa.table({
            "message_id": pa.array(ids, pa.int64()),
            "topic": pa.array(["plant1/temp"] * count),
            "arrival_ts": pa.array([base.replace(second=i) for i in ids], pa.timestamp("us", tz="UTC")),
            "payload": pa.array([f'{{"device_id":{i},"temperature":{70 + i}}}' for i in ids]),
        })
        path = staged / f"messages-{index}.parquet"
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + index, 1_700_000_000 + index))

    landing = Landing.under(str(tmp_path / "out"))
    land(0, 1, 1)
    land(1, 2, 2)
    _topic_ingest(spark, staged, landing, "c")
    # The second batch wrote its output, then the job failed before committing it.
    commits = sorted(Path(landing.checkpoint("c"), "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    commits[-1].unlink()
    sidecar = commits[-1].with_name(f".{commits[-1].name}.crc")
    if sidecar.exists():
        sidecar.unlink()
    land(2, 3, 4)
    _topic_ingest(spark, staged, landing, "c")
    landed = read_landed(spark, landing.readings, READINGS)
    assert landed.count() == 6
    assert sorted(r.sensor_id for r in landed.collect()) == [1, 2, 3, 4, 5, 6]
    counts = spark.read.parquet(landing.batch_counts).orderBy("batch").collect()
    assert [r.decoded for r in counts] == [1, 2, 3]


def test_jobs_run_again_take_up_only_what_is_new(spark, small, tmp_path):
    staged = tmp_path / "in"
    _stage(small, "messages", staged, parts=3, upto=2)
    root, landing = str(tmp_path / "copies"), Landing.under(str(tmp_path / "landing"))

    def counts():
        copied = stream_jobs.source_resume(spark, str(staged), root=root).count()
        return copied, stream_jobs.stream_ingest(spark, str(staged), landing).count()

    before = counts()
    assert counts() == before
    commits = len(list(Path(landing.checkpoint("plant-json"), "commits").glob("[0-9]*")))
    _stage(small, "messages", staged, parts=3)
    after = counts()
    assert after[0] == read_table(spark, str(small), "messages").where(F.col("topic").isin(*PLANT_TOPICS)).count()
    assert after[1] == jobs.decode_json(spark, str(small)).count() > before[1]
    assert len(list(Path(landing.checkpoint("plant-json"), "commits").glob("[0-9]*"))) == commits + 1


def test_batch_and_stream_read_the_same_files(spark, tmp_path):
    # Made-up readings: a base file, and one that landed beside it later.
    rows = spark.range(5).selectExpr(
        "id AS sensor_id", "timestamp_micros(id) AS ts", "string(id) AS uuid", "float(80) AS temp"
    )
    pq.write_table(rows.select(*READINGS.names).toArrow(), tmp_path / "readings.parquet")
    assert jobs.count_rows(spark, str(tmp_path)).first()[0] == 5
    pq.write_table(rows.select(*READINGS.names).toArrow(), tmp_path / "readings-2.parquet")
    assert jobs.scan_table(spark, str(tmp_path)).count() == 10
    assert jobs.count_rows(spark, str(tmp_path)).first()[0] == 10
    assert stream_jobs.stream_count_rows(spark, str(tmp_path)).first()[0] == 10
