"""Tables that grow while others read them: consistent polls, upserts that
survive late messages, and archives that are added to."""

from __future__ import annotations

import json
import os
import random
import subprocess
import sys
from collections import Counter
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import reference_decoder
from tests.conftest import folder_of
from tests.test_streaming import _norm, _stage
from thermoline.plans import jobs, streams
from thermoline.plans.sql import run_sql
from thermoline.schemas import ARCHIVE, MESSAGES, READINGS
from thermoline.sources.streams import source_topic
from thermoline.sources.tables import read_readings, read_table, write_readings_version
from thermoline.streaming import ingest
from thermoline.streaming.ingest import Landing
from thermoline.streaming.sinks import read_complete

START = datetime(2026, 3, 2, 8, tzinfo=timezone.utc)


@pytest.fixture
def small(data_root):
    return folder_of(data_root, "odd")


def test_reports_describe_whole_batches_and_never_fall(spark, small, tmp_path):
    staged = tmp_path / "in"
    for name in ("messages", "socket_lines"):
        _stage(small, name, staged, parts=4)
    _stage(small, "readings", staged, parts=1)
    landing = Landing.under(str(tmp_path / "out"))
    result = streams.monitored_ingest(spark, str(staged), landing, interval="100 milliseconds", max_files_per_trigger=1)
    stored = read_table(spark, small, "readings")
    everything = stored.select("sensor_id", "temp").unionByName(jobs.merge_feeds(spark, small).select("sensor_id", "temp"))
    rows = everything.collect()
    expected = Counter(r.sensor_id for r in rows if 70 < r.temp < 100)
    assert [(r.sensor_id, r.n, r.total) for r in result.collect()] == [(s, n, len(rows)) for s, n in sorted(expected.items())]
    batches = [r.decoded for r in spark.read.parquet(landing.batch_counts).orderBy("batch").collect()]
    states = {stored.count() + sum(batches[:i]) for i in range(len(batches) + 1)}
    reports: dict[int, dict[int, int]] = {}
    totals: dict[int, set[int]] = {}
    for r in spark.read.parquet(f"{landing.readings}-reports").collect():
        reports.setdefault(r.batch_id, {})[r.sensor_id] = r.n
        totals.setdefault(r.batch_id, set()).add(r.total)
    assert len(reports) > 1 and all(len(total) == 1 and total <= states for total in totals.values())
    ordered = sorted(reports)
    for earlier, later in zip(ordered, ordered[1:]):
        assert max(totals[earlier]) <= max(totals[later])
        assert all(n <= reports[later][sensor] for sensor, n in reports[earlier].items())


def _land(folder: Path, index: int, rows: list[tuple]) -> None:
    """Made-up messages (id, second, payload, topic) as one file of the log."""
    folder.mkdir(exist_ok=True)
    table = pa.table({
        "message_id": pa.array([r[0] for r in rows], pa.int64()),
        "topic": pa.array([r[3] for r in rows]),
        "arrival_ts": pa.array([START + timedelta(seconds=r[1]) for r in rows], pa.timestamp("us", tz="UTC")),
        "payload": pa.array([r[2] for r in rows]),
    })
    path = folder / f"messages-{index}.parquet"
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + index, 1_700_000_000 + index))


def test_a_late_older_envelope_replaces_nothing(spark, tmp_path):
    rng = random.Random(4)
    envelope = lambda sensor, temp: f'1|{{"device_id":{sensor},"topic":"t","temperature":{temp}}}'
    sent = [(i, rng.randint(0, 9), envelope(rng.choice([777, 1, 2]), i), "edge/envelope") for i in range(60)]
    sent += [(100, 3, "1|{broken", "edge/envelope"), *sent[:3]]
    rng.shuffle(sent)
    existing = [(sensor, START + timedelta(seconds=s, milliseconds=5), f"{sensor}-{s}-{copy}", 0.0)
                for sensor in (777, 1, 3) for s in range(12) for copy in "ab"]
    stored = spark.createDataFrame(existing, READINGS)
    landing = Landing.under(str(tmp_path / "out"))
    for index in range(4):
        _land(tmp_path / "in", index, sent[index::4])
        stream = source_topic(spark, str(tmp_path / "in"), ["edge/envelope"])
        ingest.start_envelope_ingest(stream, landing, "c", once=True).awaitTermination()
        newest: dict[tuple, int] = {}
        for part in range(index + 1):
            for message_id, second, payload, _ in sent[part::4]:
                if "broken" not in payload:
                    key = (json.loads(payload.split("|")[1])["device_id"], second)
                    newest[key] = max(newest.get(key, -1), message_id)
        expected = Counter((s, t, 0.0) for s, ts, _, _ in existing if (s, t := int((ts - START).total_seconds())) not in newest)
        expected += Counter((sensor, second, float(message_id)) for (sensor, second), message_id in newest.items())
        second = F.floor(F.unix_seconds("ts") - int(START.timestamp())).alias("second")
        table = ingest.upserted_readings(stored, landing).select("sensor_id", second, "temp")
        assert Counter(map(tuple, table.collect())) == expected
    assert spark.read.parquet(landing.quarantine).select("source_id").distinct().collect()[0][0] == 100


def test_archive_runs_add_only_what_is_new(spark, small, tmp_path):
    staged, landing = tmp_path / "in", Landing.under(str(tmp_path / "out"))
    columns = [*ARCHIVE.fieldNames(), "run"]
    _stage(small, "messages", staged, parts=2, upto=1)
    first = _norm(streams.archive_runs(spark, str(staged), landing), columns)
    _stage(small, "messages", staged, parts=2)
    both = _norm(streams.archive_runs(spark, str(staged), landing), columns)
    assert {row[-1] for row in first} == {1} and {row[-1] for row in both} == {1, 2}
    assert first == Counter({row: n for row, n in both.items() if row[-1] == 1})
    assert _norm(streams.archive_runs(spark, str(staged), landing), columns) == both
    whole = _norm(jobs.sink_archive(spark, small), ARCHIVE.fieldNames())
    assert sum(both.values()) == sum(whole.values())
    assert Counter(row[:-1] for row in both.elements()) == whole
    other = streams.archive_runs(spark, str(staged), landing, consumer="other")
    assert other.count() == 2 * sum(whole.values())


def test_archive_table_is_appended_to(spark, small, tmp_path):
    table = str(tmp_path / "archive")
    once = jobs.sink_archive(spark, small, table).count()
    assert jobs.sink_archive(spark, small, table).count() == 2 * once > 0


def test_compacted_hours_are_in_order(spark, small):
    compacted = jobs.compact_readings(spark, small)
    previous = {}
    for path in sorted(compacted.inputFiles()):
        hour = path.split("hour=")[1].split("/")[0]
        for row in spark.read.parquet(path).select("sensor_id", "ts").collect():
            assert previous.get(hour, row) <= row
            previous[hour] = row


def test_live_reports_read_only_the_hours_they_need(spark, small, tmp_path):
    write_readings_version(read_table(spark, small, "readings"), f"{tmp_path}/readings.parquet")
    live = jobs.live_count_by_sensor(spark, str(tmp_path))
    plan = live._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(hour" in plan
    assert _norm(live, ["sensor_id", "n"]) == _norm(jobs.live_count_by_sensor(spark, small), ["sensor_id", "n"])


def test_a_version_is_written_in_one_pass(spark, small, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def count(rows):
        for batch in rows:
            seen.add(len(batch))
            yield batch

    readings = read_table(spark, small, "readings")
    write_readings_version(readings.mapInArrow(count, READINGS), str(tmp_path / "version"))
    assert seen.value == readings.count() == read_readings(spark, str(tmp_path / "version")).count()


def test_polls_see_no_unfinished_batch(spark, tmp_path):
    table = tmp_path / "table" / "consumer=c"
    rows = spark.createDataFrame([(1, START, "a", 1.0)], READINGS)
    for batch in (0, 1):
        rows.write.parquet(str(table / f"batch_id={batch}"))
    (table / "batch_id=1" / "_SUCCESS").unlink()
    assert read_complete(spark, str(tmp_path / "table"), READINGS).count() == 1
    assert read_complete(spark, str(tmp_path / "none"), READINGS).count() == 0


def test_counts_per_batch_equal_an_independent_decoder(spark, small):
    expected = Counter()
    for row in read_table(spark, small, "messages").where(F.col("topic").startswith("plant")).collect():
        if reference_decoder.decode("json", row.payload)[0] is None:
            expected[row.arrival_ts.replace(microsecond=0)] += 1
    assert {r.window_start: r.n for r in jobs.count_per_batch(spark, small).collect()} == expected


def test_a_quoted_nan_inside_a_string_is_no_number(spark):
    # Made-up payloads: a bare token, a string, and a string with quotes of its own.
    bodies = ["NaN", '"NaN"', '"\\"NaN\\""', "'\"NaN\"'", "-Infinity"]
    rows = [(i, "plant1/temp", START, f'{{"device_id":1,"note":"x","temperature":{body}}}') for i, body in enumerate(bodies)]
    from thermoline.operators.decoders import JSON, decode

    reasons = {r.message_id: r.reason for r in decode(spark.createDataFrame(rows, MESSAGES), JSON).collect()}
    assert reasons == {0: None, 1: None, 2: "bad_number", 3: "bad_number", 4: None}


def test_sql_leaves_the_callers_views_alone(spark):
    spark.range(3).createOrReplaceTempView("readings")
    assert run_sql(spark, "SELECT count(*) AS n FROM readings", {"readings": spark.range(5)}).first().n == 5
    assert spark.table("readings").count() == 3
    spark.catalog.dropTempView("readings")


def test_jobs_write_without_a_checkpoint_setting(tmp_path):
    code = (
        "from thermoline.session import build_session, shared_root\n"
        "spark = build_session('local[1]')\n"
        "root = shared_root(spark)\n"
        "assert root and shared_root(spark) == root\n"
    )
    # An empty configuration folder, so that no default names the folder.
    environment = {**os.environ, "SPARK_CONF_DIR": str(tmp_path), "PYSPARK_SUBMIT_ARGS": "pyspark-shell"}
    subprocess.run([sys.executable, "-c", code], check=True, env=environment, cwd=Path(__file__).parent.parent, timeout=120)
