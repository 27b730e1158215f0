"""Decoders: hand-built edge vectors, and whole-table agreement with the
plain-Python reference decoder on clean and odd data."""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests import reference_decoder as ref
from tests.conftest import folder_of
from thermoline.operators import decoders, feeds
from thermoline.operators.archive import archive_documents
from thermoline.plans import jobs
from thermoline.sources.tables import read_table

TOPIC_FORMATS = decoders.TOPIC_FORMATS

# Payloads below are made up for the test; several are deliberately malformed.
VECTORS = [
    ("space", "17 72.0", 17, 72.0),
    ("space", "17 72.0 extra", 17, 72.0),
    ("space", "+017 1e2", 17, 100.0),
    ("space", "17 72\r", 17, 72.0),
    ("space", "17  72.0", "bad_number"),
    ("space", "17.0 72.0", "bad_number"),
    ("space", " 17 72", "bad_number"),
    ("space", "2147483648 1", "bad_number"),
    ("space", "-2147483648 1", -2147483648, 1.0),
    ("space", "17 ", "bad_number"),
    ("space", "17", "missing_delimiter"),
    ("space", "", "missing_delimiter"),
    ("space", "17 inf", "bad_number"),
    ("space", "17 0x1p3", "bad_number"),
    ("space", "17 NaN", 17, float("nan")),
    ("space", "17 -Infinity", 17, float("-inf")),
    ("space", "17 NaNf", "bad_number"),
    ("space", "１７ 1", "bad_number"),
    ("csv", "17, 72.5", 17, 72.5),
    ("csv", "17,72.5f", 17, 72.5),
    ("csv", "17,72.5D", 17, 72.5),
    ("csv", " 17,72.5", "bad_number"),
    ("csv", '"17",72.5', "bad_number"),
    ("csv", "17,", "bad_number"),
    ("csv", "17;72.5", "missing_delimiter"),
    ("csv", None, "missing_delimiter"),
    ("csv", "17,70.0000001", 17, 70.0),
    ("json", '{"device_id":"4","temperature":"34.5"}', 4, 34.5),
    ("json", '{"device_id":"0042","temperature":"34.5"}', 42, 34.5),
    ("json", "{device_id:4,'temperature':34}", 4, 34.0),
    ("json", '{"device_id":4,"temperature":34,"x":[1]}', 4, 34.0),
    ("json", '{ "device_id" : 4 ,\n "temperature" : 34 }', 4, 34.0),
    ("json", '{"device_id":4,"device_id":5,"temperature":34}', 5, 34.0),
    ("json", '{"device_id":4,"temperature":NaN}', 4, float("nan")),
    ("json", '{"device_id":4,"temperature":1e2}', 4, 100.0),
    ("json", '{"device_id":4.5,"temperature":34}', "bad_number"),
    ("json", '{"device_id":4,"temperature":"n/a"}', "bad_number"),
    ("json", '{"device_id":true,"temperature":34}', "bad_number"),
    ("json", '{"device_id":4}', "missing_field"),
    ("json", '{"device_id":4,"temperature":null}', "missing_field"),
    ("json", '{"Device_ID":4,"temperature":34}', "missing_field"),
    ("json", '{"device_id":4,', "bad_json"),
    ("json", '[{"device_id":4,"temperature":34}]', "bad_json"),
    ("json", "", "bad_json"),
    ("json", None, "bad_json"),
    ("json", "null", "bad_json"),
    ("json", "17", "bad_json"),
    ("json", '{"device_id":4,"temperature":34} trailing', "bad_json"),
    ("json", '{"device_id":4,"temperature":34}{"device_id":5,"temperature":35}', "bad_json"),
    ("json", '{"device_id":4,"temperature":34} oops}', "bad_json"),
    ("json", '{"device_id":4,"temperature":34},{"device_id":5,"temperature":35}', "bad_json"),
    ("json", '{"device_id":4,"temperature":34}],[{"device_id":5,"temperature":35}', "bad_json"),
    ("json", ' \n{"device_id":4,"temperature":34}\r\n', 4, 34.0),
    ("envelope", 'ts_sep_flag1500000012345|{"device_id":"007","topic":"t","temperature":34}', 7, 34.0),
    ("envelope", '1500000012345ts_sep_flag|{"device_id":7,"topic":"t","temperature":34}|x', 7, 34.0),
    ("envelope", '1500000012345|{"device_id":7,"topic":"a|b","temperature":34}', "bad_json"),
    ("envelope", '1500000012345|{"device_id":7,"temperature":34}', "missing_field"),
    ("envelope", 'soon|{"device_id":7,"topic":"t","temperature":34}', "bad_number"),
    ("envelope", 'soon|{"device_id":7,"topic":"t"', "bad_json"),
    ("envelope", '{"device_id":7,"topic":"t","temperature":34}', "missing_delimiter"),
    ("envelope", "1500000012345|", "bad_json"),
    ("envelope", None, "missing_delimiter"),
    ("envelope", '-5|{"device_id":7,"topic":"t","temperature":34}', 7, 34.0),
    ("envelope", '99999999999999999999|{"device_id":7,"topic":"t","temperature":34}', "bad_number"),
]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@pytest.mark.parametrize("vector", VECTORS, ids=[f"{v[0]}-{i}" for i, v in enumerate(VECTORS)])
def test_vector(spark, vector):
    fmt, text, *expected = vector
    df = spark.createDataFrame([(text,)], "payload string")
    row = decoders.decode(df, fmt).first()
    if len(expected) == 1:
        assert row["reason"] == expected[0]
    else:
        assert row["reason"] is None
        assert row["sensor_id"] == expected[0]
        assert _same(row["temp"], expected[1])
    assert ref.decode(fmt, text)[0] == row["reason"]


def test_envelope_fields(spark):
    df = spark.createDataFrame(
        [('ts_sep_flag1500000012345|{"device_id":"007","topic":"t","temperature":34}',)],
        "payload string",
    )
    row = decoders.decode(df, decoders.ENVELOPE).first()
    assert (row["event_topic"], row["event_ms"]) == ("t", 1500000012345)


def _expected_feed(folder):
    messages = pd.read_parquet(f"{folder}/messages.parquet")
    lines = pd.read_parquet(f"{folder}/socket_lines.parquet")
    rows = []
    for m in messages.itertuples():
        fmt = TOPIC_FORMATS.get(m.topic)
        if fmt:
            payload = None if m.payload is None or pd.isna(m.payload) else m.payload
            rows.append((m.topic, m.message_id, payload, ref.decode(fmt, payload)))
    for line in lines.itertuples():
        rows.append(("socket", line.line_id, line.line, ref.decode("space", line.line)))
    return rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_all_feeds_match_reference(spark, data_root, scale):
    folder = folder_of(data_root, scale)
    expected = _expected_feed(folder)
    decoded = feeds.decode_feed(
        feeds.all_feeds(read_table(spark, folder, "messages"), read_table(spark, folder, "socket_lines"))
    ).select("source", "source_id", "sensor_id", "temp", "reason", "event_topic", "event_ms")
    actual = decoded.collect()
    want = Counter(
        (src, sid, d[0], d[1], None if d[2] is None else (str(d[2]) if not math.isnan(d[2]) else "nan"), d[3], d[4])
        for src, sid, _, d in expected
    )
    got = Counter(
        (r.source, r.source_id, r.reason, r.sensor_id,
         None if r.temp is None else (str(r.temp) if not math.isnan(r.temp) else "nan"), r.event_topic, r.event_ms)
        for r in actual
    )
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decoder_jobs_cover_the_feeds(spark, data_root, scale):
    folder = folder_of(data_root, scale)
    expected = _expected_feed(folder)
    good = Counter(src for src, _, _, d in expected if d[0] is None)
    bad = Counter((src, d[0]) for src, _, _, d in expected if d[0] is not None)
    assert jobs.decode_space(spark, folder).count() == good["socket"]
    assert jobs.decode_csv(spark, folder).count() == good["legacy/csv"]
    assert jobs.decode_envelope(spark, folder).count() == good["edge/envelope"]
    assert jobs.decode_json(spark, folder).count() == sum(
        n for src, n in good.items() if src.startswith("plant")
    )
    assert jobs.merge_feeds(spark, folder).count() == sum(good.values())
    counts = {(r.source, r.reason): r.n for r in jobs.reject_counts(spark, folder).collect()}
    assert counts == dict(bad)
    quarantine = jobs.reject_malformed(spark, folder)
    assert quarantine.count() == sum(bad.values())


def test_strict_mode_fails_naming_the_reason(spark, data_root):
    folder = folder_of(data_root, "sf0.01")
    with pytest.raises(PySparkException, match="missing_field|bad_json|bad_number"):
        jobs.decode_json_strict(spark, folder).collect()


def test_strict_mode_passes_clean_input(spark):
    df = spark.createDataFrame(
        [('{"device_id":1,"temperature":2}',), ('{"device_id":"3","temperature":"4.5"}',)],
        "payload string",
    )
    rows = decoders.decoded_strict(df, decoders.JSON).select("sensor_id", "temp").collect()
    assert [(r.sensor_id, r.temp) for r in rows] == [(1, 2.0), (3, 4.5)]


def test_strict_mode_writes_nothing_on_failure(spark, tmp_path):
    df = spark.createDataFrame(
        [('{"device_id":1,"temperature":2}',), ('{"device_id":1}',)], "payload string"
    ).repartition(2)
    target = str(tmp_path / "out")
    with pytest.raises(PySparkException):
        decoders.decoded_strict(df, decoders.JSON).write.parquet(target)
    out = tmp_path / "out"
    assert not (out / "_SUCCESS").exists()
    assert not out.exists() or not list(out.glob("*.parquet"))


def test_decode_plan_stays_in_the_jvm(spark, data_root):
    folder = folder_of(data_root, "sf0.001")
    plan = jobs.decode_json(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(topic), In(topic" in plan or "In(topic" in plan


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine_rate_matches_reference(spark, data_root, scale):
    folder = folder_of(data_root, scale)
    messages = pd.read_parquet(f"{folder}/messages.parquet")
    lines = pd.read_parquet(f"{folder}/socket_lines.parquet")
    want = Counter()
    for m in messages.itertuples():
        fmt = TOPIC_FORMATS.get(m.topic)
        if fmt:
            hour = m.arrival_ts.floor("h").tz_localize(None)
            payload = None if pd.isna(m.payload) else m.payload
            want[(m.topic, hour, "rows")] += 1
            want[(m.topic, hour, "rejected")] += ref.decode(fmt, payload)[0] is not None
    for line in lines.itertuples():
        hour = line.received_ts.floor("h").tz_localize(None)
        want[("socket", hour, "rows")] += 1
        want[("socket", hour, "rejected")] += ref.decode("space", line.line)[0] is not None
    got = Counter()
    for r in jobs.quarantine_rate_by_source(spark, folder).collect():
        got[(r.source, pd.Timestamp(r.hour), "rows")] += r.rows
        got[(r.source, pd.Timestamp(r.hour), "rejected")] += r.rejected
        assert r.rejected_share == r.rejected / r.rows
    assert +got == +want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_envelope_lateness_matches_reference(spark, data_root, scale):
    folder = folder_of(data_root, scale)
    messages = pd.read_parquet(f"{folder}/messages.parquet")
    want = {}
    for m in messages[messages.topic == "edge/envelope"].itertuples():
        reason, sid, _, _, event_ms = ref.decode("envelope", None if pd.isna(m.payload) else m.payload)
        if reason is None:
            delay = int(m.arrival_ts.value // 1_000_000) - event_ms
            n, late, top = want.get(sid, (0, 0, None))
            want[sid] = (n + 1, late + (delay > 30_000), delay if top is None else max(top, delay))
    got = {r.sensor_id: (r.n, r.late, r.max_delay_ms) for r in jobs.envelope_lateness(spark, folder).collect()}
    assert got == want


def test_decoded_columns_replace_input_columns(spark):
    df = spark.createDataFrame([("17,72.5", 1.0, "stale")], "payload string, temp double, reason string")
    row = decoders.decode(df, decoders.CSV).first()
    assert (row.sensor_id, row.temp, row.reason) == (17, 72.5, None)


def test_same_reading_on_two_feeds_is_kept_twice(spark):
    # Made-up messages: one reading sent on two plant topics and as a line.
    messages = spark.createDataFrame(
        [(1, "plant1/temp", '{"device_id":7,"temperature":80}'), (2, "plant2/temp", '{"device_id":7,"temperature":80}')],
        "message_id bigint, topic string, payload string",
    ).withColumn("arrival_ts", F.current_timestamp())
    lines = spark.createDataFrame([(1, "7 80")], "line_id bigint, line string").withColumn(
        "received_ts", F.current_timestamp()
    )
    merged = feeds.merge_feeds(messages, lines).collect()
    assert sorted(r.source for r in merged) == ["plant1/temp", "plant2/temp", "socket"]
    assert {(r.sensor_id, r.temp) for r in merged} == {(7, 80.0)}


def test_archive_keeps_every_json_object_even_undecodable(spark):
    json_vectors = [v for v in VECTORS if v[0] == "json"]
    df = spark.createDataFrame(
        [(i, "plant1/temp", text) for i, (_, text, *_) in enumerate(json_vectors)],
        "message_id bigint, topic string, payload string",
    ).withColumn("arrival_ts", F.current_timestamp())
    archived = {r.message_id for r in archive_documents(df).collect()}
    objects = {i for i, (_, _, *expected) in enumerate(json_vectors) if expected != ["bad_json"]}
    assert archived == objects


def test_unknown_topic_format_is_refused(spark):
    messages = spark.createDataFrame([], "message_id bigint, topic string, arrival_ts timestamp, payload string")
    with pytest.raises(ValueError, match="unknown formats"):
        feeds.messages_feed(messages, {"plant1/temp": "xml"})
