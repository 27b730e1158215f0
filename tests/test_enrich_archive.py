"""Event-time buckets, record and group keys, enriched documents and the
archive, checked against hand vectors and plain-Python references."""

from __future__ import annotations

import json
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import reference_decoder as ref
from tests.conftest import folder_of
from thermoline.functions.keys import bucket_end, bucket_start
from thermoline.operators import archive, enrich
from thermoline.plans import jobs


def _plain(value):
    """JSON values compared as parsed objects; NaN is written as the text NaN."""
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, dict):
        return {k: _plain(v) for k, v in value.items()}
    if isinstance(value, list):
        return [_plain(v) for v in value]
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return float(value)
    return value


@pytest.mark.parametrize(
    "event_ms,start",
    [(0, 0), (29_999, 0), (30_000, 30_000), (-1, 0), (-30_001, -30_000), (1500000012345, 1500000000000)],
)
def test_bucket_truncates_toward_zero(spark, event_ms, start):
    row = spark.createDataFrame([(event_ms,)], "e bigint").select(
        bucket_start(F.col("e")).alias("b"), bucket_end(bucket_start(F.col("e"))).alias("end")
    ).first()
    assert (row.b, row.end) == (start, start + 29_999)


def test_keys_use_parsed_numbers(spark):
    # A made-up envelope with a padded id and a marked event time.
    df = spark.createDataFrame(
        [(1, 'ts_sep_flag1500000012345|{"device_id":"007","topic":"t","temperature":34}')],
        "message_id bigint, payload string",
    ).withColumn("arrival_ts", F.current_timestamp())
    from thermoline.operators.decoders import ENVELOPE, decoded

    row = enrich.enrich_envelopes(decoded(df, ENVELOPE)).first()
    assert row.record_key == "7_t_1500000012345"
    assert row.group_key == "7_1500000000000"
    doc = json.loads(row.doc)
    assert doc["id_key"] == "7_t_1500000012345"
    assert doc["id_groupBykey"] == "7_1500000000000"
    assert doc["evnt_timestamp"] == 1500000000000
    assert doc["device_id"] == "007" and doc["topic"] == "t"


def test_enrich_replaces_fields_and_dedupes_keys(spark):
    # Made-up body repeating a key and already holding one of the set fields.
    payload = '5|{"device_id":1,"device_id":2,"topic":"t","temperature":3,"id_key":"old","n":{"x":null}}'
    df = spark.createDataFrame([(1, payload)], "message_id bigint, payload string").withColumn(
        "arrival_ts", F.current_timestamp()
    )
    from thermoline.operators.decoders import ENVELOPE, decoded

    row = enrich.enrich_envelopes(decoded(df, ENVELOPE)).first()
    doc = json.loads(row.doc)
    assert doc == {
        "device_id": 2, "topic": "t", "temperature": 3, "n": {"x": None},
        "id_key": "2_t_5", "id_groupBykey": "2_0", "evnt_timestamp": 0,
    }
    assert row.doc.count('"device_id"') == 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_enrich_json_matches_reference(spark, data_root, scale):
    folder = folder_of(data_root, scale)
    messages = pd.read_parquet(f"{folder}/messages.parquet")
    expected = {}
    for m in messages[messages.topic == "edge/envelope"].itertuples():
        payload = None if pd.isna(m.payload) else m.payload
        reason, sid, _, topic, event_ms = ref.decode("envelope", payload)
        if reason is None:
            body = ref.lenient_json(payload.split("|")[1])
            bucket = int(event_ms / 30000) * 30000
            body.update(
                id_key=f"{sid}_{topic}_{event_ms}",
                id_groupBykey=f"{sid}_{bucket}",
                evnt_timestamp=bucket,
            )
            expected.setdefault(m.message_id, []).append(json.dumps(_plain(body), sort_keys=True))
    actual = {}
    for r in jobs.enrich_json(spark, folder).collect():
        actual.setdefault(r.message_id, []).append(json.dumps(_plain(json.loads(r.doc)), sort_keys=True))
    assert {k: sorted(v) for k, v in actual.items()} == {k: sorted(v) for k, v in expected.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stats_by_bucket_matches_reference(spark, data_root, scale):
    folder = folder_of(data_root, scale)
    envelopes = jobs.decode_envelope(spark, folder).toPandas()
    envelopes["bucket_ms"] = [int(e / 30000) * 30000 if abs(e) < 2**52 else None for e in envelopes.event_ms]
    want = {}
    for r in envelopes.itertuples():
        n, lo, hi = want.get((r.sensor_id, r.bucket_ms), (0, None, None))
        t = r.temp
        lo = t if lo is None or (not math.isnan(t) and (math.isnan(lo) or t < lo)) else lo
        hi = t if hi is None or math.isnan(t) or (not math.isnan(hi) and t > hi) else hi
        want[(r.sensor_id, r.bucket_ms)] = (n + 1, lo, hi)
    got = {
        (r.sensor_id, r.bucket_ms): (r.n, r.min_temp, r.max_temp)
        for r in jobs.stats_by_bucket(spark, folder).collect()
    }
    assert got.keys() == want.keys()
    for key, (n, lo, hi) in want.items():
        gn, glo, ghi = got[key]
        assert gn == n and ref.same_float(glo, lo) and ref.same_float(ghi, hi)
    row = jobs.stats_by_bucket(spark, folder).first()
    assert row.group_key == f"{row.sensor_id}_{row.bucket_ms}"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_archive_matches_reference(spark, data_root, scale):
    folder = folder_of(data_root, scale)
    messages = pd.read_parquet(f"{folder}/messages.parquet")
    plant = messages[messages.topic.str.startswith("plant")]
    expected = []
    for m in plant.itertuples():
        obj = ref.lenient_json(None if pd.isna(m.payload) else m.payload)
        if obj is not ref.INVALID:
            expected.append((m.message_id, json.dumps(_plain(obj), sort_keys=True)))
    actual = [
        (r.message_id, json.dumps(_plain(json.loads(r.doc)), sort_keys=True))
        for r in jobs.sink_archive(spark, folder).collect()
    ]
    assert sorted(actual) == sorted(expected)


def test_nested_repeated_keys_keep_their_last_value(spark):
    # Made-up bodies whose inner object repeats a key.
    body = '{"device_id":4,"topic":"t","temperature":34,"props":{"a":1,"a":2}}'
    df = spark.createDataFrame(
        [(1, "plant1/temp", body), (2, "plant1/temp", body + body)], "message_id bigint, topic string, payload string"
    ).withColumn("arrival_ts", F.current_timestamp())
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    rows = archive.archive_documents(df).collect()
    assert [(r.message_id, json.loads(r.doc)["props"]) for r in rows] == [(1, {"a": 2})]

    from thermoline.operators.decoders import ENVELOPE, decoded

    envelopes = df.where("message_id = 1").withColumn("payload", F.concat(F.lit("5|"), "payload"))
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    row = enrich.enrich_envelopes(decoded(envelopes, ENVELOPE)).first()
    assert json.loads(row.doc)["props"] == {"a": 2}


def test_archive_reads_back_as_open_documents(spark):
    # Made-up messages: one object with unknown nested fields, one truncated.
    df = spark.createDataFrame(
        [(1, "plant1/temp", '{"device_id":1,"extra":{"a":[1,2]}}'), (2, "plant1/temp", '{"device_id":')],
        "message_id bigint, topic string, payload string",
    ).withColumn("arrival_ts", F.current_timestamp())
    docs = archive.documents(archive.archive_documents(df))
    rows = docs.select(
        "message_id", F.expr("variant_get(doc['extra'], '$.a[1]', 'int')").alias("a1")
    ).collect()
    assert [(r.message_id, r.a1) for r in rows] == [(1, 2)]
