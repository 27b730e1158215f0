"""Property tests against plain Python: the number parsers, integer
division, and keyed writes. Each example is a whole batch of generated
inputs checked in one Spark job."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import reference_decoder as ref
from thermoline.functions.identity import floor_div, trunc_div
from thermoline.functions.keys import bucket_start
from thermoline.functions.numbers import parse_float32, parse_int32, parse_int64
from thermoline.operators import keyed, retention

PIECES = ["0", "1", "7", "9", "00", "42", "2147483647", "2147483648", "-", "+", ".", "e", "E",
          "-5", "f", "F", "d", "D", "NaN", "Infinity", "inf", " ", "\r", "\t", "x", "0x1p3", "1_0"]

texts = st.lists(st.lists(st.sampled_from(PIECES), max_size=5).map("".join), min_size=50, max_size=200)
RUN = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


@RUN
@given(texts)
def test_number_parsers_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select(
        "t",
        parse_int32(F.col("t")).alias("i"),
        parse_int64(F.col("t")).alias("l"),
        parse_float32(F.col("t")).alias("f"),
    ).collect()
    for r in rows:
        assert r.i == ref.parse_id(r.t), r.t
        assert r.l == ref.parse_long(r.t), r.t
        assert _same(r.f, ref.parse_temp(r.t)), r.t


@RUN
@given(st.lists(st.integers(min_value=-(2**62), max_value=2**62), min_size=20, max_size=100))
def test_integer_division_is_exact(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    rows = df.select(
        "v",
        floor_div(F.col("v"), 1000).alias("floor"),
        trunc_div(F.col("v"), 30000).alias("trunc"),
        bucket_start(F.col("v")).alias("bucket"),
    ).collect()
    for r in rows:
        assert r.floor == r.v // 1000
        quotient = abs(r.v) // 30000 * (1 if r.v >= 0 else -1)
        assert r.trunc == quotient
        assert r.bucket == quotient * 30000


# Generated readings for keyed writes: few sensors and seconds so keys collide,
# repeated rows, and ties on the sequence.
_BASE_US = 1_772_438_400_000_000
_reading = st.tuples(
    st.integers(1, 3),                      # sensor
    st.integers(0, 3_999),                  # ms offset: 4 seconds, so keys collide
    st.sampled_from(["a", "b", "c", "d"]),  # uuid
    st.sampled_from([71.0, 95.0, float("nan")]),
)


def _second_of(offset_ms):
    return (_BASE_US + offset_ms * 1000) // 1_000_000


@RUN
@given(st.lists(_reading, max_size=12), st.lists(st.tuples(_reading, st.integers(1, 4)), min_size=1, max_size=12))
def test_keyed_writes_match_brute_force(spark, existing, new):
    def ts(offset_ms):
        return datetime.fromtimestamp((_BASE_US + offset_ms * 1000) / 1e6, tz=timezone.utc)

    old_df = spark.createDataFrame(
        [(s, ts(o), u, t) for s, o, u, t in existing], "sensor_id bigint, ts timestamp, uuid string, temp float"
    )
    new_df = spark.createDataFrame(
        [(s, ts(o), u, t, q) for (s, o, u, t), q in new],
        "sensor_id bigint, ts timestamp, uuid string, temp float, seq bigint",
    )
    taken = {(s, _second_of(o)) for s, o, _, _ in existing}
    first, last = {}, {}
    for (s, o, u, t), q in new:
        key = (s, _second_of(o))
        # Among rows equal in (seq, ts) any may win; the tests below only
        # compare what does not depend on that choice.
        if key not in first or (q, o) < first[key][0]:
            first[key] = ((q, o), (s, o))
        if key not in last or (q, o) > last[key][0]:
            last[key] = ((q, o), (s, o))

    def keys(rows):
        return Counter((r.sensor_id, int(r.ts.timestamp() * 1000) - _BASE_US // 1000) for r in rows)

    inserted = keys(keyed.insert_if_absent(old_df, new_df).collect())
    want_insert = Counter((s, o) for s, o, _, _ in existing) + Counter(
        row for k, (_, row) in first.items() if k not in taken
    )
    assert inserted == want_insert
    upserted = keys(keyed.upsert(old_df, new_df).collect())
    want_upsert = Counter((s, o) for s, o, _, _ in existing if (s, _second_of(o)) not in last) + Counter(
        row for _, row in last.values()
    )
    assert upserted == want_upsert


# Offsets in ms chosen to land on tick and expiry boundaries as well as between them.
_offsets = st.one_of(
    st.integers(0, 120_000), st.sampled_from([0, 1_000, 4_000, 5_000, 60_000, 61_000, 64_999, 65_000])
)


@RUN
@given(st.lists(st.tuples(st.integers(1, 2), _offsets, st.sampled_from([80.0, 50.0, 100.0])), min_size=1, max_size=15))
def test_standing_ticks_match_direct_evaluation(spark, rows):
    def ts(offset_ms):
        return datetime.fromtimestamp((_BASE_US + offset_ms * 1000) / 1e6, tz=timezone.utc)

    df = spark.createDataFrame(
        [(s, ts(o), str(i), t) for i, (s, o, t) in enumerate(rows)],
        "sensor_id bigint, ts timestamp, uuid string, temp float",
    )
    t0, t1 = min(o for _, o, _ in rows), max(o for _, o, _ in rows)
    ticks, k = [], 0
    while True:
        ticks.append(t0 + 1_000 + 4_000 * k)
        if ticks[-1] >= t1:
            break
        k += 1
    want = Counter()
    for as_of in ticks:
        for s, o, t in rows:
            if as_of - 60_000 < o <= as_of and 70 < t < 100:
                want[(as_of, s)] += 1
    plan = retention.plan_ticks(df)
    got = Counter()
    for r in retention.standing_band_count(df, plan).collect():
        got[(int(r.as_of.timestamp() * 1000) - _BASE_US // 1000, r.sensor_id)] += r.n
    assert got == want
