"""Keyed writes, sensor loads, stable reading ids and retention boundaries."""

from __future__ import annotations

import re
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.conftest import folder_of
from thermoline.functions.keys import bucket_start
from thermoline.operators import keyed, retention
from thermoline.operators.reports import window_start
from thermoline.plans import jobs
from thermoline.sources.tables import read_table

T0 = datetime(2026, 3, 2, 8, 0, 0, tzinfo=timezone.utc)
READING = "sensor_id bigint, ts timestamp, uuid string, temp float"
NEW = READING + ", seq bigint"


def _rows(df):
    rows = df.select("sensor_id", "ts", "uuid", "temp").collect()
    return Counter((s, ts, u, "nan" if t != t else t) for s, ts, u, t in rows)


def test_one_key_two_new_rows(spark):
    existing = spark.createDataFrame([], READING)
    new = spark.createDataFrame(
        [(1, T0, "a", 71.0, 1), (1, T0 + timedelta(milliseconds=500), "b", 95.0, 2)], NEW
    )
    assert [r.temp for r in keyed.insert_if_absent(existing, new).collect()] == [71.0]
    assert [r.temp for r in keyed.upsert(existing, new).collect()] == [95.0]


def test_existing_row_wins_or_is_replaced(spark):
    existing = spark.createDataFrame(
        [(1, T0, "old", 50.0), (1, T0, "old", 50.0), (2, T0, "keep", 60.0)], READING
    )
    new = spark.createDataFrame(
        [(1, T0 + timedelta(milliseconds=999), "n1", 71.0, 5), (3, T0, "n3", 80.0, 6)], NEW
    )
    inserted = _rows(keyed.insert_if_absent(existing, new))
    assert inserted == Counter({(1, T0.replace(tzinfo=None), "old", 50.0): 2,
                                (2, T0.replace(tzinfo=None), "keep", 60.0): 1,
                                (3, T0.replace(tzinfo=None), "n3", 80.0): 1})
    upserted = {(r.sensor_id, r.uuid) for r in keyed.upsert(existing, new).collect()}
    assert upserted == {(1, "n1"), (2, "keep"), (3, "n3")}


def test_ties_on_sequence_break_by_time(spark):
    existing = spark.createDataFrame([], READING)
    new = spark.createDataFrame(
        [(1, T0 + timedelta(milliseconds=10), "late", 1.0, 7), (1, T0, "early", 2.0, 7)], NEW
    )
    assert keyed.insert_if_absent(existing, new).first().uuid == "early"
    assert keyed.upsert(existing, new).first().uuid == "late"


def _second(ts):
    return int(ts.replace(tzinfo=timezone.utc).timestamp() // 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_keyed_writes_match_brute_force(spark, data_root, scale):
    folder = folder_of(data_root, scale)
    existing = [tuple(r) for r in read_table(spark, folder, "readings").collect()]
    new = [tuple(r) for r in jobs.stamped_with_seq(jobs.json_samples(spark, folder)).collect()]
    taken = {(s, _second(ts)) for s, ts, _, _ in existing}
    first, last = {}, {}
    for s, ts, u, t, seq in new:
        key = (s, _second(ts))
        if key not in first or (seq, ts) < first[key][0]:
            first[key] = ((seq, ts), (s, ts, u, t))
        if key not in last or (seq, ts) > last[key][0]:
            last[key] = ((seq, ts), (s, ts, u, t))

    def norm(rows):
        return Counter((s, ts, u, "nan" if t != t else t) for s, ts, u, t in rows)

    want_insert = existing + [row for key, (_, row) in first.items() if key not in taken]
    want_upsert = [r for r in existing if (r[0], _second(r[1])) not in last] + [
        row for _, row in last.values()
    ]
    got_insert = [tuple(r) for r in jobs.insert_if_absent(spark, folder).collect()]
    got_upsert = [tuple(r) for r in jobs.upsert(spark, folder).collect()]
    assert norm(got_insert) == norm(want_insert)
    assert norm(got_upsert) == norm(want_upsert)


def test_upsert_ignores_partitioning(spark, data_root):
    folder = folder_of(data_root, "odd")
    existing = read_table(spark, folder, "readings")
    new = jobs.stamped_with_seq(jobs.json_samples(spark, folder))
    one = _rows(keyed.upsert(existing.coalesce(1), new.coalesce(1)))
    many = _rows(keyed.upsert(existing.repartition(7), new.repartition(5, "temp")))
    assert one == many


SENSORS = "id bigint, name string, latitude double, longitude double"
REGS = "reg_id bigint, sensor_id bigint, name string, latitude double, longitude double, registered_ts timestamp"


def test_sensor_loads(spark):
    sensors = spark.createDataFrame([(1, " Odd Name ", 10.0, 20.0)], SENSORS)
    regs = spark.createDataFrame(
        [
            (5, 1, None, 1.0, 1.0, T0),
            (6, 2, "x", 95.0, 1.0, T0),
            (7, 2, None, 3.0, 4.0, T0 + timedelta(hours=1)),
            (8, 2, None, 5.0, 6.0, T0 + timedelta(hours=1)),
            (8, 2, None, 5.0, 6.0, T0 + timedelta(hours=1)),
            (9, 2, None, 7.0, None, T0 + timedelta(hours=2)),
            (10, 3, None, -90.0, 0.0, T0),
            (11, 3, None, 90.0, -180.0, T0),
            (12, 3, None, 90.0, 180.0, T0 - timedelta(days=1)),
        ],
        REGS,
    )
    loaded = {r.id: tuple(r)[1:] for r in keyed.load_sensors(sensors, regs).collect()}
    assert loaded == {
        1: (" Odd Name ", 10.0, 20.0),
        2: ("sensor_2", 3.0, 4.0),
        3: ("sensor_3", 90.0, 180.0),
    }
    moved = {r.id: tuple(r)[1:] for r in keyed.upsert_sensors(sensors, regs).collect()}
    assert moved == {
        1: ("sensor_1", 1.0, 1.0),
        2: ("sensor_2", 5.0, 6.0),
        3: ("sensor_3", 90.0, 180.0),
    }


def test_reading_ids_are_stable(spark, data_root):
    folder = folder_of(data_root, "odd")
    first = jobs.stamp_readings(spark, folder).collect()
    assert _rows(jobs.stamp_readings(spark, folder)) == _rows(jobs.stamp_readings(spark, folder))
    pattern = re.compile(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\Z")
    assert all(pattern.match(r.uuid) for r in first)
    samples = jobs.json_samples(spark, folder).select(
        "message_id", "arrival_ts", F.unix_micros("arrival_ts").alias("us")
    ).collect()
    identities = {(r.message_id, r.us) for r in samples}
    assert len({r.uuid for r in first}) == len(identities)


def _at(seconds: float):
    return T0 + timedelta(milliseconds=round(seconds * 1000))


def test_live_and_purge_boundaries(spark, tmp_path):
    as_of = _at(60)
    ages_ms = [0, 59_999, 60_000, -1]
    df = spark.createDataFrame(
        [(1, as_of - timedelta(milliseconds=a), str(a), 80.0) for a in ages_ms], READING
    )
    live = {r.uuid for r in retention.live_readings(df, as_of).collect()}
    assert live == {"0", "59999"}
    result = retention.purge_expired(df, str(tmp_path / "kept"), as_of)
    assert (result.kept, result.purged) == (3, 1)
    kept = {r.uuid for r in spark.read.parquet(result.path).collect()}
    assert kept == {"0", "59999", "-1"}


def test_expired_maximum_disappears(spark):
    df = spark.createDataFrame([(1, _at(0), "a", 95.0), (1, _at(30), "b", 75.0)], READING)
    from thermoline.operators.reports import max_by_sensor

    def at(seconds):
        return [r.max_temp for r in max_by_sensor(retention.live_readings(df, _at(seconds))).collect()]

    assert at(40) == [95.0]
    assert at(60) == [75.0]
    assert at(90) == []


def test_standing_ticks_over_idle_gaps(spark):
    # One reading at t0 and one 100 s later: ticks in between see nothing live.
    df = spark.createDataFrame([(1, _at(0), "a", 80.0), (1, _at(100), "b", 90.0)], READING)
    ticks = retention.plan_ticks(df)
    counts = {r.as_of: r.n for r in retention.standing_count(spark, df, ticks).collect()}
    assert len(counts) == ticks.last + 1 == 26
    assert counts[_at(1).replace(tzinfo=None)] == 1
    assert counts[_at(57).replace(tzinfo=None)] == 1
    assert counts[_at(61).replace(tzinfo=None)] == 0
    assert counts[_at(101).replace(tzinfo=None)] == 1
    maxima = retention.standing_max(df, ticks).collect()
    assert {r.max_temp for r in maxima} == {80.0, 90.0}
    # 15 ticks see the first reading; ticks stop at 101 s, so the second is seen once.
    assert len(maxima) == 15 + 1


@pytest.mark.parametrize("report", [retention.standing_max, retention.standing_band_count])
def test_standing_reports_take_more_tasks_for_more_readings(spark, monkeypatch, report):
    monkeypatch.setattr(retention, "TASK_READINGS", 10)
    temps = [80.0, None, float("nan"), 60.0, 95.0]
    rows = [(i % 3, _at(7 * i), str(i), temps[i % 5]) for i in range(60)]
    df = spark.createDataFrame(rows, READING)
    ticks = retention.plan_ticks(df, ttl=timedelta(seconds=203))  # live for several blocks of ticks
    found = report(df, ticks)
    assert found.rdd.getNumPartitions() == 7
    want = {}
    for k in range(ticks.last + 1):
        for sensor, ts, _, temp in rows:
            if _at(1 + 4 * k - 203) < ts <= _at(1 + 4 * k):
                want.setdefault((_at(1 + 4 * k).replace(tzinfo=None), sensor), []).append(temp)
    if report is retention.standing_max:
        rank = lambda t: (t is not None, t != t, t or 0)
        want = {key: str(max(live, key=rank)) for key, live in want.items()}
    else:
        counts = {key: sum(t is not None and 70 < t < 100 for t in live) for key, live in want.items()}
        want = {key: str(n) for key, n in counts.items() if n}
    assert {(r[0], r[1]): str(r[2]) for r in found.collect()} == want


def test_empty_tables(spark):
    empty = spark.createDataFrame([], READING)
    from thermoline.operators import reports

    assert reports.count_rows(empty).first().n == 0
    assert reports.band_count_by_sensor(empty).count() == 0
    assert reports.stats_by_sensor(empty).count() == 0
    assert retention.plan_ticks(empty) is None


def test_nan_ranks_highest(spark):
    df = spark.createDataFrame([(1, T0, "a", float("nan")), (1, T0, "b", 80.0)], READING)
    from thermoline.operators import reports

    row = reports.stats_by_sensor(df).first()
    assert row.max_temp != row.max_temp and row.min_temp == 80.0 and row.n == 2
    assert reports.filter_band(df).count() == 1


def test_band_bounds_are_32_bit(spark):
    values = [70.0, 70.000001, 70.01, 99.99, 99.999999, 100.0, float("nan")]
    df = spark.createDataFrame([(1, T0, str(i), v) for i, v in enumerate(values)], READING)
    from thermoline.operators import reports

    kept = sorted(r.uuid for r in reports.filter_band(df).collect())
    assert kept == ["2", "3"]


def test_hour_layout_prunes_live_reads(spark, data_root, tmp_path):
    from thermoline.sources.tables import read_readings, write_readings_version

    folder = folder_of(data_root, "odd")
    plain = read_table(spark, folder, "readings")
    # Spread the readings over three hours so pruning has something to skip.
    shifted = plain.withColumn(
        "ts", F.col("ts") + F.make_dt_interval(hours=F.pmod(F.col("sensor_id"), F.lit(3)))
    )
    path = str(tmp_path / "version")
    write_readings_version(shifted, path)
    laid_out = read_readings(spark, path)
    assert _rows(laid_out) == _rows(shifted)
    as_of = laid_out.agg(F.max("ts")).first()[0].replace(tzinfo=timezone.utc)
    live = retention.live_readings(laid_out, as_of)
    plan = live._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(hour" in plan
    assert _rows(live) == _rows(retention.live_readings(shifted, as_of))
    files = sorted(p.name for p in (tmp_path / "version").iterdir() if p.name.startswith("hour="))
    assert len(files) >= 3


def test_rows_to_insert_is_the_delta(spark, data_root):
    folder = folder_of(data_root, "odd")
    existing = read_table(spark, folder, "readings")
    new = jobs.stamped_with_seq(jobs.json_samples(spark, folder))
    delta = keyed.rows_to_insert(existing, new)
    assert _rows(existing.unionByName(delta)) == _rows(keyed.insert_if_absent(existing, new))
    assert delta.count() > 0
    assert keyed.rows_to_insert(existing, new.limit(0)).count() == 0


def test_upsert_hours_rewrites_only_touched_hours(spark, data_root, tmp_path):
    from thermoline.sources.tables import HOUR, read_readings, write_readings_version

    folder = folder_of(data_root, "odd")
    base = read_table(spark, folder, "readings")
    # Three hours of readings; the new rows all fall in the first hour.
    spread = base.withColumn(
        "ts", F.col("ts") + F.make_dt_interval(hours=F.pmod(F.col("sensor_id"), F.lit(3)))
    )
    write_readings_version(spread, str(tmp_path / "table"))
    table = read_readings(spark, str(tmp_path / "table"))
    new = jobs.stamped_with_seq(jobs.json_samples(spark, folder))
    changed, hours = keyed.upsert_hours(table, new)
    assert len(hours) == 1
    plan = changed._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "hour" in plan
    untouched = table.where(~F.col(HOUR).isin(hours)).select("sensor_id", "ts", "uuid", "temp")
    combined = untouched.unionByName(changed)
    assert _rows(combined) == _rows(keyed.upsert(spread, new))


def test_purge_when_everything_expired(spark, tmp_path):
    df = spark.createDataFrame([(1, _at(0), "a", 80.0), (2, _at(1), "b", 81.0)], READING)
    result = retention.purge_expired(df, str(tmp_path / "kept"), _at(600))
    assert (result.kept, result.purged) == (0, 2)
    from thermoline.sources.tables import read_readings

    assert read_readings(spark, result.path).count() == 0


def test_bad_periods_are_refused(spark):
    empty = spark.createDataFrame([], READING)
    with pytest.raises(ValueError):
        retention.plan_ticks(empty, period=timedelta(0))
    with pytest.raises(ValueError):
        window_start(F.col("ts"), 0)
    with pytest.raises(ValueError):
        bucket_start(F.col("ts"), 0)
