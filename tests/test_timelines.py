"""Results that carry state along time, however time is cut into slices."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from statistics import median

import numpy as np
import pytest

from thermoline.operators import fleet, timelines
from thermoline.operators.ordered import slice_width
from thermoline.schemas import READINGS, SENSOR_REGISTRATIONS, SENSORS

START = datetime(2026, 3, 2, 8, tzinfo=timezone.utc)
HOT = 777
SLICES = [20, 1_000_000]


def _at(seconds: float | None) -> datetime | None:
    return None if seconds is None else START + timedelta(seconds=seconds)


def _rows(*samples: tuple[int, float, float]) -> list[tuple]:
    return [(sensor, _at(t), f"{i:04d}", temp) for i, (sensor, t, temp) in enumerate(samples)]


@pytest.fixture(scope="module")
def samples() -> list[tuple]:
    """A third of the readings come from one sensor; some repeat or tie."""
    rng = random.Random(7)
    rows = []
    for i in range(900):
        sensor = HOT if i % 3 == 0 else rng.randint(1, 12)
        temp = rng.choice([69.9, 70.0, 70.1, 85.0, 99.9, 100.0, 850.0, -40.0, float("nan"), 72.5, 73.0, 74.0, 90.0, 91.0])
        rows.append((sensor, _at(rng.choice([rng.randint(0, 3600), i])), f"{i:04d}", float(np.float32(temp))))
    return rows + rows[::50]


def _by_sensor(rows: list[tuple]) -> dict[int, list[tuple]]:
    sensors = defaultdict(list)
    for sensor, ts, uuid, temp in sorted(set(rows), key=lambda r: (r[0], r[1], r[2])):
        sensors[sensor].append((ts, uuid, temp))
    return sensors


def _result(df) -> list[tuple]:
    zoned = lambda v: v.replace(tzinfo=timezone.utc) if isinstance(v, datetime) else v
    return sorted((tuple(map(zoned, row)) for row in df.collect()), key=str)


@pytest.mark.parametrize("slice_rows", SLICES)
def test_episodes(spark, samples, slice_rows):
    expected = []
    for sensor, own in _by_sensor(samples).items():
        run = []
        for ts in sorted({ts for ts, _, _ in own}) + [None]:
            temps = [temp for other, _, temp in own if other == ts]
            if ts and all(np.float32(70) < temp < np.float32(100) for temp in temps):
                run.append((ts, temps))
            elif run:
                expected.append((sensor, run[0][0], run[-1][0], sum(len(t) for _, t in run), max(max(t) for _, t in run)))
                run = []
    df = spark.createDataFrame(samples, READINGS)
    assert _result(timelines.band_episodes(df, slice_rows)) == sorted(expected, key=str)


def test_an_instant_out_of_the_band_ends_an_episode(spark):
    df = spark.createDataFrame(_rows((1, 1, 80.0), (1, 2, 90.0), (1, 3, 100.0), (1, 4, 75.0)), READINGS)
    assert _result(timelines.band_episodes(df)) == [(1, _at(1), _at(2), 2, 90.0), (1, _at(4), _at(4), 1, 75.0)]


@pytest.mark.parametrize("slice_rows", SLICES)
def test_absences(spark, samples, slice_rows):
    expected, end = [], max(ts for _, ts, _, _ in samples)
    for sensor, own in _by_sensor(samples).items():
        times = sorted({ts for ts, _, _ in own})
        for ts, following in zip(times, times[1:] + [None]):
            gone = ts + timedelta(seconds=60)
            if following > gone if following else gone <= end:
                expected.append((sensor, gone, following))
    df = spark.createDataFrame(samples, READINGS)
    assert _result(timelines.sensor_absences(df, slice_rows=slice_rows)) == sorted(expected, key=str)


def test_readings_a_lifetime_apart_leave_no_gap(spark):
    df = spark.createDataFrame(_rows((1, 0, 80.0), (1, 60, 80.0), (1, 150, 80.0), (2, 300, 80.0)), READINGS)
    assert _result(timelines.sensor_absences(df)) == [(1, _at(120), _at(150)), (1, _at(210), None)]


@pytest.mark.parametrize("slice_rows", SLICES)
def test_places(spark, samples, slice_rows):
    rng = random.Random(8)
    moves = [
        (i, rng.choice([HOT, *range(1, 9)]), None, rng.choice([10.0 + i, 91.0, None]), 20.0, _at(rng.randint(-600, 3600) // 60 * 60))
        for i in range(120)
    ]
    moves += moves[:20]
    sensors = [(i, None, 0.5, float(i)) for i in (HOT, 2, 3, 10)]
    expected = []
    for row in samples:
        sensor, ts = row[:2]
        past = [(at, i, lat, lon) for i, other, _, lat, lon, at in moves if other == sensor and lat and lat <= 90 and at <= ts]
        known = [(lat, lon, None) for other, _, lat, lon in sensors if other == sensor] or [(None, None, None)]
        at, _, lat, lon = max(past) if past else (None, None, *known[0][:2])
        expected.append((*row, lat, lon, at))
    placed = timelines.place_readings(
        spark.createDataFrame(samples, READINGS), spark.createDataFrame(moves, SENSOR_REGISTRATIONS),
        spark.createDataFrame(sensors, SENSORS), slice_rows,
    )
    assert [str(r) for r in _result(placed)] == sorted(map(str, expected))


def test_series_fill_short_gaps(spark):
    df = spark.createDataFrame(_rows((1, 10, 71.0), (1, 100, 75.0), (1, 100, 74.0)), READINGS)
    expected = [(1, _at(30), 71.0, _at(10)), (1, _at(60), 71.0, _at(10)), (1, _at(120), 74.0, _at(100)), (1, _at(150), 74.0, _at(100))]
    assert _result(timelines.regular_series(df)) == sorted(expected, key=str)


def test_unusual_readings(spark, samples):
    rows = samples + [(50, _at(i), f"x{i}", t) for i, t in enumerate([70.0, 71.0, 72.0, 73.0, 850.0])] + [(51, _at(1), "y", 1.0), (51, _at(2), "z", 9.0)]
    expected = []
    for sensor, own in _by_sensor(rows).items():
        finite = [row for row in own if row[2] == row[2]]
        if finite:
            typical = median(temp for _, _, temp in finite)
            spread = median(abs(temp - typical) for _, _, temp in finite)
            expected += [(uuid, sensor, ts, temp, typical, spread) for ts, uuid, temp in finite if abs(temp - typical) > 5 * spread]
    result = _result(fleet.unusual_readings(spark.createDataFrame(rows, READINGS)))
    assert result == sorted(expected, key=str)
    assert [row for row in result if row[1] in (50, 51)] == [("x4", 50, _at(4), 850.0, 72.0, 1.0)]


def test_fleet_lists_silent_and_unregistered_sensors(spark):
    readings = spark.createDataFrame(_rows((1, 5, 71.0), (1, 5, 72.0), (1, 2, 99.0), (3, 1, float("nan"))), READINGS)
    sensors = spark.createDataFrame([(1, " A ", 1.0, 2.0), (2, None, 0.0, 0.0)], SENSORS)
    result = _result(fleet.fleet_status(sensors, readings))
    assert result[:2] == [(1, " A ", 1.0, 2.0, _at(5), 72.0), (2, None, 0.0, 0.0, None, None)]
    assert result[2][:5] == (3, None, None, None, _at(1)) and np.isnan(result[2][5])


def test_slices_stay_small(spark):
    crowded = [(1, _at(5), str(i), 1.0) for i in range(40)] + [(2, _at(i * 60), str(i), 1.0) for i in range(600)]
    df = spark.createDataFrame(crowded, READINGS)
    width = slice_width(df, rows=50)
    counts = defaultdict(int)
    for _, ts, _, _ in crowded:
        counts[int(ts.timestamp() * 1e6) // width] += 1
    assert max(counts.values()) <= 100


def test_empty_tables(spark):
    empty, moves, sensors = (spark.createDataFrame([], s) for s in (READINGS, SENSOR_REGISTRATIONS, SENSORS))
    results = [
        timelines.band_episodes(empty), timelines.sensor_absences(empty), timelines.place_readings(empty, moves, sensors),
        timelines.regular_series(empty), fleet.unusual_readings(empty), fleet.fleet_status(sensors, empty),
    ]
    assert all(df.collect() == [] for df in results)
