"""Sensors beside their neighbours, the history of expired readings, and what
the archive holds. All rows are made up for the tests."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone
from statistics import median

import pytest

from thermoline.operators import archive, archive_use, history, neighbours
from thermoline.plans import jobs
from thermoline.schemas import ARCHIVE, READINGS, SENSORS
from thermoline.session import run_folder
from thermoline.sources.tables import read_readings

START = datetime(2026, 3, 2, 8, tzinfo=timezone.utc)


def _places() -> dict[int, tuple[float | None, float | None]]:
    """Crowded and lonely sensors, some at one place, by the poles or the meridian."""
    rng = random.Random(3)
    places = {i: (rng.uniform(-89, 90), rng.uniform(-179, 180)) for i in range(60)}
    places |= {i: (48 + rng.random() / 1000, 11 + rng.random() / 1000) for i in range(100, 180)}
    places |= {i: (10.0, 20.0) for i in range(200, 230)}
    places |= {300: (5.0, 180.0), 301: (5.0, -179.99), 302: (90.0, 7.0), 303: (89.9, -170.0), 304: (0.0, 0.0), 305: (91.0, 1.0), 306: (None, 1.0)}
    return places


@pytest.mark.parametrize("cell_places", [3, 200])
def test_neighbours_equal_all_pairs(spark, cell_places):
    places, rng = _places(), random.Random(4)
    readings = [(i, START, f"{i}-{n}", float(rng.randint(0, 90))) for i in places for n in range(rng.randint(0, 4))]
    readings += readings[::7] + [(300, START, "nan", float("nan"))]
    own = {i: [row[3] for row in set(readings) if row[0] == i and row[3] == row[3]] for i in places}
    typical = {
        i: median(own[i]) for i, (lat, lon) in places.items() if own[i] and lat and lat <= 90
    }

    def distance(a: int, b: int) -> float:
        (lat, lon), (lat2, lon2) = ([math.radians(v) for v in places[i]] for i in (a, b))
        half = math.sin((lat - lat2) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon - lon2) / 2) ** 2
        return round(2 * math.sqrt(half), 12)

    expected = {}
    for i in typical:
        near = sorted((other for other in typical if other != i), key=lambda other: (distance(i, other), other))[:5]
        expected[i] = (typical[i], median(typical[other] for other in near))
    sensors = spark.createDataFrame([(i, None, lat, lon) for i, (lat, lon) in places.items()], SENSORS)
    result = neighbours.neighbour_comparison(spark.createDataFrame(readings, READINGS), sensors, cell_places=cell_places)
    assert {row["sensor_id"]: (row["typical"], row["around"]) for row in result.collect()} == expected


def test_few_or_no_sensors(spark):
    sensors = spark.createDataFrame([(1, None, 1.0, 2.0)], SENSORS)
    readings = spark.createDataFrame([(1, START, "a", 5.0)], READINGS)
    assert [tuple(row) for row in neighbours.neighbour_comparison(readings, sensors).collect()] == [(1, 5.0, None)]
    assert neighbours.neighbour_comparison(readings.limit(0), sensors).collect() == []


def test_a_repeated_run_adds_nothing_to_the_history(spark):
    root = run_folder(spark, "history-test")
    at = lambda seconds: START + timedelta(seconds=seconds)
    first = spark.createDataFrame([(1, at(0), "a", 70.0), (1, at(29), "b", float("nan")), (1, at(61), "c", 1.0)], READINGS)
    late = spark.createDataFrame([(1, at(60), "d", 5.0), (1, at(10), "e", 60.0), (2, at(0), "f", 8.0)], READINGS)
    for live, run, rows in (("1", "first", first), ("2", "first", first), ("3", "late", late)):
        history.move_expired(rows, f"{root}/history", f"{root}/{live}", run, at(120), late=run == "late")
    rows = {(r["sensor_id"], r["n"], r["n_late"], r["min_temp"], str(r["max_temp"])) for r in history.read_history(spark, f"{root}/history").collect()}
    assert rows == {(1, 3, 1, 60.0, "nan"), (1, 1, 1, 5.0, "5.0"), (2, 1, 1, 8.0, "8.0")}
    assert [r["uuid"] for r in read_readings(spark, f"{root}/2").collect()] == ["c"]


def test_archive_profile(spark):
    docs = ['{"a":{"b":[1,"x",2]}}', '{"a":null,"A ":true,"":{"":[[]]}}', '{"a":{"b":[3]},"n":' + "9" * 5000 + "}", "{}"]
    rows = [(i, "plant1/temp", START + timedelta(seconds=i), doc) for i, doc in enumerate(docs)]
    result = archive_use.profile(spark.createDataFrame(rows, ARCHIVE).repartition(3))
    found = {(r["path"], r["type"]): (r["docs"], r["first_ts"].second, r["last_ts"].second) for r in result.collect()}
    assert found == {
        ("a", "object"): (2, 0, 2), ("a.b", "array"): (2, 0, 2), ("a.b[]", "number"): (2, 0, 2), ("a.b[]", "string"): (1, 0, 0),
        ("a", "null"): (1, 1, 1), ("A ", "boolean"): (1, 1, 1), ("", "object"): (1, 1, 1), (".", "array"): (1, 1, 1),
        (".[]", "array"): (1, 1, 1), ("n", "number"): (1, 2, 2),
    }


def test_backfill_adds_each_missing_copy_once(spark):
    payload = '{"device_id": %d, "temperature": %s}'
    sent = [(1, payload % (1, "70.5")), (1, payload % (1, "70.5")), (2, payload % (2, "NaN")), (3, payload % (3, "1")), (4, '{"x": 1}')]
    messages = spark.createDataFrame(
        [(i, "plant1/temp", START + timedelta(seconds=i), text) for i, text in sent],
        "message_id long, topic string, arrival_ts timestamp, payload string",
    )
    archived = archive.archive_documents(messages)
    whole = archive_use.missing_readings(spark.createDataFrame([], READINGS), archived).persist()
    assert whole.count() == 4
    table = run_folder(spark, "backfill-test")
    whole.where("sensor_id = 3").unionByName(whole.where("sensor_id = 1").limit(1)).write.parquet(table)
    added = jobs.backfill_from_archive(spark, table, archived).where("restored").collect()
    assert sorted(row["sensor_id"] for row in added) == [1, 2]
    assert jobs.backfill_from_archive(spark, table, archived).where("restored").count() == 0
