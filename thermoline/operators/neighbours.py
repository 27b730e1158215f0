"""Sensors beside the sensors nearest to them.

Places are points on a unit sphere, so the 180-degree meridian and the poles
need no special care. Space is cut into cubic cells, and each place is compared
with those in its own and the adjoining cells only. Whatever is nearer than a
cell is wide lies in these cells, so a place is settled once it has enough
neighbours within that distance; the few that are not settled try again with
wider cells. Cells start so narrow that none is crowded.

Sensors that share a place are searched for once. Of all sensors at one place,
only those with the lowest ids can be neighbours of others.
"""

from __future__ import annotations

from math import sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoline.operators.fleet import typical_temperatures
from thermoline.operators.keyed import valid_placement
from thermoline.sources.tables import stored

NEIGHBOURS = 5
CELL_PLACES = 200  # places in the fullest cell at first
LEAST_WIDTH = 1e-9  # of a cell, in radii of the sphere
WIDEST = 2.0  # all cells around a place then cover the sphere

PLACE = ("latitude", "longitude")
_AXES = ("x", "y", "z")


def _point() -> list[Column]:
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    return [
        (F.cos(latitude) * F.cos(longitude)).alias("x"),
        (F.cos(latitude) * F.sin(longitude)).alias("y"),
        F.sin(latitude).alias("z"),
    ]


def _cell(width: float) -> list[Column]:
    return [F.floor(F.col(axis) / width).alias(f"cell_{axis}") for axis in _AXES]


def _first_width(places: DataFrame, most: int) -> float:
    width = WIDEST / 8
    while width > LEAST_WIDTH:
        fullest = places.groupBy(*_cell(width)).count().agg(F.max("count")).first()[0] or 0
        if fullest <= most:
            break
        width *= min(0.5, sqrt(most / fullest))
    return width


def _nearest(places: DataFrame, wanted: int, cell_places: int) -> DataFrame:
    """For each place, the ``wanted`` nearest sensors, those at it included."""
    width = _first_width(places, cell_places)
    unsettled, found = places.select(*PLACE, *_AXES), None
    near = F.explode(F.array(*[F.lit(step) for step in (-1, 0, 1)]))
    while True:
        around = unsettled.select("*", *_cell(width))
        for axis in _AXES:
            around = around.withColumn("step", near).withColumn(f"cell_{axis}", F.col(f"cell_{axis}") + F.col("step"))
        others = places.select(*_cell(width), *[F.col(axis).alias(f"other_{axis}") for axis in _AXES], F.explode("here").alias("other"))
        squares = [(F.col(axis) - F.col(f"other_{axis}")) ** 2 for axis in _AXES]
        # Chords order places as great-circle distances do. Rounding, to some
        # micrometres on Earth, lets equal distances tie.
        chord = F.round(F.sqrt(squares[0] + squares[1] + squares[2]), 12)
        ranked = Window.partitionBy(*PLACE).orderBy("chord", "other.sensor_id")
        top = (
            around.join(others, [f"cell_{axis}" for axis in _AXES]).withColumn("chord", chord)
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= wanted)
            .groupBy(*PLACE, *_AXES)
            .agg(F.sort_array(F.collect_list(F.struct("chord", "other.sensor_id", "other.typical"))).alias("nearest"))
        )
        top = stored(top, "nearest-sensors")
        settled = (F.size("nearest") == wanted) & (F.element_at("nearest", -1)["chord"] < width) | F.lit(width >= WIDEST)
        done = top.where(settled).select(*PLACE, "nearest")
        found = done if found is None else found.unionByName(done)
        unsettled = top.where(~settled).select(*PLACE, *_AXES)
        if width >= WIDEST or unsettled.isEmpty():
            return found
        width = min(width * 4, WIDEST)


def _median(values: Column) -> Column:
    """Median of an array; null if it is empty."""
    values, n = F.sort_array(values), F.size(values)
    middle = lambda place: F.get(values, place.cast("int"))
    return (middle(F.floor((n - 1) / 2)) + middle(F.floor(n / 2))) / 2


def neighbour_comparison(
    readings: DataFrame, sensors: DataFrame, k: int = NEIGHBOURS, cell_places: int = CELL_PLACES
) -> DataFrame:
    """What each placed sensor usually reports, and what those around it do.

    ``typical`` is the median of a sensor's temperatures, and ``around`` the
    median of ``typical`` over the ``k`` nearest other sensors, the lowest ids
    first among equally near ones. Sensors without a finite reading or without
    a place take no part; latitude and longitude 0 mean that there is none.
    """
    placed = valid_placement(F.col("latitude"), F.col("longitude")) & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
    members = sensors.where(placed).select(F.col("id").alias("sensor_id"), *PLACE)
    members = stored(members.join(typical_temperatures(readings), "sensor_id"), "placed-sensors")
    lowest = Window.partitionBy(*PLACE).orderBy("sensor_id")
    places = (
        members.withColumn("rank", F.row_number().over(lowest)).where(F.col("rank") <= k + 1)
        .groupBy(*PLACE).agg(F.collect_list(F.struct("sensor_id", "typical")).alias("here"))
        .select(*PLACE, *_point(), "here")
    )
    nearest = _nearest(stored(places, "sensor-places"), k + 1, cell_places)
    others = F.slice(F.filter("nearest", lambda other: other["sensor_id"] != F.col("sensor_id")), 1, k)
    return members.join(nearest, list(PLACE)).select(
        "sensor_id", "typical", _median(F.transform(others, lambda other: other["typical"])).alias("around")
    )


# Reference statement over the same tables, comparing all pairs of sensors.
NEIGHBOUR_COMPARISON_SQL = """
WITH once AS (SELECT DISTINCT sensor_id, ts, uuid, temp FROM readings WHERE isfinite(temp)),
typical AS (SELECT sensor_id, median(CAST(temp AS DOUBLE)) AS typical FROM once GROUP BY sensor_id),
placed AS (
  SELECT sensor_id, typical, cos(radians(latitude)) * cos(radians(longitude)) AS x,
    cos(radians(latitude)) * sin(radians(longitude)) AS y, sin(radians(latitude)) AS z
  FROM typical JOIN sensors ON id = sensor_id
  WHERE latitude > -90 AND latitude <= 90 AND longitude > -180 AND longitude <= 180 AND NOT (latitude = 0 AND longitude = 0)
), ranked AS (
  SELECT a.sensor_id, a.typical, b.typical AS other, row_number() OVER (
    PARTITION BY a.sensor_id ORDER BY round(sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2 + (a.z - b.z) ** 2), 12), b.sensor_id) AS place
  FROM placed a LEFT JOIN placed b ON a.sensor_id <> b.sensor_id
)
SELECT sensor_id, typical, median(other) AS around FROM ranked WHERE place <= 5 GROUP BY sensor_id, typical
"""
