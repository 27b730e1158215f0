"""Working along time within each sensor, without a task per sensor.

Some results need a reading's predecessors: the last placement before it, the
gap behind it, whether an episode goes on. A window over all readings of a
sensor would give them, but would put a busy sensor into one task. Here time
is cut into slices of a bounded number of rows, and windows cover one sensor
within one slice. What a slice needs from earlier ones is a single row per
sensor and slice: those rows are small, are joined back by the same keys that
the readings are already dealt by, and carry the state over every cut.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoline.functions.identity import floor_div

SLICE = "slice"

# A slice has at most this many rows of all sensors together, and at most this
# share of the table.
SLICE_ROWS = 1_000_000
LEAST_SLICES = 32

_DAY = timedelta(days=1) // timedelta(microseconds=1)


def slice_width(df: DataFrame, ts: str = "ts", rows: int = SLICE_ROWS) -> int:
    """Microseconds of a slice, from the times of ``df``.

    Counts rows per slice and narrows the slices until the fullest one is
    small enough; one reading of the time column for each step, usually two or
    three in all. Rows of one instant are never separated.
    """
    width = _DAY
    while True:
        counts = df.groupBy(floor_div(F.unix_micros(F.col(ts)), width)).agg(F.count(F.lit(1)).alias("n"))
        fullest, total = counts.agg(F.max("n"), F.sum("n")).first()
        most = min(rows, max((total or 0) // LEAST_SLICES, 1))
        if (fullest or 0) <= 2 * most or width == 1:
            return width
        width = max(width * most // fullest, 1)


def sliced(df: DataFrame, width: int, ts: str = "ts") -> DataFrame:
    """``df`` with the ``slice`` of each row."""
    return df.withColumn(SLICE, floor_div(F.unix_micros(F.col(ts)), width))


def carry(rows: DataFrame, value: Column, name: str, ties: Sequence[str] = (), before: bool = False) -> DataFrame:
    """Adds ``name``: the latest ``value`` of the same sensor that isn't null.

    ``rows`` come from :func:`sliced` and are taken in the order of ``ts``, then
    ``ties``. A row's own value counts too, unless ``before`` asks for earlier
    rows only.
    """
    order = ("ts", *ties)
    rows = rows.withColumn("__value", value)
    latest = F.max(F.when(F.col("__value").isNotNull(), F.struct(*order, "__value")))
    slices = rows.groupBy("sensor_id", SLICE).agg(latest["__value"].alias("__last"))
    earlier = Window.partitionBy("sensor_id").orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("sensor_id", SLICE, F.last("__last", ignorenulls=True).over(earlier).alias("__carried"))
    within = Window.partitionBy("sensor_id", SLICE).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    own = rows.withColumn("__own", F.last("__value", ignorenulls=True).over(within))
    return (
        own.join(carried, ["sensor_id", SLICE])
        .withColumn(name, F.coalesce("__own", "__carried"))
        .drop("__value", "__own", "__carried")
    )
