"""Turning decoded samples into stored readings.

A stored reading is ``(sensor_id, ts, uuid, temp)``. ``ts`` is the arrival
time of the source row (whole milliseconds), never the event time and never
the time of the run, so re-running a job stores the same rows. ``uuid`` is a
hash of the source row's identity, so a replayed batch or an exact repeat
gets the same id and two different source rows never share one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from thermoline.functions.identity import stable_uuid, truncate_to_ms


def identity_columns(df: DataFrame, names: Sequence[str]) -> list[Column]:
    """Identity columns as time-zone independent values (timestamps as epoch µs)."""
    out = []
    for name in names:
        dtype = df.schema[name].dataType
        if isinstance(dtype, (TimestampType, TimestampNTZType)):
            out.append(F.unix_micros(F.col(name).cast("timestamp")))
        else:
            out.append(F.col(name))
    return out


def stamp_readings(
    samples: DataFrame,
    ts: str = "arrival_ts",
    identity: Sequence[str] = ("message_id", "arrival_ts"),
    extra: Sequence[str] = (),
) -> DataFrame:
    """``(sensor_id, ts, uuid, temp)`` for each decoded sample, repeats kept.

    ``extra`` names columns of ``samples`` carried along after the four.
    """
    return samples.select(
        F.col("sensor_id"),
        truncate_to_ms(F.col(ts)).alias("ts"),
        stable_uuid(*identity_columns(samples, identity)).alias("uuid"),
        F.col("temp"),
        *[F.col(name) for name in extra],
    )
