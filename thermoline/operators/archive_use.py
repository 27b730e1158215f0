"""Uses of the raw-document archive: what it holds, and refilling from it."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoline.operators import decoders
from thermoline.operators.stamp import stamp_readings
from thermoline.schemas import READING_COLUMNS

_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}


def field_types(doc: str) -> set[tuple[str, str]]:
    """Every field path of a JSON object with the types it has there."""
    found: set[tuple[str, str]] = set()
    # Only the type of a number matters, and some are too long to convert.
    number = lambda text: 0
    values = list(json.loads(doc, parse_int=number, parse_float=number).items())
    while values:
        path, value = values.pop()
        found.add((path, _TYPES.get(type(value), "number")))
        if isinstance(value, dict):
            values += [(f"{path}.{name}", inner) for name, inner in value.items()]
        elif isinstance(value, list):
            values += [(f"{path}[]", inner) for inner in value]
    return found


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows and times of each path and type within a batch."""
    for batch in batches:
        seen: dict[tuple[str, str], list[int]] = {}
        for doc, us in zip(batch.column("doc").to_pylist(), batch.column("us").to_pylist()):
            for field in field_types(doc):
                counts = seen.setdefault(field, [0, us, us])
                counts[:] = counts[0] + 1, min(counts[1], us), max(counts[2], us)
        rows = [(path.encode(errors="replace").decode(), kind, *counts) for (path, kind), counts in seen.items()]
        columns = zip(*rows) if rows else [[]] * 5
        types = (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["path", "type", "docs", "first", "last"])


def profile(archive: DataFrame) -> DataFrame:
    """Field paths and types of the archived documents, how often and since when.

    Names are joined by ``.``, and ``[]`` stands for the elements of an array.
    ``docs`` counts archived rows, each once however often it has the field.
    """
    rows = archive.select("doc", F.unix_micros("arrival_ts").alias("us"))
    counted = rows.mapInArrow(_count_fields, "path string, type string, docs long, first long, last long")
    return counted.groupBy("path", "type").agg(
        F.sum("docs").alias("docs"),
        F.timestamp_micros(F.min("first")).alias("first_ts"),
        F.timestamp_micros(F.max("last")).alias("last_ts"),
    )


def missing_readings(readings: DataFrame, archive: DataFrame) -> DataFrame:
    """Readings that the archived messages give and the table lacks.

    Reading ids follow from the message, so both sides are compared by id. A
    message that was archived several times belongs into the table as often.
    """
    archived = stamp_readings(decoders.decoded(archive, decoders.JSON, text="doc"))
    expected = archived.groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("expected"))
    present = readings.groupBy("uuid").agg(F.count(F.lit(1)).alias("present"))
    lacking = F.col("expected") - F.coalesce("present", F.lit(0))
    return (
        expected.join(present, "uuid", "left").where(lacking > 0)
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), lacking)))
        .select(*READING_COLUMNS)
    )
