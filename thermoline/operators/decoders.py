"""Decoding sensor messages into ``(sensor_id, temp)`` readings.

Four wire formats are understood:

``space``     ``17 72.0``: split at each single space; part 0 is the id, part 1
              the temperature, later parts are ignored.
``csv``       ``17,72.5``: the same at each comma. Quotes have no meaning.
``json``      an object with ``device_id`` and ``temperature``, given as
              numbers or strings; other fields are ignored, the last of a
              repeated key counts, names are case-sensitive.
``envelope``  ``<event ms>|{"device_id":..,"topic":..,"temperature":..}``:
              split at every pipe; part 0 with each ``ts_sep_flag`` removed is
              the event time, part 1 is a JSON object that must also hold
              ``topic``; later parts are ignored.

A row that fails gets the first applicable reason, tested in this order:

``missing_delimiter``  space, CSV or envelope text without its separator
``bad_json``           JSON or envelope body that is not one object
``missing_field``      a required field absent or null
``bad_number``         id, temperature or event time unreadable

Every format is decoded by the same set of column expressions, with the
format chosen per row, so a job over several feeds scans its input once and
all of the work runs as Spark expressions in the JVM: no Python per row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoline.functions.documents import END_FIELD, single_object
from thermoline.functions.numbers import parse_float32, parse_int32, parse_int64
from thermoline.functions.stages import evaluate_once

SPACE = "space"
CSV = "csv"
JSON = "json"
ENVELOPE = "envelope"
FORMATS = (SPACE, CSV, JSON, ENVELOPE)

# Reject reasons in the order they are tested.
MISSING_DELIMITER = "missing_delimiter"
BAD_JSON = "bad_json"
MISSING_FIELD = "missing_field"
BAD_NUMBER = "bad_number"
REASONS = (MISSING_DELIMITER, BAD_JSON, MISSING_FIELD, BAD_NUMBER)

# Text removed from the event-time part of an envelope.
ENVELOPE_TIME_MARKER = "ts_sep_flag"

# The format carried by each topic of the message log.
TOPIC_FORMATS: dict[str, str] = {
    "plant1/temp": JSON,
    "plant2/temp": JSON,
    "plant3/temp": JSON,
    "plant4/temp": JSON,
    "legacy/csv": CSV,
    "edge/envelope": ENVELOPE,
}

DECODED_COLUMNS = ("sensor_id", "temp", "event_topic", "event_ms")

_FIELDS_TYPE = f"struct<device_id string, temperature string, topic string, {END_FIELD} string>"

# A bare NaN or Infinity token read into a string field comes back quoted.
_QUOTED_SPECIAL = r'^"([+-]?(NaN|Infinity))"\z'

# The last temperature of the text is a string, so quotes in it are its own.
_TEMPERATURE_STRING = r"""(?s)temperature["']?\s*:\s*["'](?!.*temperature["']?\s*:)"""

_SPLIT_PATTERNS = {SPACE: " ", CSV: ",", ENVELOPE: r"\|"}


def _is_format(fmt: str | Column, *names: str) -> Column:
    if isinstance(fmt, str):
        return F.lit(fmt in names)
    return fmt.isin(*names)


def _split_parts(text: Column, fmt: str | Column) -> Column:
    """Parts of a delimited format; null for JSON. A null text counts as empty."""
    raw = F.coalesce(text, F.lit(""))
    if isinstance(fmt, str):
        if fmt not in _SPLIT_PATTERNS:
            return F.lit(None).cast("array<string>")
        return F.split(raw, _SPLIT_PATTERNS[fmt], -1)
    parts = None
    for name, pattern in _SPLIT_PATTERNS.items():
        branch = F.split(raw, pattern, -1)
        parts = F.when(fmt == name, branch) if parts is None else parts.when(fmt == name, branch)
    return parts


def format_of_topic(topic: Column, topic_formats: Mapping[str, str] = TOPIC_FORMATS) -> Column:
    """The wire format of each message from its topic; null for other topics."""
    by_format: dict[str, list[str]] = {}
    for name, fmt in topic_formats.items():
        by_format.setdefault(fmt, []).append(name)
    result = None
    for fmt, names in by_format.items():
        cond = topic.isin(*names)
        result = F.when(cond, F.lit(fmt)) if result is None else result.when(cond, F.lit(fmt))
    return result if result is not None else F.lit(None).cast("string")


def decode(df: DataFrame, fmt: str | Column, text: str = "payload") -> DataFrame:
    """Add decoded columns and a ``reason`` to every row of ``df``.

    ``fmt`` is one format name for all rows, or a column holding each row's
    format. Adds ``sensor_id`` (BIGINT within the 32-bit range), ``temp``
    (FLOAT), ``event_topic`` and ``event_ms`` (envelopes only), and
    ``reason``, null when the row decodes. The decoded columns are null on
    rows that fail, and replace any input columns of the same names.
    """
    if isinstance(fmt, str) and fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; expected one of {FORMATS}")
    df = df.drop(*[name for name in (*DECODED_COLUMNS, "reason") if name in df.columns])
    body = F.col(text)
    parts = F.col("__parts")
    fields = F.col("__fields")

    delimited = _is_format(fmt, SPACE, CSV, ENVELOPE)
    jsonish = _is_format(fmt, JSON, ENVELOPE)
    envelope = _is_format(fmt, ENVELOPE)

    json_text = F.when(_is_format(fmt, JSON), body).when(envelope, F.get(parts, 1))
    id_text = F.when(jsonish, fields["device_id"]).otherwise(F.get(parts, 0))
    raw_temp = fields["temperature"]
    unquoted = F.when(
        raw_temp.startswith('"') & ~json_text.rlike(_TEMPERATURE_STRING), F.regexp_replace(raw_temp, _QUOTED_SPECIAL, "$1")
    ).otherwise(raw_temp)
    temp_text = F.when(jsonish, unquoted).otherwise(F.get(parts, 1))
    time_text = F.when(envelope, F.replace(F.get(parts, 0), F.lit(ENVELOPE_TIME_MARKER), F.lit("")))

    # Each stage is computed once per row (see functions.stages): otherwise
    # the split and the JSON parse would be repeated in every expression
    # that reads them.
    if isinstance(fmt, str) and fmt not in _SPLIT_PATTERNS:
        # JSON alone has no parts to split.
        staged = df.withColumn("__parts", F.lit(None).cast("array<string>"))
    else:
        staged = evaluate_once(df, {"__parts": _split_parts(body, fmt)})
    staged = evaluate_once(staged, {"__fields": single_object(json_text, _FIELDS_TYPE)})
    staged = evaluate_once(
        staged,
        {
            "sensor_id": parse_int32(id_text),
            "temp": parse_float32(temp_text),
            "event_topic": F.when(envelope, fields["topic"]),
            "event_ms": parse_int64(time_text),
        },
    )
    reason = (
        F.when(delimited & (F.size(parts) < 2), F.lit(MISSING_DELIMITER))
        .when(jsonish & fields.isNull(), F.lit(BAD_JSON))
        .when(
            jsonish
            & (
                fields["device_id"].isNull()
                | fields["temperature"].isNull()
                | (envelope & fields["topic"].isNull())
            ),
            F.lit(MISSING_FIELD),
        )
        .when(
            F.col("sensor_id").isNull()
            | F.col("temp").isNull()
            | (envelope & F.col("event_ms").isNull()),
            F.lit(BAD_NUMBER),
        )
    )
    staged = staged.withColumn("reason", reason).drop("__parts", "__fields")
    ok = F.col("reason").isNull()
    return staged.withColumns({name: F.when(ok, F.col(name)) for name in DECODED_COLUMNS})


def decoded(df: DataFrame, fmt: str | Column, text: str = "payload") -> DataFrame:
    """Rows of ``df`` that decode, with the decoded columns added."""
    return decode(df, fmt, text).where(F.col("reason").isNull()).drop("reason")


def rejected(df: DataFrame, fmt: str | Column, text: str = "payload") -> DataFrame:
    """Rows of ``df`` that fail to decode, with their ``reason``."""
    return decode(df, fmt, text).where(F.col("reason").isNotNull()).drop(*DECODED_COLUMNS)


def decoded_strict(
    df: DataFrame, fmt: str | Column, text: str = "payload", row_id: str | None = None
) -> DataFrame:
    """Like :func:`decoded`, but the job fails on the first malformed row.

    The error names the reject reason (and ``row_id`` when given). Because
    the check runs inside the job, a failing job commits no output at all.
    """
    checked = decode(df, fmt, text)
    where = F.concat(F.lit(" in row "), F.col(row_id).cast("string")) if row_id else F.lit("")
    message = F.concat(F.lit("malformed message: "), F.col("reason"), where)
    ok = F.when(F.col("reason").isNull(), F.lit(True)).otherwise(
        F.raise_error(message).cast("boolean")
    )
    return checked.where(ok).drop("reason")
