"""Column-expression helpers. All of them build JVM-side Spark expressions;
none evaluates Python per row."""

from thermoline.functions.numbers import parse_float32, parse_int32, parse_int64
from thermoline.functions.identity import (
    epoch_ms,
    floor_div,
    stable_uuid,
    trunc_div,
    truncate_to_ms,
)
from thermoline.functions.keys import bucket_start, group_key, record_key
from thermoline.functions.documents import (
    JSON_READ_OPTIONS,
    dedupe_keys_last_wins,
    json_object,
    object_text,
    with_fields,
)
from thermoline.functions.stages import evaluate_once

__all__ = [
    "parse_float32",
    "parse_int32",
    "parse_int64",
    "epoch_ms",
    "floor_div",
    "stable_uuid",
    "trunc_div",
    "truncate_to_ms",
    "bucket_start",
    "group_key",
    "record_key",
    "JSON_READ_OPTIONS",
    "dedupe_keys_last_wins",
    "json_object",
    "object_text",
    "with_fields",
    "evaluate_once",
]
