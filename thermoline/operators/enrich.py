"""Event-time enrichment of decoded envelopes.

Each decoded envelope gets its 30-second event-time bucket, a record key
``<sensor>_<topic>_<event ms>``, a group key ``<sensor>_<bucket start>``, and
its JSON body returned with three fields set: ``id_key`` (the record key),
``id_groupBykey`` (the group key) and ``evnt_timestamp`` (the bucket start).
Those three field names are kept exactly as downstream consumers expect
them. Late events are kept and get their old bucket; nothing here needs a
watermark, because no state is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoline.functions.documents import (
    allow_repeated_keys,
    dedupe_keys_last_wins,
    json_object,
    object_text,
    with_fields,
)
from thermoline.functions.stages import evaluate_once
from thermoline.functions.keys import BUCKET_WIDTH_MS, bucket_end, bucket_start, group_key, record_key

# Field names set in the enriched document.
DOC_RECORD_KEY = "id_key"
DOC_GROUP_KEY = "id_groupBykey"
DOC_BUCKET = "evnt_timestamp"


def time_bucket(envelopes: DataFrame, width_ms: int = BUCKET_WIDTH_MS) -> DataFrame:
    """Add ``bucket_ms`` and its inclusive end ``bucket_end_ms``."""
    return envelopes.withColumn("bucket_ms", bucket_start(F.col("event_ms"), width_ms)).withColumn(
        "bucket_end_ms", bucket_end(F.col("bucket_ms"), width_ms)
    )


def with_record_key(envelopes: DataFrame) -> DataFrame:
    """Add ``record_key`` from the parsed id, inner topic and event time."""
    return envelopes.withColumn(
        "record_key", record_key(F.col("sensor_id"), F.col("event_topic"), F.col("event_ms"))
    )


def with_group_key(envelopes: DataFrame, width_ms: int = BUCKET_WIDTH_MS) -> DataFrame:
    """Add ``group_key`` from the parsed id and the bucket start."""
    bucket = bucket_start(F.col("event_ms"), width_ms)
    return envelopes.withColumn("group_key", group_key(F.col("sensor_id"), bucket))


def envelope_body(payload: str = "payload") -> F.Column:
    """Part 1 of an envelope: the JSON body between the first two pipes."""
    return F.get(F.split(F.coalesce(F.col(payload), F.lit("")), r"\|", -1), 1)


def enrich_json(envelopes: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``doc``: the body with every field kept and the three fields set.

    Expects ``record_key``, ``group_key`` and ``bucket_ms``. A repeated body
    key appears once with its last value.
    """
    allow_repeated_keys(envelopes.sparkSession)
    parsed = evaluate_once(envelopes, {"__body": json_object(envelope_body(payload))})
    doc = with_fields(
        dedupe_keys_last_wins(F.col("__body")),
        {
            DOC_RECORD_KEY: F.col("record_key"),
            DOC_GROUP_KEY: F.col("group_key"),
            DOC_BUCKET: F.col("bucket_ms"),
        },
    )
    return parsed.withColumn("doc", object_text(doc)).drop("__body")


def enrich_envelopes(envelopes: DataFrame, width_ms: int = BUCKET_WIDTH_MS) -> DataFrame:
    """Bucket, both keys and the enriched document for decoded envelopes."""
    out = time_bucket(envelopes, width_ms)
    out = with_record_key(out)
    out = out.withColumn("group_key", group_key(F.col("sensor_id"), F.col("bucket_ms")))
    return enrich_json(out)


def stats_by_bucket(envelopes: DataFrame, width_ms: int = BUCKET_WIDTH_MS) -> DataFrame:
    """Count, lowest and highest temperature per sensor and event-time bucket.

    Buckets without readings are absent; NaN ranks above every number.
    """
    return (
        envelopes.withColumn("bucket_ms", bucket_start(F.col("event_ms"), width_ms))
        .groupBy("sensor_id", "bucket_ms")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("temp").alias("min_temp"),
            F.max("temp").alias("max_temp"),
        )
        .select(
            "sensor_id",
            "bucket_ms",
            group_key(F.col("sensor_id"), F.col("bucket_ms")).alias("group_key"),
            "n",
            "min_temp",
            "max_temp",
        )
    )
