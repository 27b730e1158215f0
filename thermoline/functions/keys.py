"""Event-time buckets and the two text keys derived from decoded envelopes.

Buckets are epoch-aligned tumbling windows whose start is the event time
divided by the width with the quotient truncated toward zero, times the
width. For non-negative times this equals ``window(t, width).start``; for
negative times it differs (``-1`` lands in bucket ``0``), which is why plain
integer arithmetic is used instead of ``window``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermoline.functions.identity import trunc_div

# Width of an event-time bucket in milliseconds.
BUCKET_WIDTH_MS = 30_000


def bucket_start(event_ms: Column, width_ms: int = BUCKET_WIDTH_MS) -> Column:
    """Start of the bucket holding ``event_ms``: quotient truncated toward zero."""
    if width_ms <= 0:
        raise ValueError("a bucket must be at least one millisecond wide")
    return trunc_div(event_ms, width_ms) * F.lit(width_ms)


def bucket_end(bucket_ms: Column, width_ms: int = BUCKET_WIDTH_MS) -> Column:
    """Inclusive end of a bucket, ``start + width - 1`` (null on overflow)."""
    return F.try_add(bucket_ms, F.lit(width_ms - 1).cast("bigint"))


def record_key(sensor_id: Column, event_topic: Column, event_ms: Column) -> Column:
    """``<sensor>_<topic>_<event ms>`` from the parsed numbers.

    ``concat`` rather than ``concat_ws``: a missing part makes the key null
    instead of silently shortening it.
    """
    return F.concat(
        sensor_id.cast("string"), F.lit("_"), event_topic, F.lit("_"), event_ms.cast("string")
    )


def group_key(sensor_id: Column, bucket_ms: Column) -> Column:
    """``<sensor>_<bucket start>``."""
    return F.concat(sensor_id.cast("string"), F.lit("_"), bucket_ms.cast("string"))
