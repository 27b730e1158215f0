"""Stable row ids and exact time arithmetic.

Stored readings carry a 36-character id. Generating it with ``uuid()`` would
give a replayed micro-batch new ids, so the id is instead a hash of the
source row's identity columns: replays and exact repeats get the same id,
different source rows get different ones, on every run.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between identity values before hashing (ASCII unit separator).
_UNIT_SEPARATOR = "\x1f"


def stable_uuid(*identity: Column) -> Column:
    """Lowercase 8-4-4-4-12 hex id derived from the MD5 of the identity.

    Pass timestamps as epoch numbers (for example ``F.unix_micros(ts)``) so
    the id does not depend on the session time zone.
    """
    digest = F.md5(F.concat_ws(_UNIT_SEPARATOR, *[c.cast("string") for c in identity]))
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.substring(digest, 13, 4),
        F.substring(digest, 17, 4),
        F.substring(digest, 21, 12),
    )


def trunc_div(value: Column, divisor: int) -> Column:
    """Integer division truncating toward zero (SQL ``div``), exact for BIGINT."""
    return F.call_function("div", value, F.lit(divisor))


def floor_div(value: Column, divisor: int) -> Column:
    """Integer division rounding toward negative infinity, exact for BIGINT."""
    return trunc_div(value - F.pmod(value, F.lit(divisor)), divisor)


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp, rounded down."""
    return floor_div(F.unix_micros(ts), 1000)


def truncate_to_ms(ts: Column) -> Column:
    """The timestamp with any sub-millisecond part removed."""
    return F.timestamp_millis(epoch_ms(ts))
