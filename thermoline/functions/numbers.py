"""Strict number parsing for message fields.

Spark's own string casts are lenient: they trim surrounding white space from
integers and accept ``inf``, ``nan`` and hexadecimal floats. Sensor messages
follow stricter rules, so each cast is guarded by a pattern first and only
``try_cast`` (which yields null instead of failing under ANSI mode) does the
conversion:

* an id is ASCII digits with an optional leading sign and nothing else, within
  the target integer range; leading zeros are allowed;
* a temperature is a decimal number with optional sign, fraction, exponent
  and one trailing type letter (``f``, ``F``, ``d`` or ``D``), or ``NaN`` or
  ``Infinity`` with an optional sign; spaces and control characters around
  it are ignored, and the value becomes the nearest 32-bit float.

``\\z`` anchors the end of the text; ``$`` would also accept a trailing line
break.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# Characters U+0000 to U+0020 may surround a temperature.
FLOAT_PATTERN = (
    r"^[\x00-\x20]*[+-]?"
    r"(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)"
    r"[\x00-\x20]*\z"
)


def parse_int32(text: Column) -> Column:
    """Signed 32-bit integer from strict decimal text, as BIGINT; else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int")).cast("bigint")


def parse_int64(text: Column) -> Column:
    """Signed 64-bit integer from strict decimal text; else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_float32(text: Column) -> Column:
    """Nearest 32-bit float of a decimal, NaN or Infinity text; else null."""
    return F.when(text.rlike(FLOAT_PATTERN), text.try_cast("float"))
