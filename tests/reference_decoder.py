"""A plain-Python decoder written directly from the format rules, used as an
independent check of the Spark decoders. It is slow and row-at-a-time on
purpose: it shares no code with the library."""

from __future__ import annotations

import json
import math
import re
from decimal import Decimal

import numpy as np

INT_RE = re.compile(r"[+-]?[0-9]+\Z")
FLOAT_RE = re.compile(
    r"[\x00-\x20]*([+-]?(?:NaN|Infinity|(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?))"
    r"[fFdD]?[\x00-\x20]*\Z"
)
SPECIAL_RE = re.compile(r"[\x00-\x20]*[+-]?(NaN|Infinity)[fFdD][\x00-\x20]*\Z")

INVALID = object()


def parse_id(text):
    if not isinstance(text, str) or not INT_RE.match(text):
        return None
    value = int(text)
    return value if -(2**31) <= value < 2**31 else None


def parse_long(text):
    if not isinstance(text, str) or not INT_RE.match(text):
        return None
    value = int(text)
    return value if -(2**63) <= value < 2**63 else None


def nearest_float32(literal: str) -> float:
    """The float32 nearest to the exact decimal value of ``literal`` (ties to
    even), without rounding through float64 first."""
    if "NaN" in literal or "Infinity" in literal:
        return float(np.float32(float(literal)))
    # Beyond this, an exponent changes nothing, but Decimal has its limits.
    mantissa, _, exponent = literal.lower().partition("e")
    exact = Decimal(f"{mantissa}e{max(-99_999, min(int(exponent or 0), 99_999))}")
    sign = -1.0 if exact.is_signed() else 1.0
    if exact.is_zero() or exact.adjusted() < -50:
        return sign * 0.0
    if exact.adjusted() > 40:
        return sign * math.inf
    guess = np.float32(float(exact))
    if math.isinf(guess):
        below = np.nextafter(guess, np.float32(0))
        limit = Decimal(float(below)) + (Decimal(float(below)) - Decimal(float(np.nextafter(below, np.float32(0))))) / 2
        return float(guess) if abs(exact) >= limit else float(below)
    best = None
    for candidate in (np.nextafter(guess, np.float32(-np.inf)), guess, np.nextafter(guess, np.float32(np.inf))):
        if math.isinf(candidate):
            continue
        gap = abs(Decimal(float(candidate)) - exact)
        even = int(np.float32(candidate).view(np.int32)) % 2 == 0
        key = (gap, not even)
        if best is None or key < best[0]:
            best = (key, candidate)
    return float(best[1])


def parse_temp(text):
    if not isinstance(text, str) or SPECIAL_RE.match(text):
        return None
    m = FLOAT_RE.match(text)
    if not m:
        return None
    return nearest_float32(m.group(1))


def lenient_json(text):
    """One JSON object, also with unquoted or single-quoted keys; else INVALID."""
    if text is None:
        return INVALID
    for candidate in (text, _requote(text)):
        try:
            value = json.loads(candidate)
        except ValueError:
            continue
        return value if isinstance(value, dict) else INVALID
    return INVALID


def _requote(text):
    fixed = re.sub(r"'([^']*)'", r'"\1"', text)
    return re.sub(r'([{,]\s*)([A-Za-z_$][A-Za-z0-9_$]*)\s*:', r'\1"\2":', fixed)


def _id_of(value):
    if isinstance(value, bool):
        return None
    if isinstance(value, int):
        return value if -(2**31) <= value < 2**31 else None
    if isinstance(value, str):
        return parse_id(value)
    return None


def _temp_of(value):
    if isinstance(value, bool):
        return None
    if isinstance(value, (int, float)):
        return float(np.float32(value))
    if isinstance(value, str):
        return parse_temp(value)
    return None


def _text_of(value):
    return value if isinstance(value, str) else json.dumps(value, separators=(",", ":"))


def decode(fmt, text):
    """``(reason, sensor_id, temp, event_topic, event_ms)`` for one payload."""
    if fmt in ("space", "csv"):
        parts = (text or "").split(" " if fmt == "space" else ",")
        if len(parts) < 2:
            return ("missing_delimiter", None, None, None, None)
        sid, temp = parse_id(parts[0]), parse_temp(parts[1])
        if sid is None or temp is None:
            return ("bad_number", None, None, None, None)
        return (None, sid, temp, None, None)
    if fmt == "json":
        obj = lenient_json(text)
        if obj is INVALID:
            return ("bad_json", None, None, None, None)
        if obj.get("device_id") is None or obj.get("temperature") is None:
            return ("missing_field", None, None, None, None)
        sid, temp = _id_of(obj["device_id"]), _temp_of(obj["temperature"])
        if sid is None or temp is None:
            return ("bad_number", None, None, None, None)
        return (None, sid, temp, None, None)
    if fmt == "envelope":
        parts = (text or "").split("|")
        if len(parts) < 2:
            return ("missing_delimiter", None, None, None, None)
        obj = lenient_json(parts[1])
        if obj is INVALID:
            return ("bad_json", None, None, None, None)
        if any(obj.get(k) is None for k in ("device_id", "topic", "temperature")):
            return ("missing_field", None, None, None, None)
        sid, temp = _id_of(obj["device_id"]), _temp_of(obj["temperature"])
        event_ms = parse_long(parts[0].replace("ts_sep_flag", ""))
        if sid is None or temp is None or event_ms is None:
            return ("bad_number", None, None, None, None)
        return (None, sid, temp, _text_of(obj["topic"]), event_ms)
    raise ValueError(fmt)


def same_float(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b
