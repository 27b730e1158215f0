"""Several feeds decoded together: the message log (one format per topic)
and the plain-text line feed.

Both are first brought to one shape, ``source, source_id, ts, text, fmt``,
where ``source`` is the topic or ``socket`` and ``source_id`` the message or
line id. The union is decoded once, so each input table is scanned once
whatever the number of formats.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoline.operators.decoders import FORMATS, SPACE, TOPIC_FORMATS, decode, format_of_topic

SOCKET_SOURCE = "socket"

def messages_feed(messages: DataFrame, topic_formats: Mapping[str, str] = TOPIC_FORMATS) -> DataFrame:
    """Message-log rows of topics with a known format, in feed shape.

    Rows of other topics (such as gateway heartbeats) are left out; the
    topic predicate reaches the Parquet scan.
    """
    unknown = sorted(set(topic_formats.values()) - set(FORMATS))
    if unknown:
        raise ValueError(f"unknown formats {unknown}; expected some of {FORMATS}")
    return messages.where(F.col("topic").isin(*topic_formats)).select(
        F.col("topic").alias("source"),
        F.col("message_id").alias("source_id"),
        F.col("arrival_ts").alias("ts"),
        F.col("payload").alias("text"),
        format_of_topic(F.col("topic"), topic_formats).alias("fmt"),
    )


def lines_feed(lines: DataFrame) -> DataFrame:
    """Line-feed rows in feed shape; every line is space-separated."""
    return lines.select(
        F.lit(SOCKET_SOURCE).alias("source"),
        F.col("line_id").alias("source_id"),
        F.col("received_ts").alias("ts"),
        F.col("line").alias("text"),
        F.lit(SPACE).alias("fmt"),
    )


def all_feeds(
    messages: DataFrame | None,
    lines: DataFrame | None,
    topic_formats: Mapping[str, str] = TOPIC_FORMATS,
) -> DataFrame:
    """The union of the message log and the line feed in feed shape."""
    parts = []
    if messages is not None:
        parts.append(messages_feed(messages, topic_formats))
    if lines is not None:
        parts.append(lines_feed(lines))
    if not parts:
        raise ValueError("at least one feed is required")
    feed = parts[0]
    for other in parts[1:]:
        feed = feed.unionByName(other)
    return feed


def decode_feed(feed: DataFrame) -> DataFrame:
    """Decode a feed-shaped frame; adds decoded columns and ``reason``."""
    return decode(feed, F.col("fmt"), text="text")


def merge_feeds(
    messages: DataFrame | None,
    lines: DataFrame | None,
    topic_formats: Mapping[str, str] = TOPIC_FORMATS,
) -> DataFrame:
    """Every decodable row of every feed as one set of readings.

    Duplicates within and across feeds are kept. Columns: ``source,
    source_id, sensor_id, temp, ts``.
    """
    return decoded_readings(decode_feed(all_feeds(messages, lines, topic_formats)))


def decoded_readings(decoded_feed: DataFrame) -> DataFrame:
    """The rows of a decoded feed that decode: ``source, source_id, sensor_id, temp, ts``."""
    return decoded_feed.where(F.col("reason").isNull()).select(
        "source", "source_id", "sensor_id", "temp", "ts"
    )


def quarantine_rows(decoded_feed: DataFrame) -> DataFrame:
    """The failing rows of a decoded feed: ``source, source_id, payload, reason``."""
    return decoded_feed.where(F.col("reason").isNotNull()).select(
        "source", "source_id", F.col("text").alias("payload"), "reason"
    )


def reject_malformed(
    messages: DataFrame | None,
    lines: DataFrame | None,
    topic_formats: Mapping[str, str] = TOPIC_FORMATS,
) -> DataFrame:
    """Every row that fails decoding, repeats included, with its first reason."""
    return quarantine_rows(decode_feed(all_feeds(messages, lines, topic_formats)))


def reject_counts(quarantine: DataFrame) -> DataFrame:
    """Rejected rows per ``(source, reason)``; pairs without rejects are absent.

    The count is combined map-side before the shuffle, so a source with a
    very large share of rejects costs no more than any other.
    """
    return quarantine.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("n"))
