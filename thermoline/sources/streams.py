"""Streaming sources over landed data.

The message broker and the line socket are not read directly. Their traffic
lands as Parquet files (a message log with a topic column, and a line
feed), and the streams here replay those files with a declared schema.
A file source is replayable, so a checkpointed query that stops resumes
exactly after its last committed micro-batch: no message is lost or read
twice, which a live socket cannot offer.

One micro-batch takes at most ``MAX_BYTES_PER_TRIGGER`` of files, so a backlog
after an outage is worked off in batches that a cluster can cache.
``max_files_per_trigger`` bounds it by the number of files instead.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thermoline.schemas import MESSAGES, READINGS, SOCKET_LINES
from thermoline.sources.tables import table_files

# The JSON topics of the plant gateways.
PLANT_TOPICS = ("plant1/temp", "plant2/temp", "plant3/temp", "plant4/temp")

MAX_BYTES_PER_TRIGGER = 16 << 30


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Stream the Parquet files under ``path`` (a folder or a glob) with ``schema``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(path)


def stream_table(
    spark: SparkSession, folder: str, name: str, schema: StructType, **options
) -> DataFrame:
    """Stream table ``name`` of a table folder: the files that batch jobs read."""
    return stream_files(spark, table_files(folder, name), schema, **options)


def source_lines(spark: SparkSession, folder: str, **options) -> DataFrame:
    """The landed line feed as a stream: ``line_id, received_ts, value``.

    The text is passed on unchanged, spaces, carriage returns and empty
    lines included.
    """
    lines = stream_table(spark, folder, "socket_lines", SOCKET_LINES, **options)
    return lines.select("line_id", "received_ts", F.col("line").alias("value"))


def source_topic(
    spark: SparkSession,
    folder: str,
    topics: Iterable[str] = PLANT_TOPICS,
    **options,
) -> DataFrame:
    """Messages of the named topics as a stream, payloads unchanged.

    Topic names match exactly (case and spaces matter); the predicate is
    pushed to the Parquet scan.
    """
    messages = stream_table(spark, folder, "messages", MESSAGES, **options)
    return messages.where(F.col("topic").isin(*topics))


def stream_readings(spark: SparkSession, folder: str, **options) -> DataFrame:
    """The stored readings table as a stream."""
    return stream_table(spark, folder, "readings", READINGS, **options)
