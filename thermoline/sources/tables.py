"""Batch readers for the stored tables.

A table folder holds one entry per table named ``<table>.parquet``: a single
Parquet file or a directory of Parquet files (for example the per-batch
folders that the streaming sinks write). Every read passes the declared
schema, so nothing is inferred and column pruning and filter pushdown reach
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thermoline.functions.identity import floor_div
from thermoline.schemas import READINGS, TABLES
from thermoline.session import run_folder


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a table folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_files(folder: str, name: str) -> str:
    """Pattern of all files of table ``name``.

    Data may land beside ``<name>.parquet`` as ``<name>-<anything>.parquet``.
    """
    return f"{folder.rstrip('/')}/{name}{{,-*}}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a table folder with its declared schema."""
    return read_path(spark, table_files(folder, name), TABLES[name])


def read_path(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet data at ``path`` (a file or a folder tree) with ``schema``.

    Folders written per consumer and micro-batch carry partition columns
    such as ``batch_id``; only the declared columns are returned.
    """
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[f.name for f in schema.fields])


def scan_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Open a shared table as currently committed.

    Each call lists the files again, so rows that other jobs committed since
    the last call are seen. Files of writes still in progress sit in hidden
    ``_temporary`` folders and are skipped.
    """
    return read_path(spark, path, schema)


# Parquet options for every table this library writes: zstd compresses JSON
# text and repeated ids noticeably better than the default codec, at a
# similar read speed.
WRITE_OPTIONS = {"compression": "zstd"}


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared root and read it back.

    The result no longer depends on the tasks that made it, so losing an
    executor later repeats nothing, and a plan that reads it twice computes
    it once.
    """
    path = run_folder(df.sparkSession, job)
    df.write.options(**WRITE_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Readings versions written by this library are laid out for time-range reads.
HOUR = "hour"


def hour_of(ts: Column) -> Column:
    """Epoch hour of a timestamp (hours since 1970, rounded down)."""
    return floor_div(F.unix_micros(ts), 3_600_000_000)


def write_readings_version(df: DataFrame, path: str, ordered: bool = False) -> None:
    """Write readings as a new table version laid out for time-range reads.

    One folder per epoch hour (``hour=<n>``), each file sorted by
    ``(sensor_id, ts)``: a live-window read prunes to the hours it needs, and
    Parquet min/max statistics skip row groups by sensor and time. Adaptive
    execution deals out the hours and splits large ones, in one pass over
    ``df``.

    With ``ordered``, the files of an hour follow each other in that order as
    well, which takes a second reading of ``df`` to find where to divide it.
    ``path`` must be new; nothing is overwritten.
    """
    laid_out = df.withColumn(HOUR, hour_of(F.col("ts")))
    if ordered:
        laid_out = laid_out.repartitionByRange(HOUR, "sensor_id", "ts")
    else:
        laid_out = laid_out.hint("rebalance", F.col(HOUR))
    laid_out.sortWithinPartitions(HOUR, "sensor_id", "ts").write.options(
        **WRITE_OPTIONS
    ).partitionBy(HOUR).mode("errorifexists").parquet(path)


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Open a readings table, keeping its ``hour`` partition column if it has one.

    Reports select their own columns, so the extra column costs nothing;
    the live views use it to prune whole hours.
    """
    df = spark.read.schema(READINGS).parquet(path)
    keep = [f.name for f in READINGS.fields] + ([HOUR] if HOUR in df.columns else [])
    return df.select(*keep)


# Reference statement for a table of micro-batches rewritten by hour.
COMPACT_READINGS_SQL = "SELECT epoch_ms(ts) // 3600000 AS hour, sensor_id, ts, uuid, temp FROM landed_readings"
