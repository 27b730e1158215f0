"""Micro-batch sinks with idempotent replay.

Plain Parquet has no transactions, so each micro-batch is written to its own
folder, ``<table>/consumer=<name>/batch_id=<n>``, in overwrite mode. When a
query restarts after a failure, Structured Streaming re-runs the last
uncommitted batch with the same id and the same input; overwriting its
folder replaces any half-written output instead of adding to it. Existing
rows of the table, in other folders, are never touched. Readers see only
committed files, because Spark stages a write under a hidden ``_temporary``
folder until the job commits.

Complete-mode results (running aggregates) are written the same way, one
folder per epoch, and read back from the newest epoch.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from thermoline.schemas import READINGS
from thermoline.sources.tables import WRITE_OPTIONS, read_readings, write_readings_version


def batch_folder(table: str, batch_id: int | str, consumer: str | None = None) -> str:
    """The folder of one micro-batch of one consumer in ``table``."""
    if consumer:
        return f"{table}/consumer={consumer}/batch_id={batch_id}"
    return f"{table}/batch_id={batch_id}"


def write_batch(
    df: DataFrame,
    table: str,
    batch_id: int,
    consumer: str | None = None,
    partition_by: str | None = None,
) -> None:
    """Write one micro-batch, replacing any earlier attempt of the same batch.

    ``partition_by`` names a column to lay the batch out by inside its
    folder (readings use ``hour``, so live reads prune by hour at once).
    """
    writer = df.write.options(**WRITE_OPTIONS).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(batch_folder(table, batch_id, consumer))


def read_landed(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """All committed batches of a landed table, with the declared columns only.

    A table no batch has written to yet reads as empty.
    """
    try:
        landed = spark.read.schema(schema).parquet(table)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], schema)
    return landed.select(*[f.name for f in schema.fields])


def _written(spark: SparkSession, folders: str) -> list[str]:
    """Those of ``folders`` (a pattern) that are written in full.

    A folder that is being written has no success marker yet.
    """
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{folders}/_SUCCESS")
    found = marker.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marker)
    return [str(status.getPath().getParent()) for status in found or ()]


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a micro-batch's folder is written in full."""
    return bool(_written(spark, folder))


def read_complete(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The batches that were complete when this was called, and no later ones.

    Unlike a plain reading of the table this never shows half a batch, and
    everything computed from the result describes that one state of the table.
    """
    folders = _written(spark, batch_folder(table, "*", "*"))
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table).parquet(*folders).select(*schema.fieldNames())


def write_epoch(df: DataFrame, path: str, epoch: int) -> None:
    """Write the complete result of one epoch into its own folder."""
    df.write.options(**WRITE_OPTIONS).mode("overwrite").parquet(f"{path}/epoch={epoch}")


_EPOCH_FOLDER = re.compile(r"/epoch=(\d+)/")


def read_latest(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The complete result of the newest epoch written under ``path``.

    The newest epoch is found from the folder names of the file listing, so
    no file of an older epoch is opened.
    """
    files = read_landed(spark, path, schema).inputFiles()
    epochs = [int(m.group(1)) for f in files if (m := _EPOCH_FOLDER.search(f))]
    if not epochs:
        return spark.createDataFrame([], schema)
    return (
        spark.read.schema(schema)
        .parquet(f"{path}/epoch={max(epochs)}")
        .select(*[f.name for f in schema.fields])
    )


def compact_readings(spark: SparkSession, landed: str, dest: str) -> DataFrame:
    """Rewrite a landed readings table (one folder per consumer and batch) as
    one version laid out by hour and sorted by sensor and time.

    One-second micro-batches leave many small folders; compacting them keeps
    reads fast. ``dest`` must be new; retiring the landed folders is left to
    the caller once readers have moved to ``dest``.
    """
    write_readings_version(read_landed(spark, landed, READINGS), dest, ordered=True)
    return read_readings(spark, dest)
