"""Session construction and the shared folder that jobs write into.

Jobs that land streams, keep checkpoints or write new table versions need a
folder every executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``; it is read from the session and never replaced.
Only in local mode, where no such setting exists, is a private temporary
folder chosen.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a telemetry job wants whatever the scale: adaptive execution to
# coalesce small shuffles and split skewed partitions (one hot sensor can
# hold a large share of all rows); streaming state in RocksDB, off the JVM
# heap, so running aggregates over many sensors do not pressure executor
# memory; UTC so timestamps print the same way on every machine; and no web
# UI or console progress bar.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "thermoline",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a SparkSession with the defaults above applied.

    ``master`` is left to ``spark-submit`` when None. ``shuffle_partitions``
    should be sized so one shuffle partition stays well inside executor
    memory (about 128-256 MB of shuffle data each) at the target volume.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output: ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode, a private temporary
    folder is created and registered as the checkpoint folder. On a cluster
    an unset value is an error, because a machine-local folder would not be
    visible to other executors and would not survive their loss.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder (for example on "
            "HDFS or object storage) for jobs that write tables or checkpoints"
        )
    root = tempfile.mkdtemp(prefix="thermoline-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root.

    Every run gets its own folder, so no run reads or overwrites another
    run's files. Nothing here is ever deleted by the library.
    """
    return f"{shared_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
