"""Session settings and the shared working folder.

Jobs that cut lineage or write intermediate tables put them under the
folder the cluster names in ``spark.checkpoint.dir``. That folder must be
shared storage (HDFS, object store, NFS) so that lost executors and a
restarted driver still find the files. Only a local session without that
setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job over large event tables wants. Adaptive execution sizes
# shuffle partitions at run time, splits skewed join partitions (one cell
# may hold a tenth of all events) and turns small joins into broadcasts.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def scale_settings(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 << 20) -> dict:
    """Shuffle and scan sizing for an input of ``input_bytes`` on ``total_cores`` cores.

    Scans split files into ``target_partition_bytes`` pieces; the initial
    shuffle partition count covers the input at that size (at least three
    waves of tasks), and adaptive execution coalesces it down or splits
    skewed partitions at run time, so partitions stay within executor
    memory at any scale.
    """
    partitions = max(3 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    }


def build_session(master: str | None = None, app_name: str = "cellscope",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or get a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local session without one gets a fresh private folder; a cluster
    session without one is an error, because a machine-local folder would
    not survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running cellscope jobs")
    folder = tempfile.mkdtemp(prefix="cellscope-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named path under the shared working folder.

    Nothing is created; the first write into it makes the folder.
    """
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
