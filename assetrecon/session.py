"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import SparkSession

from assetrecon.sources.tables import table_path

# Settings the jobs are designed for.  AQE re-plans joins from runtime sizes
# (broadcasting what turns out small, splitting skewed keys) and coalesces
# shuffle partitions; the session time zone is pinned so no parse depends on
# the machine's zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Shuffle partitions AQE aims for after coalescing, and skew splits above it.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
}

# Bytes of input per shuffle partition and per scan split when sizing a job.
SHUFFLE_BYTES_PER_PARTITION = 256 << 20
SCAN_BYTES_PER_SPLIT = 256 << 20
# Every scan task writes a block for every shuffle partition.  Beyond these
# counts partitions and splits grow instead, so their product stays workable.
MOST_PARTITIONS = 20_000
MOST_SPLITS = 100_000

WORK_SUBDIR = "assetrecon"


def apply_recommended(spark: SparkSession) -> SparkSession:
    """Set the recommended SQL settings on a running session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def input_bytes(spark: SparkSession, folder: str) -> int:
    """Bytes stored under ``folder``, from the file system's metadata (no data is read)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(path).getLength()) if fs.exists(path) else 0


def size_for_input(spark: SparkSession, folder: str, tables: Sequence[str]) -> int:
    """Size shuffles and scan splits for the ``tables`` a job reads; returns the partition count.

    A shuffle starts with a partition per 256 MiB of input (never fewer than
    the cluster's cores, never more than ``MOST_PARTITIONS``); AQE coalesces
    the small ones and larger ones sort on disk.
    """
    size = sum(input_bytes(spark, table_path(folder, name)) for name in tables)
    cores = spark.sparkContext.defaultParallelism
    partitions = max(cores, min(MOST_PARTITIONS, -(-size // SHUFFLE_BYTES_PER_PARTITION)))
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(partitions))
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(max(SCAN_BYTES_PER_SPLIT, -(-size // MOST_SPLITS))))
    return partitions


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, if the session names one."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def work_root(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint folder for run outputs and lineage cuts.

    Jobs that write (reports, snapshots, the next layer, stream sinks) place
    their output here when no explicit folder is given.  The folder is the
    cluster's ``spark.checkpoint.dir``; only when the session names none is
    one set, under the session's warehouse folder, which a cluster keeps on
    shared storage.  Never a machine-local temporary folder.
    """
    base = checkpoint_dir(spark)
    if not base:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        base = warehouse.rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir() or base
    return os.path.join(base, WORK_SUBDIR, *parts)
