"""Session settings and the shared folder that jobs write to.

Jobs that stage tables, checkpoint lineage or keep streaming state write
under the folder named by ``spark.checkpoint.dir``; on a cluster that is
shared storage visible to every executor.  Only a local session without the
setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: AQE re-plans joins and coalesces
# partitions at run time, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Size coalesced partitions by bytes, not by a minimum task count.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming de-duplication keeps every key it has seen: keep that state
    # in RocksDB (on local disk, checkpointed) rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def settings_for_input(
    input_bytes: int, partition_bytes: int = 128 << 20, min_partitions: int = 200, max_partitions: int = 20_000
) -> dict[str, str]:
    """Shuffle settings sized to the data a job reads.

    Beyond ``max_partitions``, which a driver can still track, partitions grow
    instead: jobs here shuffle a small part of what they read.

    The initial shuffle width gives about ``partition_bytes`` per partition
    for the whole input (adaptive execution then coalesces what turns out
    smaller), scan splits stay at that size, and a shuffle partition five
    times the median and above 256 MB counts as skewed and is split.
    """
    width = min(max_partitions, max(min_partitions, -(-int(input_bytes) // partition_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(width),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(width),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(256 << 20),
    }


def build_session(
    master: str | None = "local[*]", shuffle_partitions: int | None = 8, app: str = "edupanel"
) -> SparkSession:
    """A session with the recommended settings (for local runs and tests).

    ``master=None`` keeps the master given by ``spark-submit``;
    ``shuffle_partitions=None`` keeps the session's shuffle width.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and the session is local, a new folder is
    made and registered as the checkpoint folder.  A cluster session without
    the setting is an error: a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs on a cluster")
    folder = tempfile.mkdtemp(prefix="edupanel-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root."""
    root = shared_root(spark)
    return f"{root}/{job}/run-{uuid.uuid4().hex[:12]}"
