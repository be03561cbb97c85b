"""Spark session settings and the shared work folder.

Jobs that keep state between runs (ingest progress, stored tables, change logs)
or cut lineage write under the folder the cluster names in
``spark.checkpoint.dir``; it must be shared storage visible to every executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Settings the jobs rely on: UTC timestamps and adaptive execution (runtime
# join selection, partition coalescing and skew-join splitting).
RECOMMENDED = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    for k, v in RECOMMENDED.items():
        spark.conf.set(k, v)
    return spark


# Adaptive execution puts small shuffle partitions together but can't divide large ones
# under a window or an aggregate, so shuffles start out with partitions to spare.
FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
FEWEST_AT_FIRST = 200


def ensure_fine_shuffles(spark: SparkSession) -> None:
    """Let the number of shuffle partitions follow from the data, also where the session has few."""
    set_before = int(spark.conf.get(FIRST_PARTITIONS, None) or 0)
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set(FIRST_PARTITIONS, max(set_before, usual, FEWEST_AT_FIRST))


# A task that groups scanned rows holds nearly all of its split in memory, unpacked: some
# 20 bytes for each stored one where few rows are alike.
SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
MOST_SPLIT_BYTES = 32 * 2**20


def ensure_small_splits(spark: SparkSession) -> None:
    """Let tasks scan at most 32 MB each, or less where the session says so."""
    usual = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    spark.conf.set(SPLIT_BYTES, min(usual, MOST_SPLIT_BYTES))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getConf().get(CHECKPOINT_DIR, None)
    if not root:
        raise RuntimeError(f"{CHECKPOINT_DIR} is not set; point it at shared storage")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_dir(spark)}/rdd")
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/tarmac/{purpose}-{uuid.uuid4().hex[:12]}"
