"""Session settings and the shared work folder of a job."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Hour keys and date-times are UTC; pin the session time zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Result tables, stream checkpoints and lineage cuts live there, so that they
    survive the loss of any executor. Raises if the session names none.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/keyflow/{job}/{uuid.uuid4().hex}"


# Settings for large inputs, applied only where the session leaves them unset:
# adaptive execution coalesces small shuffle partitions and splits skewed ones at
# run time, scans and shuffles aim at partitions of about 256 MB, and streaming
# state lives in RocksDB rather than on the executor heap.
SCALE_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure_for_scale(spark: SparkSession, shuffle_partitions: int | None = None) -> dict[str, str]:
    """Fill in the settings above where unset; returns what it set.

    ``shuffle_partitions`` sets the initial shuffle width (adaptive execution
    coalesces it down); pick about input bytes / 256 MB for the largest stage.
    """
    applied = {}
    settings = dict(SCALE_DEFAULTS)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for key, value in settings.items():
        if key == "spark.sql.shuffle.partitions" or spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
            applied[key] = value
    return applied
