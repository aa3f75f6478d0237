"""Session settings and shared output folders.

Jobs that write side outputs (rejects, quarantines, snapshots, checkpoints)
write them under the cluster's shared checkpoint folder, read from the
session's ``spark.checkpoint.dir`` setting.  Nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "8g",
    # pages reach ~150 KB each: cap Arrow batches sent to Python UDFs at 1,000 rows
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "sitereg") -> SparkSession:
    """Create (or get) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if checkpoint_dir and not shared_dir(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder the cluster names for checkpoints."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value and required:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their outputs")
    if value and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's side outputs, under the shared folder."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/sitereg-runs/{name}-{uuid.uuid4().hex[:12]}"
