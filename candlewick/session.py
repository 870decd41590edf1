"""Session settings and shared storage locations.

Jobs that persist tables (streaming sinks, checkpoints, merged ledgers) write under the
shared folder that the cluster names in ``spark.checkpoint.dir``.  The library reads that
setting and never picks a machine-local folder by itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC event time and adaptive query execution, which coalesces
# small shuffle partitions, splits skewed join partitions and turns joins with a small
# measured side into broadcast joins at run time.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows sent to Python at once; long texts would otherwise fill a worker's memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the operators assume (UTC session time zone, AQE)."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when it is unset: persisted state must live on storage that every executor and
    a restarted driver can reach.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:
            value = None
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs "
            "that persist tables or stream state"
        )
    return str(value).rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/candlewick/{job}/{uuid.uuid4().hex}"
