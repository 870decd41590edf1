"""Idempotent table writes on plain Parquet folders.

There is no MERGE on plain files, so two patterns keep re-runs harmless:

* ``append_new``: append only rows whose key is not in the table yet (a left anti join on the
  key, restricted by the partition columns so untouched partitions are pruned);
* ``write_batch``: write one batch's output under ``batch=<id>``, replacing that partition
  only, so re-running a batch rewrites the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a readable Parquet table is at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def read_written(df: DataFrame, path: str) -> DataFrame:
    """The table at ``path`` with the columns of ``df``, which was written there.

    A partitioned write of no rows leaves no file to take a schema from, so it is declared."""
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to the new folder ``path`` and read back, for steps that read it several times."""
    df.write.parquet(path)
    return read_written(df, path)


def append_new(df: DataFrame, path: str, keys: Sequence[str],
               partition_by: Sequence[str] = ()) -> None:
    """Append rows of ``df`` whose ``keys`` are not yet in the Parquet table at ``path``."""
    spark = df.sparkSession
    out = df
    if table_exists(spark, path):
        existing = spark.read.schema(df.schema).parquet(path).select(*partition_by, *keys)
        for column in partition_by:  # only parts that the rows fall in can hold them already
            existing = existing.where(F.col(column).isin([r[0] for r in df.select(column).distinct().collect()]))
        out = df.join(existing, on=[*partition_by, *keys], how="left_anti")
    w = out.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_batch(df: DataFrame, path: str, batch_id, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as batch ``batch_id`` of the table at ``path``, replacing only that batch."""
    (df.withColumn("batch", F.lit(str(batch_id))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch", *partition_by).parquet(path))


def write_state(df: DataFrame, path: str, batch_id) -> None:
    """Write one micro-batch's state to its own folder ``<path>/batch=<id>``.

    Unlike a partitioned write, this leaves a readable folder even when the state is empty
    (for example when every open lot was closed), so the next batch never mistakes an older
    batch's state for the current one."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
