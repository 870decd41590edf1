"""Stream sources, batch-keyed state tables and run helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick import schemas
from candlewick.sources import sinks


def read_stream(spark: SparkSession, root: str, table: str, max_files: int | None = None) -> DataFrame:
    """Stream the landed table ``<root>/<table>.parquet``, one file or a folder of files, with its
    declared schema; files that land in the folder later are picked up too."""
    r = spark.readStream.schema(schemas.LANDED[table])
    if max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    # As a pattern, the path may name a single file as well as a folder.
    return r.parquet(f"{root.rstrip('/')}/{table}[.]parquet")


def run(writer, trigger: str | None = None):
    """Start a stream writer; with no ``trigger`` process what is available and stop."""
    if trigger:
        return writer.trigger(processingTime=trigger).start()
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def written_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """All rows written by micro-batches other than ``batch_id``."""
    if not sinks.table_exists(spark, path):
        return None
    t = spark.read.parquet(path)
    return t.filter(F.col("batch").cast("long") != batch_id).drop("batch")
