"""Typed scans of the landed tables.

A table ``name`` lives at ``<root>/<name>.parquet`` (a file or a folder of files).  Reads
declare the schema, so the scan never samples files, and Catalyst pushes filters and column
pruning into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landed table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(schemas.LANDED[name]).parquet(table_path(root, name))


def tick_records(spark, root):
    return read_table(spark, root, "tick_records")


def feed_frames(spark, root):
    return read_table(spark, root, "feed_frames")


def bars(spark, root):
    return read_table(spark, root, "bars")


def signal_records(spark, root):
    return read_table(spark, root, "signal_records")


def trade_ledger(spark, root):
    return read_table(spark, root, "trade_ledger")


def outbox_rows(spark, root):
    return read_table(spark, root, "outbox_rows")


def relay_acks(spark, root):
    return read_table(spark, root, "relay_acks")


def instruments(spark, root):
    return read_table(spark, root, "instruments")
