"""Intermediate tables and column helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick import session

# Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh folder under the shared checkpoint folder and read back.

    The table cuts the lineage, survives lost executors, fixes values that depend on how
    rows were dealt out, and gives later joins a measured size to plan with."""
    path = session.run_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(text_col: str) -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without the columns that would clash with ``names``, whatever their case."""
    taken = {n.lower() for n in names}
    return df.drop(*[c for c in df.columns if c.lower() in taken])
