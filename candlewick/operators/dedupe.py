"""Removing re-deliveries by natural key, keeping the first arrival.

A top-1 per natural key: ``row_number`` over the key ordered by arrival, filtered to 1.
Spark plans this as a group limit before the shuffle, and keys are near-unique (a retry
repeats one trade), so no group is large.  Window partitioning treats nulls as equal, so a
null volume matches a null volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TICK_KEY = ("symbol", "ts", "price", "volume")
SIGNAL_KEY = ("symbol", "window_size", "signal_type", "execute_price", "sma_short", "sma_long",
              "ts")


def first_arrivals(df: DataFrame, key: Sequence[str], order_col: str = "seq") -> DataFrame:
    """One row per ``key``: the one with the smallest ``order_col``, all its columns."""
    w = Window.partitionBy(*key).orderBy(order_col)
    return (df.withColumn("_arrival", F.row_number().over(w))
            .filter(F.col("_arrival") == 1).drop("_arrival"))


def dedupe_ticks(ticks: DataFrame, order_col: str = "seq") -> DataFrame:
    """Collapse landed copies and producer retries of a trade."""
    return first_arrivals(ticks, TICK_KEY, order_col)


def dedupe_signals(signals: DataFrame, order_col: str = "seq") -> DataFrame:
    """Collapse re-delivered signals; text compares exactly (``sell`` is not ``SELL``)."""
    return first_arrivals(signals, SIGNAL_KEY, order_col)
