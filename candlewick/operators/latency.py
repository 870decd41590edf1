"""Delays between the stages of the chain, as exact percentiles per day."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions import timewin
from candlewick.operators import scan


def delays(events: DataFrame, stage: str, start: str | Column, end: str | Column) -> DataFrame:
    """``stage``, UTC ``day`` of the start and the delay ``ms`` of every event, whole milliseconds rounded down.

    Clock skew gives negative delays; events without a start or an end are left out."""
    start, end = (F.col(c) if isinstance(c, str) else c for c in (start, end))
    us = F.unix_micros(end) - F.unix_micros(start)
    ms = F.call_function("div", us - F.pmod(us, F.lit(1000)), F.lit(1000))
    return events.select(F.lit(stage).alias("stage"), timewin.utc_date(start).alias("day"), ms.alias("ms")).where(
        "day is not null and ms is not null")


def daily_percentiles(rows: DataFrame, percents: Mapping[str, int] = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99},
                      rows_per_bucket: int = scan.ROWS_PER_BUCKET) -> DataFrame:
    """Per stage and day: ``events``, percentiles of ``ms`` and ``max_ms``.

    A percentile is the least delay that so many percent of the events do not exceed.  Equal delays
    are counted before they are shuffled, and counts are summed up along ranges of delays, so no task
    sorts a whole day."""
    counts = rows.groupBy("stage", "day", "ms").agg(F.count("*").alias("n"))
    through = scan.running(counts, "ms", {"through": ("sum", "n")}, ["stage", "day"], rows_per_bucket=rows_per_bucket)
    totals = counts.groupBy("stage", "day").agg(F.sum("n").alias("events"), F.max("ms").alias("max_ms"))
    enough = [F.min(F.when(F.col("through") * 100 >= F.col("events") * p, F.col("ms"))).alias(c)
              for c, p in percents.items()]
    return (through.join(totals, ["stage", "day"]).groupBy("stage", "day", "events", "max_ms").agg(*enough)
            .select("stage", "day", "events", *percents, "max_ms"))
