"""Closed candles from a live tick stream, each emitted once when its window closes.

The stream arrives in arrival order (``seq``).  Every micro-batch:

1. drops ticks already seen (a ``seq`` at or below the largest one processed);
2. stamps each tick with the stream clock at its arrival, the running maximum of ``ts`` over
   earlier arrivals, continuing from the clock the previous batch ended with;
3. drops, per size, the ticks whose window the clock had already reached (zero grace);
4. merges the rest into the partial candles of windows still open, emits the windows the
   batch's final clock has reached and keeps the others as state.

A candle is emitted exactly once and never revised: after its window closes, every later
tick for it is late.  The result equals the batch ``candles_dropping_late`` however the
stream is cut into batches.  State is the clock, the largest seq and the open windows; it is
committed together with the batch's candles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators import candles as C
from candlewick.operators import scan
from candlewick.streaming import commits

PARTIAL_KEYS = ["symbol", "window_size", "_size_us", "_start_us"]


def _partials(ticks: DataFrame) -> DataFrame:
    """Every tick as a partial candle of its own, so that ticks and open windows meet in one aggregate."""
    return ticks.select(
        *PARTIAL_KEYS, F.col("price").alias("open"), F.col("seq").alias("open_seq"), F.col("price").alias("close"),
        F.col("seq").alias("close_seq"), F.col("price").alias("high"), F.col("price").alias("low"), "volume")


def _merge(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*PARTIAL_KEYS).agg(
        F.min_by("open", "open_seq").alias("open"), F.min("open_seq").alias("open_seq"),
        F.max_by("close", "close_seq").alias("close"), F.max("close_seq").alias("close_seq"),
        F.max("high").alias("high"), F.min("low").alias("low"), F.sum("volume").alias("volume"),
    )


def closed_candle_batch(batch: DataFrame, batch_id: int, log: commits.CommitLog,
                        sizes: Sequence[str] = C.DEFAULT_SIZES) -> None:
    """Process one micro-batch of ticks; see the module docstring."""
    spark = batch.sparkSession
    before, opened = log.state("clock"), log.state("open")
    clock0, seq0 = (None, None) if before is None else tuple(before.first())
    ticks = C.distinct_ticks(batch.select("seq", "symbol", "price", "volume", "ts")).persist()
    stats = ticks.agg(F.max(F.unix_micros("ts")).alias("clock"), F.max("seq").alias("seq")).first()
    tables = {}
    new = ticks
    if seq0 is not None:
        # Copies of earlier ticks, or ticks overtaken by later ones: kept apart, never dropped.
        tables["overtaken_ticks"] = ticks.filter(F.col("seq") <= F.lit(seq0))
        new = ticks.filter(F.col("seq") > F.lit(seq0))
    clocked = scan.running(new.withColumn("_ts_us", F.unix_micros("ts")), "seq",
                           {"_clock_us": ("max", "_ts_us")}, inclusive=False, rows_per_bucket=C.CLOCK_ROWS)
    if clock0 is not None:
        clocked = clocked.withColumn("_clock_us", F.greatest("_clock_us", F.lit(clock0)))
    clocked = clocked.withColumn("clock", F.timestamp_micros("_clock_us")).persist()
    x = C.expand_sizes(clocked, list(sizes), "ts")
    end_us = F.col("_start_us") + F.col("_size_us")
    x = x.withColumn("late", F.coalesce(F.col("_clock_us") >= end_us, F.lit(False)))
    parts = _partials(x.filter(~F.col("late")))
    if opened is not None:
        parts = parts.unionByName(opened)
    clock1 = max([c for c in (clock0, stats["clock"]) if c is not None], default=None)
    seq1 = max([s for s in (seq0, stats["seq"]) if s is not None], default=None)
    closed = F.lit(False) if clock1 is None else end_us <= F.lit(clock1)
    parts = _merge(parts).withColumn("_closed", closed).persist()
    tables["candles"] = parts.filter("_closed").select(
        "symbol", "window_size", F.timestamp_micros("_start_us").alias("window_start"),
        F.timestamp_micros(end_us).alias("window_end"), "open", "high", "low", "close", "volume")
    tables["late_ticks"] = x.filter("late").select(
        "seq", "symbol", "price", "volume", "ts", "window_size", "clock")
    log.commit(batch_id, tables, {
        "open": parts.filter(~F.col("_closed")).drop("_closed"),
        "clock": spark.createDataFrame([(clock1, seq1)], "clock_us long, seq long")})
    for shared in (parts, clocked, ticks):
        shared.unpersist()


def stream_closed_candles(ticks: DataFrame, out: str, checkpoint: str,
                          sizes: Sequence[str] = C.DEFAULT_SIZES, trigger: str | None = None):
    """Run the closed-candle job over a tick stream; candles land in ``<out>/candles``."""
    return commits.run_committed(ticks, out, checkpoint, lambda rows, batch, log: closed_candle_batch(
        rows, batch, log, sizes), trigger)


CANDLES = ("symbol string, window_size string, window_start timestamp, window_end timestamp, open double, "
           "high double, low double, close double, volume double")


def read_closed_candles(spark, out: str) -> DataFrame:
    return commits.read_committed(spark, out, "candles", CANDLES)
