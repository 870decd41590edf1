"""Indicator jobs over vendor bars and over candles built from ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick import session
from candlewick.operators import candles as C
from candlewick.operators import indicators as I
from candlewick.sources import events, sinks, tables


def _bars(spark: SparkSession, root: str) -> DataFrame:
    return I.distinct_bars(tables.bars(spark, root))


def trailing_closes(spark: SparkSession, root: str) -> DataFrame:
    """Every bar with the closes of its series' last 50 bars, oldest first."""
    return I.trailing_closes(_bars(spark, root), 50)


def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    """20- and 50-bar simple moving averages of close for every bar series."""
    return I.sma(_bars(spark, root), (20, 50))


def crossover_signals_strict(spark: SparkSession, root: str) -> DataFrame:
    """SMA-20/50 crossovers that need a real previous long average."""
    return I.crossover_signals(_bars(spark, root), 20, 50, warmup="strict")


def crossover_signal_service(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """SMA-20/50 crossovers on every bar series, appended as signal events keyed by
    ``symbol:window_size``; returns the appended signals."""
    out = out or session.run_dir(spark, "crossover_signals")
    signals = I.crossover_signals(_bars(spark, root), 20, 50, warmup="compat")
    keyed = signals.withColumn("key", events.event_key("signals"))
    events.write_events(keyed, "signals", out, partition_by=["window_size"])
    return sinks.read_written(keyed, out).select(*I.SIGNAL_COLUMNS)


def signals_from_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Raw ticks to 1m, 5m and 1h candles to SMA-20/50 crossovers per series."""
    ticks = C.distinct_ticks(tables.tick_records(spark, root))
    return I.crossover_signals(C.multi_candles(ticks), 20, 50)


def signal_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per bar series: bars, BUY and SELL counts and the first signal time."""
    return I.signal_summary(_bars(spark, root), 20, 50)


def ema_crossover_signals(spark: SparkSession, root: str) -> DataFrame:
    """Crossovers of the 20- and 50-bar exponential moving averages of close."""
    return I.ema_crossover_signals(_bars(spark, root), 20, 50)


def ema_signal_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per bar series: bars and crossovers of exponential averages; averages within a billionth of the
    close are equal, so a flat series has none."""
    bars = _bars(spark, root)
    return I.summarised(bars, I.ema_crossover_signals(bars, 20, 50, tolerance=1e-9))


def history_seeded_signals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Crossovers at live candles whose series begin with the vendor's bar history, so that they are true
    from the first day; ``history_bars`` counts the historic ones among each signal's 50 closes.

    Where a window has both, the live candle counts.  Signals are appended under their key."""
    out = out or session.run_dir(spark, "history_seeded_signals")
    columns = [*I.SERIES, "window_start", "window_end", "close"]
    live, _ = C.candles_dropping_late(C.distinct_ticks(tables.tick_records(spark, root)))
    live = sinks.stored(live.select(*columns), f"{out}/candles")
    history = _bars(spark, root).select(*columns).join(live, [*I.SERIES, "window_start"], "left_anti")
    series = live.withColumn("_old", F.lit(0)).unionByName(history.select(*columns).withColumn("_old", F.lit(1)))
    last = Window.partitionBy(*I.SERIES).orderBy("window_end").rowsBetween(-49, 0)
    series = series.withColumn("history_bars", F.sum("_old").over(last).cast("int"))
    found = I.crossover_signals(series, 20, 50, carried=["_old", "history_bars"]).where("_old = 0").drop("_old")
    keyed = found.withColumn("key", events.event_key("signals"))
    events.write_events(keyed, "signals", f"{out}/signals", partition_by=["window_size"])
    return sinks.read_written(keyed, f"{out}/signals").select(*I.SIGNAL_COLUMNS, "history_bars")


def signal_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Signals that late ticks changed: what the live service published, and what all ticks give.

    Both closes of every window come from one pass over the ticks."""
    ticks = C.distinct_ticks(tables.tick_records(spark, root))
    windows = C.live_and_final_closes(ticks).where(F.col("window_end") <= ticks.select(F.max("ts")).scalar())
    windows = sinks.stored(windows, session.run_dir(spark, "signal_corrections"))

    def signals(side: str) -> DataFrame:
        candles = windows.select(*I.SERIES, "window_end", F.col(side).alias("close")).where("close is not null")
        return I.crossover_signals(candles, 20, 50).select(
            *I.SERIES, "ts", F.col("signal_type").alias(f"{side}_type"), F.col("execute_price").alias(f"{side}_price"))

    same = F.col("live_type").eqNullSafe(F.col("corrected_type")) & F.col("live_price").eqNullSafe(F.col("corrected_price"))
    return signals("live").join(signals("corrected"), [*I.SERIES, "ts"], "full").where(~same)
