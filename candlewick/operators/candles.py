"""OHLCV candles from ticks: tumbling windows, multiple resolutions, closure and lateness.

A candle is one row per symbol and epoch-aligned half-open window holding at least one tick:
open and close are the prices of the first and last tick in *arrival* order (``order_col``,
never time order), high and low the extreme prices and volume the sum of non-null volumes
(null when all are null).

All candles come from a single ``groupBy`` whose partial aggregate runs before the shuffle,
so the shuffle carries one row per map task and window, however hot a symbol is.  Several
resolutions share one scan: each tick is expanded once per size before the partial aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.functions import timewin
from candlewick.operators import scan

DEFAULT_SIZES = ("1m", "5m", "1h")
CLOCK_ROWS = 1 << 17  # ticks that one task scans for the stream clock; it has no keys, so totals stay few

CANDLE_COLUMNS = ["symbol", "window_size", "window_start", "window_end",
                  "open", "high", "low", "close", "volume"]


def distinct_ticks(ticks: DataFrame, order_col: str = "seq") -> DataFrame:
    """One row per arrival ordinal: rows landed twice under the same ``seq`` are copies.

    Planned as a hash aggregate: the group key is ``seq`` plus the variable-width columns
    (equal in copies), and fixed-width columns are carried with ``max``, which is the value
    itself for copies.  Unused columns are pruned from the scan, and the shuffle is spread by
    ``seq``, evenly whatever the symbol mix."""
    fixed = (T.NumericType, T.BooleanType, T.TimestampType, T.TimestampNTZType, T.DateType)
    keys = [order_col] + [f.name for f in ticks.schema.fields
                          if f.name != order_col and not isinstance(f.dataType, fixed)]
    carried = [f.name for f in ticks.schema.fields if f.name not in keys]
    if not carried:
        return ticks.dropDuplicates(keys)
    out = ticks.groupBy(*keys).agg(*[F.max(c).alias(c) for c in carried])
    return out.select(*ticks.columns)


def _ohlcv_aggs(price: str, order_col: str, volume: str) -> list[Column]:
    return [
        F.min_by(F.col(price), F.col(order_col)).alias("open"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.max_by(F.col(price), F.col(order_col)).alias("close"),
        F.sum(volume).alias("volume"),
        F.count(F.lit(1)).alias("ticks"),
    ]


def expand_sizes(ticks: DataFrame, sizes: Sequence[str], time_col: str) -> DataFrame:
    """One row per tick and size with that size's window start in microseconds."""
    if len(sizes) == 1:
        us = timewin.size_micros(sizes[0])
        return ticks.select(
            "*", F.lit(sizes[0]).alias("window_size"), F.lit(us).alias("_size_us"),
            timewin.start_micros(time_col, us).alias("_start_us"),
        )
    x = ticks.select("*", F.explode(timewin.sizes_array(sizes)).alias("_size"))
    return x.select(
        *[F.col(c) for c in ticks.columns],
        F.col("_size.window_size").alias("window_size"),
        F.col("_size.size_us").alias("_size_us"),
        timewin.start_micros(time_col, F.col("_size.size_us")).alias("_start_us"),
    )


def aggregate_candles(expanded: DataFrame, price: str = "price", order_col: str = "seq",
                      volume: str = "volume", extra_keys: Sequence[str] = ()) -> DataFrame:
    """Group ticks already expanded by ``expand_sizes`` into candles (with a ``ticks`` count)."""
    g = expanded.groupBy("symbol", *extra_keys, "window_size", "_size_us", "_start_us").agg(
        *_ohlcv_aggs(price, order_col, volume)
    )
    return g.select(
        "symbol", *extra_keys, "window_size",
        F.timestamp_micros("_start_us").alias("window_start"),
        F.timestamp_micros(F.col("_start_us") + F.col("_size_us")).alias("window_end"),
        "open", "high", "low", "close", "volume", "ticks",
    )


def candles(ticks: DataFrame, size: str = "1m", time_col: str = "ts", order_col: str = "seq",
            with_ticks: bool = False) -> DataFrame:
    """OHLCV per symbol and tumbling window of ``size`` on ``time_col``.

    Every non-empty window is returned, including the last, still-open one.  Pass the
    broker's record time as ``time_col`` to window by arrival time instead of trade time.
    """
    out = aggregate_candles(expand_sizes(ticks, [size], time_col), order_col=order_col)
    cols = CANDLE_COLUMNS + (["ticks"] if with_ticks else [])
    return out.select(*cols)


def multi_candles(ticks: DataFrame, sizes: Sequence[str] = DEFAULT_SIZES, time_col: str = "ts",
                  order_col: str = "seq", with_ticks: bool = False) -> DataFrame:
    """Candles at every size in one table, told apart by ``window_size``; one scan, one shuffle."""
    out = aggregate_candles(expand_sizes(ticks, list(sizes), time_col), order_col=order_col)
    cols = CANDLE_COLUMNS + (["ticks"] if with_ticks else [])
    return out.select(*cols)


def closed_candles(ticks: DataFrame, sizes: Sequence[str] = DEFAULT_SIZES, time_col: str = "ts",
                   order_col: str = "seq", clock_by: str | None = None) -> DataFrame:
    """Only final candles: those whose window the stream clock has reached (zero grace).

    The clock is the largest ``time_col`` seen.  With ``clock_by=None`` there is one clock for
    the whole input, evaluated once as a scalar subquery; with a column such as
    ``topic_partition`` each value of it has its own clock (a symbol is assumed to stay in
    one partition), as a partitioned stream processor decides closure.
    """
    if clock_by is None:
        clock = ticks.select(F.max(time_col)).scalar()
        built = multi_candles(ticks, sizes, time_col, order_col)
        return built.filter(F.col("window_end") <= clock)
    expanded = expand_sizes(ticks, list(sizes), time_col)
    built = aggregate_candles(expanded, order_col=order_col, extra_keys=[clock_by])
    # One row per clock group (a topic's partitions): adaptive execution broadcasts it after
    # measuring it, and falls back to a shuffle join if it is ever large.
    clocks = ticks.groupBy(clock_by).agg(F.max(time_col).alias("_clock"))
    return (built.join(clocks, on=clock_by, how="inner")
            .filter(F.col("window_end") <= F.col("_clock"))
            .select(*CANDLE_COLUMNS))


def stream_clock(ticks: DataFrame, time_col: str = "ts", order_col: str = "seq",
                 clock_by: str | None = None, rows_per_bucket: int = scan.ROWS_PER_BUCKET) -> DataFrame:
    """Add ``clock``: the largest ``time_col`` among strictly earlier arrivals (of the same
    ``clock_by`` group when given), i.e. the stream time when the tick arrived.  Null for the
    first arrival."""
    keys = [clock_by] if clock_by else []
    return scan.running(ticks, order_col, {"clock": ("max", time_col)}, keys=keys,
                        inclusive=False, rows_per_bucket=rows_per_bucket)


def tag_late(ticks: DataFrame, sizes: Sequence[str] = DEFAULT_SIZES, time_col: str = "ts",
             order_col: str = "seq", clock_by: str | None = None, grace: str = "0s",
             rows_per_bucket: int = scan.ROWS_PER_BUCKET) -> DataFrame:
    """One row per tick and size with its ``window_end``, ``clock`` and ``late`` flag.

    A tick is late for a size when the clock at its arrival had reached its window's end plus
    ``grace`` (a tick exactly at a window's end closes it).  Lateness is decided per size, so
    a tick can be late for 1m and on time for 5m."""
    clocked = stream_clock(ticks, time_col, order_col, clock_by, rows_per_bucket)
    x = expand_sizes(clocked, list(sizes), time_col)
    end = F.timestamp_micros(F.col("_start_us") + F.col("_size_us"))
    grace_us = timewin.size_micros(grace)
    late = F.coalesce(
        F.unix_micros("clock") >= F.unix_micros(end) + F.lit(grace_us), F.lit(False)
    )
    return x.withColumn("window_end", end).withColumn("late", late)


def split_late(ticks: DataFrame, sizes: Sequence[str] = DEFAULT_SIZES, time_col: str = "ts",
               order_col: str = "seq", clock_by: str | None = None, grace: str = "0s",
               rows_per_bucket: int = scan.ROWS_PER_BUCKET) -> tuple[DataFrame, DataFrame]:
    """Replay lateness over a table: ``(on_time, late)`` rows of ``tag_late``."""
    tagged = tag_late(ticks, sizes, time_col, order_col, clock_by, grace, rows_per_bucket)
    return tagged.filter(~F.col("late")), tagged.filter(F.col("late"))


def candles_dropping_late(ticks: DataFrame, sizes: Sequence[str] = DEFAULT_SIZES,
                          time_col: str = "ts", order_col: str = "seq",
                          clock_by: str | None = None, grace: str = "0s",
                          closed_only: bool = True,
                          rows_per_bucket: int = scan.ROWS_PER_BUCKET) -> tuple[DataFrame, DataFrame]:
    """What a zero-grace stream candle job emits: ``(candles, late_ticks)``.

    Late ticks are dropped per size; with ``closed_only`` only windows the final clock has
    reached are kept (per ``clock_by`` group when given).  ``late_ticks`` lists each dropped
    tick with its size."""
    tagged = tag_late(ticks, sizes, time_col, order_col, clock_by, grace, rows_per_bucket)
    on_time = tagged.filter(~F.col("late"))
    extra = [clock_by] if clock_by else []
    built = aggregate_candles(on_time, order_col=order_col, extra_keys=extra)
    if closed_only:
        if clock_by is None:
            clock = ticks.select(F.max(time_col)).scalar()
            built = built.filter(F.col("window_end") <= clock)
        else:
            clocks = ticks.groupBy(clock_by).agg(F.max(time_col).alias("_clock"))
            built = (built.join(clocks, on=clock_by, how="inner")
                     .filter(F.col("window_end") <= F.col("_clock")))
    late = tagged.filter(F.col("late")).drop("_size_us", "_start_us", "late")
    return built.select(*CANDLE_COLUMNS), late


def live_and_final_candles(ticks: DataFrame, sizes: Sequence[str] = DEFAULT_SIZES, time_col: str = "ts",
                           order_col: str = "seq", rows_per_bucket: int = scan.ROWS_PER_BUCKET) -> DataFrame:
    """Every window as a zero-grace job leaves it and as it should be, with its number of ``ticks`` and ``late_ticks``.

    ``open`` to ``volume`` cover all ticks, ``live_open`` to ``live_volume`` those that were in time (null if none
    was); both come from one aggregate."""
    tagged = tag_late(ticks, sizes, time_col, order_col, rows_per_bucket=rows_per_bucket)
    live = ~F.col("late")
    for c in ("price", "volume", order_col):
        tagged = tagged.withColumn(f"_live_{c}", F.when(live, F.col(c)))
    in_time = [a.alias(f"live_{c}") for a, c in zip(
        _ohlcv_aggs("_live_price", f"_live_{order_col}", "_live_volume"), CANDLE_COLUMNS[4:])]
    windows = tagged.groupBy("symbol", "window_size", "_start_us", "window_end").agg(
        F.count(F.when(F.col("late"), True)).alias("late_ticks"), *_ohlcv_aggs("price", order_col, "volume"), *in_time)
    return windows.select(
        "symbol", "window_size", F.timestamp_micros("_start_us").alias("window_start"), "window_end", "ticks", "late_ticks",
        *CANDLE_COLUMNS[4:], *[f"live_{c}" for c in CANDLE_COLUMNS[4:]])


def late_corrections(windows: DataFrame) -> DataFrame:
    """Candles that a zero-grace job got wrong: those of ``live_and_final_candles`` that hold a late tick."""
    return windows.where("late_ticks > 0").drop("ticks")


def live_and_final_closes(ticks: DataFrame, sizes: Sequence[str] = DEFAULT_SIZES) -> DataFrame:
    """Per symbol and window the close over all ticks (``corrected``) and over those in time (``live``)."""
    tagged = tag_late(ticks, sizes)
    in_time = [F.when(~F.col("late"), F.col(c)) for c in ("price", "seq")]
    return tagged.groupBy("symbol", "window_size", "window_end").agg(
        F.max_by("price", "seq").alias("corrected"), F.max_by(*in_time).alias("live"))


def compare_candles(one: DataFrame, two: DataFrame, first: str, second: str) -> DataFrame:
    """Per symbol and size, how many candles the sides named ``first`` and ``second`` have, how many windows only
    one has, and how many shared windows hold candles that differ (volumes by more than a billionth).

    Both sides meet in one hash aggregate, so neither is sorted or joined."""
    keys, values = CANDLE_COLUMNS[:3], CANDLE_COLUMNS[4:]
    sides = one.select(*keys, *values, F.lit(True).alias("_one")).unionByName(
        two.select(*keys, *values, F.lit(False).alias("_one")))
    windows = sides.groupBy(*keys).agg(
        F.count_if("_one").alias("_ones"), F.count_if(~F.col("_one")).alias("_twos"),
        *[f(c).alias(f"{name}_{c}") for c in values
          for name, f in (("min", F.min), ("max", F.max), ("filled", F.count))])
    same = F.lit(True)
    for c in values:
        low, high, filled = (F.col(f"{name}_{c}") for name in ("min", "max", "filled"))
        near = low.eqNullSafe(high)
        if c == "volume":
            near = near | (high - low <= F.greatest(F.abs(low), F.abs(high)) * 1e-9)
        same = same & near & filled.isin(0, F.col("_ones") + F.col("_twos"))
    both = (F.col("_ones") > 0) & (F.col("_twos") > 0)
    return windows.groupBy("symbol", "window_size").agg(
        F.sum("_ones").alias(f"{first}_candles"), F.sum("_twos").alias(f"{second}_candles"),
        F.count_if(F.col("_twos") == 0).alias(f"only_in_{first}"),
        F.count_if(F.col("_ones") == 0).alias(f"only_in_{second}"), F.count_if(both & ~same).alias("different"))


def late_report(ticks: DataFrame, sizes: Sequence[str] = DEFAULT_SIZES, time_col: str = "ts",
                order_col: str = "seq", rows_per_bucket: int = scan.ROWS_PER_BUCKET) -> DataFrame:
    """Per symbol and size: ticks seen and ticks a zero-grace candle job would drop as late."""
    tagged = tag_late(ticks, sizes, time_col, order_col, rows_per_bucket=rows_per_bucket)
    return tagged.groupBy("symbol", "window_size").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count(F.when(F.col("late"), True)).alias("late_ticks"),
    )


def rollup_candles(bars: DataFrame, sizes: Sequence[str] = ("5m", "1h"),
                   order_col: str | None = None) -> DataFrame:
    """Roll finer candles up into coarser epoch-aligned windows, per symbol.

    Each output window takes the open of its earliest input candle, the close of its latest,
    the extreme high and low, the summed volume and ``bar_count`` input candles.  Input
    candles are ordered by ``order_col`` (default ``window_start``)."""
    order = order_col or "window_start"
    x = bars.select(
        "symbol", "open", "high", "low", "close", "volume",
        F.unix_micros(order).alias("_order") if order in ("window_start", "window_end") else F.col(order).alias("_order"),
        F.col("window_start"),
        F.explode(timewin.sizes_array(list(sizes))).alias("_size"),
    )
    x = x.select(
        "*", F.col("_size.window_size").alias("window_size"),
        F.col("_size.size_us").alias("_size_us"),
        timewin.start_micros("window_start", F.col("_size.size_us")).alias("_start_us"),
    )
    g = x.groupBy("symbol", "window_size", "_size_us", "_start_us").agg(
        F.min_by("open", "_order").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "_order").alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("bar_count"),
    )
    return g.select(
        "symbol", "window_size",
        F.timestamp_micros("_start_us").alias("window_start"),
        F.timestamp_micros(F.col("_start_us") + F.col("_size_us")).alias("window_end"),
        "open", "high", "low", "close", "volume", "bar_count",
    )
