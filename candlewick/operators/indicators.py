"""Moving averages and crossover signals over candle series.

A series is ``(symbol, window_size)`` ordered by ``window_end``; positions count bars, so gaps
in time are ignored.  All indicators are window functions over one window partitioning, so
trailing closes, both averages, the previous sign and the signal share one shuffle and one
sort.  A series holds one bar per window of its size, so its length is bounded by the time
span (525,600 one-minute bars a year), not by the volume of ticks behind it.

Crossovers are decided on exact decimal sums: ``S_n > L_n`` is tested as
``sum_short * long > sum_long * short``, so a flat series never flickers from rounding.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import gcd

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.functions import numbers

SERIES = ("symbol", "window_size")

SIGNAL_COLUMNS = ["symbol", "window_size", "signal_type", "execute_price", "sma_short",
                  "sma_long", "ts"]


def _series_window(order: str = "window_end"):
    return Window.partitionBy(*SERIES).orderBy(order)


def distinct_bars(bars: DataFrame, order_col: str = "bar_seq") -> DataFrame:
    """One bar per ``(symbol, window_size, window_start)``: the first delivered.

    Done as a window over the series partitioning (ordered by ``window_end`` first) so the
    indicator windows that follow reuse its shuffle and sort."""
    w = Window.partitionBy(*SERIES).orderBy("window_end", "window_start", order_col)
    prev = F.lag("window_start").over(w)
    return (bars.withColumn("_prev_start", prev)
            .filter(F.col("_prev_start").isNull() | (F.col("_prev_start") != F.col("window_start")))
            .drop("_prev_start"))


def trailing_closes(candles: DataFrame, n: int = 50) -> DataFrame:
    """The last ``n`` closes of each series up to and including each bar, oldest first."""
    w = _series_window().rowsBetween(1 - n, 0)
    return candles.select(*SERIES, "window_end", F.collect_list("close").over(w).alias("closes"))


def sma(candles: DataFrame, periods=(20, 50)) -> DataFrame:
    """Simple moving averages of close including the current bar; null until ``p`` bars exist."""
    w = _series_window()
    n = F.row_number().over(w)
    cols = []
    for p in periods:
        total = F.sum(numbers.exact("close")).over(w.rowsBetween(1 - p, 0))
        cols.append(F.when(n >= p, total.cast("double") / F.lit(float(p))).alias(f"sma_{p}"))
    return candles.select(*SERIES, "window_end", "close", *cols)


def crossover_signals(candles: DataFrame, short: int = 20, long: int = 50,
                      warmup: str = "compat", carried: Sequence[str] = ()) -> DataFrame:
    """BUY when the short average goes from strictly below to strictly above the long one,
    SELL for the reverse, looking back one bar.

    ``warmup="compat"`` evaluates from bar ``long`` on and treats a previous average that is
    not yet defined as 0, so bar ``long`` can emit a SELL from the warm-up zero, as a detector
    that stores undefined averages as 0 does.  ``"strict"`` needs real previous averages
    (from bar ``long + 1``).  Each signal carries both averages, the bar's close as price,
    the bar's end as time and its ``carried`` columns.
    """
    if warmup not in ("compat", "strict"):
        raise ValueError("warmup must be 'compat' or 'strict'")
    w = _series_window()
    n = F.row_number().over(w)
    close = numbers.exact("close")
    s_sum = F.sum(close).over(w.rowsBetween(1 - short, 0))
    l_sum = F.sum(close).over(w.rowsBetween(1 - long, 0))
    x = candles.select(
        *SERIES, "window_end", "close", *carried, n.alias("_n"),
        F.when(n >= short, s_sum).otherwise(F.lit(0)).cast(numbers.PRICE_SUM).alias("_a"),
        F.when(n >= long, l_sum).otherwise(F.lit(0)).cast(numbers.PRICE_SUM).alias("_b"),
    )
    lhs, rhs = weighed("_a", "_b", short, long)
    x = x.withColumn("_d", F.when(lhs > rhs, 1).when(lhs < rhs, -1).otherwise(0))
    x = x.withColumn("_d_prev", F.lag("_d").over(w))
    first = long if warmup == "compat" else long + 1
    sig = (F.when((F.col("_d_prev") < 0) & (F.col("_d") > 0), "BUY")
           .when((F.col("_d_prev") > 0) & (F.col("_d") < 0), "SELL"))
    return (x.filter(F.col("_n") >= first)
            .withColumn("signal_type", sig)
            .filter(F.col("signal_type").isNotNull())
            .select(
                *SERIES, "signal_type",
                F.col("close").alias("execute_price"),
                (F.col("_a").cast("double") / F.lit(float(short))).alias("sma_short"),
                (F.col("_b").cast("double") / F.lit(float(long))).alias("sma_long"),
                F.col("window_end").alias("ts"), *carried,
            ))


def crossings(candles: DataFrame, pairs: Sequence[tuple[int, int]]) -> DataFrame:
    """Crossover signals of many (short, long) period ``pairs`` from one pass over the candles.

    Each signal has its ``short_period`` and ``long_period``, and is found as by ``crossover_signals`` with
    ``compat``.  The sum of any last p closes is the difference of two running sums, so all pairs
    share one sort of each series and one column."""
    w = _series_window()
    x = candles.select(*SERIES, "window_end", "close", F.row_number().over(w).alias("_n"),
                       F.sum(numbers.exact("close")).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_through"))
    periods = sorted({p for pair in pairs for p in pair})
    x = x.select("*", *[F.when(F.col("_n") >= p, F.col("_through") - F.coalesce(F.lag("_through", p).over(w), F.lit(0)))
                        .otherwise(F.lit(0)).cast(numbers.PRICE_SUM).alias(f"_sum{p}") for p in periods])

    def side(short: int, long: int):
        a, b = weighed(f"_sum{short}", f"_sum{long}", short, long)
        return F.when(a > b, 1).when(a < b, -1).otherwise(0)

    x = x.select(*SERIES, "window_end", "close", "_n", *[side(*p).alias(f"_side{i}") for i, p in enumerate(pairs)])

    def signal(i: int, short: int, long: int):
        before, now = F.lag(f"_side{i}").over(w), F.col(f"_side{i}")
        kind = F.when((F.col("_n") >= long) & (before * now < 0), F.when(now > 0, "BUY").otherwise("SELL"))
        return F.struct(F.lit(short).alias("short_period"), F.lit(long).alias("long_period"), kind.alias("signal_type"))

    found = x.select(*SERIES, "window_end", "close", F.array(*[signal(i, *p) for i, p in enumerate(pairs)]).alias("_all"))
    crossed = F.filter("_all", lambda s: s["signal_type"].isNotNull())
    return (found.where(F.exists("_all", lambda s: s["signal_type"].isNotNull()))
            .select(*SERIES, F.col("close").alias("execute_price"), F.col("window_end").alias("ts"), F.inline(crossed)))


def weighed(short_sum: str, long_sum: str, short: int, long: int) -> tuple:
    """Two columns that compare as the averages of the two sums do, without a division."""
    common = gcd(short, long)
    return tuple(F.col(c) * F.lit(n).cast(T.DecimalType(len(str(n)), 0))
                 for c, n in ((short_sum, long // common), (long_sum, short // common)))


def signal_summary(candles: DataFrame, short: int = 20, long: int = 50,
                   warmup: str = "compat") -> DataFrame:
    """Per series: bars seen, BUY and SELL counts and the time of the first signal."""
    return summarised(candles, crossover_signals(candles, short, long, warmup))


def summarised(candles: DataFrame, sig: DataFrame) -> DataFrame:
    """The summary of any signals ``sig`` found on ``candles``."""
    counts = sig.groupBy(*SERIES).agg(
        F.count(F.when(F.col("signal_type") == "BUY", True)).alias("buys"),
        F.count(F.when(F.col("signal_type") == "SELL", True)).alias("sells"),
        F.min("ts").alias("first_signal_ts"),
    )
    bars = candles.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("bars"))
    return (bars.join(counts, on=list(SERIES), how="left")
            .select(*SERIES, "bars",
                    F.coalesce("buys", F.lit(0)).cast("long").alias("buys"),
                    F.coalesce("sells", F.lit(0)).cast("long").alias("sells"),
                    "first_signal_ts"))


EMA_SIGNAL_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("window_size", T.StringType()),
    T.StructField("signal_type", T.StringType()), T.StructField("execute_price", T.DoubleType()),
    T.StructField("ema_short", T.DoubleType()), T.StructField("ema_long", T.DoubleType()),
    T.StructField("ts", T.TimestampType()),
])


def _ema_series(short: int, long: int, tolerance: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("window_end", kind="stable")
        close = pdf["close"].astype("float64")
        es = close.ewm(alpha=2.0 / (short + 1), adjust=False).mean()
        el = close.ewm(alpha=2.0 / (long + 1), adjust=False).mean()
        apart = (es - el).abs() >= tolerance * close
        d = (apart & (es > el)).astype(int) - (apart & (es < el)).astype(int)
        dp = d.shift(1)
        n = pd.Series(range(1, len(pdf) + 1), index=pdf.index)
        buy = (n >= long) & (dp < 0) & (d > 0)
        sell = (n >= long) & (dp > 0) & (d < 0)
        keep = buy | sell
        return pd.DataFrame({
            "symbol": pdf["symbol"][keep], "window_size": pdf["window_size"][keep],
            "signal_type": buy[keep].map({True: "BUY", False: "SELL"}),
            "execute_price": close[keep], "ema_short": es[keep], "ema_long": el[keep],
            "ts": pdf["window_end"][keep],
        })
    return run


def ema_crossover_signals(candles: DataFrame, short: int = 20, long: int = 50,
                          tolerance: float = 0.0) -> DataFrame:
    """Crossovers of exponential moving averages ``E(n) = a*close + (1-a)*E(n-1)``,
    ``a = 2/(p+1)``, seeded with the first close, from bar ``long`` on.  Averages that differ by less than
    ``tolerance`` times the close count as equal.

    The recurrence runs per series in a grouped pandas function (Arrow batches); a series is
    bounded by its time span, and only the three columns it needs are shipped to Python."""
    slim = candles.select(*SERIES, "window_end", "close")
    return slim.groupBy(*SERIES).applyInPandas(_ema_series(short, long, tolerance), EMA_SIGNAL_SCHEMA)
