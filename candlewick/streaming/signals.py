"""SMA crossover signals over a live candle stream.

Each micro-batch runs the batch operator on its candles and, before them, the last ``long`` candles of each
series that earlier batches kept; these give every new candle its full averages and the sign of
the candle before it.  State is those candles, bounded per series, and never expires.  A bar at or
before the last one kept of its series (a re-delivery or a late bar) is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators import indicators as I
from candlewick.operators import lots as L
from candlewick.sources import events
from candlewick.streaming import commits

CANDLES = "symbol string, window_size string, window_end timestamp, close double"
SIGNALS = ("symbol string, window_size string, signal_type string, execute_price double, sma_short double, "
           "sma_long double, ts timestamp, seq long, key string")


def signal_batch(candles: DataFrame, batch: int, log: commits.CommitLog, upto: int = -1, short: int = 20,
                 long: int = 50, order_col: str | None = None) -> None:
    """Commit the signals of one micro-batch, keyed ``symbol:window_size`` and numbered by ``seq``: by
    time, ties to the shorter window.

    ``order_col`` is the arrival order of the candles; without it they come in time order."""
    columns = [*I.SERIES, "window_end", "close"]
    before = log.state("candles")
    if order_col:
        arrived = Window.partitionBy(*I.SERIES).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
        candles = candles.withColumn("_latest", F.max("window_end").over(arrived)).where(
            "_latest is null or window_end > _latest")
    known = candles.select(*columns, F.lit(True).alias("new"))
    if before is not None:
        last = before.groupBy(*I.SERIES).agg(F.max("window_end").alias("_last"))
        known = (known.join(last, list(I.SERIES), "left").where("_last is null or window_end > _last").drop("_last")
                 .unionByName(before.withColumn("new", F.lit(False))))
    known = known.persist()
    found = I.crossover_signals(known, short, long, carried=["new"]).where("new").drop("new")
    found = L.signal_order(found, name="seq").withColumn("key", events.event_key("signals"))
    newest = Window.partitionBy(*I.SERIES).orderBy(F.col("window_end").desc())
    kept = known.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") <= long).select(*columns)
    log.commit(batch, {"signals": found}, {"candles": kept}, upto)
    known.unpersist()


def stream_crossover_signals(bars: DataFrame, out: str, checkpoint: str, short: int = 20,
                             long: int = 50, trigger: str | None = None):
    """Signals from a stream of bars in ``bar_seq`` order, in ``<out>/signals``."""
    return commits.run_committed(bars, out, checkpoint, lambda rows, batch, log: signal_batch(
        rows, batch, log, short=short, long=long, order_col="bar_seq"), trigger)


def follow_candles(spark, candles: str, out: str, checkpoint: str, short: int = 20, long: int = 50,
                   trigger: str | None = None):
    """Signals from the candles that another stream commits under ``candles``."""
    return commits.run_after(spark, candles, "candles", CANDLES, out, checkpoint, lambda rows, batch, log, upto: signal_batch(
        rows, batch, log, upto, short, long), trigger)


def read_signals(spark, out: str) -> DataFrame:
    return commits.read_committed(spark, out, "signals", SIGNALS)
