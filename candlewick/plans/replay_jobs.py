"""End-to-end replays: ticks or frames through candles, signals, lots, changes and alerts.

Each stage is written as a table and read back before the next one starts, so a long chain
keeps a short lineage and a lost executor only recomputes the stage it was in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick import session
from candlewick.functions import numbers
from candlewick.operators import candles as C
from candlewick.operators import changes as E
from candlewick.operators import feed
from candlewick.operators import indicators as I
from candlewick.operators import lots as L
from candlewick.sources import sinks, tables

SIZES = ("1m", "5m", "1h")


def _stage(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return sinks.read_written(df, path)


def trades_from_ticks(ticks: DataFrame, out: str | None = None, sizes: Sequence[str] = SIZES,
                      short: int = 20, long: int = 50, quantity: int = 10):
    """Distinct ticks to candles at ``sizes``, crossover signals and LIFO lots.

    Returns ``(candles, signals, trades, unmatched)``; with ``out`` each stage is written
    there as a table first."""
    candles = C.multi_candles(ticks, sizes)
    if out:
        candles = _stage(candles, f"{out}/candles", ["window_size"])
    signals = I.crossover_signals(candles, short, long)
    if out:
        signals = _stage(signals, f"{out}/signals")
    ordered = L.signal_order(signals, sizes)
    trades, unmatched = L.lots_and_unmatched(ordered, quantity, order_col="_order")
    if out:
        trades = _stage(trades, f"{out}/trades")
    return candles, signals, trades, unmatched.drop("_order")


def ticks_to_trades_replay(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Landed ticks replayed into the paper-trading ledger; candles, signals and trades are
    written as tables."""
    out = out or session.run_dir(spark, "ticks_to_trades")
    ticks = C.distinct_ticks(tables.tick_records(spark, root))
    _, _, trades, _ = trades_from_ticks(ticks, out)
    return trades.select(*L.TRADE_COLUMNS)


def chain_summary(ticks: DataFrame, sizes: Sequence[str] = SIZES) -> DataFrame:
    """One totals row for a ticks-to-lots replay: ticks, candles and signals per size, lots
    opened and closed, unmatched SELLs and total realized P&L.

    The stages are computed once (kept in memory and on disk while the totals are taken) and
    each table is reduced by one aggregate; only the single totals row reaches the driver."""
    from pyspark import StorageLevel

    spark = ticks.sparkSession
    candles = C.multi_candles(ticks, sizes).persist(StorageLevel.MEMORY_AND_DISK)
    signals = I.crossover_signals(candles).persist(StorageLevel.MEMORY_AND_DISK)
    ordered = L.signal_order(signals, sizes)
    trades, unmatched = L.lots_and_unmatched(ordered, order_col="_order")
    try:
        def per_size(df):
            return df.agg(*[F.count(F.when(F.col("window_size") == s, True)).alias(s)
                            for s in sizes]).first()

        n_ticks = ticks.count()
        c, s_ = per_size(candles), per_size(signals)
        t = trades.agg(F.count(F.lit(1)).alias("opened"), F.count("close_price").alias("closed"),
                       F.coalesce(F.sum("pnl"), F.lit(0)).cast(numbers.MONEY).alias("pnl")).first()
        lonely = unmatched.count()
    finally:
        signals.unpersist()
        candles.unpersist()
    row = [n_ticks, *[c[s] for s in sizes], *[s_[s] for s in sizes], t["opened"], t["closed"],
           lonely, t["pnl"]]
    names = ["ticks", *[f"candles_{s}" for s in sizes], *[f"signals_{s}" for s in sizes],
             "lots_opened", "lots_closed", "unmatched_sells"]
    schema = ", ".join(f"{n} bigint" for n in names) + ", total_pnl decimal(18,2)"
    return spark.createDataFrame([tuple(row)], schema)


def frames_round_trip(ticks: DataFrame) -> DataFrame:
    """Ticks encoded as one-element trade frames and parsed back."""
    return feed.parse_frames(feed.encode_trade_frames(ticks), on_error="truncate")


def feed_to_alerts_replay(spark: SparkSession, root: str, out: str | None = None,
                          prefix: str = "Trade alert", sender: str = "alerts@localhost",
                          recipient: str = "trader@localhost") -> DataFrame:
    """The whole chain in one batch: frames to watchlist ticks, candles, signals, lots,
    changes, trade events and alert text; every stage is written under ``out``.

    Change ids count per symbol, so ``symbol`` and ``outbox_id`` together name an alert."""
    out = out or session.run_dir(spark, "feed_to_alerts")
    frames = tables.feed_frames(spark, root)
    ticks, rejects = feed.parse_and_reject(frames, on_error="truncate")
    rejects.write.mode("overwrite").parquet(f"{out}/quarantine")
    watch = feed.watchlist(tables.instruments(spark, root))
    ticks = _stage(C.distinct_ticks(feed.filter_symbols(ticks, watch)), f"{out}/ticks")
    _, _, trades, _ = trades_from_ticks(ticks, out)
    changes = _stage(E.trade_changes(trades), f"{out}/changes")
    events = E.trade_events(changes)
    alerts = E.render_alerts(events, prefix, sender, recipient)
    return _stage(alerts, f"{out}/alerts")
