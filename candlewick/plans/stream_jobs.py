"""Streaming jobs over landed tables.

Each job streams a landed table as it lands (``<root>/<table>*.parquet``), writes through a
checkpoint under a fresh folder in ``spark.checkpoint.dir``, processes what is available and
returns the job's output table.  Restarting a job on the same folders resumes from its
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick import session
from candlewick.operators import candles as C
from candlewick.operators.candles import CANDLE_COLUMNS
from candlewick.operators.indicators import SIGNAL_COLUMNS
from candlewick.operators.lots import TRADE_COLUMNS
from candlewick.sources import tables
from candlewick.streaming import candles as SC
from candlewick.streaming import common
from candlewick.streaming import feed as SF
from candlewick.streaming import ledger_days
from candlewick.streaming import lots as SL
from candlewick.streaming import relay as SR
from candlewick.streaming import signals as SS


def _dirs(spark: SparkSession, job: str, out: str | None):
    out = out or session.run_dir(spark, job)
    return out, f"{out}/_checkpoint"


def stream_feed_ingest(spark: SparkSession, root: str, out: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    """Frames streamed into ticks (frames stop at their first bad element) and a quarantine
    table of rejected frames."""
    out, cp = _dirs(spark, "stream_feed_ingest", out)
    SF.stream_feed_ingest(common.read_stream(spark, root, "feed_frames", max_files), out, cp)
    return spark.read.parquet(f"{out}/ticks").select("seq", "symbol", "price", "volume", "ts")


def stream_closed_candles(spark: SparkSession, root: str, out: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """1m, 5m and 1h candles, each emitted once when its window closes; late ticks dropped."""
    out, cp = _dirs(spark, "stream_closed_candles", out)
    SC.stream_closed_candles(common.read_stream(spark, root, "tick_records", max_files), out, cp)
    return SC.read_closed_candles(spark, out).select(*CANDLE_COLUMNS)


def stream_crossover_signals(spark: SparkSession, root: str, out: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """SMA-20/50 crossovers from the bar stream with per-series state."""
    out, cp = _dirs(spark, "stream_crossover_signals", out)
    SS.stream_crossover_signals(common.read_stream(spark, root, "bars", max_files), out, cp)
    return SS.read_signals(spark, out).select(*SIGNAL_COLUMNS)


def stream_lot_ledger(spark: SparkSession, root: str, out: str | None = None,
                      max_files: int | None = None) -> DataFrame:
    """The lot ledger kept current from the signal stream; returns every lot's latest state."""
    out, cp = _dirs(spark, "stream_lot_ledger", out)
    SL.stream_lot_ledger(common.read_stream(spark, root, "signal_records", max_files), out, cp)
    return SL.read_ledger(spark, out).select(*TRADE_COLUMNS)


def stream_outbox_relay(spark: SparkSession, root: str, out: str | None = None,
                        max_files: int | None = None, every: str | None = None) -> DataFrame:
    """Outbox changes relayed as typed trade events exactly once (``every`` sets a fixed
    trigger interval such as ``60 seconds``; by default what is available is relayed)."""
    out, cp = _dirs(spark, "stream_outbox_relay", out)
    q = SR.relay_changes(common.read_stream(spark, root, "outbox_rows", max_files), out, cp, every)
    if every:
        q.processAllAvailable()
        q.stop()
    return spark.read.parquet(f"{out}/trade_events").select(
        "outbox_id", "id", "symbol", "quantity", "open_price", "close_price", "pnl", "status",
        "created_at")


def stream_trade_alerts(spark: SparkSession, root: str, out: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """One alert per decodable change on the change stream."""
    out, cp = _dirs(spark, "stream_trade_alerts", out)
    SR.stream_trade_alerts(common.read_stream(spark, root, "outbox_rows", max_files),
                           f"{out}/alerts", cp)
    return spark.read.parquet(f"{out}/alerts").select(
        "outbox_id", "trade_id", "sender", "recipient", "subject", "body")


def stream_dedupe_ticks(spark: SparkSession, root: str, out: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """First arrivals per natural tick key over the tick stream."""
    out, cp = _dirs(spark, "stream_dedupe_ticks", out)
    SF.stream_dedupe_ticks(common.read_stream(spark, root, "tick_records", max_files), out, cp)
    return spark.read.parquet(f"{out}/ticks").select(
        "seq", "symbol", "price", "volume", "ts", "record_ts", "topic_partition")


def stream_equals_batch_candles(spark: SparkSession, root: str, files: int = 3) -> DataFrame:
    """Candles of the stream, fed the ticks in ``files`` files with a stop after each, against those of one
    batch: how many each side has per symbol and size, and how many are missing or differ.

    A file lands in as many parts as tasks write it, and the stream takes them together."""
    out = session.run_dir(spark, "stream_equals_batch")
    ticks = tables.tick_records(spark, root)
    first, last = ticks.agg(F.min("seq"), F.max("seq")).first()
    first, last = first or 0, last or 0
    edges = [first + (last + 1 - first) * i // files for i in range(files + 1)]
    for low, high in zip(edges, edges[1:]):
        part = ticks.where((F.col("seq") >= low) & (F.col("seq") < high))
        part.write.mode("append").parquet(f"{out}/landed/tick_records.parquet")
        stream_closed_candles(spark, f"{out}/landed", f"{out}/job")
    batch, _ = C.candles_dropping_late(C.distinct_ticks(ticks), rows_per_bucket=C.CLOCK_ROWS)
    return C.compare_candles(batch, SC.read_closed_candles(spark, f"{out}/job"), "batch", "stream")


def live_trading_chain(spark: SparkSession, root: str, out: str | None = None, max_files: int | None = None,
                       trigger: str | None = None) -> DataFrame:
    """Ticks to candles to signals to paper trades, each stage a stream of its own that follows the
    commits of the stage before; returns every lot's latest state.

    Stages have their folders ``candles``, ``signals`` and ``lots`` under ``out``, with late ticks beside the
    candles.  By default each stage takes what is there and stops; with a ``trigger`` such as
    ``10 seconds`` all three run side by side until the ticks that had landed are through."""
    out = out or session.run_dir(spark, "live_trading_chain")
    candles, signals, lots = (f"{out}/{stage}" for stage in ("candles", "signals", "lots"))
    ticks = common.read_stream(spark, root, "tick_records", max_files)
    running = [SC.stream_closed_candles(ticks, candles, f"{candles}/_checkpoint", trigger=trigger)]
    if trigger:
        running[0].processAllAvailable()  # its first commit, which the next stage starts from
    running.append(SS.follow_candles(spark, candles, signals, f"{signals}/_checkpoint", trigger=trigger))
    if trigger:
        running[1].processAllAvailable()
    running.append(SL.follow_signals(spark, signals, lots, f"{lots}/_checkpoint", trigger=trigger))
    if trigger:
        for query in running:
            query.processAllAvailable()
        for query in running:
            query.stop()
    return SL.read_ledger(spark, lots).select(*TRADE_COLUMNS)


def ledger_commit_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The lot ledger kept in daily commits, and what a reader found after each: changes, lots, realized P&L and
    how many stored lots disagree with the changes.

    Running again with the same ``out`` commits only days that are new."""
    out = out or session.run_dir(spark, "ledger_commit_history")
    ledger_days.commit_days(tables.signal_records(spark, root), out)
    return ledger_days.read_accounts(spark, out).select(
        "day", "changes", "lots", "open_lots", "realized_pnl", "mismatched_lots")
