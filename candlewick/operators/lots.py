"""Lot accounting over buy and sell signals: LIFO matching and realized P&L.

Per symbol, across window sizes, in signal order: a signal whose type is exactly ``SELL``
closes the most recently opened lot still open (LIFO) and does nothing when none is open;
any other type (``BUY``, ``sell``, ``HOLD``, ``SELL `` ...) opens a lot.  Lots never interact
across symbols.

No loop and no per-symbol Python is needed.  Let ``S`` be the running sum of +1 per opening
signal and -1 per SELL; an opening signal sits at level ``S`` and a SELL at level ``S + 1``.
Within one ``(symbol, level)`` the next row after an opening signal is the SELL that closes
it, and a SELL whose previous row at its level is not an opening signal found nothing to
close.  Both the running sum and the previous / next row are computed by
``candlewick.operators.scan``, which splits hot symbols into ordered buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions import numbers, timewin
from candlewick.operators import scan

TRADE_COLUMNS = ["symbol", "id", "quantity", "open_price", "close_price", "pnl", "status",
                 "created_at", "closed_at"]


def signal_order(signals: DataFrame, sizes: Sequence[str] = ("1m", "5m", "1h"),
                 name: str = "_order") -> DataFrame:
    """An arrival order for derived signals: by time, ties to the shorter window."""
    ordered = sorted(sizes, key=timewin.size_micros)
    rank = F.lit(len(ordered))
    for i, s in reversed(list(enumerate(ordered))):
        rank = F.when(F.col("window_size") == s, F.lit(i)).otherwise(rank)
    return signals.withColumn(name, F.unix_micros("ts") * F.lit(len(ordered) + 1) + rank)


def _is_sell():
    return F.coalesce(F.col("signal_type") == "SELL", F.lit(False))


def levels(signals: DataFrame, order_col: str = "seq", rows_per_bucket: int = scan.ROWS_PER_BUCKET,
           by: Sequence[str] = ("symbol",)) -> DataFrame:
    """Signals with ``_sell``, the running open count ``_depth``, the lot number ``_lot``,
    the stack ``_level`` and the previous / next row at the same level (``prev``, ``next``).
    Lots are matched within ``by``."""
    s = scan.with_buckets(signals, order_col, rows_per_bucket).withColumn("_sell", _is_sell())
    s = s.withColumn("_delta", F.when(F.col("_sell"), -1).otherwise(1)) \
         .withColumn("_opens", F.when(F.col("_sell"), 0).otherwise(1))
    s = scan.running(s, order_col, {"_depth": ("sum", "_delta"), "_lot": ("sum", "_opens")},
                     keys=by, inclusive=True, rows_per_bucket=rows_per_bucket)
    s = s.withColumn("_level", F.when(F.col("_sell"), F.col("_depth") + 1).otherwise(F.col("_depth")))
    return scan.neighbors(s, [*by, "_level"], order_col,
                          ["_sell", "execute_price", "ts"], rows_per_bucket=rows_per_bucket).drop(scan.BUCKET)


def lots_and_unmatched(signals: DataFrame, quantity: int = 10, order_col: str = "seq",
                       rows_per_bucket: int = scan.ROWS_PER_BUCKET) -> tuple[DataFrame, DataFrame]:
    """``(trades, unmatched SELLs)`` from one matching pass.

    Trades have one row per lot: ``open_price`` and ``close_price`` are the signal prices
    rounded half-up to cents and ``pnl = round_half_up((close - open_price) * quantity, 2)``
    on the unrounded closing price.  Unmatched SELLs keep the signal's own columns."""
    m = levels(signals, order_col, rows_per_bucket)
    opens = m.filter(~F.col("_sell"))
    closed = F.col("next").isNotNull() & F.col("next._sell")
    open_price = numbers.money("execute_price")
    trades = opens.select(
        "symbol", F.col("_lot").cast("long").alias("id"), F.lit(quantity).alias("quantity"),
        open_price.alias("open_price"),
        F.when(closed, numbers.money("next.execute_price")).alias("close_price"),
        F.when(closed, numbers.realized("next.execute_price", open_price, F.lit(quantity))).alias("pnl"),
        F.when(closed, "CLOSED").otherwise("OPEN").alias("status"),
        F.col("ts").alias("created_at"),
        F.when(closed, F.col("next.ts")).alias("closed_at"),
    )
    lonely = F.col("_sell") & (F.col("prev").isNull() | F.col("prev._sell"))
    unmatched = m.filter(lonely).select(*signals.columns)
    return trades, unmatched


def match_lots(signals: DataFrame, quantity: int = 10, order_col: str = "seq",
               rows_per_bucket: int = scan.ROWS_PER_BUCKET) -> DataFrame:
    """The trades table (see ``lots_and_unmatched``)."""
    return lots_and_unmatched(signals, quantity, order_col, rows_per_bucket)[0]


def unmatched_sells(signals: DataFrame, order_col: str = "seq",
                    rows_per_bucket: int = scan.ROWS_PER_BUCKET) -> DataFrame:
    """SELL signals that found no open lot; they change nothing (no short selling)."""
    return lots_and_unmatched(signals, order_col=order_col, rows_per_bucket=rows_per_bucket)[1]


def open_lots(signals: DataFrame, quantity: int = 10, order_col: str = "seq",
              rows_per_bucket: int = scan.ROWS_PER_BUCKET) -> DataFrame:
    """Every signal that is not exactly ``SELL`` opens a lot; ids are 1, 2, ... per symbol."""
    s = signals.withColumn("_opens", F.when(_is_sell(), 0).otherwise(1))
    s = scan.running(s, order_col, {"_lot": ("sum", "_opens")}, keys=["symbol"],
                     rows_per_bucket=rows_per_bucket)
    return s.filter(F.col("_opens") == 1).select(
        "symbol", F.col("_lot").cast("long").alias("id"), F.lit(quantity).alias("quantity"),
        numbers.money("execute_price").alias("open_price"),
        F.lit(None).cast(numbers.MONEY).alias("close_price"),
        F.lit(None).cast(numbers.MONEY).alias("pnl"), F.lit("OPEN").alias("status"),
        F.col("ts").alias("created_at"), F.lit(None).cast("timestamp").alias("closed_at"),
    )


def latest_open_lot(trades: DataFrame) -> DataFrame:
    """Newest OPEN lot per symbol (latest ``created_at``, then larger id): the lot the next
    SELL would close.  A top-1 per group that Spark plans as a group limit before the shuffle."""
    w = Window.partitionBy("symbol").orderBy(F.col("created_at").desc(), F.col("id").desc())
    return (trades.filter(F.col("status") == "OPEN")
            .withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1).drop("_rank"))


def realized_pnl(lots: DataFrame, quantity_col: str = "quantity") -> DataFrame:
    """Add ``pnl`` from ``open_price`` and an unrounded ``close`` column, in decimal."""
    return lots.withColumn("pnl", numbers.realized("close", numbers.money("open_price"),
                                                   F.col(quantity_col)))


def lot_results(signals: DataFrame, by: Sequence[str] = ("symbol",), quantity: int = 10, order_col: str = "seq",
                mark: str | None = None, rows_per_bucket: int = scan.ROWS_PER_BUCKET) -> DataFrame:
    """What trading on signals brings, per ``by``: lots opened, closed and still open, SELLs that found none,
    closed lots that gained (``wins``) and realized P&L, all from one matching pass.

    With ``mark``, a column of the signals that holds a price, also what open lots would gain at it."""
    m = levels(signals, order_col, rows_per_bucket, by)
    opened = ~F.col("_sell")
    closed = opened & F.coalesce(F.col("next._sell"), F.lit(False))
    lonely = F.col("_sell") & F.coalesce(F.col("prev._sell"), F.lit(True))
    price = numbers.money("execute_price")
    gain = F.when(closed, numbers.realized("next.execute_price", price, F.lit(quantity)))
    counts = {"lots_opened": opened, "lots_closed": closed, "lots_open": opened & ~closed, "unmatched_sells": lonely,
              "wins": gain > 0}
    sums = {"realized_pnl": gain}
    if mark:
        sums["open_pnl"] = F.when(opened & ~closed, numbers.realized(mark, price, F.lit(quantity)))
    return m.groupBy(*by).agg(
        *[F.count(F.when(c, True)).alias(n) for n, c in counts.items()],
        *[F.coalesce(F.sum(c), F.lit(0)).cast(numbers.MONEY).alias(n) for n, c in sums.items()])
