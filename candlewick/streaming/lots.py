"""The lot ledger over a live signal stream.

Each micro-batch is matched on its own with the batch LIFO operator (``lots_and_unmatched``).
Lots carried over from earlier batches always sit below the batch's own lots on the stack,
so the only interaction is this: the j-th SELL of a symbol that finds no lot of its own batch
closes the j-th lot from the top of the carried stack, if there is one.  State per symbol is
the carried open lots (with their stack depth) and the lot counter, and no symbol's signals are
ever gathered in one task.

Each output row is one ledger change together with the lot's state after it (an OPEN row when
a lot opens, a CLOSED row when it closes).  Changes, the stack and the counters are one commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions import numbers, timewin
from candlewick.operators import dedupe
from candlewick.operators import lots as L
from candlewick.operators import scan
from candlewick.streaming import commits
from candlewick.streaming.signals import SIGNALS

CHANGES = ("change_id string, event_type string, symbol string, id long, quantity int, open_price decimal(18,2), "
           "close_price decimal(18,2), pnl decimal(18,2), status string, created_at timestamp, closed_at timestamp, "
           "payload string")

STACK_COLUMNS = ["symbol", "id", "quantity", "open_price", "created_at", "depth"]


def ledger_batch(batch: DataFrame, batch_id: int, log: commits.CommitLog, upto: int = -1,
                 quantity: int = 10) -> None:
    """Commit the ledger changes that one micro-batch of signals makes, in ``seq`` order."""
    stack, counters = log.state("stack"), log.state("counters")
    signals = batch.select("seq", "symbol", "window_size", "signal_type", "execute_price", "ts")

    m = log.step("levels", L.levels(signals, "seq", scan.ROWS_PER_BUCKET), batch_id)
    opens = m.filter(~F.col("_sell"))
    closed_in_batch = F.col("next").isNotNull() & F.col("next._sell")
    open_price = numbers.money("execute_price")
    if counters is not None:
        opens = opens.join(counters.select("symbol", F.col("lots").alias("_base")), "symbol", "left")
    else:
        opens = opens.withColumn("_base", F.lit(0).cast("long"))
    lots = opens.select(
        "symbol", (F.coalesce("_base", F.lit(0)) + F.col("_lot")).cast("long").alias("id"),
        F.lit(quantity).alias("quantity"), open_price.alias("open_price"),
        F.when(closed_in_batch, numbers.money("next.execute_price")).alias("close_price"),
        F.when(closed_in_batch, numbers.realized("next.execute_price", open_price,
                                                 F.lit(quantity))).alias("pnl"),
        F.when(closed_in_batch, "CLOSED").otherwise("OPEN").alias("status"),
        F.col("ts").alias("created_at"), F.when(closed_in_batch, F.col("next.ts")).alias("closed_at"),
        F.col("_level"),
    )

    # SELLs with no lot of their own batch, numbered per symbol in arrival order.
    lonely = m.filter(F.col("_sell") & (F.col("prev").isNull() | F.col("prev._sell")))
    lonely = scan.running(lonely.withColumn("_one", F.lit(1)), "seq", {"_j": ("sum", "_one")},
                          keys=["symbol"])
    popped = None
    if stack is not None:
        depth = stack.groupBy("symbol").agg(F.max("depth").alias("_d"))
        hits = (lonely.join(depth, "symbol").filter(F.col("_j") <= F.col("_d"))
                .withColumn("depth", F.col("_d") - F.col("_j") + 1))
        popped = hits.select("symbol", "depth", F.col("execute_price").alias("_px"),
                             F.col("ts").alias("_at")).join(stack, ["symbol", "depth"])
        popped = popped.select(
            "symbol", "id", "quantity", "open_price",
            numbers.money("_px").alias("close_price"),
            numbers.realized("_px", F.col("open_price"), F.col("quantity")).alias("pnl"),
            F.lit("CLOSED").alias("status"), "created_at", F.col("_at").alias("closed_at"),
        )
        pops = lonely.groupBy("symbol").agg(F.count(F.lit(1)).alias("_n"))
        left = (depth.join(pops, "symbol", "left")
                .select("symbol", F.greatest(F.col("_d") - F.coalesce("_n", F.lit(0)), F.lit(0)).alias("_left")))
        kept = stack.join(left, "symbol").filter(F.col("depth") <= F.col("_left")).select(*STACK_COLUMNS)
    else:
        left = None
        kept = None

    # Lots of this batch still open, stacked above what is left of the carried stack.
    still_open = lots.filter(F.col("status") == "OPEN").withColumn("_one", F.lit(1))
    still_open = scan.running(still_open, "_level", {"_r": ("sum", "_one")}, keys=["symbol"])
    if left is not None:
        still_open = still_open.join(left, "symbol", "left")
    else:
        still_open = still_open.withColumn("_left", F.lit(0))
    new_stack = still_open.select(
        "symbol", "id", "quantity", "open_price", "created_at",
        (F.coalesce("_left", F.lit(0)) + F.col("_r")).cast("long").alias("depth"))
    if kept is not None:
        new_stack = kept.unionByName(new_stack)

    batch_counts = lots.groupBy("symbol").agg(F.count(F.lit(1)).alias("_new"))
    if counters is not None:
        new_counters = counters.join(batch_counts, "symbol", "full").select(
            "symbol", (F.coalesce("lots", F.lit(0)) + F.coalesce("_new", F.lit(0))).alias("lots"))
    else:
        new_counters = batch_counts.select("symbol", F.col("_new").alias("lots"))

    lot_rows = lots.drop("_level")
    opened = lot_rows.withColumn("event_type", F.lit("TRADE_OPENED")) \
        .withColumn("status", F.lit("OPEN")) \
        .withColumn("close_price", F.lit(None).cast(numbers.MONEY)) \
        .withColumn("pnl", F.lit(None).cast(numbers.MONEY)) \
        .withColumn("closed_at", F.lit(None).cast("timestamp"))
    closes = lot_rows.filter(F.col("status") == "CLOSED").withColumn("event_type", F.lit("TRADE_CLOSED"))
    if popped is not None:
        closes = closes.unionByName(popped.withColumn("event_type", F.lit("TRADE_CLOSED")))
    changes = opened.unionByName(closes)
    changes = changes.withColumn(
        "payload",
        F.to_json(F.struct(
            F.col("id").alias("id"), F.col("symbol").alias("symbol"),
            F.col("quantity").alias("quantity"), F.col("open_price").alias("openPrice"),
            F.col("close_price").alias("closePrice"), F.col("pnl").alias("pnl"),
            F.col("status").alias("status"),
            timewin.utc_iso(F.col("created_at")).alias("createdAt")),
            {"ignoreNullFields": "false"}))
    # A lot opens once and closes once, so this names a change among those of all symbols.
    changes = changes.withColumn("change_id", F.concat_ws(":", "symbol", F.col("id").cast("string"), "event_type"))
    log.commit(batch_id, {"changes": changes.select(*[c.split()[0] for c in CHANGES.split(", ")])}, {"stack": new_stack, "counters": new_counters}, upto)


def stream_lot_ledger(signals: DataFrame, out: str, checkpoint: str, quantity: int = 10,
                      trigger: str | None = None):
    """Keep the ledger of a stream of signals in ``seq`` order, in ``<out>/changes``."""
    return commits.run_committed(signals, out, checkpoint, lambda rows, batch, log: ledger_batch(
        rows, batch, log, quantity=quantity), trigger)


def follow_signals(spark, signals: str, out: str, checkpoint: str, quantity: int = 10, trigger: str | None = None):
    """Keep the ledger of the signals that another stream commits under ``signals``."""
    return commits.run_after(spark, signals, "signals", SIGNALS, out, checkpoint, lambda rows, batch, log, upto: ledger_batch(
        rows, batch, log, upto, quantity), trigger)


def read_ledger(spark, out: str) -> DataFrame:
    """Latest state of every lot: its CLOSED row if it has one, else its OPEN row."""
    ch = commits.read_committed(spark, out, "changes", CHANGES)
    ranked = ch.withColumn("_rank", F.when(F.col("status") == "CLOSED", 0).otherwise(1))
    latest = dedupe.first_arrivals(ranked, ["symbol", "id"], "_rank")
    return latest.select(*L.TRADE_COLUMNS)
