"""Ledger jobs: paper trading from signals, the lot ledger, its change outbox and relay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick import session
from candlewick.functions import numbers, timewin
from candlewick.operators import changes as E
from candlewick.operators import conform, dedupe
from candlewick.operators import lots as L
from candlewick.sources import sinks, tables

# The ledger dump is taken at this instant; replays compare against it.
LEDGER_DUMP_AT = "2026-03-11 00:00:00"

ALERT_DEFAULTS = {"prefix": "Trade alert", "sender": "alerts@localhost",
                  "recipient": "trader@localhost"}


def _signals(spark, root):
    return tables.signal_records(spark, root)


def lot_ledger_service(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Landed signals replayed as paper trades in arrival order, re-deliveries included.

    Writes the trades ledger, one unpublished change per opening and per close, and the
    SELLs that found no open lot; returns the written ledger."""
    out = out or session.run_dir(spark, "lot_ledger")
    trades, unmatched = L.lots_and_unmatched(_signals(spark, root))
    trades.write.mode("overwrite").parquet(f"{out}/trades")
    ledger = spark.read.parquet(f"{out}/trades")
    E.trade_changes(ledger).write.mode("overwrite").parquet(f"{out}/changes")
    unmatched.write.mode("overwrite").parquet(f"{out}/unmatched_sells")
    return ledger.select(*L.TRADE_COLUMNS)


def unmatched_sells(spark: SparkSession, root: str) -> DataFrame:
    """SELL signals that found no open lot."""
    return L.unmatched_sells(_signals(spark, root)).select(
        "seq", "symbol", "window_size", "execute_price", "ts")


def trade_changes(spark: SparkSession, root: str) -> DataFrame:
    """The ledger's change feed derived from landed signals."""
    return E.trade_changes(L.match_lots(_signals(spark, root)))


def lot_summary_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Per-symbol paper-trading results from landed signals."""
    return L.lot_results(_signals(spark, root)).select(
        "symbol", "lots_opened", "lots_closed", "lots_open", "unmatched_sells", "realized_pnl")


def exactly_once_lot_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Paper-trading ledger after dropping re-delivered signals, so each signal acts once."""
    return L.match_lots(dedupe.dedupe_signals(_signals(spark, root)))


def latest_open_lot(spark: SparkSession, root: str) -> DataFrame:
    """Newest open lot per symbol in the ledger dump."""
    top = L.latest_open_lot(tables.trade_ledger(spark, root))
    return top.select("symbol", "id", "quantity",
                      F.col("open_price").cast(numbers.MONEY).alias("open_price"), "created_at")


def portfolio_positions(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: open lots, open quantity and cost, closed lots and realized P&L."""
    t = tables.trade_ledger(spark, root)
    is_open, is_closed = F.col("status") == "OPEN", F.col("status") == "CLOSED"
    g = t.groupBy("symbol").agg(
        F.count(F.when(is_open, True)).alias("open_lots"),
        F.sum(F.when(is_open, F.col("quantity"))).alias("open_quantity"),
        F.sum(F.when(is_open, F.col("open_price") * F.col("quantity"))).alias("open_cost"),
        F.count(F.when(is_closed, True)).alias("closed_lots"),
        F.sum(F.when(is_closed, F.col("pnl"))).alias("realized_pnl"),
    )
    return g.select(
        "symbol", F.col("open_lots").cast("long").alias("open_lots"),
        F.coalesce("open_quantity", F.lit(0)).cast("long").alias("open_quantity"),
        F.coalesce("open_cost", F.lit(0)).cast(numbers.MONEY).alias("open_cost"),
        F.col("closed_lots").cast("long").alias("closed_lots"),
        F.coalesce("realized_pnl", F.lit(0)).cast(numbers.MONEY).alias("realized_pnl"),
    )


def realized_pnl(spark: SparkSession, root: str) -> DataFrame:
    """Realized P&L of each closing change recomputed from its snapshot."""
    return E.closed_lot_pnl(tables.outbox_rows(spark, root)).select(
        "outbox_id", "trade_id", "open_price", "close_price", "pnl")


def daily_realized_pnl(spark: SparkSession, root: str) -> DataFrame:
    """Realized P&L per symbol and UTC day of close, each lot counted once at its first
    closing change."""
    closes = E.closed_lot_pnl(tables.outbox_rows(spark, root))
    first = dedupe.first_arrivals(closes, ["trade_id"], "outbox_id")
    return (first.groupBy("symbol", timewin.utc_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("closed_lots"),
                 F.sum("pnl").cast(numbers.MONEY).alias("realized_pnl")))


def rebuild_ledger_from_changes(spark: SparkSession, root: str) -> DataFrame:
    """The current ledger rebuilt from the change outbox alone."""
    return E.replay_ledger(tables.outbox_rows(spark, root))


def ledger_as_of(spark: SparkSession, root: str, as_of: str = LEDGER_DUMP_AT) -> DataFrame:
    """The ledger as it stood at ``as_of`` (UTC), replayed from the change outbox."""
    return E.replay_ledger(tables.outbox_rows(spark, root), as_of=as_of)


def reconcile_ledger(spark: SparkSession, root: str, as_of: str = LEDGER_DUMP_AT) -> DataFrame:
    """Lots on which the ledger dump and the outbox replayed to the dump time disagree."""
    replayed = E.replay_ledger(tables.outbox_rows(spark, root), as_of=as_of)
    return E.reconcile(tables.trade_ledger(spark, root), replayed)


def upsert_trade_ledger(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The ledger dump brought up to date with the outbox snapshots and written as the new
    ledger table; applying the same snapshots to it again gives the same table."""
    out = out or session.run_dir(spark, "ledger")
    merged = E.upsert_trades(tables.trade_ledger(spark, root),
                             E.snapshots(tables.outbox_rows(spark, root)))
    merged.write.mode("overwrite").parquet(f"{out}/trades")
    return spark.read.parquet(f"{out}/trades").select(*E.LEDGER_COLUMNS)


def relay_delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Published flags checked against the relay's delivery log."""
    return E.delivery_audit(tables.outbox_rows(spark, root), tables.relay_acks(spark, root))


def alerts_for_pending_changes(spark: SparkSession, root: str, out: str | None = None,
                               **alert) -> DataFrame:
    """Alerts for changes the relay never delivered; writes the alerts table and records the
    rendered changes as delivered."""
    out = out or session.run_dir(spark, "pending_alerts")
    params = {**ALERT_DEFAULTS, **alert}
    pending = E.pending_changes(tables.outbox_rows(spark, root), tables.relay_acks(spark, root))
    alerts = E.render_alerts(E.trade_events(pending), **params)
    sinks.append_new(alerts, f"{out}/alerts", keys=["outbox_id"])
    written = spark.read.parquet(f"{out}/alerts")
    sinks.append_new(written.select("outbox_id", F.current_timestamp().alias("delivered_at")),
                     f"{out}/delivered", keys=["outbox_id"])
    return written.select("outbox_id", "trade_id", "sender", "recipient", "subject", "body")


def outbox_relay_service(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Undelivered changes relayed as typed trade events.

    Appends events keyed by symbol, records their outbox ids as delivered (a re-run delivers
    nothing twice) and quarantines undecodable payloads with the outbox id."""
    out = out or session.run_dir(spark, "outbox_relay")
    outbox = tables.outbox_rows(spark, root)
    delivered = tables.relay_acks(spark, root).select("outbox_id")
    if sinks.table_exists(spark, f"{out}/delivered"):
        delivered = delivered.unionByName(spark.read.parquet(f"{out}/delivered").select("outbox_id"))
    pending = E.pending_changes(outbox, delivered)
    evts = E.trade_events(pending).withColumn("key", F.col("symbol"))
    sinks.append_new(evts, f"{out}/trade_events", keys=["outbox_id"])
    sinks.append_new(E.undecodable(pending), f"{out}/quarantine", keys=["outbox_id"])
    written = spark.read.parquet(f"{out}/trade_events")
    sinks.append_new(written.select("outbox_id"), f"{out}/delivered", keys=["outbox_id"])
    return written.select("outbox_id", "id", "symbol", "quantity", "open_price", "close_price",
                          "pnl", "status", "created_at")


def alert_service(spark: SparkSession, root: str, out: str | None = None, **alert) -> DataFrame:
    """One notification per decodable ledger change, written as an alerts table."""
    out = out or session.run_dir(spark, "alerts")
    params = {**ALERT_DEFAULTS, **alert}
    alerts = E.render_alerts(E.trade_events(tables.outbox_rows(spark, root)), **params)
    sinks.append_new(alerts, f"{out}/alerts", keys=["outbox_id"])
    return spark.read.parquet(f"{out}/alerts").select(
        "outbox_id", "trade_id", "sender", "recipient", "subject", "body")


def conform_trade_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Outbox payloads against the trade-event contract; invalid ones are dead-lettered."""
    out = out or session.run_dir(spark, "conform_trade_events")
    checked = conform.conform_payloads(tables.outbox_rows(spark, root))
    checked.filter(~F.col("valid")).drop("valid").write.mode("overwrite").parquet(f"{out}/dead_letters")
    return checked.select(F.col("id").alias("outbox_id"), "valid", "reason")


# Reference SQL (DuckDB, tables as views) ---------------------------------------------------

# Newest open lot per symbol.
LATEST_OPEN_LOT_SQL = """SELECT symbol, id, quantity, CAST(open_price AS DECIMAL(18,2)) AS open_price,
       created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY created_at DESC, id DESC) AS rn
  FROM trade_ledger WHERE status = 'OPEN') WHERE rn = 1"""

# Open position, cost and realized P&L per symbol.
PORTFOLIO_POSITIONS_SQL = """SELECT symbol,
       count(*) FILTER (WHERE status = 'OPEN') AS open_lots,
       coalesce(sum(quantity) FILTER (WHERE status = 'OPEN'), 0) AS open_quantity,
       CAST(coalesce(sum(open_price * quantity) FILTER (WHERE status = 'OPEN'), 0) AS DECIMAL(18,2)) AS open_cost,
       count(*) FILTER (WHERE status = 'CLOSED') AS closed_lots,
       CAST(coalesce(sum(pnl) FILTER (WHERE status = 'CLOSED'), 0) AS DECIMAL(18,2)) AS realized_pnl
FROM trade_ledger GROUP BY symbol"""

# Published flags against delivery records.
RELAY_DELIVERY_AUDIT_SQL = """SELECT o.id AS outbox_id, o.published, coalesce(a.sends, 0) AS sends,
  CASE WHEN coalesce(a.sends, 0) > 1 THEN 'duplicate'
       WHEN o.published AND coalesce(a.sends, 0) = 1 THEN 'ok'
       WHEN o.published AND coalesce(a.sends, 0) = 0 THEN 'flag_without_send'
       WHEN NOT o.published AND coalesce(a.sends, 0) = 1 THEN 'sent_not_flagged'
       ELSE 'pending' END AS status
FROM outbox_rows o LEFT JOIN (SELECT outbox_id, count(*) AS sends FROM relay_acks GROUP BY outbox_id) a
  ON a.outbox_id = o.id"""

# Unmatched SELLs by the stack-level rule: running open count per symbol, then the previous
# row at the same level.
UNMATCHED_SELLS_SQL = """WITH s AS (
  SELECT *, coalesce(signal_type = 'SELL', false) AS is_sell FROM signal_records),
d AS (SELECT *, sum(CASE WHEN is_sell THEN -1 ELSE 1 END) OVER (PARTITION BY symbol ORDER BY seq) AS depth FROM s),
l AS (SELECT *, CASE WHEN is_sell THEN depth + 1 ELSE depth END AS level FROM d),
p AS (SELECT *, lag(is_sell) OVER (PARTITION BY symbol, level ORDER BY seq) AS prev_sell FROM l)
SELECT seq, symbol, window_size, execute_price, ts FROM p
WHERE is_sell AND (prev_sell IS NULL OR prev_sell)"""
