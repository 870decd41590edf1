"""The ledger's change feed: snapshots, replay, relay bookkeeping and alert text.

A change is one outbox row holding a JSON snapshot of a lot: ``TRADE_OPENED`` when a lot
opens and ``TRADE_CLOSED`` when it closes.  Snapshots use the event contract's camelCase keys
``id, symbol, quantity, openPrice, closePrice, pnl, status, createdAt``; ``createdAt`` is the
lot's open time, also on a closing snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions import jsonv, numbers, timewin

REQUIRED_KEYS = ("id", "symbol", "quantity", "openPrice", "status", "createdAt")

LEDGER_COLUMNS = ["id", "symbol", "quantity", "open_price", "close_price", "pnl", "status",
                  "created_at"]


def _snapshot(id_, symbol, quantity, open_price, close_price, pnl, status, created_at) -> Column:
    return F.to_json(F.struct(
        id_.alias("id"), symbol.alias("symbol"), quantity.alias("quantity"),
        open_price.alias("openPrice"), close_price.alias("closePrice"), pnl.alias("pnl"),
        status.alias("status"), timewin.utc_iso(created_at).alias("createdAt"),
    ), {"ignoreNullFields": "false"})


def trade_changes(trades: DataFrame) -> DataFrame:
    """One unpublished ``TRADE_OPENED`` change per lot and one ``TRADE_CLOSED`` per close.

    Change ids are ``2 * trade_id - 1`` for the opening and ``2 * trade_id`` for the closing,
    unique within a symbol; the opening snapshot has status OPEN and null close and P&L."""
    opened = F.struct(
        F.lit("TRADE_OPENED").alias("event_type"),
        (F.col("id") * 2 - 1).alias("change_id"),
        _snapshot(F.col("id"), F.col("symbol"), F.col("quantity"), F.col("open_price"),
                  F.lit(None).cast(numbers.MONEY), F.lit(None).cast(numbers.MONEY),
                  F.lit("OPEN"), F.col("created_at")).alias("payload"),
        F.col("created_at").alias("at"),
    )
    closed = F.struct(
        F.lit("TRADE_CLOSED").alias("event_type"),
        (F.col("id") * 2).alias("change_id"),
        _snapshot(F.col("id"), F.col("symbol"), F.col("quantity"), F.col("open_price"),
                  F.col("close_price"), F.col("pnl"), F.lit("CLOSED"),
                  F.col("created_at")).alias("payload"),
        F.col("closed_at").alias("at"),
    )
    both = F.filter(F.array(opened, closed),
                    lambda c: (c["event_type"] == "TRADE_OPENED") | (F.col("status") == "CLOSED"))
    x = trades.select("symbol", F.col("id").alias("trade_id"), F.explode(both).alias("c"))
    return x.select(
        "symbol", "trade_id", F.col("c.change_id").alias("id"), F.col("c.event_type").alias("event_type"),
        F.col("c.payload").alias("payload"), F.lit(False).alias("published"),
        F.col("c.at").alias("created_at"),
    )


def decode_changes(changes: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add the decoded snapshot: ``decodes`` (a JSON object with every required key present
    and non-null), ``p_id``, ``p_symbol``, ``p_quantity``, ``p_status``, ``p_created_at``,
    the amounts at their exact decimal text (``p_open``, ``p_close``, ``p_pnl``) and as
    doubles (``d_open``, ``d_close``, ``d_pnl``)."""
    x = changes.withColumn("_v", jsonv.parse(payload_col))
    ok = jsonv.is_object("_v")
    for k in REQUIRED_KEYS:
        ok = ok & jsonv.is_present("_v", f"$.{k}")
    dec = "decimal(38,20)"
    return x.select(
        "*",
        ok.alias("decodes"),
        jsonv.get("_v", "$.id", "bigint").alias("p_id"),
        jsonv.get("_v", "$.symbol", "string").alias("p_symbol"),
        jsonv.get("_v", "$.quantity", "int").alias("p_quantity"),
        jsonv.get("_v", "$.status", "string").alias("p_status"),
        jsonv.get("_v", "$.createdAt", "string").try_cast("timestamp").alias("p_created_at"),
        jsonv.get("_v", "$.openPrice", dec).alias("p_open"),
        jsonv.get("_v", "$.closePrice", dec).alias("p_close"),
        jsonv.get("_v", "$.pnl", dec).alias("p_pnl"),
        jsonv.get("_v", "$.openPrice", "double").alias("d_open"),
        jsonv.get("_v", "$.closePrice", "double").alias("d_close"),
        jsonv.get("_v", "$.pnl", "double").alias("d_pnl"),
    ).drop("_v")


def trade_events(changes: DataFrame, id_col: str = "id") -> DataFrame:
    """Typed trade events from decodable changes; undecodable payloads give no event.

    Amounts become doubles, absent or null close and P&L stay null, ``created_at`` is the
    lot's open time, and ``outbox_id`` is the change's own id."""
    d = decode_changes(changes).filter("decodes")
    return d.select(
        F.col(id_col).alias("outbox_id"), F.col("p_id").alias("id"),
        F.col("p_symbol").alias("symbol"), F.col("p_quantity").alias("quantity"),
        F.col("d_open").alias("open_price"), F.col("d_close").alias("close_price"),
        F.col("d_pnl").alias("pnl"), F.col("p_status").alias("status"),
        F.col("p_created_at").alias("created_at"),
    )


def undecodable(changes: DataFrame, id_col: str = "id") -> DataFrame:
    """Changes whose payload cannot be decoded, for a quarantine table."""
    return (decode_changes(changes).filter(~F.col("decodes"))
            .select(F.col(id_col).alias("outbox_id"), "payload"))


def snapshots(changes: DataFrame, id_col: str = "id") -> DataFrame:
    """Decodable changes as ledger rows (amounts rounded half-up to cents), with the change id."""
    d = decode_changes(changes).filter("decodes")
    return d.select(
        F.col(id_col).alias("outbox_id"), F.col("created_at").alias("change_at"),
        F.col("p_id").alias("id"), F.col("p_symbol").alias("symbol"),
        F.col("p_quantity").alias("quantity"),
        numbers.money("p_open").alias("open_price"), numbers.money("p_close").alias("close_price"),
        numbers.money("p_pnl").alias("pnl"), F.col("p_status").alias("status"),
        F.col("p_created_at").alias("created_at"),
    )


def _status_rank(c: Column) -> Column:
    return F.when(c == "CLOSED", 2).when(c == "OPEN", 1).otherwise(0)


def replay_ledger(changes: DataFrame, as_of=None, id_col: str = "id",
                  time_col: str = "created_at") -> DataFrame:
    """The ledger rebuilt from its changes: per lot its CLOSED snapshot if any, else its OPEN
    one, the later change winning among equals.  With ``as_of`` only changes made at or before
    that instant count, giving the ledger as it stood then.  Repeated changes add no rows.

    A lot has a handful of changes, so the top-1 window is over a bounded group and Spark
    applies the group limit before the shuffle."""
    src = changes if as_of is None else changes.filter(F.col(time_col) <= (timewin.instant(as_of) if isinstance(as_of, str) else F.lit(as_of)))
    s = snapshots(src, id_col)
    w = Window.partitionBy("id").orderBy(_status_rank(F.col("status")).desc(),
                                         F.col("outbox_id").desc())
    return (s.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1)
            .select(*LEDGER_COLUMNS))


def upsert_trades(ledger: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge snapshots into a ledger: insert new lots, overwrite on close.

    ``updates`` are ledger rows with an ``outbox_id``.  Per lot a CLOSED row wins over OPEN
    from either side; between equal statuses an update beats the ledger row and the larger
    ``outbox_id`` beats a smaller one.  Re-applying the same updates changes nothing."""
    cur = ledger.select(*[F.col(c) for c in LEDGER_COLUMNS],
                        F.lit(0).alias("_src"), F.lit(None).cast("long").alias("_oid"))
    upd = updates.select(*[F.col(c) for c in LEDGER_COLUMNS],
                         F.lit(1).alias("_src"), F.col("outbox_id").alias("_oid"))
    both = cur.unionByName(upd)
    w = Window.partitionBy("id").orderBy(_status_rank(F.col("status")).desc(),
                                         F.col("_src").desc(), F.col("_oid").desc_nulls_last())
    top = both.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1)
    is_open = F.col("status") == "OPEN"
    return top.select(
        "id", "symbol", F.col("quantity").cast("int").alias("quantity"),
        F.col("open_price").cast(numbers.MONEY).alias("open_price"),
        F.when(~is_open, F.col("close_price")).cast(numbers.MONEY).alias("close_price"),
        F.when(~is_open, F.col("pnl")).cast(numbers.MONEY).alias("pnl"),
        "status", "created_at",
    )


def reconcile(ledger: DataFrame, replayed: DataFrame) -> DataFrame:
    """Lots on which a ledger dump and a replayed ledger disagree, with the issue:
    ``missing_in_changes``, ``missing_in_ledger``, ``status_differs`` or ``amount_differs``."""
    a = ledger.select(*[F.col(c).alias(f"l_{c}") for c in LEDGER_COLUMNS])
    b = replayed.select(*[F.col(c).alias(f"r_{c}") for c in LEDGER_COLUMNS])
    j = a.join(b, F.col("l_id") == F.col("r_id"), "full")
    differs = ~(F.col("l_open_price").eqNullSafe(F.col("r_open_price"))
                & F.col("l_close_price").eqNullSafe(F.col("r_close_price"))
                & F.col("l_pnl").eqNullSafe(F.col("r_pnl"))
                & F.col("l_quantity").eqNullSafe(F.col("r_quantity")))
    issue = (F.when(F.col("r_id").isNull(), "missing_in_changes")
             .when(F.col("l_id").isNull(), "missing_in_ledger")
             .when(~F.col("l_status").eqNullSafe(F.col("r_status")), "status_differs")
             .when(differs, "amount_differs"))
    return j.select(F.coalesce("l_id", "r_id").alias("id"), issue.alias("issue"),
                    F.col("l_status").alias("ledger_status"),
                    F.col("r_status").alias("change_status")).filter(F.col("issue").isNotNull())


def delivery_counts(changes: DataFrame, acks: DataFrame, id_col: str = "id") -> DataFrame:
    """Each change with ``sends``: how many delivery records name it (0 if none).

    Acks are counted per outbox id first (partial aggregation before the shuffle), then
    joined on the id; acks naming no change drop out."""
    sends = acks.groupBy(F.col("outbox_id").alias("_oid")).agg(F.count(F.lit(1)).alias("sends"))
    j = changes.join(sends, changes[id_col] == F.col("_oid"), "left")
    return j.withColumn("sends", F.coalesce("sends", F.lit(0)).cast("long")).drop("_oid")


def delivery_audit(changes: DataFrame, acks: DataFrame) -> DataFrame:
    """Published flags against the delivery log: ``duplicate``, ``ok``, ``flag_without_send``,
    ``sent_not_flagged`` or ``pending``."""
    d = delivery_counts(changes, acks)
    status = (F.when(F.col("sends") > 1, "duplicate")
              .when(F.col("published") & (F.col("sends") == 1), "ok")
              .when(F.col("published") & (F.col("sends") == 0), "flag_without_send")
              .when(~F.col("published") & (F.col("sends") == 1), "sent_not_flagged")
              .otherwise("pending"))
    return d.select(F.col("id").alias("outbox_id"), "published", "sends", status.alias("status"))


def pending_changes(changes: DataFrame, delivered: DataFrame, id_col: str = "id",
                    delivered_col: str = "outbox_id") -> DataFrame:
    """Changes no delivery record names; the published flag is not trusted."""
    ids = delivered.select(F.col(delivered_col).alias("_oid"))
    return changes.join(ids, changes[id_col] == F.col("_oid"), "left_anti")


def with_published(changes: DataFrame, delivered: DataFrame, id_col: str = "id",
                   delivered_col: str = "outbox_id") -> DataFrame:
    """Changes with ``published`` recomputed from the delivery records."""
    ids = delivered.select(F.col(delivered_col).alias("_oid")).distinct().withColumn("_hit", F.lit(True))
    j = changes.drop("published").join(ids, changes[id_col] == F.col("_oid"), "left")
    return j.withColumn("published", F.coalesce("_hit", F.lit(False))).drop("_oid", "_hit")


DASH = "—"


def _amount(c: Column) -> Column:
    # Spark prints doubles as Java does: shortest round-trip digits, at least one fraction
    # digit, and E notation below 10^-3 or from 10^7 up (210.5, 225.0, 9.0E-4, 1.23456789E7).
    return F.coalesce(F.concat(F.lit("$"), c.cast("string")), F.lit(DASH))


def render_alerts(events: DataFrame, prefix: str = "Trade alert", sender: str = "alerts@localhost",
                  recipient: str = "trader@localhost") -> DataFrame:
    """One notification subject and body per trade event.

    Subject: ``<prefix>: <symbol> position <status in lower case>``.  Body lines, joined by
    newlines with none trailing: ``Trade update:``, a blank line, symbol, status, open price,
    close price and P&L (``—`` when null) and quantity."""
    subject = F.concat(F.lit(prefix), F.lit(": "), F.col("symbol"), F.lit(" position "),
                       F.lower("status"))
    body = F.concat_ws(
        "\n",
        F.lit("Trade update:"), F.lit(""),
        F.concat(F.lit("Symbol: "), F.col("symbol")),
        F.concat(F.lit("Status: "), F.col("status")),
        F.concat(F.lit("Open price: "), _amount(F.col("open_price"))),
        F.concat(F.lit("Close price: "), _amount(F.col("close_price"))),
        F.concat(F.lit("PnL: "), _amount(F.col("pnl"))),
        F.concat(F.lit("Quantity: "), F.col("quantity").cast("string")),
    )
    keep = [c for c in ("outbox_id", "symbol") if c in events.columns]
    return events.select(*keep, F.col("id").alias("trade_id"), F.lit(sender).alias("sender"),
                         F.lit(recipient).alias("recipient"), subject.alias("subject"),
                         body.alias("body"))


def closed_lot_pnl(changes: DataFrame, id_col: str = "id") -> DataFrame:
    """Realized P&L of each closing change recomputed from its snapshot text, in decimal:
    ``round_half_up((close - round_half_up(open, 2)) * quantity, 2)``; the snapshot's own
    P&L is ignored.  Needs numeric id, quantity, openPrice and closePrice."""
    x = changes.filter(F.col("event_type") == "TRADE_CLOSED").withColumn("_v", jsonv.parse("payload"))
    ok = (jsonv.is_object("_v") & jsonv.is_number("_v", "$.id") & jsonv.is_number("_v", "$.quantity")
          & jsonv.is_number("_v", "$.openPrice") & jsonv.is_number("_v", "$.closePrice"))
    dec = "decimal(38,20)"
    open_money = numbers.money(jsonv.get("_v", "$.openPrice", dec))
    close_raw = jsonv.get("_v", "$.closePrice", dec)
    qty = jsonv.get("_v", "$.quantity", "bigint")
    return x.filter(ok).select(
        F.col(id_col).alias("outbox_id"), F.col("created_at"),
        jsonv.get("_v", "$.id", "bigint").alias("trade_id"),
        jsonv.get("_v", "$.symbol", "string").alias("symbol"),
        open_money.alias("open_price"), numbers.money(close_raw).alias("close_price"),
        numbers.realized(close_raw, open_money, qty).alias("pnl"),
    )
