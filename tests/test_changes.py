import json
from datetime import timedelta
from decimal import Decimal

from conftest import T0

from candlewick.operators import changes as E
from candlewick.operators import lots as L

OUTBOX_DDL = "id long, event_type string, payload string, published boolean, created_at timestamp"


def outbox(spark, rows):
    return spark.createDataFrame(
        [(i + 1, et, p, pub, T0 + timedelta(minutes=i)) for i, (et, p, pub) in enumerate(rows)], OUTBOX_DDL)


def snap(id_, status, open_, close=None, pnl=None, symbol="AAPL"):
    return json.dumps({"id": id_, "symbol": symbol, "quantity": 10, "openPrice": open_,
                       "closePrice": close, "pnl": pnl, "status": status,
                       "createdAt": "2024-01-01T10:00:00.000000Z"})


def test_alert_text_for_open_and_closed(spark):
    o = outbox(spark, [("TRADE_OPENED", snap(1, "OPEN", 210.50), False),
                       ("TRADE_CLOSED", snap(1, "CLOSED", 210.50, 225.0, 145.0), False)])
    alerts = {r.outbox_id: r for r in E.render_alerts(E.trade_events(o), prefix="Desk").collect()}
    assert alerts[1].subject == "Desk: AAPL position open"
    assert alerts[1].body == ("Trade update:\n\nSymbol: AAPL\nStatus: OPEN\nOpen price: $210.5\n"
                              "Close price: —\nPnL: —\nQuantity: 10")
    assert alerts[2].subject == "Desk: AAPL position closed"
    assert "Close price: $225.0\nPnL: $145.0" in alerts[2].body


def test_amounts_print_like_java_doubles(spark):
    o = outbox(spark, [("TRADE_CLOSED", snap(1, "CLOSED", 0.0009, 12345678.9, -100.0), False)])
    (a,) = E.render_alerts(E.trade_events(o)).collect()
    assert "Open price: $9.0E-4" in a.body and "Close price: $1.23456789E7" in a.body
    assert "PnL: $-100.0" in a.body


def test_change_feed_from_trades(spark):
    rows = [(1, "AAPL", "1m", "BUY", 200.0, T0), (2, "AAPL", "1m", "SELL", 225.0, T0 + timedelta(minutes=5)),
            (3, "AAPL", "1m", "BUY", 210.5, T0 + timedelta(minutes=9))]
    s = spark.createDataFrame(rows, "seq long, symbol string, window_size string, signal_type string, "
                                    "execute_price double, ts timestamp")
    ch = E.trade_changes(L.match_lots(s)).collect()
    got = sorted((r.trade_id, r.id, r.event_type, r.published) for r in ch)
    assert got == [(1, 1, "TRADE_OPENED", False), (1, 2, "TRADE_CLOSED", False), (2, 3, "TRADE_OPENED", False)]
    closed = next(json.loads(r.payload) for r in ch if r.event_type == "TRADE_CLOSED")
    assert closed["status"] == "CLOSED" and Decimal(str(closed["pnl"])) == Decimal("250")
    assert closed["createdAt"] == "2024-01-01T10:00:00.000000Z"
    opened = next(json.loads(r.payload) for r in ch if r.id == 1)
    assert opened["closePrice"] is None and opened["pnl"] is None and opened["status"] == "OPEN"


def test_replay_upsert_and_reconcile(spark):
    # Made-up outbox with a repeated change and a truncated payload.
    o = outbox(spark, [("TRADE_OPENED", snap(1, "OPEN", 1.4813), True),
                       ("TRADE_OPENED", snap(2, "OPEN", 5.0), True),
                       ("TRADE_CLOSED", snap(1, "CLOSED", 1.48, 1.4923, 0.123), True),
                       ("TRADE_CLOSED", snap(1, "CLOSED", 1.48, 1.4923, 0.123), False),
                       ("TRADE_OPENED", '{"id":3,"symbol":"AAPL","quan', False)])
    led = {r.id: r for r in E.replay_ledger(o).collect()}
    assert set(led) == {1, 2}
    assert (led[1].status, led[1].open_price, led[1].close_price, led[1].pnl) == (
        "CLOSED", Decimal("1.48"), Decimal("1.49"), Decimal("0.12"))
    early = {r.id: r.status for r in E.replay_ledger(o, as_of="2024-01-01 10:01:00").collect()}
    assert early == {1: "OPEN", 2: "OPEN"}
    ledger = E.replay_ledger(o, as_of="2024-01-01 10:01:00")
    merged = E.upsert_trades(ledger, E.snapshots(o))
    again = E.upsert_trades(merged, E.snapshots(o))
    cols = E.LEDGER_COLUMNS
    assert sorted(tuple(r) for r in merged.select(*cols).collect()) == sorted(
        tuple(r) for r in again.select(*cols).collect())
    issues = {r.id: r.issue for r in E.reconcile(ledger, E.replay_ledger(o)).collect()}
    assert issues == {1: "status_differs"}


def test_delivery_audit(spark):
    o = outbox(spark, [("TRADE_OPENED", snap(1, "OPEN", 1.0), True), ("TRADE_OPENED", snap(2, "OPEN", 1.0), True),
                       ("TRADE_OPENED", snap(3, "OPEN", 1.0), False), ("TRADE_OPENED", snap(4, "OPEN", 1.0), False),
                       ("TRADE_OPENED", snap(5, "OPEN", 1.0), True)])
    acks = spark.createDataFrame([(1,), (3,), (5,), (5,), (99,)], "outbox_id long")
    got = {r.outbox_id: (r.sends, r.status) for r in E.delivery_audit(o, acks).collect()}
    assert got == {1: (1, "ok"), 2: (0, "flag_without_send"), 3: (1, "sent_not_flagged"),
                   4: (0, "pending"), 5: (2, "duplicate")}
    assert sorted(r.id for r in E.pending_changes(o, acks).collect()) == [2, 4]


def test_closed_lot_pnl_uses_text_and_rounded_open(spark):
    o = outbox(spark, [("TRADE_CLOSED", '{"id":1,"symbol":"A","quantity":10,"openPrice":1.005,'
                                         '"closePrice":2.004,"pnl":999,"status":"CLOSED",'
                                         '"createdAt":"2024-01-01T00:00:00Z"}', True)])
    (r,) = E.closed_lot_pnl(o).collect()
    assert (r.open_price, r.close_price, r.pnl) == (Decimal("1.01"), Decimal("2.00"), Decimal("9.94"))
