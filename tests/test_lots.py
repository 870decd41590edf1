import random
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

from conftest import T0

from candlewick.operators import lots as L

SIG_DDL = "seq long, symbol string, window_size string, signal_type string, execute_price double, ts timestamp"


def signals(spark, items, symbol="AAPL"):
    """(type, price[, window_size]) in arrival order, a minute apart."""
    rows = []
    for i, it in enumerate(items):
        kind, price = it[0], it[1]
        size = it[2] if len(it) > 2 else "1m"
        rows.append((i + 1, symbol, size, kind, float(price), T0 + timedelta(minutes=i)))
    return spark.createDataFrame(rows, SIG_DDL)


def lots_of(df):
    return sorted((r.id, r.status, r.open_price, r.close_price, r.pnl) for r in df.collect())


def D(x):
    return None if x is None else Decimal(x)


def test_buy_opens_a_lot(spark):
    got = L.match_lots(signals(spark, [("BUY", 210.50)])).collect()
    assert [(r.status, r.quantity, r.open_price, r.close_price, r.pnl) for r in got] == [
        ("OPEN", 10, D("210.50"), None, None)]


def test_gain_and_loss(spark):
    assert lots_of(L.match_lots(signals(spark, [("BUY", 200), ("SELL", 225)]))) == [
        (1, "CLOSED", D("200.00"), D("225.00"), D("250.00"))]
    assert lots_of(L.match_lots(signals(spark, [("BUY", 200), ("SELL", 190)]))) == [
        (1, "CLOSED", D("200.00"), D("190.00"), D("-100.00"))]


def test_lonely_sell_changes_nothing(spark):
    s = signals(spark, [("SELL", 225)])
    assert L.match_lots(s).count() == 0
    assert [r.seq for r in L.unmatched_sells(s).collect()] == [1]


def test_newest_open_lot_wins(spark):
    trades = L.match_lots(signals(spark, [("BUY", 100), ("BUY", 150)]))
    (top,) = L.latest_open_lot(trades).collect()
    assert top.open_price == D("150.00")


def test_lifo_sequence(spark):
    s = signals(spark, [("SELL", 90), ("BUY", 100), ("BUY", 150), ("SELL", 160), ("SELL", 120),
                        ("SELL", 130), ("BUY", 110)])
    trades, lonely = L.lots_and_unmatched(s)
    assert lots_of(trades) == [
        (1, "CLOSED", D("100.00"), D("120.00"), D("200.00")),
        (2, "CLOSED", D("150.00"), D("160.00"), D("100.00")),
        (3, "OPEN", D("110.00"), None, None)]
    assert sorted(r.execute_price for r in lonely.collect()) == [90.0, 130.0]


def test_lots_cross_window_sizes(spark):
    got = lots_of(L.match_lots(signals(spark, [("BUY", 100, "1m"), ("SELL", 110, "1h")])))
    assert got == [(1, "CLOSED", D("100.00"), D("110.00"), D("100.00"))]


def test_only_exact_sell_closes(spark):
    got = lots_of(L.match_lots(signals(spark, [("sell", 1), ("HOLD", 2), ("SELL ", 3)])))
    assert [g[1] for g in got] == ["OPEN", "OPEN", "OPEN"]


def test_half_up_rounding_and_unrounded_close(spark):
    got = lots_of(L.match_lots(signals(spark, [("BUY", 1.005), ("SELL", 2.004)])))
    assert got == [(1, "CLOSED", D("1.01"), D("2.00"), D("9.94"))]


def _stack_model(items):
    stack, lots, lonely = [], [], []
    for seq, (kind, price) in enumerate(items, 1):
        if kind == "SELL":
            if stack:
                lot = stack.pop()
                lot["close"] = price
            else:
                lonely.append(seq)
        else:
            lot = {"id": len(lots) + 1, "open": price, "close": None}
            lots.append(lot)
            stack.append(lot)
    cents = Decimal("0.01")
    out = []
    for lot in lots:
        o = Decimal(repr(lot["open"])).quantize(cents, ROUND_HALF_UP)
        if lot["close"] is None:
            out.append((lot["id"], "OPEN", o, None, None))
        else:
            c = Decimal(repr(lot["close"]))
            out.append((lot["id"], "CLOSED", o, c.quantize(cents, ROUND_HALF_UP),
                        ((c - o) * 10).quantize(cents, ROUND_HALF_UP)))
    return sorted(out), lonely


def test_matching_agrees_with_a_stack_across_buckets(spark):
    # Random sequences per symbol; tiny buckets force the bucketed scans to span many ranges.
    rnd = random.Random(11)
    rows, model = [], {}
    seq = 0
    per_symbol = {s: [] for s in ("A", "B", "C")}
    for _ in range(240):
        sym = rnd.choice(["A", "A", "B", "C", "C"])
        kind = rnd.choice(["BUY", "SELL", "SELL", "buy"])
        price = round(rnd.uniform(1, 100), rnd.choice([2, 3]))
        seq += rnd.randint(1, 5)
        rows.append((seq, sym, "1m", kind, price, T0 + timedelta(seconds=seq)))
        per_symbol[sym].append((kind, price))
    df = spark.createDataFrame(rows, SIG_DDL)
    for rpb in (2, 7, 1 << 20):
        trades, lonely = L.lots_and_unmatched(df, rows_per_bucket=rpb)
        got = trades.collect()
        lonely_seqs = {r.seq for r in lonely.collect()}
        for sym, items in per_symbol.items():
            exp, exp_lonely = _stack_model(items)
            mine = sorted((r.id, r.status, r.open_price, r.close_price, r.pnl) for r in got if r.symbol == sym)
            assert mine == exp, (rpb, sym)
            sym_seqs = [r[0] for r in rows if r[1] == sym]
            assert {sym_seqs[i - 1] for i in exp_lonely} == {s for s in lonely_seqs if s in set(sym_seqs)}
        model[rpb] = len(got)
    assert len(set(model.values())) == 1


def test_lot_summary(spark):
    s = signals(spark, [("SELL", 90), ("BUY", 100), ("SELL", 120), ("BUY", 5)])
    (row,) = L.lot_results(s).collect()
    assert (row.lots_opened, row.lots_closed, row.lots_open, row.unmatched_sells, row.realized_pnl) == (
        2, 1, 1, 1, D("200.00"))
