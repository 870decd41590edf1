"""Daily ledger commits and correlations on rows that the tests make up."""

import random
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import types as T

from candlewick import schemas
from candlewick.operators import correlation
from candlewick.plans import stream_jobs
from candlewick.streaming import commits, ledger_days
from candlewick.streaming import lots as SL

T0 = datetime(2026, 3, 2, 23, 0, tzinfo=timezone.utc)
FIELDS = ["seq", "record_ts", "symbol", "window_size", "signal_type", "execute_price", "ts"]


def signals(spark, days=4):
    """Signals of made-up trades; one day has none, and one only SELLs that close earlier lots."""
    draw, rows = random.Random(6), []
    for day in range(days):
        for n in range(0 if day == 1 else 12):
            kind = "SELL" if day == 2 else draw.choice(["BUY", "SELL", "sell", "SELL "])
            at = T0 + timedelta(days=day, minutes=draw.randrange(59))
            # Numbers fall from day to day, as batches of several writers may.
            rows.append((1000 * (9 - day) + n, at, draw.choice("AB"), "1m", kind, draw.choice([10.005, 11.0, 9.3333]), at))
    return rows, spark.createDataFrame(rows, T.StructType([schemas.SIGNAL_RECORDS[f] for f in FIELDS]))


def model(rows):
    cents, want, stacks = Decimal("0.01"), [], {}
    changes = lots = 0
    gains = Decimal(0)
    for day in sorted({r[1].date() for r in rows}):
        for r in sorted(r for r in rows if r[1].date() == day):
            stack, price = stacks.setdefault(r[2], []), Decimal(repr(r[5]))
            if r[4] != "SELL":
                stack.append(price.quantize(cents, ROUND_HALF_UP))
                changes, lots = changes + 1, lots + 1
            elif stack:
                gains += ((price - stack.pop()) * 10).quantize(cents, ROUND_HALF_UP)
                changes += 1
        want.append((day, changes, lots, sum(map(len, stacks.values())), gains, 0))
    return want


def accounts(spark, out):
    return sorted(tuple(r)[:6] for r in ledger_days.read_accounts(spark, out).collect())


@pytest.mark.parametrize("stop", ["_enter", "_account"])
def test_a_stop_within_a_commit_changes_nothing(spark, tmp_path, monkeypatch, stop):
    rows, table = signals(spark)
    owner = commits.CommitLog if stop == "_enter" else ledger_days
    real, calls = getattr(owner, stop), []

    def stopping(*args):
        calls.append(1)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        return real(*args)

    monkeypatch.setattr(owner, stop, stopping)
    with pytest.raises(RuntimeError):
        ledger_days.commit_days(table, str(tmp_path))
    seen = accounts(spark, str(tmp_path))
    assert seen == model(rows)[:len(seen)] and len(seen) < 3
    ledger_days.commit_days(table, str(tmp_path))
    assert accounts(spark, str(tmp_path)) == model(rows)
    ledger_days.commit_days(table, str(tmp_path))
    assert accounts(spark, str(tmp_path)) == model(rows) and len(model(rows)) == 3


def test_lots_that_differ_from_their_changes_are_counted(spark, tmp_path):
    ledger_days.commit_days(signals(spark, 1)[1], str(tmp_path))
    changes = commits.read_committed(spark, str(tmp_path), "changes", SL.CHANGES)
    stored = commits.CommitLog(spark, str(tmp_path)).state("stack")
    assert ledger_days.mismatched_lots(changes, stored).count() == 0 < stored.count()
    assert ledger_days.mismatched_lots(changes, stored.limit(0)).count() == stored.count()
    assert ledger_days.mismatched_lots(changes, stored.selectExpr("symbol", "id", "quantity + 1 AS quantity", "open_price",
                                                                  "created_at")).count() == stored.count()
    assert ledger_days.mismatched_lots(changes, stored.union(stored.selectExpr(
        "symbol", "id + 100", "quantity", "open_price", "created_at", "depth"))).count() == stored.count()


def test_correlations_skip_gaps_and_flat_returns(spark):
    prices = {"a": [10, 11, 10, 12, None, 9, 10], "B": [20, 22, 20, 24, 5, None, 7], "c": [8, 4, 2, 1, 1, 1, 1],
              "d": [5, 4, 5, 3, None, None, None], "e": [1, None, 1, None, 1, None, 1]}
    ticks = []
    for symbol, closes in prices.items():
        for hour, price in enumerate(closes):
            if price:
                at = T0 + timedelta(hours=hour)
                ticks += [(2 * hour + 2, symbol, float(price), at), (2 * hour + 1, symbol, 99.0, at + timedelta(minutes=59)),
                          (99, symbol, 0.0, at)]
    got = {(r.symbol_a, r.symbol_b): (r.hours, r.correlation) for r in correlation.pair_correlations(correlation.hourly_returns(
        spark.createDataFrame(ticks, "seq long, symbol string, price double, ts timestamp"))).collect()}
    assert set(got) == {("B", "a"), ("B", "c"), ("B", "d"), ("a", "c"), ("a", "d"), ("c", "d")}
    assert got["B", "a"] == (3, pytest.approx(1)) and got["c", "d"] == (3, None)
    assert got["B", "d"][0] == 3 and -1 <= got["B", "d"][1] < -0.9
    assert got["a", "c"][0] == 4 and got["a", "c"][1] is not None


def test_history_of_no_signals_is_empty(spark, tmp_path):
    spark.createDataFrame([], schemas.SIGNAL_RECORDS).write.parquet(f"{tmp_path}/signal_records.parquet")
    assert stream_jobs.ledger_commit_history(spark, str(tmp_path)).count() == 0
