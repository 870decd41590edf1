"""Jobs over small landed tables: runs with nothing to write, reruns, and late or odd rows."""

import json
from datetime import datetime, timezone

import pytest

from candlewick import schemas
from candlewick.plans import candle_jobs, ledger_jobs


def when(day, hour, minute, second=0):
    return datetime(2026, 3, day, hour, minute, second, tzinfo=timezone.utc)


@pytest.fixture
def landed(spark, tmp_path):
    """Writes every landed table under a new folder, without rows where none are given."""
    def write(**rows):
        for name, schema in schemas.LANDED.items():
            spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{tmp_path}/in/{name}.parquet")
        return f"{tmp_path}/in"
    return write


def test_incremental_merge_counts_late_copied_and_undated_ticks_once(spark, landed, tmp_path):
    first = (1, 0, when(2, 23, 59, 10), "AAA", 10.0, 1.0, when(2, 23, 59, 5))
    root = landed(tick_records=[
        first, first,
        (2, 0, when(2, 23, 59, 40), "AAA", 12.0, 2.0, when(2, 23, 59, 39)),
        (3, 0, when(3, 0, 0, 0), "AAA", 9.0, 4.0, when(2, 23, 59, 59)),  # lands exactly at midnight
        (4, 0, None, "AAA", 11.0, 8.0, when(2, 23, 59, 50)),
        (5, 0, when(3, 0, 1, 0), "AAA", 20.0, 16.0, when(3, 0, 0, 30)),
    ])
    wanted = {(10.0, 12.0, 9.0, 11.0, 15.0), (20.0, 20.0, 20.0, 20.0, 16.0)}
    for _ in range(2):  # the second run finds its own table
        merged = candle_jobs.incremental_candle_merge(spark, root, f"{tmp_path}/table").collect()
        assert len(merged) == 2
        assert {(r.open, r.high, r.low, r.close, r.volume) for r in merged} == wanted


def frame(*elements):
    return json.dumps({"type": "trade", "data": [dict(zip("sptv", e)) for e in elements]})


def change(lot, symbol, close=None):
    return json.dumps({"id": lot, "symbol": symbol, "quantity": 10, "openPrice": 10.0, "closePrice": close,
                       "pnl": close and (close - 10) * 10, "status": "CLOSED" if close else "OPEN",
                       "createdAt": "2026-03-02T15:00:00"})


def test_relay_and_pending_alerts_deliver_each_change_once(spark, landed, tmp_path):
    root = landed(
        outbox_rows=[(1, "TRADE_OPENED", change(7, "AAA"), True, when(2, 15, 0)),
                     (2, "TRADE_CLOSED", change(7, "AAA", 11.5), True, when(2, 16, 0)),
                     (3, "TRADE_OPENED", change(8, "BBB")[:30], False, when(2, 17, 0))],  # cut off on purpose
        relay_acks=[(1, when(2, 15, 1), 0, 0)])
    for _ in range(2):
        events = ledger_jobs.outbox_relay_service(spark, root, f"{tmp_path}/relay").collect()
        assert [(e.outbox_id, e.symbol, e.pnl) for e in events] == [(2, "AAA", 15.0)]
        alerts = ledger_jobs.alerts_for_pending_changes(spark, root, f"{tmp_path}/alerts").collect()
        assert [(a.outbox_id, a.trade_id) for a in alerts] == [(2, 7)]
    assert [r.outbox_id for r in spark.read.parquet(f"{tmp_path}/alerts/delivered").collect()] == [2]
    assert [r.outbox_id for r in spark.read.parquet(f"{tmp_path}/relay/quarantine").collect()] == [3]
