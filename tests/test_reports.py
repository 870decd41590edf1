"""Backtests, stored candles and the event store on rows that the tests make up."""

import json
import random
import re
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pytest

from candlewick import schemas
from candlewick.operators import candles
from candlewick.plans import candle_jobs, signal_jobs, stream_jobs
from candlewick.sources import events
from candlewick.sources.versions import VersionedTables
from candlewick.streaming.candles import CANDLES

T0 = datetime(2026, 3, 2, 15, 0, tzinfo=timezone.utc)


@pytest.fixture
def landed(spark, tmp_path):
    def write(**rows):
        for name, schema in schemas.LANDED.items():
            spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{tmp_path}/in/{name}.parquet")
        return f"{tmp_path}/in"
    return write


def closing(number, lot, at, close, **other):
    payload = {"id": lot, "symbol": "A", "quantity": 10, "openPrice": 10, "closePrice": close, "status": "CLOSED",
               "createdAt": "2026-03-02T15:00:00Z", **other}
    return number, "TRADE_CLOSED", json.dumps(payload), False, T0 + timedelta(minutes=at)


def test_signals_with_history_and_corrections(spark, landed):
    import math
    bars = [(n, T0, "A", "1m", T0 + timedelta(minutes=n - 60), T0 + timedelta(minutes=n - 59), *[100.0 - n] * 4, 1.0) for n in range(62)]
    ticks = [tick(n + 1, n, round(60 + 9 * math.sin(n / 9), 2)) for n in range(130)]
    ticks += [(500 + n, 0, T0, "A", 1000.0, 1.0, T0 + timedelta(minutes=70, seconds=n)) for n in (1, 2)]  # late
    root = landed(bars=bars, tick_records=ticks)
    seeded = signal_jobs.history_seeded_signals(spark, root).orderBy("ts").collect()
    plain = {r.ts for r in signal_jobs.signals_from_ticks(spark, root).where("window_size = '1m'").collect()}
    first = [r for r in seeded if r.window_size == "1m"][0]
    assert first.ts < min(plain) and 0 < first.history_bars < 50 and first.signal_type == "BUY"
    assert all(r.history_bars == max(0, 50 - 1 - (r.ts.replace(tzinfo=timezone.utc) - T0) // timedelta(minutes=1) + 1) for r in seeded)
    fixed = signal_jobs.signal_corrections(spark, root).collect()
    assert fixed and all((r.live_type, r.live_price) != (r.corrected_type, r.corrected_price) for r in fixed)
    ema = signal_jobs.ema_signal_summary(spark, landed_flat(spark, root)).collect()
    assert [(r.bars, r.buys, r.sells, r.first_signal_ts) for r in ema] == [(80, 0, 0, None)]


def landed_flat(spark, root):
    """A flat series beside the tables of ``root``."""
    rows = [(n, T0, "A", "1m", T0 + timedelta(minutes=n), T0 + timedelta(minutes=n + 1), *[100.1] * 4, 1.0) for n in range(80)]
    spark.createDataFrame(rows, schemas.BARS).write.parquet(f"{root}/flat/bars.parquet")
    return f"{root}/flat"


def test_stream_and_batch_candles_agree_for_any_cut(spark, landed):
    ticks = [tick(n + 1, n - (9 if n % 31 == 0 else 0), n % 17 + 1) for n in range(100)]
    root = landed(tick_records=ticks)
    rows = stream_jobs.stream_equals_batch_candles(spark, root, files=4).collect()
    assert {r.window_size for r in rows} == {"1m", "5m", "1h"}
    assert all(r[2] == r[3] > 0 and tuple(r[4:]) == (0, 0, 0) for r in rows)


def test_ticks_for_the_stream_are_landed_by_several_tasks(spark, landed, monkeypatch):
    given, run = [], stream_jobs.stream_closed_candles

    def seen(spark, root, out):
        given.append(len(files(f"{root}/tick_records.parquet")))
        return run(spark, root, out)

    root = landed()
    for part in range(4):
        rows = [tick(n + 1, n, 5) for n in range(part, 80, 4)]
        spark.createDataFrame(rows, schemas.LANDED["tick_records"]).coalesce(1).write.mode("append").parquet(
            f"{root}/tick_records.parquet")
    monkeypatch.setattr(stream_jobs, "stream_closed_candles", seen)
    monkeypatch.setattr(stream_jobs.tables, "tick_records", lambda spark, root: spark.read.schema(
        schemas.LANDED["tick_records"]).parquet(f"{root}/tick_records.parquet").repartition(4))
    rows = stream_jobs.stream_equals_batch_candles(spark, root, files=2).collect()
    assert len(given) == 2 and given[0] > 1 and given[1] > given[0] + 1
    assert len(rows) == 3 and all(r[2] == r[3] > 0 and tuple(r[4:]) == (0, 0, 0) for r in rows)


def test_candles_that_are_missing_or_differ_are_counted(spark):
    def side(*rows):
        return spark.createDataFrame(
            [("A", "1m", T0 + timedelta(minutes=m), T0 + timedelta(minutes=m + 1), 1.0, 2.0, low, 1.5, volume)
             for m, low, volume in rows], CANDLES)

    one = side((0, 1.0, 3.0), (1, 1.0, 3.0), (2, 1.0, None), (3, 1.0, None), (4, 1.0, 3.0), (6, 1.0, 0.0), (8, 1.0, 2.0))
    two = side((0, 1.0, 3.0 + 1e-12), (1, 0.9, 3.0), (2, 1.0, None), (3, 1.0, 1.0), (5, 1.0, 3.0), (6, 1.0, 0.0), (7, 1.0, 1.0),
               (7, 1.0, 2.0), (8, 1.0, 2.1))
    assert [tuple(r) for r in candles.compare_candles(one, two, "old", "new").collect()] == [("A", "1m", 7, 9, 1, 2, 3)]


def files(path):
    return {str(p) for p in Path(path).rglob("*.parquet")}


def tick(seq, minute, price, second=0):
    ts = T0 + timedelta(minutes=minute, seconds=second)
    return seq, 0, ts, "A", float(price), 1.0, ts


def test_corrections_rewrite_only_their_parts_and_only_once(spark, landed, tmp_path):
    late, day = tick(4, 0, 90, 30), 24 * 60
    root = landed(tick_records=[tick(1, 0, 10), tick(2, 1, 20), tick(3, 2, 30), late, late, tick(5, day, 40), tick(6, day + 61, 50)])
    table = str(tmp_path / "candles")
    got = candle_jobs.candle_corrections(spark, root, table).collect()
    assert [(r.window_size, r.late_ticks, r.close, r.live_close, r.high, r.live_high) for r in got] == [("1m", 1, 90, 10, 90, 10)]
    store = VersionedTables(spark, table)
    assert store.version == 2
    before, schema = files(table), "symbol string, window_size string, window_start timestamp, close double"
    stored = {(r.window_size, r.window_start.replace(tzinfo=timezone.utc)): r.close for r in store.read("candles", schema).collect()}
    assert stored["1m", T0] == 90 and stored["1m", T0 + timedelta(minutes=1)] == 20 and stored["5m", T0] == 90
    # The second version has new files for the part with the late tick alone.
    folders = {}
    for name, part, folder in store._parts:
        folders.setdefault(folder, set()).add(part)
    assert {"1m-2026-03-02"} in folders.values() and len(folders) == 2
    candle_jobs.candle_corrections(spark, root, table)
    assert files(table) == before


def test_merged_candles_are_one_row_a_window(spark, landed, tmp_path):
    batches = [[tick(1, 0, 10), tick(2, 0, 20, 5)], [tick(4, 0, 5, 9), tick(2, 0, 20, 5)], [tick(3, 0, 7, 8), tick(5, 1, 8)]]
    store = VersionedTables(spark, str(tmp_path / "merged"))
    for rows in [*batches, *batches]:
        candle_jobs.merge_candle_batch(spark.createDataFrame(rows, schemas.TICK_RECORDS), store)
    again = VersionedTables(spark, store.path)
    got = again.read("candles", candle_jobs.CANDLE).orderBy("window_start").collect()
    assert [(r.open, r.high, r.low, r.close, r.volume) for r in got] == [(10, 20, 5, 5, 4), (8, 8, 8, 8, 1)]
    assert again.version == 3  # the second time round nothing was new


def test_a_stop_before_the_pointer_leaves_the_old_version(spark, tmp_path):
    store = VersionedTables(spark, str(tmp_path / "t"))
    rows = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "id long, v string, part string")
    assert store.upsert("t", rows, ["id"], "id long, v string")
    rows.limit(1).write.partitionBy("part").parquet(f"{store.path}/t/left-over")
    assert sorted(map(tuple, VersionedTables(spark, store.path).read("t", "id long, v string").collect())) == [(1, "a", "x"), (2, "b", "y")]
    changed = spark.createDataFrame([(2, None, "y"), (3, "c", "y")], "id long, v string, part string")
    assert store.upsert("t", changed, ["id"], "id long, v string") and not store.upsert("t", changed, ["id"], "id long, v string")
    assert {r["id"]: r["v"] for r in store.read("t", "id long, v string").collect()} == {1: "a", 2: None, 3: "c"}
