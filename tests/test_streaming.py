"""Stream equals batch: landed tables are cut into several files (several micro-batches) and a
job is stopped and restarted from its checkpoint halfway."""

import os
import time

from pyspark.sql import functions as F

from candlewick.operators import candles as C
from candlewick.operators import indicators as I
from candlewick.operators import lots as L
from candlewick.operators import changes as E
from candlewick.operators import dedupe
from candlewick.plans import stream_jobs
from candlewick.sources import tables


def _split(spark, src_root, table, order_col, dest, parts):
    """Write ``table`` as ``parts`` files cut by ``order_col`` ranges, in order."""
    df = tables.read_table(spark, str(src_root), table)
    bounds = df.approxQuantile(order_col, [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.filter(F.col(order_col) > edges[i])
        if edges[i + 1] is not None:
            part = part.filter(F.col(order_col) <= edges[i + 1])
        part.coalesce(1).write.parquet(str(dest / f"stage{i}" / f"{table}-{i:03d}.parquet"))
    return [dest / f"stage{i}" / f"{table}-{i:03d}.parquet" for i in range(parts)]


def _land(files, root, upto):
    """Land the first ``upto`` parts in their table's folder under ``root``."""
    base = time.time() - 1000
    for i, f in enumerate(files[:upto]):
        target = root / f"{f.name.rsplit('-', 1)[0]}.parquet" / f.name
        target.parent.mkdir(parents=True, exist_ok=True)
        if not target.exists():
            (part,) = [p for p in f.iterdir() if p.name.endswith(".parquet")]
            target.write_bytes(part.read_bytes())
            # Files land in arrival order; the file source reads them by modification time.
            os.utime(target, (base + 10 * i, base + 10 * i))


def _same(a, b, cols):
    ra = sorted(tuple(r) for r in a.select(*cols).collect())
    rb = sorted(tuple(r) for r in b.select(*cols).collect())
    assert ra == rb


def test_closed_candles_stream_equals_batch_across_restart(spark, data_dir, tmp_path):
    src = data_dir / "sf0.001"
    files = _split(spark, src, "tick_records", "seq", tmp_path / "parts", 3)
    root, out = tmp_path / "landed", tmp_path / "job"
    _land(files, root, 2)
    stream_jobs.stream_closed_candles(spark, str(root), str(out), max_files=1)
    _land(files, root, 3)
    got = stream_jobs.stream_closed_candles(spark, str(root), str(out), max_files=1)
    expected, _ = C.candles_dropping_late(C.distinct_ticks(tables.tick_records(spark, str(src))))
    _same(got, expected, C.CANDLE_COLUMNS)


def test_lot_ledger_stream_equals_batch_across_restart(spark, data_dir, tmp_path):
    src = data_dir / "sf0.01"
    files = _split(spark, src, "signal_records", "seq", tmp_path / "parts", 4)
    root, out = tmp_path / "landed", tmp_path / "job"
    _land(files, root, 2)
    stream_jobs.stream_lot_ledger(spark, str(root), str(out), max_files=1)
    _land(files, root, 4)
    got = stream_jobs.stream_lot_ledger(spark, str(root), str(out), max_files=1)
    expected = L.match_lots(tables.signal_records(spark, str(src)))
    _same(got, expected, L.TRADE_COLUMNS)


def test_crossover_stream_equals_batch(spark, data_dir, tmp_path):
    src = data_dir / "sf0.01"
    files = _split(spark, src, "bars", "bar_seq", tmp_path / "parts", 3)
    root, out = tmp_path / "landed", tmp_path / "job"
    _land(files, root, 3)
    got = stream_jobs.stream_crossover_signals(spark, str(root), str(out), max_files=1)
    # The stream skips bars at or before the series' last kept window end, in arrival order.
    bars = tables.bars(spark, str(src))
    from pyspark.sql import Window
    w = Window.partitionBy("symbol", "window_size").orderBy("bar_seq").rowsBetween(Window.unboundedPreceding, -1)
    kept = bars.withColumn("_m", F.max("window_end").over(w)).filter(
        F.col("_m").isNull() | (F.col("window_end") > F.col("_m")))
    _same(got, I.crossover_signals(kept), I.SIGNAL_COLUMNS)


def test_dedupe_and_relay_streams(spark, data_dir, tmp_path):
    src = data_dir / "sf0.001"
    files = _split(spark, src, "tick_records", "seq", tmp_path / "parts", 3)
    root = tmp_path / "landed"
    _land(files, root, 3)
    got = stream_jobs.stream_dedupe_ticks(spark, str(root), str(tmp_path / "dedupe"), max_files=1)
    expected = dedupe.dedupe_ticks(tables.tick_records(spark, str(src)))
    _same(got, expected, ["seq", "symbol", "price", "volume", "ts"])

    ofiles = _split(spark, src, "outbox_rows", "id", tmp_path / "oparts", 2)
    oroot = tmp_path / "olanded"
    _land(ofiles, oroot, 2)
    relayed = stream_jobs.stream_outbox_relay(spark, str(oroot), str(tmp_path / "relay"), max_files=1)
    exp = E.trade_events(tables.outbox_rows(spark, str(src)))
    _same(relayed, exp, ["outbox_id", "id", "symbol", "status"])


def test_emptied_stack_is_not_resurrected(spark, tmp_path):
    # Made-up signals in three landed files: BUY; SELL (stack now empty); SELL (nothing left).
    from datetime import datetime, timezone
    from candlewick import schemas
    t = datetime(2026, 3, 2, 15, 0, tzinfo=timezone.utc)
    rows = [[(1, t, "AAA", "1m", "BUY", 10.0, 0.0, 0.0, t)],
            [(2, t, "AAA", "1m", "SELL", 12.0, 0.0, 0.0, t)],
            [(3, t, "AAA", "1m", "SELL", 15.0, 0.0, 0.0, t)]]
    root, out = tmp_path / "landed", tmp_path / "job"
    (root / "signal_records.parquet").mkdir(parents=True)
    base = time.time() - 1000
    for i, r in enumerate(rows):
        staged = tmp_path / f"stage{i}"
        spark.createDataFrame(r, schemas.SIGNAL_RECORDS).coalesce(1).write.parquet(str(staged))
        (part,) = [p for p in staged.iterdir() if p.name.endswith(".parquet")]
        target = root / "signal_records.parquet" / f"part-{i:03d}.parquet"
        target.write_bytes(part.read_bytes())
        os.utime(target, (base + 10 * i, base + 10 * i))
    got = stream_jobs.stream_lot_ledger(spark, str(root), str(out), max_files=1).collect()
    assert [(r.id, r.status, str(r.close_price)) for r in got] == [(1, "CLOSED", "12.00")]
    changes = spark.read.parquet(str(out / "changes")).filter("event_type = 'TRADE_CLOSED'")
    assert changes.count() == 1


def test_overtaken_ticks_are_kept_apart(spark, tmp_path):
    from datetime import datetime, timezone

    from candlewick.streaming.candles import closed_candle_batch
    from candlewick.streaming.commits import CommitLog

    t = datetime(2026, 3, 2, 15, 0, tzinfo=timezone.utc)
    ticks = spark.createDataFrame([(s, "AAA", 1.0, 1.0, t) for s in range(1, 7)],
                                  "seq long, symbol string, price double, volume double, ts timestamp")
    closed_candle_batch(ticks.where("seq > 3"), 0, CommitLog(spark, str(tmp_path)))
    closed_candle_batch(ticks.where("seq <= 3"), 1, CommitLog(spark, str(tmp_path)))
    overtaken = spark.read.parquet(str(tmp_path / "overtaken_ticks"))
    assert sorted(r.seq for r in overtaken.collect()) == [1, 2, 3]


def _model_ledger(ticks):
    """The whole chain on one machine: late ticks dropped per size, closed candles, crossings, lots."""
    from datetime import timedelta
    from decimal import ROUND_HALF_UP, Decimal

    epoch = ticks[0]["ts"].replace(year=1970, month=1, day=1, hour=0, minute=0, second=0, microsecond=0)
    sizes = [timedelta(minutes=1), timedelta(minutes=5), timedelta(hours=1)]
    closes, clock = {}, None
    for t in sorted({r["seq"]: r for r in ticks}.values(), key=lambda r: r["seq"]):
        for size in sizes:
            end = t["ts"] - (t["ts"] - epoch) % size + size
            if clock is None or clock < end:
                closes[t["symbol"], size, end] = t["price"]
        clock = t["ts"] if clock is None else max(clock, t["ts"])
    series, signals = {}, []
    for (symbol, size, end), close in sorted(closes.items(), key=lambda kv: (kv[0][2], kv[0][1])):
        if end > clock:
            continue
        c, gap = series.setdefault((symbol, size), ([], [0]))
        c.append(Decimal(repr(close)))
        short = sum(c[-20:]) * 5 if len(c) >= 20 else 0
        long = sum(c[-50:]) * 2 if len(c) >= 50 else 0
        gap.append((short > long) - (short < long))
        if len(c) >= 50 and gap[-2] * gap[-1] < 0:
            signals.append((symbol, end, c[-1], gap[-1] > 0))
    cents, lots, stack = Decimal("0.01"), [], {}
    for symbol, end, price, buys in signals:
        rounded = price.quantize(cents, ROUND_HALF_UP)
        if buys:
            lots.append([symbol, 1 + sum(x[0] == symbol for x in lots), 10, rounded, None, None, "OPEN", end, None])
            stack.setdefault(symbol, []).append(lots[-1])
        elif stack.get(symbol):
            lot = stack[symbol].pop()
            lot[4:7] = rounded, ((price - lot[3]) * 10).quantize(cents, ROUND_HALF_UP), "CLOSED"
            lot[8] = end
    return lots


def test_live_chain_over_several_files_with_a_stop_in_every_stage(spark, tmp_path, monkeypatch):
    import math
    from datetime import datetime, timedelta

    import pytest

    from candlewick import schemas
    from candlewick.streaming import commits

    # Made-up ticks of two symbols whose prices swing, some late, some repeated.
    start, rows = datetime(2026, 3, 2, 15, 0), []
    for n in range(1500):
        late = timedelta(minutes=7) if n % 97 == 0 else timedelta(0)
        ts = start + timedelta(seconds=20 * n) - late
        rows.append((n + 1, 0, ts, "XC:A" if n % 2 else "B", round(100 + 9 * math.sin(n / 60 + n % 2), 3), 1.0, ts))
    rows += rows[200:210]
    root, out = tmp_path / "landed", str(tmp_path / "job")
    table = spark.createDataFrame(rows, schemas.TICK_RECORDS)
    (tmp_path / "one").mkdir()
    table.coalesce(1).write.parquet(str(tmp_path / "one" / "tick_records.parquet"))
    files = _split(spark, tmp_path / "one", "tick_records", "seq", tmp_path / "parts", 4)
    _land(files, root, 2)
    stream_jobs.live_trading_chain(spark, str(root), out, max_files=1)
    _land(files, root, 4)

    enter, stops = commits.CommitLog._enter, {"candles": "before", "signals": "after", "lots": "before"}

    def stopped(self, *entry):
        kind = stops.pop(self.out.rsplit("/", 1)[-1], None)
        if kind != "before":
            enter(self, *entry)
        if kind:
            raise RuntimeError("stopped by the test")

    monkeypatch.setattr(commits.CommitLog, "_enter", stopped)
    for _ in range(3):
        with pytest.raises(Exception, match="stopped by the test"):
            stream_jobs.live_trading_chain(spark, str(root), out, max_files=1)
    got = stream_jobs.live_trading_chain(spark, str(root), out, max_files=1)
    want = _model_ledger([r.asDict() for r in table.collect()])
    assert len(want) > 4 and any(lot[6] == "CLOSED" for lot in want)
    assert sorted(tuple(r) for r in got.collect()) == sorted(map(tuple, want))
    changes = commits.read_committed(spark, f"{out}/lots", "changes")
    assert changes.count() == changes.select("change_id").distinct().count() == sum(1 + (x[6] == "CLOSED") for x in want)
    signals = commits.read_committed(spark, f"{out}/signals", "signals")
    assert {r["key"] for r in signals.collect()} <= {f"{s}:{w}" for s in ("XC:A", "B") for w in ("1m", "5m", "1h")}
    assert {r["window_size"] for r in commits.read_committed(spark, f"{out}/candles", "late_ticks").collect()} >= {"1m", "5m"}
    # States of earlier batches are gone, but for one left by each run that was stopped.
    assert len(list((tmp_path / "job" / "candles" / "state" / "open").iterdir())) <= 4


def test_live_chain_over_a_single_file(spark, data_dir, tmp_path):
    ticks = [r.asDict() for r in tables.tick_records(spark, str(data_dir / "sf0.001")).collect()]
    got = stream_jobs.live_trading_chain(spark, str(data_dir / "sf0.001"), str(tmp_path / "job"), trigger="1 second")
    want = _model_ledger(ticks)
    assert want and sorted(tuple(r) for r in got.collect()) == sorted(map(tuple, want))
