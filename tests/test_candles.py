import random
from datetime import datetime, timezone

import pandas as pd
from conftest import _utc, at, make_ticks, rows_of

from candlewick.operators import candles as C


def test_reference_case_one_closed_minute(spark):
    # Four ticks; the fourth, past the minute, closes the first candle.
    t0 = datetime(2014, 10, 28, 12, 0, 0, tzinfo=timezone.utc)
    ticks = make_ticks(spark, [(0, 100, 10), (30, 105, 20), (59, 98, 15), (60.001, 99, 5)], base=t0)
    built, _ = C.candles_dropping_late(ticks, sizes=["1m"])
    assert rows_of(built, "open", "high", "low", "close", "volume") == [(100.0, 105.0, 98.0, 98.0, 45.0)]


def test_reference_case_single_tick_candle(spark):
    ticks = make_ticks(spark, [(0, 150, 5), (60.001, 150, 5)])
    built, _ = C.candles_dropping_late(ticks, sizes=["1m"])
    assert rows_of(built, "open", "high", "low", "close") == [(150.0, 150.0, 150.0, 150.0)]


def test_reference_case_open_window_stays_silent(spark):
    ticks = make_ticks(spark, [(0, 100, 10), (30, 102, 5)])
    built, _ = C.candles_dropping_late(ticks, sizes=["1m"])
    assert built.count() == 0
    assert C.candles(ticks, "1m").count() == 1


def test_open_and_close_follow_arrival_not_time(spark):
    ticks = make_ticks(spark, [(30, 5, 1), (10, 7, 1)])
    assert rows_of(C.candles(ticks, "1m"), "open", "close") == [(5.0, 7.0)]


def test_tick_at_window_end_starts_next_window(spark):
    ticks = make_ticks(spark, [(0, 1, 1), (60, 2, 1)])
    got = rows_of(C.candles(ticks, "1m"), "window_start", "open")
    assert got == [(at(0), 1.0), (at(60), 2.0)]
    built, _ = C.candles_dropping_late(ticks, sizes=["1m"])
    assert rows_of(built, "open") == [(1.0,)]


def test_lateness_is_decided_per_size(spark):
    ticks = make_ticks(spark, [(0, 1, 1), (61, 2, 1), (30, 9, 1), (400, 3, 1)])
    _, late = C.split_late(ticks, sizes=["1m", "5m"])
    assert rows_of(late, "seq", "window_size") == [(3, "1m")]
    built, _ = C.candles_dropping_late(ticks, sizes=["1m", "5m"])
    by_size = {(r.window_size, _utc(r.window_start)): r for r in built.collect()}
    assert by_size[("1m", at(0))].close == 1.0
    assert by_size[("5m", at(0))].close == 9.0


def test_copies_count_once_and_null_volumes(spark):
    ticks = make_ticks(spark, [(0, 10, None), (1, 11, None), (2, 12, 3)])
    copies = ticks.unionByName(ticks.filter("seq = 3"))
    got = C.candles(C.distinct_ticks(copies), "1m", with_ticks=True).collect()
    assert len(got) == 1 and got[0].volume == 3.0 and got[0].ticks == 3
    only_null = make_ticks(spark, [(0, 10, None)])
    assert C.candles(only_null, "1m").collect()[0].volume is None


def _brute_candles(pdf, size_s):
    """Candles by sorting each window's ticks in arrival order; ``ts_us`` is epoch micros."""
    pdf = pdf.copy()
    pdf["start"] = (pdf.ts_us // (size_s * 1_000_000)) * size_s
    out = {}
    for (sym, start), g in pdf.groupby(["symbol", "start"]):
        g = g.sort_values("seq")
        out[(sym, int(start))] = (g.price.iloc[0], g.price.max(), g.price.min(), g.price.iloc[-1],
                                  g.volume.sum(min_count=1))
    return out


def test_multi_size_candles_match_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        rows.append((rnd.choice(["A", "B", "X:Y"]), round(rnd.uniform(1, 50), 2),
                     rnd.choice([None, 1.0, 2.0, 5.5]), at(rnd.uniform(0, 7200)), i * 3 + 1))
    df = spark.createDataFrame(rows, "symbol string, price double, volume double, ts timestamp, seq long")
    got = C.multi_candles(df, ("1m", "5m", "1h")).collect()
    pdf = pd.DataFrame(rows, columns=["symbol", "price", "volume", "ts", "seq"])
    pdf["ts_us"] = [int(t.timestamp() * 1_000_000) for t in pdf.ts]
    for label, secs in (("1m", 60), ("5m", 300), ("1h", 3600)):
        exp = _brute_candles(pdf, secs)
        mine = {(r.symbol, int(r.window_start.timestamp())): (r.open, r.high, r.low, r.close, r.volume)
                for r in got if r.window_size == label}
        assert set(mine) == set(exp)
        for k, v in exp.items():
            m = mine[k]
            assert m[:4] == v[:4]
            assert (pd.isna(v[4]) and m[4] is None) or abs(m[4] - v[4]) < 1e-9


def test_partition_clock_closes_per_partition(spark):
    rows = [("A", 1.0, 1.0, at(0), 1, 0), ("B", 2.0, 1.0, at(0), 2, 1), ("A", 3.0, 1.0, at(120), 3, 0)]
    df = spark.createDataFrame(rows, "symbol string, price double, volume double, ts timestamp, seq long, topic_partition int")
    built = C.closed_candles(df, ["1m"], clock_by="topic_partition")
    assert rows_of(built, "symbol", "window_start") == [("A", at(0))]
    assert rows_of(C.closed_candles(df, ["1m"]), "symbol", "window_start") == [("A", at(0)), ("B", at(0))]


def test_rollup_matches_direct_candles(spark):
    rnd = random.Random(3)
    # Ticks arrive in time order here, so first-by-arrival is also first-by-minute.
    times = sorted(rnd.uniform(0, 3600 * 3) for _ in range(300))
    rows = [("A", round(rnd.uniform(1, 9), 2), 1.0, at(t), i + 1) for i, t in enumerate(times)]
    ticks = spark.createDataFrame(rows, "symbol string, price double, volume double, ts timestamp, seq long")
    minute = C.candles(ticks, "1m")
    rolled = C.rollup_candles(minute, ("5m",)).drop("bar_count")
    direct = C.candles(ticks, "5m")
    cols = ["symbol", "window_start", "window_end", "open", "high", "low", "close", "volume"]
    assert rows_of(rolled, *cols) == rows_of(direct, *cols)


def test_late_report_counts(spark):
    ticks = make_ticks(spark, [(0, 1, 1), (61, 2, 1), (30, 9, 1), (400, 3, 1)])
    rep = {(r.window_size): (r.ticks, r.late_ticks) for r in C.late_report(ticks, ["1m", "5m"]).collect()}
    assert rep == {"1m": (4, 1), "5m": (4, 0)}


def test_record_time_windows(spark):
    rows = [("A", 1.0, 1.0, at(0), at(65), 1), ("A", 2.0, 1.0, at(1), at(70), 2)]
    df = spark.createDataFrame(rows, "symbol string, price double, volume double, ts timestamp, record_ts timestamp, seq long")
    got = C.candles(df, "1m", time_col="record_ts").collect()
    assert [(_utc(r.window_start), r.open, r.close) for r in got] == [(at(60), 1.0, 2.0)]


def test_live_and_final_candles_come_from_one_table(spark):
    ticks = make_ticks(spark, [(0, 5, 1), (30, 7, None), (70, 6, 2), (20, 9, 4), (4000, 3, 1), (65, 1, 1), (4001, 2, 2)])
    both = C.live_and_final_candles(ticks)
    keys, values = C.CANDLE_COLUMNS[:4], C.CANDLE_COLUMNS[4:]
    live = both.where("ticks > late_ticks").select(*keys, *[f"live_{c}" for c in values])
    in_time, _ = C.candles_dropping_late(ticks, closed_only=False)
    assert sorted(map(tuple, live.collect())) == sorted(map(tuple, in_time.collect()))
    assert sorted(map(tuple, both.select(*keys, *values).collect())) == sorted(map(tuple, C.multi_candles(ticks).collect()))
    # The fourth tick is late for its minute, the sixth for all three sizes.
    assert both.agg({"late_ticks": "sum"}).first()[0] == C.late_corrections(both).agg({"late_ticks": "sum"}).first()[0] == 4
