from datetime import timedelta

from conftest import T0, _utc

from candlewick.operators import indicators as I


def bars(spark, closes, symbol="AAPL", size="1m"):
    rows = [(symbol, size, T0 + timedelta(minutes=i), T0 + timedelta(minutes=i + 1), float(c), i + 1)
            for i, c in enumerate(closes)]
    return spark.createDataFrame(
        rows, "symbol string, window_size string, window_start timestamp, window_end timestamp, "
              "close double, bar_seq long")


def sig(df):
    return [(r.signal_type, r.execute_price, r.sma_short, r.sma_long) for r in df.orderBy("ts").collect()]


def test_warm_up_gives_nothing(spark):
    assert I.crossover_signals(bars(spark, [100] * 49)).count() == 0


def test_warm_up_zero_gives_sell_at_bar_50(spark):
    b = bars(spark, [100] * 30 + [50] * 20)
    assert sig(I.crossover_signals(b)) == [("SELL", 50.0, 50.0, 80.0)]
    assert I.crossover_signals(b, warmup="strict").count() == 0


def test_sell_then_buy(spark):
    b = bars(spark, [100] * 30 + [50] * 20 + [2000])
    assert sig(I.crossover_signals(b)) == [("SELL", 50.0, 50.0, 80.0), ("BUY", 2000.0, 147.5, 118.0)]


def test_equal_averages_are_not_below(spark):
    assert I.crossover_signals(bars(spark, [100] * 50 + [200])).count() == 0


def test_flat_series_never_flickers(spark):
    assert I.crossover_signals(bars(spark, [100.1] * 60)).count() == 0


def test_symbol_with_colon_passes_intact(spark):
    got = I.crossover_signals(bars(spark, [100] * 30 + [50] * 20, symbol="X:BTC")).collect()
    assert [(r.symbol, r.window_size) for r in got] == [("X:BTC", "1m")]


def test_trailing_closes_and_sma(spark):
    closes = list(range(1, 61))
    b = bars(spark, closes)
    tc = {_utc(r.window_end): r.closes for r in I.trailing_closes(b, 50).collect()}
    last = max(tc)
    assert tc[last] == [float(c) for c in closes[-50:]]
    assert tc[min(tc)] == [1.0]
    sm = sorted(I.sma(b).collect(), key=lambda r: r.window_end)
    assert sm[18].sma_20 is None and sm[19].sma_20 == sum(range(1, 21)) / 20
    assert sm[48].sma_50 is None and sm[49].sma_50 == sum(range(1, 51)) / 50


def test_duplicate_bars_count_once(spark):
    b = bars(spark, [100] * 30 + [50] * 20)
    again = b.filter("bar_seq = 40").withColumn("bar_seq", b.bar_seq + 1000)
    got = I.crossover_signals(I.distinct_bars(b.unionByName(again)))
    assert sig(got) == [("SELL", 50.0, 50.0, 80.0)]


def test_ema_crossovers_match_recurrence(spark):
    closes = [100] * 30 + [50] * 30 + [150] * 30
    got = I.ema_crossover_signals(bars(spark, closes)).orderBy("ts").collect()
    a20, a50 = 2 / 21, 2 / 51
    e20 = e50 = None
    expected, prev = [], None
    for n, c in enumerate(closes, 1):
        e20 = c if e20 is None else a20 * c + (1 - a20) * e20
        e50 = c if e50 is None else a50 * c + (1 - a50) * e50
        d = (e20 > e50) - (e20 < e50)
        if n >= 50 and prev is not None:
            if prev < 0 < d:
                expected.append(("BUY", n))
            elif prev > 0 > d:
                expected.append(("SELL", n))
        prev = d
    assert [r.signal_type for r in got] == [k for k, _ in expected]
    assert [_utc(r.ts) for r in got] == [T0 + timedelta(minutes=n) for _, n in expected]


def test_signal_summary(spark):
    b = bars(spark, [100] * 30 + [50] * 20 + [2000])
    (row,) = I.signal_summary(b).collect()
    assert (row.bars, row.buys, row.sells) == (51, 1, 1)
    assert _utc(row.first_signal_ts) == T0 + timedelta(minutes=50)
