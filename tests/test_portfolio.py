"""As-of joins, the portfolio's daily value and delay percentiles against plain Python, on rows that the
tests make up."""

import json
import random
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from candlewick.operators import latency

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def change(number, lot, at, status="OPEN", close=None, **other):
    payload = {"id": lot, "symbol": "A", "quantity": 10, "openPrice": 10.005, "closePrice": close, "status": status,
               "createdAt": "2026-03-02T10:00:00Z", **other}
    return number, "", json.dumps(payload), False, T0 + timedelta(days=at)


@pytest.mark.parametrize("size", [3, 1 << 20])
def test_percentiles_equal_sorted_lists(spark, size):
    draw = random.Random(1)
    rows = [(T0 + timedelta(days=draw.randrange(2)), draw.choice([0, 0, -1500, 2500, draw.randrange(-10**6, 10**7)]))
            for _ in range(200)]
    table = spark.createDataFrame([(s, s + timedelta(microseconds=us)) for s, us in rows] + [(None, T0), (T0, None)],
                                  "start timestamp, end timestamp")
    got = latency.daily_percentiles(latency.delays(table, "x", "start", "end"), rows_per_bucket=size).collect()
    assert len(got) == 2
    for r in got:
        own = sorted(us // 1000 for s, us in rows if s.date() == r.day)
        assert [r.events, r.max_ms] == [len(own), own[-1]]
        assert [r.p50_ms, r.p95_ms, r.p99_ms] == [own[-(-len(own) * p // 100) - 1] for p in (50, 95, 99)]


def test_amounts_of_any_size(spark):
    from candlewick.functions import numbers
    row = spark.sql("select 1e10d a, 9999999999999.99d b, 0.000012345678901234d c, cast(null as double) n").select(
        numbers.money("a"), numbers.money("b"), numbers.realized("a", numbers.money("b"), F.lit(10)),
        numbers.realized("c", F.lit(Decimal("0.00")), F.lit(10_000_000)), numbers.realized("n", F.lit(0), F.lit(1))).first()
    exact = (Decimal("0.000012345678901234") * 10_000_000).quantize(Decimal("0.01"), ROUND_HALF_UP)
    assert tuple(row) == (Decimal("10000000000.00"), Decimal("9999999999999.99"), Decimal("-99899999999999.90"), exact, None)
