import random

from candlewick.operators import scan


def test_running_and_neighbors_match_plain_windows(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["a", "b", "c"]), i * 7 + rnd.randint(0, 3), rnd.randint(-5, 9)) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, o long, v long")
    for rpb in (1, 3, 50, 1 << 20):
        got = scan.running(df, "o", {"s": ("sum", "v"), "m": ("max", "v")}, keys=["k"],
                           inclusive=True, rows_per_bucket=rpb).collect()
        excl = scan.running(df, "o", {"s": ("sum", "v"), "m": ("max", "v")}, keys=["k"],
                            inclusive=False, rows_per_bucket=rpb).collect()
        glob = scan.running(df, "o", {"m": ("max", "v")}, inclusive=False, rows_per_bucket=rpb).collect()
        nb = scan.neighbors(df, ["k"], "o", ["v"], rows_per_bucket=rpb).collect()
        by = {}
        for k, o, v in sorted(rows, key=lambda r: r[1]):
            by.setdefault(k, []).append((o, v))
        exp_in, exp_ex, exp_nb = {}, {}, {}
        for k, seq in by.items():
            tot, mx = 0, None
            for i, (o, v) in enumerate(seq):
                exp_ex[o] = (tot, mx)
                tot, mx = tot + v, v if mx is None else max(mx, v)
                exp_in[o] = (tot, mx)
                exp_nb[o] = (seq[i - 1][0] if i else None, seq[i + 1][0] if i + 1 < len(seq) else None)
        assert {r.o: (r.s, r.m) for r in got} == exp_in
        assert {r.o: (r.s, r.m) for r in excl} == exp_ex
        gm, exp_g = None, {}
        for k, o, v in sorted(rows, key=lambda r: r[1]):
            exp_g[o] = gm
            gm = v if gm is None else max(gm, v)
        assert {r.o: r.m for r in glob} == exp_g
        assert {r.o: (r.prev and r.prev.o, r.next and r.next.o) for r in nb} == exp_nb
