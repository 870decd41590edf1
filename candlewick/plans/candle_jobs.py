"""Candle jobs: OHLCV at one or several sizes, closure, lateness and vendor bar roll-ups."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick import session
from candlewick.functions import timewin
from candlewick.operators import candles as C
from candlewick.operators import dedupe, feed, scan
from candlewick.sources import sinks, tables
from candlewick.sources.versions import VersionedTables

OHLCV = ["symbol", "window_start", "window_end", "open", "high", "low", "close", "volume"]


def _ticks(spark: SparkSession, root: str) -> DataFrame:
    return C.distinct_ticks(tables.tick_records(spark, root))


def ohlcv_candles(spark: SparkSession, root: str) -> DataFrame:
    """1m OHLCV per symbol over every tick, every non-empty window (the open one included)."""
    return C.candles(_ticks(spark, root), "1m").select(*OHLCV)


def hourly_ohlcv(spark: SparkSession, root: str) -> DataFrame:
    """Hourly OHLCV per symbol with the number of distinct ticks in each hour."""
    return C.candles(_ticks(spark, root), "1h", with_ticks=True).select(*OHLCV, "ticks")


def multi_resolution_candles(spark: SparkSession, root: str) -> DataFrame:
    """1m, 5m and 1h candles in one table from one scan of the ticks."""
    return C.multi_candles(_ticks(spark, root))


def closed_candles(spark: SparkSession, root: str) -> DataFrame:
    """Final candles only: windows that the largest trade time seen has reached."""
    return C.closed_candles(_ticks(spark, root))


def closed_candles_partition_clock(spark: SparkSession, root: str) -> DataFrame:
    """Final candles where each topic partition keeps its own clock."""
    return C.closed_candles(_ticks(spark, root), clock_by="topic_partition")


def split_late_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Each tick that arrived after its window had closed, per window size."""
    _, late = C.split_late(_ticks(spark, root))
    return late.select("seq", "window_size", "symbol", "ts", "window_end", "clock")


def late_tick_report(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and size: ticks, and ticks a zero-grace candle job would drop as late."""
    return C.late_report(_ticks(spark, root))


def candles_by_record_time(spark: SparkSession, root: str) -> DataFrame:
    """1m candles windowed on the broker's record time, as a stream processor that windows
    messages by their append time sees them."""
    return C.candles(_ticks(spark, root), "1m", time_col="record_ts").select(*OHLCV)


def candle_service_parity(spark: SparkSession, root: str) -> DataFrame:
    """A zero-grace stream candle service replayed exactly: record-time windows, one clock per topic
    partition, zero grace, late ticks dropped, only closed windows."""
    built, _ = C.candles_dropping_late(_ticks(spark, root), time_col="record_ts",
                                       clock_by="topic_partition")
    return built


def watchlist_candles(spark: SparkSession, root: str) -> DataFrame:
    """1m, 5m and 1h candles for watchlist symbols only."""
    watch = feed.watchlist(tables.instruments(spark, root))
    ticks = feed.filter_symbols(tables.tick_records(spark, root), watch)
    return C.multi_candles(C.distinct_ticks(ticks))


def rollup_bars(spark: SparkSession, root: str) -> DataFrame:
    """Vendor 1m bars rolled up to 5m and 1h bars per symbol, with the count of 1m bars."""
    bars = tables.bars(spark, root).filter(F.col("window_size") == "1m")
    bars = dedupe.first_arrivals(bars, ["symbol", "window_start"], "bar_seq")
    return C.rollup_candles(bars, ("5m", "1h"))


def candle_service(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Final 1m, 5m and 1h candles with late ticks dropped per size, as a batch job.

    Writes the candles keyed by symbol and partitioned by size and date, and the dropped
    late ticks beside them with their size; returns the written candles."""
    out = out or session.run_dir(spark, "candle_service")
    built, late = C.candles_dropping_late(_ticks(spark, root))
    keyed = built.withColumn("key", F.col("symbol")).withColumn("date", timewin.utc_date("window_start"))
    keyed.write.mode("overwrite").partitionBy("window_size", "date").parquet(f"{out}/candles")
    (late.select("seq", "symbol", "price", "volume", "ts", "window_size", "window_end", "clock")
     .write.mode("overwrite").partitionBy("window_size").parquet(f"{out}/late_ticks"))
    return sinks.read_written(keyed, f"{out}/candles").select(*C.CANDLE_COLUMNS)


# Incremental 1m candles -------------------------------------------------------------------

CANDLE = ("symbol string, window_start timestamp, window_end timestamp, open double, open_seq long, high double, "
          "low double, close double, close_seq long, volume double")


def merge_candle_batch(ticks: DataFrame, store: VersionedTables, size: str = "1m") -> bool:
    """Merge a batch of ticks into the candles in ``store``; whether any tick was new.

    The table ``candles`` has one row per symbol and window, with the arrival ordinals of its open and
    close; ``seqs`` tells which ticks it holds.  Copies of a tick share its time, so only the days of the
    batch's ticks are read, compared and written.  Both tables change as one."""
    ticks = C.distinct_ticks(ticks.select("seq", "symbol", "price", "volume", "ts"))
    ticks = ticks.withColumn("part", timewin.utc_date("ts").cast("string"))
    days = [r["part"] for r in ticks.select("part").distinct().collect()]
    new = ticks.join(store.read("seqs", "seq long", days), ["seq", "part"], "left_anti").persist()
    try:
        touched = [r["part"] for r in new.select("part").distinct().collect()]
        if touched:
            order = {"open": ("open_seq", F.min_by, F.min), "close": ("close_seq", F.max_by, F.max)}
            single = new.select("symbol", timewin.window_start("ts", size).alias("window_start"),
                                timewin.window_end("ts", size).alias("window_end"), "part", "volume",
                                *[F.col("price").alias(c) for c in ("open", "high", "low", "close")],
                                *[F.col("seq").alias(s) for s, _, _ in order.values()])
            merged = (single.unionByName(store.read("candles", CANDLE, touched))
                      .groupBy("symbol", "window_start", "window_end", "part").agg(
                          F.max("high").alias("high"), F.min("low").alias("low"), F.sum("volume").alias("volume"),
                          *[by(c, s).alias(c) for c, (s, by, _) in order.items()],
                          *[best(s).alias(s) for s, _, best in order.values()]))
            store.commit({"candles": merged}, {"seqs": new.select("seq", "part")})
        return bool(touched)
    finally:
        new.unpersist()


def incremental_candle_merge(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Keep a persisted 1m candle table current by merging the tick table day by day of
    record time, late ticks included; returns the merged table.

    Ticks without a record time are a batch of their own."""
    store = VersionedTables(spark, table or session.run_dir(spark, "incremental_candles"))
    ticks = tables.tick_records(spark, root)
    days = [r[0] for r in ticks.select(timewin.utc_date("record_ts").alias("day")).distinct().orderBy("day").collect()]
    for day in days or [None]:
        if day is None:
            merge_candle_batch(ticks.filter(F.col("record_ts").isNull()), store)
            continue
        # A range of the stored column, so that the scan skips the files of other days.
        start, end = (F.lit(d.isoformat()).cast("timestamp") for d in (day, day + timedelta(days=1)))
        merge_candle_batch(ticks.filter((F.col("record_ts") >= start) & (F.col("record_ts") < end)), store)
    return store.read("candles", CANDLE).select(*OHLCV)


def candle_corrections(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Candles that the live service got wrong because it dropped late ticks: live and corrected values.

    The corrected values overwrite the stored candles, which the service's own are at first; only
    parts (a size and a day) with a changed candle are written anew."""
    store = VersionedTables(spark, table or session.run_dir(spark, "candle_corrections"))
    schema = "symbol string, window_size string, window_start timestamp, window_end timestamp, " + ", ".join(
        f"{c} double" for c in C.CANDLE_COLUMNS[4:])
    part = F.concat_ws("-", "window_size", timewin.utc_date("window_start").cast("string")).alias("part")
    landed = tables.tick_records(spark, root)
    # Arrival ranges are taken from the landed column, which needs no shuffle.
    ticks = C.distinct_ticks(scan.with_buckets(landed.select("seq", "symbol", "price", "volume", "ts"), "seq"))
    windows = C.live_and_final_candles(ticks)
    # Live and corrected candles are read from one table, so ticks are put in order once.
    windows = sinks.stored(windows.where("late_ticks > 0") if store.version else windows, session.run_dir(spark, "live_candles"))
    if not store.version:
        live = windows.where("ticks > late_ticks").where(F.col("window_end") <= landed.select(F.max("ts")).scalar())
        store.commit({"candles": live.select(*C.CANDLE_COLUMNS[:4], *[F.col(f"live_{c}").alias(c) for c in C.CANDLE_COLUMNS[4:]], part)})
    wrong = C.late_corrections(windows)
    store.upsert("candles", wrong.select(*C.CANDLE_COLUMNS, part), ["symbol", "window_size", "window_start"], schema)
    return wrong


# Reference SQL (DuckDB, tables as views) ---------------------------------------------------
# Window starts are computed from epoch milliseconds so they do not depend on a time zone.

_DISTINCT_TICKS = "WITH t AS (SELECT DISTINCT ON (seq) * FROM tick_records)"


def _candle_sql(secs: int, time_col: str = "ts", ticks: bool = False) -> str:
    start = f"to_timestamp((epoch_ms({time_col}) // {secs * 1000}) * {secs})"
    extra = ", count(*) AS ticks" if ticks else ""
    return f"""{_DISTINCT_TICKS}
SELECT symbol, {start} AS window_start, {start} + INTERVAL {secs} SECOND AS window_end,
       arg_min(price, seq) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, seq) AS close, sum(volume) AS volume{extra}
FROM t GROUP BY ALL"""


# 1m candles over distinct ticks.
OHLCV_CANDLES_SQL = _candle_sql(60)
# Hourly candles with their distinct tick count.
HOURLY_OHLCV_SQL = _candle_sql(3600, ticks=True)
# 1m candles windowed on record time.
CANDLES_BY_RECORD_TIME_SQL = _candle_sql(60, time_col="record_ts")

_SIZES = "(VALUES ('1m', 60), ('5m', 300), ('1h', 3600)) AS z(window_size, secs)"

# Candles at the three sizes in one table.
MULTI_RESOLUTION_CANDLES_SQL = f"""{_DISTINCT_TICKS}, s AS (
  SELECT t.*, z.window_size, to_timestamp((epoch_ms(ts) // (secs * 1000)) * secs) AS window_start,
         secs FROM t, {_SIZES})
SELECT symbol, window_size, window_start, window_start + to_seconds(secs) AS window_end,
       arg_min(price, seq) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, seq) AS close, sum(volume) AS volume
FROM s GROUP BY symbol, window_size, window_start, secs"""

# Candles whose window the largest trade time has reached.
CLOSED_CANDLES_SQL = f"""SELECT * FROM ({MULTI_RESOLUTION_CANDLES_SQL}) c
WHERE window_end <= (SELECT max(ts) FROM tick_records)"""

_CLOCKED = f"""{_DISTINCT_TICKS}, c AS (
  SELECT seq, symbol, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
  FROM t), s AS (
  SELECT c.*, z.window_size,
         to_timestamp((epoch_ms(ts) // (secs * 1000)) * secs + secs) AS window_end
  FROM c, {_SIZES})"""

# Ticks whose window the clock at their arrival had already reached, per size.
SPLIT_LATE_TICKS_SQL = f"""{_CLOCKED}
SELECT seq, window_size, symbol, ts, window_end, clock FROM s WHERE clock >= window_end"""

# Ticks and late ticks per symbol and size.
LATE_TICK_REPORT_SQL = f"""{_CLOCKED}
SELECT symbol, window_size, count(*) AS ticks,
       count(*) FILTER (WHERE clock >= window_end) AS late_ticks
FROM s GROUP BY symbol, window_size"""


def _closed_sql(time_col: str, clock_by: str | None, drop_late: bool, where: str = "") -> str:
    """Candles at the three sizes, optionally dropping late ticks, keeping closed windows.

    The clock is the largest ``time_col`` among earlier arrivals (per ``clock_by`` group when
    given); a window is closed when the largest ``time_col`` of its group has reached its end."""
    part = f"PARTITION BY {clock_by} " if clock_by else ""
    key = f", {clock_by}" if clock_by else ""
    clocks = (f"(SELECT {clock_by}, max({time_col}) AS final_clock FROM tick_records GROUP BY {clock_by})"
              if clock_by else f"(SELECT max({time_col}) AS final_clock FROM tick_records)")
    join_on = f"USING ({clock_by})" if clock_by else "ON true"
    late = "AND (clock IS NULL OR clock < window_end)" if drop_late else ""
    return f"""{_DISTINCT_TICKS}, c AS (
  SELECT *, max({time_col}) OVER ({part}ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
  FROM t {where}), s AS (
  SELECT c.*, z.window_size, z.secs,
         to_timestamp((epoch_ms({time_col}) // (secs * 1000)) * secs) AS window_start,
         to_timestamp((epoch_ms({time_col}) // (secs * 1000)) * secs + secs) AS window_end
  FROM c, {_SIZES}), g AS (
  SELECT symbol{key}, window_size, window_start, window_end,
         arg_min(price, seq) AS open, max(price) AS high, min(price) AS low,
         arg_max(price, seq) AS close, sum(volume) AS volume
  FROM s WHERE true {late} GROUP BY ALL)
SELECT symbol, window_size, window_start, window_end, open, high, low, close, volume
FROM g JOIN {clocks} f {join_on} WHERE window_end <= final_clock"""


# Zero-grace candles on trade time with one global clock: late ticks dropped per size.
CANDLE_SERVICE_SQL = _closed_sql("ts", None, True)
# The same on record time with one clock per topic partition.
CANDLE_SERVICE_PARITY_SQL = _closed_sql("record_ts", "topic_partition", True)
# All ticks count; a window closes on its topic partition's largest trade time.
CLOSED_CANDLES_PARTITION_CLOCK_SQL = _closed_sql("ts", "topic_partition", False)

# 1m, 5m and 1h candles of watchlist symbols.
WATCHLIST_CANDLES_SQL = MULTI_RESOLUTION_CANDLES_SQL.replace(
    "SELECT DISTINCT ON (seq) * FROM tick_records)",
    "SELECT DISTINCT ON (seq) * FROM tick_records "
    "WHERE symbol IN (SELECT symbol FROM instruments WHERE subscribed))", 1)

# Windows with late ticks: values over all ticks and over those that were in time.
CANDLE_CORRECTIONS_SQL = """WITH d AS (SELECT DISTINCT seq, symbol, price, volume, epoch_us(ts) AS us FROM tick_records),
c AS (SELECT *, max(us) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock FROM d),
x AS (SELECT c.*, s.window_size, s.len, us - us % s.len AS start_us, coalesce(clock >= us - us % s.len + s.len, false) AS late
  FROM c, (VALUES ('1m', 60000000), ('5m', 300000000), ('1h', 3600000000)) s(window_size, len))
SELECT symbol, window_size, make_timestamp(start_us) AS window_start, make_timestamp(start_us + len) AS window_end,
  count(*) FILTER (WHERE late) AS late_ticks,
  arg_min(price, seq) AS open, max(price) AS high, min(price) AS low, arg_max(price, seq) AS close, sum(volume) AS volume,
  arg_min(price, seq) FILTER (WHERE NOT late) AS live_open, max(price) FILTER (WHERE NOT late) AS live_high,
  min(price) FILTER (WHERE NOT late) AS live_low, arg_max(price, seq) FILTER (WHERE NOT late) AS live_close,
  sum(volume) FILTER (WHERE NOT late) AS live_volume
FROM x GROUP BY symbol, window_size, start_us, len HAVING count(*) FILTER (WHERE late) > 0"""
