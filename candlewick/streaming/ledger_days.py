"""The lot ledger committed day by day, with an account of what readers find after every commit.

Signals arrive as one batch per UTC day.  A day's ledger changes and the lots then open are one commit, named
by the day, so a stop at any point leaves the day whole or not there, and a day that comes again changes
nothing.  Only open lots have a stored state: a lot that closes leaves it, and the state of the day before is
removed once the next one counts.

The account of a day is that of the day before plus the day's own changes, so its cost does not grow with the
history.  Whether stored lots agree with the changes is told by a sum of hashes: each opening adds its lot's, each
close takes it away.  Lots are compared one by one only if that sum and the one over stored lots differ.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.sources import sinks
from candlewick.streaming import commits
from candlewick.streaming import lots as SL

LOT = ["symbol", "id", "quantity", "open_price", "created_at"]
ACCOUNT = ("day date, changes long, lots long, open_lots long, realized_pnl decimal(18,2), mismatched_lots long, "
           "digest decimal(38,0)")
_TOTALS = ("changes", "lots", "realized_pnl", "digest")
_EPOCH = date(1970, 1, 1)


def _hash() -> Column:
    return F.xxhash64(*LOT).cast("decimal(20,0)")


def _sum(value: Column, kind: str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast(kind)


def mismatched_lots(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """Lots whose state in ``stored`` (open lots) is not what their latest change left."""
    left = changes.groupBy("symbol", "id").agg(
        F.max(F.col("event_type") == "TRADE_CLOSED").alias("closed"), F.first(F.struct(*LOT[2:])).alias("changed"))
    own = stored.groupBy("symbol", "id").agg(F.count("*").alias("times"), F.first(F.struct(*LOT[2:])).alias("stored"))
    both = left.join(own, ["symbol", "id"], "full")
    absent = F.col("stored").isNull() & F.coalesce("closed", F.lit(False))
    same = (F.col("changed") == F.col("stored")) & ~F.col("closed") & (F.col("times") == 1)
    return both.where(~(absent | F.coalesce(same, F.lit(False)))).select("symbol", "id")


def _account(spark: SparkSession, out: str, log: commits.CommitLog) -> None:
    """Write what a reader finds now, unless the last commit has its account already."""
    if log.batch < 0:
        return
    told = read_accounts(spark, out)
    last = told.orderBy(F.desc("day")).first()
    day = _EPOCH + timedelta(days=log.batch)
    if last and last["day"] >= day:
        return
    closes = F.col("event_type") == "TRADE_CLOSED"
    new = commits.read_committed(spark, out, "changes", SL.CHANGES, after=log.batch - 1).agg(
        F.count("*").alias("changes"), F.count_if(~closes).alias("lots"),
        _sum(F.when(closes, F.col("pnl")), "decimal(18,2)").alias("realized_pnl"),
        _sum(F.when(closes, -_hash()).otherwise(_hash()), "decimal(38,0)").alias("digest")).first()
    total = {name: new[name] + (last[name] if last else 0) for name in _TOTALS}
    stored = log.state("stack")
    count, digest = stored.agg(F.count("*"), _sum(_hash(), "decimal(38,0)")).first()
    wrong = 0 if digest == total["digest"] else mismatched_lots(
        commits.read_committed(spark, out, "changes", SL.CHANGES), stored).count()
    row = (day, total["changes"], total["lots"], count, total["realized_pnl"], wrong, total["digest"])
    sinks.write_batch(spark.createDataFrame([row], ACCOUNT).coalesce(1), f"{out}/accounts", log.batch)


def read_accounts(spark: SparkSession, out: str) -> DataFrame:
    """One row per committed day: the ledger as readers found it after that day's commit."""
    if not sinks.table_exists(spark, f"{out}/accounts"):
        return spark.createDataFrame([], ACCOUNT)
    return spark.read.schema(ACCOUNT).parquet(f"{out}/accounts")


def commit_days(signals: DataFrame, out: str, quantity: int = 10) -> None:
    """Commit every UTC day of ``record_ts`` that the ledger under ``out`` does not have yet, in order.

    Within a day signals count by ``seq``.  Signals that arrive for a day already committed are left out."""
    spark = signals.sparkSession
    log = commits.CommitLog(spark, out)
    _account(spark, out, log)  # a stop may have come between the last commit and its account
    number = F.unix_date(F.to_date("record_ts"))
    for day, in signals.select(number.alias("day")).where(F.col("day") > log.batch).distinct().orderBy("day").collect():
        start = F.lit(_EPOCH + timedelta(days=day)).cast("timestamp")
        own = signals.where((F.col("record_ts") >= start) & (F.col("record_ts") < start + F.expr("INTERVAL 1 DAY")))
        SL.ledger_batch(own, day, log, quantity=quantity)
        _account(spark, out, log)
