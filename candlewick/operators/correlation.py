"""How prices of different symbols move together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FLAT = 1e-9  # returns that differ by no more than this count as one value


def hourly_returns(ticks: DataFrame) -> DataFrame:
    """Change of each symbol's hourly close against the hour right before: ``symbol``, ``hour``, ``change``.

    The close is the price of the last tick (by ``seq``) of an epoch-aligned hour.  An hour after one without
    trades has no return."""
    hour = F.floor(F.unix_seconds("ts") / 3600)
    closes = (ticks.where("price > 0").groupBy("symbol", hour.alias("hour"))
              .agg(F.max_by("price", "seq").alias("close")))
    # Each close is also the one before of the next hour: one more aggregate instead of a sort per symbol.
    two = closes.select("symbol", F.inline(F.array(
        F.struct("hour", F.col("close").alias("now"), F.lit(None).cast("double").alias("before")),
        F.struct((F.col("hour") + 1).alias("hour"), F.lit(None).cast("double").alias("now"), F.col("close").alias("before")))))
    return (two.groupBy("symbol", "hour").agg(F.max("now").alias("now"), F.max("before").alias("before"))
            .where("now IS NOT NULL AND before IS NOT NULL")
            .select("symbol", "hour", (F.col("now") / F.col("before") - 1).alias("change")))


def pair_correlations(returns: DataFrame, least_hours: int = 2) -> DataFrame:
    """Pearson's correlation of every two symbols over the hours in which both have a return.

    Pairs meet by hour and are summed up where they meet, so what is shuffled is one row per pair and task,
    whatever the number of hours.  The correlation is null if either side's returns are all alike."""
    a = returns.select(F.col("symbol").alias("symbol_a"), "hour", F.col("change").alias("x"))
    b = returns.select(F.col("symbol").alias("symbol_b"), "hour", F.col("change").alias("y"))
    pairs = a.join(b, "hour").where("symbol_a < symbol_b").groupBy("symbol_a", "symbol_b").agg(
        F.count("*").alias("hours"), F.covar_pop("x", "y").alias("both"), (F.stddev_pop("x") * F.stddev_pop("y")).alias("each"),
        *[(F.max(c) - F.min(c)).alias(f"range_{c}") for c in "xy"]).where(F.col("hours") >= least_hours)
    moves = (F.col("range_x") > FLAT) & (F.col("range_y") > FLAT)
    return pairs.select("symbol_a", "symbol_b", "hours", F.when(
        moves, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide("both", "each")))).alias("correlation"))
