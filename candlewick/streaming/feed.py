"""Frame ingest and tick dedupe over live streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions import timewin
from candlewick.operators import dedupe
from candlewick.operators import feed as P
from candlewick.sources import sinks
from candlewick.streaming import common


def ingest_batch(batch: DataFrame, batch_id: int, out: str, on_error: str = "truncate") -> None:
    """Parse one micro-batch of frames; ticks and rejects are written under the batch id, so
    a replayed batch rewrites the same rows.  Parsing is per frame, so batch boundaries do not
    change the result."""
    ticks, rejects = P.parse_and_reject(batch, on_error=on_error)
    sinks.write_batch(ticks, f"{out}/ticks", batch_id)
    sinks.write_batch(rejects.select("frame_seq", "received_at", "reason"), f"{out}/quarantine", batch_id)


def stream_feed_ingest(frames: DataFrame, out: str, checkpoint: str, trigger: str | None = None):
    writer = (frames.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: ingest_batch(df, bid, out)))
    return common.run(writer, trigger)


def dedupe_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """First arrivals of one micro-batch that no earlier batch delivered.

    Duplicates share their trade time, so earlier output is only read for the trade dates
    present in the batch (a partition filter), not the whole history."""
    spark = batch.sparkSession
    first = dedupe.dedupe_ticks(batch).withColumn("trade_date", timewin.utc_date("ts"))
    earlier = common.written_before(spark, f"{out}/ticks", batch_id)
    if earlier is not None:
        dates = [r[0] for r in first.select("trade_date").distinct().collect()]
        seen = earlier.filter(F.col("trade_date").isin(dates)).select(*dedupe.TICK_KEY, "trade_date")
        keys = [*dedupe.TICK_KEY, "trade_date"]
        cond = [first[k].eqNullSafe(seen[k]) for k in keys]
        first = first.join(seen, cond, "left_anti")
    sinks.write_batch(first, f"{out}/ticks", batch_id, partition_by=["trade_date"])


def stream_dedupe_ticks(ticks: DataFrame, out: str, checkpoint: str, trigger: str | None = None):
    writer = (ticks.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: dedupe_batch(df, bid, out)))
    return common.run(writer, trigger)
