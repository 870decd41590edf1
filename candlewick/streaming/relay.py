"""Outbox relay and trade alerts over the live change stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators import changes as E
from candlewick.sources import sinks
from candlewick.streaming import common


def relay_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Decode one micro-batch of changes into trade events keyed by symbol, and quarantine
    undecodable payloads; both writes are keyed by the batch id."""
    events = E.trade_events(batch).withColumn("key", F.col("symbol"))
    sinks.write_batch(events, f"{out}/trade_events", batch_id)
    sinks.write_batch(E.undecodable(batch), f"{out}/quarantine", batch_id)


def relay_changes(changes: DataFrame, out: str, checkpoint: str, every: str | None = "60 seconds"):
    """Move new changes to the trade-event table every ``every``, or once over what is
    available when ``every`` is None.  The checkpoint records progress, so the published
    flag is not needed and a restart resumes after the last committed batch."""
    writer = (changes.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: relay_batch(df, bid, out)))
    return common.run(writer, every)


def stream_trade_alerts(changes: DataFrame, sink: str, checkpoint: str, trigger: str | None = None,
                        prefix: str = "Trade alert", sender: str = "alerts@localhost",
                        recipient: str = "trader@localhost"):
    """Append one alert per decodable change to ``sink`` through ``checkpoint``."""
    alerts = E.render_alerts(E.trade_events(changes), prefix, sender, recipient)
    writer = (alerts.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", sink))
    return common.run(writer, trigger)
