"""Typed, replayable scans and appends of event tables (ticks, candles, signals, trades,
changes, trade events, alerts).

Files (Parquet, JSON, ORC) are read with the contract's declared schema.  Kafka topics are
read from the earliest offset with JSON values decoded against the same schema, and written
with a ``key`` (``symbol``, or ``symbol:window_size`` for signals) and a JSON ``value``; the
Kafka connector must be on the classpath for that format.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick import schemas
from candlewick.functions import timewin
from candlewick.sources import sinks

# The time at which an event happened, by kind.
EVENT_TIMES = {"ticks": "ts", "candles": "window_end", "signals": "ts", "trade_events": "created_at"}


def event_key(kind: str):
    """Message key of an event kind; composite keys are joined with ':' only at the sink."""
    cols = schemas.EVENT_KEYS[kind]
    return F.concat_ws(":", *[F.col(c).cast("string") for c in cols])


def read_events(spark: SparkSession, kind: str, source: str, format: str = "parquet",
                streaming: bool = False, options: Mapping[str, str] | None = None,
                keyed: bool = False) -> DataFrame:
    """Read events of ``kind`` from a path (files) or a topic (``format="kafka"``).

    ``keyed`` adds the ``event_id`` and ``event_key`` of a table that ``publish_events`` wrote."""
    schema = schemas.EVENTS[kind]
    if keyed:
        schema = T.StructType([*schema, T.StructField("event_id", T.LongType()), T.StructField("event_key", T.StringType())])
    reader = spark.readStream if streaming else spark.read
    opts = dict(options or {})
    if format == "kafka":
        opts.setdefault("subscribe", source)
        opts.setdefault("startingOffsets", "earliest")
        raw = reader.format("kafka").options(**opts).load()
        decoded = raw.select(F.from_json(F.col("value").cast("string"), schema).alias("e"))
        return decoded.select("e.*")
    # Parts of a stored table would come along as columns.
    return reader.schema(schema).format(format).options(**opts).load(source).select(*schema.names)


def write_events(df: DataFrame, kind: str, sink: str, format: str = "parquet",
                 checkpoint: str | None = None, partition_by: Sequence[str] = (),
                 options: Mapping[str, str] | None = None):
    """Append events to a path or topic.  Streaming frames need ``checkpoint``; the call
    then returns the started query."""
    opts = dict(options or {})
    if format == "kafka":
        out = df.select(event_key(kind).alias("key"),
                        F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("value"))
        opts.setdefault("topic", sink)
    else:
        out = df
    if df.isStreaming:
        if checkpoint is None:
            raise ValueError("a streaming sink needs a checkpoint location")
        w = out.writeStream.format(format).option("checkpointLocation", checkpoint).options(**opts)
        if partition_by:
            w = w.partitionBy(*partition_by)
        return w.start() if format == "kafka" else w.start(sink)
    w = out.write.mode("append").format(format).options(**opts)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if format == "kafka":
        w.save()
    else:
        w.save(sink)
    return None


def publish_events(df: DataFrame, kind: str, path: str, id_col: str) -> None:
    """Append events of ``kind`` to the event table at ``path``, each ``id_col`` once however often this runs.

    Rows have the contract's fields, times cut to the millisecond, the id as ``event_id`` and the
    ``event_key``, and are stored by the UTC day of the event."""
    fields = [F.date_trunc("millisecond", f.name).alias(f.name) if isinstance(f.dataType, T.TimestampType)
              else F.col(f.name).cast(f.dataType) for f in schemas.EVENTS[kind]]
    rows = df.select(*fields, F.col(id_col).alias("event_id"), event_key(kind).alias("event_key"),
                     timewin.utc_date(EVENT_TIMES[kind]).cast("string").alias("day"))
    sinks.append_new(rows, path, ["event_id"], partition_by=["day"])
