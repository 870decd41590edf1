"""Bulk export and import of events as Avro files under the event contracts' field names.

Field names follow the contracts (camelCase, times as ``timestamp-millis``); ticks also carry
their arrival ordinal ``seq`` so a round trip keeps the key.  Spark's built-in Avro file
format is addressed by its class name, which works wherever the Avro module is on the
classpath even when the short name ``avro`` is not registered.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

_MILLIS = {"type": "long", "logicalType": "timestamp-millis"}

# Contract field names per event kind: (avro field, our column, avro type).
AVRO_FIELDS = {
    "ticks": [("symbol", "symbol", "string"), ("price", "price", "double"),
              ("volume", "volume", "double"), ("timestamp", "ts", _MILLIS),
              ("seq", "seq", "long")],
    "candles": [("symbol", "symbol", "string"), ("open", "open", "double"),
                ("high", "high", "double"), ("low", "low", "double"),
                ("close", "close", "double"), ("volume", "volume", "double"),
                ("windowStart", "window_start", _MILLIS), ("windowEnd", "window_end", _MILLIS),
                ("windowSize", "window_size", "string")],
    "signals": [("symbol", "symbol", "string"), ("windowSize", "window_size", "string"),
                ("signalType", "signal_type", "string"),
                ("executePrice", "execute_price", "double"),
                ("smaShort", "sma_short", "double"), ("smaLong", "sma_long", "double"),
                ("timestamp", "ts", _MILLIS)],
    "trade_events": [("id", "id", "long"), ("symbol", "symbol", "string"),
                     ("quantity", "quantity", "int"), ("openPrice", "open_price", "double"),
                     ("closePrice", "close_price", ["null", "double"]),
                     ("pnl", "pnl", ["null", "double"]), ("status", "status", "string"),
                     ("createdAt", "created_at", _MILLIS)],
}

_RECORD_NAMES = {"ticks": "TickEvent", "candles": "CandleEvent", "signals": "SignalEvent",
                 "trade_events": "TradeEvent"}


def avro_schema(kind: str) -> str:
    fields = []
    for name, _, typ in AVRO_FIELDS[kind]:
        f = {"name": name, "type": typ}
        if isinstance(typ, list) and "null" in typ:
            f["default"] = None
        fields.append(f)
    return json.dumps({"type": "record", "name": _RECORD_NAMES[kind],
                       "namespace": "candlewick.events", "fields": fields})


def write_avro(df: DataFrame, kind: str, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as Avro records of the ``kind`` contract; times are kept to the ms."""
    cols = [F.col(col).alias(name) for name, col, _ in AVRO_FIELDS[kind]]
    (df.select(*cols).write.format(AVRO_FORMAT).option("avroSchema", avro_schema(kind))
     .mode(mode).save(path))


def read_avro(spark: SparkSession, kind: str, path: str) -> DataFrame:
    """Read Avro records of the ``kind`` contract back under our column names."""
    raw = spark.read.format(AVRO_FORMAT).option("avroSchema", avro_schema(kind)).load(path)
    return raw.select(*[F.col(name).alias(col) for name, col, _ in AVRO_FIELDS[kind]])
