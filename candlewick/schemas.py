"""Declared schemas: the landed tables and the event contracts.

Every read declares its schema; nothing is inferred.  Landed tables keep the column names they
were landed with; event tables use the snake_case names of the event contracts.
"""

from __future__ import annotations

from pyspark.sql import types as T

_ts = T.TimestampType()
_d = T.DoubleType()
_s = T.StringType()
_l = T.LongType()
_i = T.IntegerType()
MONEY = T.DecimalType(18, 2)


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Landed tables ---------------------------------------------------------------------------

INSTRUMENTS = _struct(
    ("symbol", _s), ("display_name", _s), ("asset_class", _s), ("exchange", _s),
    ("currency", _s), ("tick_size", _d), ("subscribed", T.BooleanType()), ("added_at", _ts),
)
TICK_RECORDS = _struct(
    ("seq", _l), ("topic_partition", _i), ("record_ts", _ts), ("symbol", _s),
    ("price", _d), ("volume", _d), ("ts", _ts),
)
FEED_FRAMES = _struct(("frame_seq", _l), ("received_at", _ts), ("value", _s))
BARS = _struct(
    ("bar_seq", _l), ("record_ts", _ts), ("symbol", _s), ("window_size", _s),
    ("window_start", _ts), ("window_end", _ts), ("open", _d), ("high", _d), ("low", _d),
    ("close", _d), ("volume", _d),
)
SIGNAL_RECORDS = _struct(
    ("seq", _l), ("record_ts", _ts), ("symbol", _s), ("window_size", _s), ("signal_type", _s),
    ("execute_price", _d), ("sma_short", _d), ("sma_long", _d), ("ts", _ts),
)
TRADE_LEDGER = _struct(
    ("id", _l), ("symbol", _s), ("quantity", _i), ("open_price", T.DecimalType(10, 2)),
    ("close_price", T.DecimalType(10, 2)), ("pnl", T.DecimalType(10, 2)), ("status", _s),
    ("created_at", _ts),
)
OUTBOX_ROWS = _struct(
    ("id", _l), ("event_type", _s), ("payload", _s), ("published", T.BooleanType()),
    ("created_at", _ts),
)
RELAY_ACKS = _struct(
    ("outbox_id", _l), ("acked_at", _ts), ("topic_partition", _i), ("record_offset", _l),
)

LANDED = {
    "instruments": INSTRUMENTS,
    "tick_records": TICK_RECORDS,
    "feed_frames": FEED_FRAMES,
    "bars": BARS,
    "signal_records": SIGNAL_RECORDS,
    "trade_ledger": TRADE_LEDGER,
    "outbox_rows": OUTBOX_ROWS,
    "relay_acks": RELAY_ACKS,
}

# Event contracts -------------------------------------------------------------------------

TICKS = _struct(("symbol", _s), ("price", _d), ("volume", _d), ("ts", _ts), ("seq", _l))
CANDLES = _struct(
    ("symbol", _s), ("window_size", _s), ("window_start", _ts), ("window_end", _ts),
    ("open", _d), ("high", _d), ("low", _d), ("close", _d), ("volume", _d),
)
SIGNALS = _struct(
    ("symbol", _s), ("window_size", _s), ("signal_type", _s), ("execute_price", _d),
    ("sma_short", _d), ("sma_long", _d), ("ts", _ts),
)
TRADES = _struct(
    ("symbol", _s), ("id", _l), ("quantity", _i), ("open_price", MONEY), ("close_price", MONEY),
    ("pnl", MONEY), ("status", _s), ("created_at", _ts), ("closed_at", _ts),
)
CHANGES = _struct(
    ("symbol", _s), ("trade_id", _l), ("id", _l), ("event_type", _s), ("payload", _s),
    ("published", T.BooleanType()), ("created_at", _ts),
)
TRADE_EVENTS = _struct(
    ("id", _l), ("symbol", _s), ("quantity", _i), ("open_price", _d), ("close_price", _d),
    ("pnl", _d), ("status", _s), ("created_at", _ts),
)
ALERTS = _struct(
    ("outbox_id", _l), ("trade_id", _l), ("sender", _s), ("recipient", _s), ("subject", _s),
    ("body", _s),
)

EVENTS = {
    "ticks": TICKS,
    "candles": CANDLES,
    "signals": SIGNALS,
    "trades": TRADES,
    "changes": CHANGES,
    "trade_events": TRADE_EVENTS,
    "alerts": ALERTS,
}

# Fields each event contract requires to be non-null, in the order they are checked.
REQUIRED_FIELDS = {
    "ticks": ("symbol", "price", "volume", "ts"),
    "candles": ("symbol", "open", "high", "low", "close", "volume", "window_start",
                "window_end", "window_size"),
    "signals": ("symbol", "window_size", "signal_type", "execute_price", "sma_short",
                "sma_long", "ts"),
}

# Kafka-style message keys of each event kind: ticks and candles are keyed by symbol, signals
# by symbol and window size joined with ':'.
EVENT_KEYS = {
    "ticks": ("symbol",),
    "candles": ("symbol",),
    "signals": ("symbol", "window_size"),
    "trades": ("symbol",),
    "changes": ("symbol",),
    "trade_events": ("symbol",),
    "alerts": ("trade_id",),
}
