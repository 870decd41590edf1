"""Epoch-aligned tumbling windows on microsecond timestamps.

Window labels are the short durations the feed uses (``1m``, ``5m``, ``1h``); a window is the
half-open interval ``[start, start + size)`` with ``start`` a multiple of the size since the
epoch.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS = {"ms": 1_000, "s": 1_000_000, "m": 60_000_000, "h": 3_600_000_000,
          "d": 86_400_000_000}


def size_micros(label: str) -> int:
    """Length of a window label such as ``1m`` or ``90s`` in microseconds."""
    m = re.fullmatch(r"\s*(\d+)\s*(ms|s|m|h|d)\s*", label)
    if not m:
        raise ValueError(f"unknown window size {label!r}")
    return int(m.group(1)) * _UNITS[m.group(2)]


def spark_interval(label: str) -> str:
    """The label as a Spark interval string, e.g. ``5m`` -> ``300 seconds``."""
    return f"{size_micros(label) // 1_000_000} seconds"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def start_micros(ts, size_us) -> Column:
    us = F.unix_micros(_col(ts))
    size = size_us if isinstance(size_us, Column) else F.lit(size_us)
    return us - F.pmod(us, size)


def window_start(ts, label_or_micros) -> Column:
    size = label_or_micros if not isinstance(label_or_micros, str) else size_micros(label_or_micros)
    return F.timestamp_micros(start_micros(ts, size))


def window_end(ts, label_or_micros) -> Column:
    size = label_or_micros if not isinstance(label_or_micros, str) else size_micros(label_or_micros)
    size_c = size if isinstance(size, Column) else F.lit(size)
    return F.timestamp_micros(start_micros(ts, size) + size_c)


def sizes_array(sizes) -> Column:
    """An array of ``(window_size, size_us, size_rank)`` structs to explode, one per size."""
    ordered = sorted(sizes, key=size_micros)
    return F.array(*[
        F.struct(F.lit(s).alias("window_size"), F.lit(size_micros(s)).alias("size_us"),
                 F.lit(ordered.index(s)).alias("size_rank"))
        for s in sizes
    ])


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_iso(ts) -> Column:
    """ISO-8601 UTC text with microseconds, e.g. ``2026-03-02T06:51:22.582158Z``."""
    shifted = F.to_utc_timestamp(_col(ts), F.current_timezone())
    return F.date_format(shifted, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def instant(text: str) -> Column:
    """A timestamp literal; text without a zone is read as UTC."""
    has_zone = re.search(r"(Z|[+-]\d{2}:?\d{2}|UTC)$", text.strip())
    return F.lit(text if has_zone else text.strip() + "Z").cast("timestamp")
