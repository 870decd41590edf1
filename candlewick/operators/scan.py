"""Ordered scans that stay parallel when one key holds most of the rows.

Running totals, running maxima and "previous / next row of the same group" are window
functions over an ordered group.  A plain ``Window.partitionBy(key).orderBy(order)`` sorts a
whole group in one task, and an unpartitioned window sorts the whole table in one task.  Here
the order column is cut into ranges ("buckets") of about ``rows_per_bucket`` rows:

1. each ``(key, bucket)`` is scanned on its own, in parallel, with an ordinary window;
2. a small table of per-bucket totals (one row per key and bucket) carries what earlier
   buckets contribute, using a window over buckets only;
3. the two are joined back on ``(key, bucket)``; the row side is already partitioned that way,
   and adaptive execution broadcasts the bucket table when its measured size is small.

The bucket width comes from one aggregate over the order column (min, max and count), so a
bucket holds about ``rows_per_bucket`` rows when order values are spread evenly, which is what
arrival ordinals and timestamps are.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 1 << 20

BUCKET = "_scan_bucket"


def with_buckets(df: DataFrame, order_col: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``_scan_bucket``, a non-decreasing function of ``order_col``.

    Rows that have it already keep it: scans in one order can share their buckets, and with them the
    shuffle."""
    if BUCKET in df.columns:
        return df
    o = F.col(order_col)
    stats = df.agg(
        F.struct(
            F.min(o).alias("lo"),
            F.greatest(
                F.lit(1.0),
                (F.max(o) - F.min(o) + 1).cast("double")
                * F.lit(float(rows_per_bucket))
                / F.greatest(F.count(o), F.lit(1)).cast("double"),
            ).alias("width"),
        )
    ).scalar()
    return df.withColumn(BUCKET, F.floor((o - stats["lo"]).cast("double") / stats["width"]))


def _combine(agg: str, before: Column, inside: Column) -> Column:
    if agg == "sum":
        return F.coalesce(before, F.lit(0)) + F.coalesce(inside, F.lit(0))
    if agg == "max":
        return F.greatest(before, inside)
    if agg == "min":
        return F.least(before, inside)
    raise ValueError(f"unsupported running aggregate {agg!r}")


def _agg(agg: str, c: Column) -> Column:
    return {"sum": F.sum, "max": F.max, "min": F.min}[agg](c)


def running(
    df: DataFrame,
    order_col: str,
    outputs: Mapping[str, tuple[str, str]],
    keys: Iterable[str] = (),
    inclusive: bool = True,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Running aggregates in ``order_col`` order within ``keys``.

    ``outputs`` maps a new column name to ``(aggregate, input column)`` with aggregate one of
    ``sum``, ``max`` or ``min``.  With ``inclusive=False`` a row sees only strictly earlier
    rows (order values are assumed unique within a key).  An empty prefix gives 0 for sums
    and null otherwise.
    """
    keys = list(keys)
    b = with_buckets(df, order_col, rows_per_bucket)

    totals = b.groupBy(*keys, BUCKET).agg(
        *[_agg(a, F.col(c)).alias(f"_tot_{name}") for name, (a, c) in outputs.items()]
    )
    over_buckets = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *keys, BUCKET,
        *[_agg(a, F.col(f"_tot_{name}")).over(over_buckets).alias(f"_before_{name}")
          for name, (a, _) in outputs.items()],
    )

    end = Window.currentRow if inclusive else -1
    inside = Window.partitionBy(*keys, BUCKET).orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, end
    )
    scanned = b.select(
        "*", *[_agg(a, F.col(c)).over(inside).alias(f"_in_{name}")
               for name, (a, c) in outputs.items()]
    )
    joined = scanned.join(offsets, on=[*keys, BUCKET], how="left")
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[_combine(a, F.col(f"_before_{name}"), F.col(f"_in_{name}")).alias(name)
          for name, (a, _) in outputs.items()],
    )
    return out


def neighbors(
    df: DataFrame,
    keys: Iterable[str],
    order_col: str,
    fields: Iterable[str],
    prev_name: str = "prev",
    next_name: str = "next",
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Attach the previous and next row of the same ``keys`` group in ``order_col`` order.

    ``prev_name`` and ``next_name`` are structs of ``order_col`` and ``fields`` (null at the
    ends of a group).  This is ``lag`` / ``lead`` over ``partitionBy(keys)``, computed without
    putting a whole group in one task.
    """
    keys = list(keys)
    fields = [order_col, *[f for f in fields if f != order_col]]
    b = with_buckets(df, order_col, rows_per_bucket)
    row = F.struct(*[F.col(f) for f in fields])
    inside = Window.partitionBy(*keys, BUCKET).orderBy(order_col)
    scanned = b.select(
        "*",
        F.lag(row).over(inside).alias("_prev_in"),
        F.lead(row).over(inside).alias("_next_in"),
    )
    # Each (keys, bucket) has exactly one first row (no predecessor inside the bucket) and one
    # last row (no successor).  Ordering those small tables by bucket links every bucket to
    # the last row of the bucket before it and the first row of the bucket after it.
    over_buckets = Window.partitionBy(*keys).orderBy(BUCKET)
    lasts = scanned.filter(F.col("_next_in").isNull()).select(
        *keys, BUCKET, F.lag(row).over(over_buckets).alias("_prev_bucket"))
    firsts = scanned.filter(F.col("_prev_in").isNull()).select(
        *keys, BUCKET, F.lead(row).over(over_buckets).alias("_next_bucket"))
    joined = (scanned.join(lasts, on=[*keys, BUCKET], how="left")
              .join(firsts, on=[*keys, BUCKET], how="left"))
    return joined.select(
        *[F.col(c) for c in df.columns],
        F.coalesce("_prev_in", "_prev_bucket").alias(prev_name),
        F.coalesce("_next_in", "_next_bucket").alias(next_name),
    )
