"""Exact money arithmetic.

Doubles are read at their shortest decimal form (Spark casts a double to decimal through its
shortest round-trip text, so 1.005 stays 1.005) and rounded half-up, as a ledger stored in
``DECIMAL`` columns does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Prices are compared and summed exactly at 20 decimal places, up to 10^14; sums of up to 100
# of them may be multiplied by one digit.
PRICE = T.DecimalType(34, 20)
PRICE_SUM = T.DecimalType(36, 20)
MONEY = T.DecimalType(18, 2)
# Amounts are multiplied by quantities exactly: small ones with many decimals, others with fewer, which
# is all that a double holds at their size.
_SMALL, _LARGE, _EDGE = T.DecimalType(28, 22), T.DecimalType(29, 12), 1e6


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c) -> Column:
    """A double (or decimal) as an exact decimal at its shortest decimal form."""
    return _col(c).cast(PRICE)


def money(c) -> Column:
    """Round half-up to cents, as ``DECIMAL(18,2)``; null stays null."""
    return F.round(_col(c).cast(T.DecimalType(38, 20)), 2).cast(MONEY)


def times(price, quantity) -> Column:
    """``round_half_up(price * quantity, 2)`` on the price's shortest decimal form."""
    return realized(price, F.lit(0), quantity)


def realized(close, open_money, quantity) -> Column:
    """``round_half_up((close - open) * quantity, 2)`` on the unrounded close."""
    close, opened, count = _col(close), _col(open_money), _col(quantity).cast(T.DecimalType(8, 0))

    def gain(kind: T.DecimalType) -> Column:
        # Where it is too large for the small kind, the other branch counts.
        a, b = (c.try_cast(kind) if kind is _SMALL else c.cast(kind) for c in (close, opened))
        return F.round((a - b).cast(kind) * count, 2).cast(MONEY)

    small = (F.abs(close) < _EDGE) & (F.abs(opened) < _EDGE)
    return F.when(small, gain(_SMALL)).otherwise(gain(_LARGE))
