"""candlewick: market-data analytics on Spark.

Raw trade feeds become typed ticks, OHLCV candles at several resolutions, moving averages
and crossover signals, LIFO-matched lots with realized profit and loss, a change feed of the
lot ledger and rendered trade alerts.  Every step is a ``DataFrame -> DataFrame`` operator
(``candlewick.operators``) with Structured Streaming counterparts (``candlewick.streaming``);
``candlewick.plans`` composes them into the jobs a data team runs over landed tables.
"""

__version__ = "0.1.0"
