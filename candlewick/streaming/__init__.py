"""Structured Streaming counterparts of the batch operators.

Stateless stages (frame parsing, relay, alerts) stream into checkpointed file sinks.  Stages
whose result depends on arrival order across the whole stream (closed candles, the lot
ledger, dedupe) run the batch operators on each micro-batch inside ``foreachBatch`` and carry
a small state table from batch to batch; every write is keyed by the micro-batch id, so a
batch replayed after a failure rewrites exactly what it wrote before.  Crossover signals keep
per-series state with ``applyInPandasWithState``.
"""
