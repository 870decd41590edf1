"""Micro-batches that readers see whole or not at all.

A stream that writes several tables and carries state from batch to batch keeps a log of commits
beside them.  The log's entry is written last, so a stop at any point leaves either a finished batch or one
that is written again.  Readers look at committed batches only, and the log itself can be read as a
stream: the next stage of a chain learns from it which batches are new.

A stream's checkpoint and its output belong together; start a stream without its checkpoint in a new
folder.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.sources import sinks
from candlewick.streaming import common

# ``upto`` is the last batch taken from the stage before, in a chain.
COMMIT = "batch long, upto long"


class CommitLog:
    """The commits of the stream that writes to ``out``."""

    def __init__(self, spark: SparkSession, out: str):
        self.spark, self.out = spark, out
        self.batch, self.upto = last_commit(spark, out)
        self._states: list[str] = []  # of the last commit, if this run made it
        self._steps: list[str] = []  # of the batch in work

    def state(self, name: str) -> DataFrame | None:
        """The state table that the last commit left, if there was one."""
        return None if self.batch < 0 else self.spark.read.parquet(self._state_path(name, self.batch))

    def _state_path(self, name: str, batch: int) -> str:
        return f"{self.out}/state/{name}/batch={batch}"

    def step(self, name: str, rows: DataFrame, batch: int) -> DataFrame:
        """``rows`` as a table of their own until the batch is committed, for what several results are made from."""
        sinks.write_state(rows, f"{self.out}/steps/{name}", batch)
        self._steps.append(f"{self.out}/steps/{name}/batch={batch}")
        return self.spark.read.schema(rows.schema).parquet(self._steps[-1])

    def commit(self, batch: int, tables: Mapping[str, DataFrame], states: Mapping[str, DataFrame] = {},
               upto: int = -1) -> None:
        """Write a batch's rows and its state, then the entry that makes them count.

        States of the commit before are removed if this run made them; those of earlier runs
        stay, one a run."""
        for name, rows in tables.items():
            sinks.write_batch(rows, f"{self.out}/{name}", batch)
        for name, rows in states.items():
            sinks.write_state(rows, f"{self.out}/state/{name}", batch)
        self._enter(batch, upto)
        outdated, self._steps = self._states + self._steps, []
        self._states = [self._state_path(name, batch) for name in states]
        for path in outdated:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)

    def _enter(self, batch: int, upto: int) -> None:
        (self.spark.createDataFrame([(batch, upto)], COMMIT).coalesce(1)
         .write.mode("append").parquet(f"{self.out}/commits"))
        self.batch, self.upto = batch, upto


def last_commit(spark: SparkSession, out: str) -> tuple[int, int]:
    """Number of the last committed batch and how far it had read; -1 and -1 before the first."""
    if not sinks.table_exists(spark, f"{out}/commits"):
        return -1, -1
    log = spark.read.schema(COMMIT).parquet(f"{out}/commits")
    last = log.agg(F.max(F.struct("batch", "upto"))).first()[0]
    return (-1, -1) if last is None else (last["batch"], last["upto"])


def read_committed(spark: SparkSession, out: str, name: str, schema: str | None = None,
                   after: int = -1, upto: int | None = None) -> DataFrame:
    """Rows of table ``name`` from committed batches, those after ``after`` and up to ``upto`` if given.

    Unless ``schema`` declares the columns, some batch must have had rows."""
    last = last_commit(spark, out)[0] if upto is None else upto
    reader = spark.read if schema is None else spark.read.schema(f"{schema}, batch long")
    return reader.parquet(f"{out}/{name}").where(F.col("batch").cast("long").between(after + 1, last)).drop("batch")


def run_committed(frame: DataFrame, out: str, checkpoint: str, step: Callable[[DataFrame, int, CommitLog], None],
                  trigger: str | None = None):
    """Run ``step(rows, batch, log)`` on every micro-batch of ``frame`` that is not committed yet."""
    log = CommitLog(frame.sparkSession, out)

    def once(rows: DataFrame, batch: int) -> None:
        # A batch may come again when the stop came between its commit and the checkpoint.
        if batch > log.batch:
            step(rows, batch, log)

    return common.run(frame.writeStream.option("checkpointLocation", checkpoint).foreachBatch(once), trigger)


def run_after(spark: SparkSession, source: str, table: str, schema: str, out: str, checkpoint: str,
              step: Callable[[DataFrame, int, CommitLog, int], None], trigger: str | None = None):
    """Run ``step(rows, batch, log, upto)`` on what another stream commits to ``table`` under ``source``.

    Its commits are taken in order, each once, whatever order their files are found in.  The
    other stream may still be running; it must have started a first time."""
    def follow(entries: DataFrame, batch: int, log: CommitLog) -> None:
        upto = entries.agg(F.greatest(F.max("batch"), F.lit(log.upto))).first()[0]
        step(read_committed(spark, source, table, schema, log.upto, upto), batch, log, upto)

    entries = spark.readStream.schema(COMMIT).parquet(f"{source}/commits")
    return run_committed(entries, out, checkpoint, follow, trigger)
