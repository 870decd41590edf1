"""Exact duplicates by distributed most-significant-digit radix partitioning.

A text is read as a string of digits: its length in bytes, then its bytes.  Each level splits
every group of documents by the next run of digits; a group is finished when one document is
left in it or its texts have ended.  Equality follows from the bytes alone, without a digest.
Runs grow sixteenfold from level to level, so the number of levels is the logarithm of the
longest text, and from the second level on only documents that still share all their bytes so
far with another one are read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.store import saved, text_of, without

FIRST_RUN = 32
GROWTH = 16


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``keep_id``, ``group_size`` and ``kept``.

    Of rows with equal texts (null counts as empty) the one with the largest id is kept; of
    rows that also share that id, exactly one.  A null id is smaller than any other.  Input
    columns named like a result column are replaced.  An empty table gives no rows.

    Groups are counted by partial aggregates and joined back, so a group holding much of the
    table is never gathered in one task.
    """
    result = ("keep_id", "group_size", "kept")
    columns = [c for c in docs.columns if c.lower() not in result]
    own = without(docs, *result).withColumns({
        "_radix_bytes": F.octet_length(text_of(text_col)).cast("long"),
        "_radix_run": _run(text_col, 0, FIRST_RUN)})
    keys = ["_radix_bytes", "_radix_run"]
    shared = saved(own.groupBy(*keys).count().where("count > 1")
                   .select(*keys, F.monotonically_increasing_id().alias("_radix_group")),
                   "radix-groups")
    # Texts are dealt out by their first digits at every size; the groups are the hashed side.
    shared = shared.hint("shuffle_hash")
    alone = own.join(shared, keys, "left_anti").select(
        *columns, F.col(id_col).alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"))
    active = saved(own.join(shared, keys).drop("_radix_run")
                   .withColumn("_radix_row", F.monotonically_increasing_id()), "radix-level")

    finished, start, end = [alone], FIRST_RUN, FIRST_RUN * GROWTH
    while not active.isEmpty():
        level = _split(active, id_col, text_col, start, end)
        done = F.col("_radix_size").isNull() | (F.col("_radix_bytes") <= end)
        single = F.col("_radix_size").isNull()
        finished.append(level.where(done).select(
            *columns, F.when(single, F.col(id_col)).otherwise(F.col("_radix_keep")).alias("keep_id"),
            F.coalesce("_radix_size", F.lit(1)).alias("group_size"),
            (single | (F.col("_radix_row") == F.col("_radix_keeper"))).alias("kept")))
        active = level.where(~done).drop("_radix_size", "_radix_keep", "_radix_keeper")
        start, end = end, end * GROWTH
    return reduce(DataFrame.unionByName, finished)


def _run(text_col: str, start: int, end: int):
    return F.substring(text_of(text_col).cast("binary"), start + 1, end - start)


def _split(active: DataFrame, id_col: str, text_col: str, start: int, end: int) -> DataFrame:
    """``active`` with its groups split by the bytes from ``start`` to ``end``."""
    runs = active.withColumn("_radix_run", _run(text_col, start, end))
    keys = ["_radix_group", "_radix_run"]
    groups = saved(
        runs.groupBy(*keys).agg(
            F.count("*").alias("_radix_size"), F.max(id_col).alias("_radix_keep"),
            F.coalesce(F.max_by("_radix_row", id_col), F.max("_radix_row")).alias("_radix_keeper"))
        .where("_radix_size > 1").withColumn("_radix_next", F.monotonically_increasing_id()),
        "radix-groups")
    return saved(runs.join(groups, keys, "left").drop(*keys)
                 .withColumnRenamed("_radix_next", "_radix_group"), "radix-level")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``mark_copies`` keeps, with their own columns only."""
    marks = ("keep_id", "group_size", "kept")
    return without(mark_copies(docs, id_col, text_col).where("kept"), *marks)
