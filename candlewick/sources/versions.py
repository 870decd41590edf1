"""Tables of plain Parquet files that can be updated: a pointer names the files of the current version.

A table is cut into parts, such as days.  A change writes new files for the parts it touches, then a list of
all parts' folders as the next version; files of other parts stay as they are.  Until the list is there, and
after a stop on the way, readers see the version before.  Several tables change as one.  There is one
writer at a time.  Files of earlier versions are kept.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.sources import sinks

_LIST = "name string, part string, folder string"


class VersionedTables:
    """The tables under ``path``.  The column ``part`` says which part a row belongs to; its values are
    short texts of letters, digits and dashes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.version, self._parts = 0, []
        if sinks.table_exists(spark, f"{path}/versions"):
            lists = spark.read.schema(f"{_LIST}, version long").parquet(f"{path}/versions")
            self.version = lists.agg(F.max("version")).first()[0] or 0
            self._parts = [tuple(r) for r in lists.where(F.col("version") == self.version).drop("version").collect()]

    def read(self, name: str, schema: str, parts: Iterable[str] | None = None) -> DataFrame:
        """Table ``name`` in its current version, or only its ``parts``, with ``schema`` and ``part``."""
        wanted = None if parts is None else set(parts)
        folders: dict[str, list[str]] = {}
        for table, part, folder in self._parts:
            if table == name and (wanted is None or part in wanted):
                folders.setdefault(folder, []).append(part)
        whole = f"{schema}, part string"
        out = self.spark.createDataFrame([], whole)
        for folder, own in folders.items():
            # The partition filter keeps the scan to the folders of these parts.
            out = out.unionByName(self.spark.read.schema(whole).parquet(folder).where(F.col("part").isin(own)))
        return out

    def commit(self, replaced: Mapping[str, DataFrame], added: Mapping[str, DataFrame] = {}) -> None:
        """Make the rows of ``replaced`` the whole content of their parts, and add those of ``added``."""
        parts = list(self._parts)
        for name, rows in [*replaced.items(), *added.items()]:
            folder = f"{self.path}/{name}/{uuid.uuid4().hex}"
            rows.repartition("part").write.partitionBy("part").parquet(folder)
            written = sinks.read_written(rows, folder).select("part").distinct().collect()
            new = {(name, r["part"]) for r in written}
            if name in replaced:
                parts = [p for p in parts if p[:2] not in new]
            parts += [(*p, folder) for p in sorted(new)]
        (self.spark.createDataFrame(parts, _LIST).coalesce(1)
         .write.parquet(f"{self.path}/versions/version={self.version + 1}"))
        self.version, self._parts = self.version + 1, parts

    def upsert(self, name: str, rows: DataFrame, keys: Sequence[str], schema: str) -> bool:
        """Insert ``rows``, or overwrite those with equal ``keys``; whether that changed anything.

        ``rows`` has the columns of ``schema`` and ``part``, and each key once.  Only parts with a changed row
        are written anew, so the same rows again write nothing."""
        parts = [r["part"] for r in rows.select("part").distinct().collect()]
        stored = self.read(name, schema, parts)
        changed = rows.select(*stored.columns).subtract(stored).persist()
        try:
            touched = [r["part"] for r in changed.select("part").distinct().collect()]
            if touched:
                rest = stored.where(F.col("part").isin(touched)).join(changed, [*keys, "part"], "left_anti")
                self.commit({name: changed.unionByName(rest.select(*changed.columns))})
            return bool(touched)
        finally:
            changed.unpersist()
