"""Compressing vectors to a few bytes: each part of a vector becomes the number of its nearest
codebook entry.

Codebooks are fitted over all vectors by rounds of assignment and averaging, in whole numbers, so
every run gives the same codes however rows are dealt out.  Space is cut into a coarse grid.  For
each cell met, a task remembers which entries can be nearest to a point of its box: those whose
least distance to the box is at most the smallest of the greatest distances.  Only these are
compared with the points in the cell, so the result is that of comparing all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.llm.hashing import mixed
from candlewick.llm.store import saved, without

# Scaled components are held within this, so that squared distances fit 64 bits.
LARGEST = 1 << 27
# Cells that a task remembers for one part before it starts anew; this bounds its memory.
REMEMBERED = 1 << 16
_POINTS = 1 << 14


class CellCache:
    """The entries of one part's codebook that can be nearest, by grid cell."""

    def __init__(self, codebook: np.ndarray, shift: int):
        self.codebook, self.shift = codebook, shift
        self.factors = mixed(np.arange(1, codebook.shape[1] + 1)) | np.uint64(1)
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.cells = np.zeros((0, self.codebook.shape[1]), np.int64)
        self.near = np.zeros((0, len(self.codebook)), bool)

    def _can_be_nearest(self, cells: np.ndarray) -> np.ndarray:
        low = (cells << self.shift)[:, None, :]
        high = low + (1 << self.shift) - 1
        least = np.maximum(np.maximum(low - self.codebook, self.codebook - high), 0)
        most = np.maximum(np.abs(self.codebook - low), np.abs(self.codebook - high))
        return (least * least).sum(2) <= (most * most).sum(2).min(1)[:, None]

    def _lookup(self, points: np.ndarray) -> np.ndarray:
        """Which entries to compare each point with."""
        cells = points >> self.shift
        hashed = (cells.astype(np.uint64) * self.factors).sum(1, dtype=np.uint64)
        keys, first, which = np.unique(hashed, return_index=True, return_inverse=True)
        new = ~np.isin(keys, self.keys, assume_unique=True)
        if new.any():
            if len(self.keys) > REMEMBERED:
                self._forget()
                new[:] = True
            met = cells[first[new]]
            at = np.searchsorted(self.keys, keys[new])
            self.near = np.insert(self.near, at, self._can_be_nearest(met), axis=0)
            self.cells = np.insert(self.cells, at, met, axis=0)
            self.keys = np.insert(self.keys, at, keys[new])
        place = np.searchsorted(self.keys, keys)[which]
        # A point whose cell only shares the hash of the remembered one is compared with all entries.
        return self.near[place] | (self.cells[place] != cells).any(1)[:, None]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry, the lower one of equals, and the squared distance."""
        near = self._lookup(points)
        best = np.full(len(points), np.iinfo(np.int64).max)
        entry = np.zeros(len(points), np.int64)
        for k in range(len(self.codebook)):
            rows = np.flatnonzero(near[:, k])
            away = points[rows] - self.codebook[k]
            distance = np.einsum("ij,ij->i", away, away)
            closer = distance < best[rows]
            best[rows[closer]], entry[rows[closer]] = distance[closer], k
        return entry, best


def _bounds(length: int, parts: int) -> list[tuple[int, int]]:
    cuts = [length * p // parts for p in range(parts + 1)]
    return list(zip(cuts, cuts[1:]))


def _points(batch: pa.RecordBatch, column: int, length: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for start in range(0, len(batch), _POINTS):
        piece = batch.slice(start, _POINTS)
        yield piece, piece.column(column).flatten().to_numpy().astype(np.int64).reshape(-1, length)


def _caches(codebooks: list[np.ndarray], shift: int | None) -> list[CellCache]:
    """One cache a part.  By default cells are about half as wide as the codebook's spread."""
    def fitting(book: np.ndarray) -> int:
        return int(book.std(0).mean() / 2).bit_length() if shift is None else shift

    return [CellCache(book, fitting(book)) for book in codebooks]


def scaled_vectors(vectors: DataFrame, vec_col: str, scale: int = 4096) -> DataFrame:
    """Rows with a usable vector: the other columns in the struct ``row``, and ``scaled``, the
    components times ``scale`` rounded down.

    Vectors that are null or empty, or hold null or non-finite components, are left out.
    Scaled components are held within 2^27 of zero."""
    x = F.col(vec_col)
    broken = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    whole = F.transform(x, lambda v: F.floor(F.greatest(F.least(
        v.cast("double") * scale, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))).cast("int"))
    others = [F.col(c) for c in vectors.columns if c.lower() != vec_col.lower()]
    return vectors.where(x.isNotNull() & (F.size(x) > 0) & ~broken).select(
        F.struct(*others).alias("row"), whole.alias("scaled"))


def fit_codebooks(scaled: DataFrame, first: list[list[int]], parts: int = 8, rounds: int = 6,
                  shift: int | None = None) -> list[np.ndarray]:
    """One codebook a part, whole numbers of shape (entries, width).

    They start as the parts of the vectors in ``first``.  In each round every part goes to its nearest
    entry, ties to the lower one, and entries become the mean of their parts, rounded down;
    entries without parts stay.  Only sums per task and entry leave the tasks."""
    start = np.array(first, np.int64)
    length = start.shape[1]
    bounds = _bounds(length, parts)
    codebooks = [start[:, a:b] for a, b in bounds]

    for _ in range(rounds):
        def totals(batches: Iterator[pa.RecordBatch], codebooks=codebooks) -> Iterator[pa.RecordBatch]:
            caches = _caches(codebooks, shift)
            sums, counts = np.zeros((len(start), length), np.int64), np.zeros((parts, len(start)), np.int64)
            for batch in batches:
                for _, points in _points(batch, 0, length):
                    for p, (a, b) in enumerate(bounds):
                        entry, _ = caches[p].nearest(points[:, a:b])
                        counts[p] += np.bincount(entry, minlength=len(start))
                        np.add.at(sums[:, a:b], entry, points[:, a:b])
            at = [(p, k, i) for p, (a, b) in enumerate(bounds) for k in range(len(start)) for i in range(a, b)
                  if counts[p, k]]
            if at:
                p, k, i = np.array(at).T
                yield pa.RecordBatch.from_arrays(
                    [pa.array(k), pa.array(i), pa.array(sums[k, i]), pa.array(counts[p, k])],
                    ["entry", "place", "total", "n"])

        exact = [F.sum(F.col(c).cast("decimal(20,0)")).alias(c) for c in ("total", "n")]
        found = (scaled.select("scaled").mapInArrow(totals, "entry long, place long, total long, n long")
                 .groupBy("entry", "place").agg(*exact).collect())
        joined = np.concatenate(codebooks, axis=1)
        for r in found:
            joined[r["entry"], r["place"]] = int(r["total"]) // int(r["n"])
        codebooks = [joined[:, a:b] for a, b in bounds]
    return codebooks


def encode(scaled: DataFrame, codebooks: list[np.ndarray], shift: int | None = None) -> DataFrame:
    """The columns of ``row`` with ``code``, two hex digits a part, and ``error``, the squared
    distance between the vector and its code.  Columns of the same names are replaced."""
    length = sum(book.shape[1] for book in codebooks)
    bounds = _bounds(length, len(codebooks))
    schema = T.StructType([scaled.schema["row"], T.StructField("code", T.StringType()),
                           T.StructField("error", T.LongType())])

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        caches = _caches(codebooks, shift)
        for batch in batches:
            for piece, points in _points(batch, 1, length):
                found = [cache.nearest(points[:, a:b]) for cache, (a, b) in zip(caches, bounds)]
                digits = np.stack([e for e, _ in found], 1).astype(np.uint8).tobytes().hex()
                width = 2 * len(bounds)
                codes = [digits[i:i + width] for i in range(0, len(digits), width)]
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), pa.array(codes, pa.string()), pa.array(sum(d for _, d in found))],
                    ["row", "code", "error"])

    out = scaled.select("row", "scaled").mapInArrow(coded, schema)
    rest = [c for c in scaled.schema["row"].dataType.names if c.lower() not in ("code", "error")]
    return out.select(*[F.col("row")[c].alias(c) for c in rest], "code", "error")


def codebooks_text(codebooks: list[np.ndarray]) -> str:
    """All components by part, entry and place, joined with commas."""
    return ",".join(str(x) for book in codebooks for x in book.ravel().tolist())


def compress(vectors: DataFrame, id_col: str = "vec_id", vec_col: str = "embedding", parts: int = 8,
             entries: int = 16, rounds: int = 6, scale: int = 4096) -> DataFrame:
    """``vectors`` without ``vec_col``, with ``code``, ``error`` and ``codebooks_sha256``.

    Codebooks start from the ``entries`` vectors with the smallest ``id_col`` (ties: the smaller
    vector), fewer if there are fewer; at most 256.  Rows without a usable vector are left out (see
    ``scaled_vectors``), as are vectors of another length than the first one's.  Repeated rows count each
    time.  A table without vectors gives no rows.  Input columns named like a result are replaced."""
    own = without(vectors, "code", "error", "codebooks_sha256")
    scaled = saved(scaled_vectors(own, vec_col, scale), "vector-parts")
    first = [r[0] for r in scaled.orderBy(F.col("row")[id_col], "scaled").limit(entries).select("scaled").collect()]
    length = len(first[0]) if first else parts
    scaled = scaled.where(F.size("scaled") == length)
    first = [v for v in first if len(v) == length] or [[0] * length]
    codebooks = fit_codebooks(scaled, first, parts, rounds)
    digest = hashlib.sha256(codebooks_text(codebooks).encode()).hexdigest()
    return encode(scaled, codebooks).withColumn("codebooks_sha256", F.lit(digest))


def with_group_error(codes: DataFrame, by: str, name: str = "group_error") -> DataFrame:
    """``codes`` with the error summed over all rows with the same ``by``; nulls are one group."""
    sums = codes.groupBy(F.col(by).alias("_by")).agg(F.sum("error").alias(name))
    return codes.join(sums, codes[by].eqNullSafe(sums["_by"]), "left").drop("_by")
