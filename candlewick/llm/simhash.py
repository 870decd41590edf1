"""Document fingerprints: SimHash, and a search for all fingerprints within a Hamming radius.

Every term of a text votes with its weight on each of 64 bits, for or against by the bits of
its hash.  Terms are pairs of neighbouring words, and in short texts also runs of four
characters; a term's weight is the logarithm of its count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.hashing import distinct, mixed, shingle_hashes, slices, word_hashes
from candlewick.llm.store import saved, text_of, without

SHORT = 128  # words; the characters' say fades out towards this length
BITS = 64
_CHUNK = 1 << 15


def fingerprint(texts: pa.Array) -> np.ndarray:
    """64-bit fingerprints; a text without words has the fingerprint 0."""
    words, bounds = word_hashes(texts)
    length = np.diff(bounds)
    votes = _votes(*shingle_hashes(words, bounds, 2))
    short = np.flatnonzero((length < SHORT) & (length > 0))
    if len(short):
        chars = [np.frombuffer(t.encode("utf-32-le"), np.uint32)
                 for t in texts.take(pa.array(short)).to_pylist()]
        ends = np.concatenate([[0], np.cumsum([len(c) for c in chars])])
        runs = shingle_hashes(mixed(np.concatenate(chars)), ends, 4)
        votes[short] += _votes(*runs) * (1 - length[short, None] / SHORT)
    return np.packbits(votes > 0, axis=1).view(">u8").astype(np.uint64).ravel()


def _votes(terms: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each text's sum over its terms, bit by bit."""
    values, count, starts = distinct(terms, bounds)
    weight = np.log2(1 + count).astype(np.float32)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(starts))
    votes = np.zeros((len(bounds) - 1, BITS), np.float32)
    for a in range(0, len(values), _CHUNK):
        signs = np.unpackbits(values[a:a + _CHUNK].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ballots = (signs.astype(np.float32) * 2 - 1) * weight[a:a + _CHUNK, None]
        owner = text[a:a + _CHUNK]
        at = np.flatnonzero(np.diff(owner, prepend=-1))
        votes[owner[at]] += np.add.reduceat(ballots, at, axis=0)
    return votes


def add_fingerprints(docs: DataFrame, text_cols: Sequence[str] = ("text",),
                     names: Sequence[str] = ("fingerprint",)) -> DataFrame:
    """``docs`` with each text column replaced by its fingerprint, a column of 16 hex digits.

    Null counts as empty.  Equal texts have equal fingerprints.  Other columns stay; one named
    like a result column is replaced."""
    others = [c for c in docs.columns if c not in text_cols and c not in names]
    shape = docs.select(*others).schema
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in shape),
                        *(f"`{n}` string" for n in names)])
    width = len(others)

    def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, width):
            prints = [pa.array([f"{v:016x}" for v in fingerprint(batch.column(width + k)).tolist()])
                      for k in range(len(names))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:width], *prints], [*others, *names])

    return docs.select(*others, *[text_of(c).alias(f"_text{k}") for k, c in enumerate(text_cols)]
                       ).mapInArrow(computed, schema)


def _bits(hex_col: Column) -> Column:
    """Sixteen hex digits as a signed 64-bit number."""
    return F.conv(hex_col, 16, -10).cast("long")


def distance(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return F.bit_count(_bits(a).bitwiseXOR(_bits(b)))


def likeness(a: Column, b: Column) -> Column:
    """Share of bits in which two fingerprints agree, from 0 to 1."""
    return 1 - distance(a, b) / F.lit(float(BITS))


def near_fingerprints(queries: DataFrame, prints: DataFrame, radius: int = 3, blocks: int = 6,
                      name: str = "fingerprint") -> DataFrame:
    """All fingerprints of ``prints`` within ``radius`` bits of one in ``queries``.

    The bits are cut into ``blocks``; with ``radius`` of them left out, two fingerprints in
    reach agree on the rest for at least one choice.  Each choice is a table keyed by those
    bits.  Returns each pair of different values once, as ``query``, ``found`` and
    ``distance``; equal fingerprints are one value.
    """
    cuts = [round(k * BITS / blocks) for k in range(blocks + 1)]
    masks = []
    for kept in combinations(range(blocks), blocks - radius):
        mask = sum((1 << cuts[k + 1]) - (1 << cuts[k]) for k in kept)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    tables = F.array(*[F.lit(m) for m in masks])

    def keyed(df: DataFrame, column: str) -> DataFrame:
        rows = df.select(F.col(name).alias(column)).distinct()
        return rows.select(column, F.posexplode(tables).alias("_table", "_mask")).select(
            column, "_table", _bits(F.col(column)).bitwiseAND(F.col("_mask")).alias("_key"))

    apart = distance(F.col("query"), F.col("found"))
    # A pair met in several tables is given by the first of them.
    differ = _bits(F.col("query")).bitwiseXOR(_bits(F.col("found")))
    first = F.array_position(F.transform(tables, lambda m: differ.bitwiseAND(m) == 0), True) - 1
    return (keyed(queries, "query").join(keyed(prints, "found"), ["_table", "_key"])
            .where((F.col("query") != F.col("found")) & (apart <= radius) & (F.col("_table") == first))
            .select("query", "found", apart.alias("distance")))


def neighbours(queries: DataFrame, prints: DataFrame, id_col: str = "doc_id", radius: int = 3,
               name: str = "fingerprint") -> DataFrame:
    """``queries`` with ``near_ids``: the least id of every other fingerprint of ``prints`` within ``radius`` bits,
    in ascending order.  Rows with an equal fingerprint are no neighbours but copies.

    Queries with equal fingerprints are one search.  An input column ``near_ids`` is replaced."""
    wanted = saved(queries.select(name).distinct(), "fingerprint-queries")
    named = prints.groupBy(F.col(name).alias("found")).agg(F.min(id_col).alias("id"))
    near = (near_fingerprints(wanted, prints, radius, name=name).join(named, "found").groupBy(F.col("query").alias(name))
            .agg(F.array_sort(F.collect_list("id")).alias("near_ids")))
    none = F.array().cast(near.schema["near_ids"].dataType)
    own = without(queries, "near_ids")
    return own.join(near, name, "left").select(*[own[c] for c in own.columns], F.coalesce("near_ids", none).alias("near_ids"))
