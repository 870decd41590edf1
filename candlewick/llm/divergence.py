"""Auditing how the sources of a corpus differ in what they say.

For every language, word rates of each source are compared with those of the language's other sources and
of the language as a whole.  Words are counted by 64-bit digests: only these fixed-width keys are
shuffled, whatever the words' lengths.  The least and greatest word behind each kept digest show where
different words share one; such digests are counted again word by word.  Words themselves are joined back
for the results only.  All arithmetic is exact, in whole parts of a billion.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.hashing import slices
from candlewick.llm.store import saved, text_of

COUNTS = "lang string, source string, digest long, term string, count long, docs long"
# Rows of counts that a task holds before it adds them up, and passes them on if they stay many.
HELD = 1 << 20
_CELLS = 1 << 20

# ASCII letters in lower case and all bytes above ASCII stay; other bytes part terms.
_LETTERS = np.full(256, ord(" "), np.uint8)
_LETTERS[0x80:] = np.arange(0x80, 0x100)
_LETTERS[ord("a"):ord("z") + 1] = _LETTERS[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The different terms of all texts, the number of each term in order, and the text it is in."""
    texts = texts.cast(pa.large_string())
    _, offsets, content = texts.buffers()
    plain = _LETTERS[np.frombuffer(content, np.uint8)] if content else np.zeros(0, np.uint8)
    spaced = pa.LargeStringArray.from_buffers(len(texts), offsets, pa.py_buffer(plain), offset=texts.offset)
    terms = pc.ascii_split_whitespace(spaced)
    bounds = terms.offsets.to_numpy()
    coded = terms.values.slice(bounds[0], bounds[-1] - bounds[0]).dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    # Texts that begin or end with other characters have an empty term there.
    full = (pc.binary_length(coded.dictionary).to_numpy(zero_copy_only=False) > 0)[codes] if len(codes) else codes > 0
    return coded.dictionary, codes[full], text[full]


def _batch_counts(batch: pa.RecordBatch) -> pa.Table:
    """Occurrences and documents of each term by language and source."""
    terms, codes, text = split_terms(batch.column(2))
    size = max(len(terms), 1)
    groups = pa.table(batch.columns[:2], ["lang", "source"])
    lang, source = (c.combine_chunks().dictionary_encode() for c in groups.columns)
    group = (lang.indices.to_numpy(zero_copy_only=False).astype(np.int64) * max(len(source.dictionary), 1)
             + source.indices.to_numpy(zero_copy_only=False))
    in_text, count = np.unique(text * size + codes, return_counts=True)
    keys, which = np.unique(group[in_text // size] * size + in_text % size, return_inverse=True)
    first = keys // size
    return pa.table({
        "lang": lang.dictionary.take(pa.array(first // max(len(source.dictionary), 1))),
        "source": source.dictionary.take(pa.array(first % max(len(source.dictionary), 1))),
        "term": terms.take(pa.array(keys % size)).cast(pa.large_string()),
        "count": np.bincount(which, count, len(keys)).astype(np.int64),
        "docs": np.bincount(which, minlength=len(keys)).astype(np.int64)})


def term_counts(docs: DataFrame, bits: int = 64) -> DataFrame:
    """Counts per task of the terms of ``docs`` (``lang``, ``source``, ``text``): see ``COUNTS``."""
    def added(tables: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(tables).group_by(["lang", "source", "term"]).aggregate(
            [("count", "sum"), ("docs", "sum")]).rename_columns(["lang", "source", "term", "count", "docs"])

    def rendered(table: pa.Table) -> Iterator[pa.RecordBatch]:
        terms = table["term"].combine_chunks().dictionary_encode()
        hashed = pd.util.hash_array(terms.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
        digest = (hashed >> np.uint64(64 - bits)).view(np.int64)[terms.indices.to_numpy(zero_copy_only=False)]
        out = pa.table([table["lang"], table["source"], digest, table["term"].cast(pa.string()), table["count"],
                        table["docs"]], ["lang", "source", "digest", "term", "count", "docs"])
        yield from out.to_batches(max_chunksize=1 << 16)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in slices(batches, 2):
            held.append(_batch_counts(batch))
            if sum(map(len, held)) > HELD:
                held = [added(held)]
                if len(held[0]) > HELD // 2:
                    yield from rendered(held.pop())
        if sum(map(len, held)):
            yield from rendered(added(held))

    return docs.select("lang", "source", "text").mapInArrow(counted, COUNTS)


def _kept(counts: DataFrame, places: DataFrame, keys: list[str], least: int) -> DataFrame:
    """Terms in at least ``least`` documents of their language, with their ``uses`` by source."""
    return (counts.groupBy(*keys, "source").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
            .join(places, ["lang", "source"])
            .groupBy(*keys).agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("place", "count")).alias("uses"))
            .where(F.col("docs") >= least))


def _rate(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in a billion, rounded down, and one."""
    part = F.lit(10 ** 9).cast("decimal(10,0)") * (count + 2).cast("decimal(20,0)")
    return 1 + F.call_function("div", part, F.greatest(total + 2 * terms, F.lit(1)).cast("decimal(20,0)"))


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _pair_sums(rates: DataFrame) -> DataFrame:
    """Distances of all pairs of sources summed over the terms in ``rates``.

    A row has a term's ``uses`` (places and rates of the sources that have it) and the rates ``absent`` of
    all sources for a term they lack.  A task adds up one table per language, of one cell a pair."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                rows = batch.filter(pc.equal(langs.indices, k))
                width = len(rows.column(2)[0])
                table = tables.setdefault(lang, np.zeros((width, width), np.int64))
                step = max(_CELLS // width, 1)
                for part in (rows.slice(i, step) for i in range(0, len(rows), step)):
                    rate = part.column(2).flatten().to_numpy().reshape(-1, width).copy()
                    uses = part.column(1)
                    row = np.repeat(np.arange(len(part)), pc.list_value_length(uses).to_numpy())
                    place, present = uses.flatten().flatten()
                    rate[row, place.to_numpy()] = present.to_numpy()
                    for a in range(width):
                        away = rate - rate[:, a:a + 1]
                        table[a] += (away * away // (rate + rate[:, a:a + 1])).sum(0)
        for lang, table in tables.items():
            a, b = np.nonzero(table)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(a), pa.string()), pa.array(a, pa.int32()), pa.array(b, pa.int32()),
                 pa.array(table[a, b])], ["lang", "place", "other", "value"])

    return (rates.select("lang", "uses", "absent")
            .mapInArrow(summed, "lang string, place int, other int, value long")
            .groupBy("lang", "place", "other").agg(F.sum("value").alias("value")))


def source_divergence(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                      least: int = 10, top: int = 10, bits: int = 64) -> DataFrame:
    """How each source of a language differs: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    Terms are runs of letters and non-ASCII characters, A to Z in lower case; those in at least ``least``
    of the language's documents count.  A term's rate is ``1 + floor(10^9 * (count + 2) / (N + 2 * V))`` with N
    occurrences of V terms; two rates p and q differ by ``floor((p - q)^2 / (p + q))``.  Part ``pair`` ranks all other
    sources of the language by the difference summed over all terms; part ``term`` the ``top`` terms that
    the source uses more than the language does.  Ranks go by falling value, then by item.

    Null languages, sources and texts count as empty; repeated rows each count; an empty table gives no
    rows.  Digests keep ``bits`` bits; fewer only make for more words to count again."""
    own = docs.select(text_of(lang_col).alias("lang"), text_of(source_col).alias("source"), text_of(text_col).alias("text"))
    counts = saved(term_counts(own, bits), "divergence-counts")
    in_lang = Window.partitionBy("lang").orderBy("source")
    places = saved(own.select("lang", "source").distinct().withColumn(
        "place", F.row_number().over(in_lang) - 1), "divergence-sources")

    by_digest = saved(_kept(counts, places, ["lang", "digest"], least), "divergence-digests")
    kept = by_digest.select("lang", "digest").hint("shuffle_hash")
    names = saved(counts.select("lang", "digest", "term").distinct().join(kept, ["lang", "digest"], "left_semi")
                  .groupBy("lang", "digest").agg(F.min("term").alias("first"), F.max("term").alias("last")),
                  "divergence-names")
    shared = names.where("first != last").select("lang", "digest")
    again = _kept(counts.join(shared, ["lang", "digest"], "left_semi"), places, ["lang", "digest", "term"], least)
    terms = saved(by_digest.join(shared, ["lang", "digest"], "left_anti").withColumn("term", F.lit(None).cast("string"))
                  .unionByName(again), "divergence-terms")

    # One row a language: its sources with their totals, in order of place.
    sizes = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    used = terms.select("lang", F.inline("uses")).groupBy("lang", "place").agg(F.sum("count").alias("total"))
    langs = saved(places.join(used, ["lang", "place"], "left").join(sizes, "lang", "left").groupBy("lang").agg(
        F.coalesce(F.first("terms"), F.lit(0)).alias("terms"), F.coalesce(F.sum("total"), F.lit(0)).alias("total"),
        F.array_sort(F.collect_list(F.struct("place", F.coalesce("total", F.lit(0)).alias("total"), "source"))).alias("sources")),
        "divergence-languages")

    size = F.col("terms")
    rates = terms.join(langs, "lang").select(
        "lang", "digest", "term",
        F.transform("uses", lambda u: F.struct(u["place"].alias("place"), _rate(
            u["count"], F.col("sources")[u["place"]]["total"], size).alias("rate"))).alias("uses"),
        F.transform("sources", lambda s: _rate(F.lit(0), s["total"], size)).alias("absent"),
        _rate(F.aggregate("uses", F.lit(0).cast("long"), lambda n, u: n + u["count"]), F.col("total"), size).alias("usual"))

    ranked = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    columns = ["lang", "source", "part", "item", "value", F.row_number().over(ranked).alias("rank")]
    others = places.join(langs.select("lang", F.col("sources").alias("other")), "lang").select(
        "lang", "place", "source", F.explode("other").alias("other")).where("place != other.place")
    pairs = (others.select("lang", "place", "source", F.col("other.place").alias("other"), F.col("other.source").alias("item"))
             .join(_pair_sums(rates), ["lang", "place", "other"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    more = (rates.select("lang", "digest", "term", "usual", F.inline("uses")).where("rate > usual")
            .select("lang", "digest", "term", "place", _distance(F.col("rate"), F.col("usual")).alias("value")))
    # The value of the last rank first: only terms that reach it need their words to be ranked.
    by_value = Window.partitionBy("lang", "place").orderBy(F.col("value").desc())
    enough = (more.select("lang", "place", "value").withColumn("n", F.row_number().over(by_value)).where(F.col("n") <= top)
              .groupBy("lang", "place").agg(F.min("value").alias("enough")))
    best = (more.join(enough, ["lang", "place"]).where("value >= enough").join(names, ["lang", "digest"])
            .join(places, ["lang", "place"])
            .select("lang", "source", F.lit("term").alias("part"), F.coalesce("term", "first").alias("item"), "value"))
    return pairs.select(*columns).unionByName(best.select(*columns).where(F.col("rank") <= top))
