"""Mixing sources to target weights by Pareto order sampling.

A source's share of the mixture is a number of words.  Every document first gets the whole
copies that are certain; the rest of the share is a fixed-size sample.  For it, documents are
ranked by their random odds divided by the odds of their inclusion probability, which grows with
their size, and taken in that order until the words are spent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.store import WORD, saved, text_of, without

PLAN_COLUMNS = ("source_size", "target", "copies")


def word_count(text_col: str) -> Column:
    """Number of words in the text; null has none."""
    return F.regexp_count(text_of(text_col), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: int,
                   source_col: str = "source") -> DataFrame:
    """Per source: ``source_size`` and ``target``, both in words, and the ``_mean`` size of its documents.

    Sources in code point order, null last, take the ``weights`` in turn and share the words
    of all sources.  A target stops at ``most`` times its source's size; what is above goes to
    the others by weight.  With sources ordered by size over weight, the common level (words
    per unit of weight) is the largest of those found by filling up the first k sources.
    """
    by_name = Window.orderBy(F.col(source_col).isNull(), source_col)
    by_need = Window.orderBy(F.col("_full") / F.col("_weight"), F.col(source_col).isNull(), source_col)
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_need.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    turn = ((F.row_number().over(by_name) - 1) % len(weights)).cast("int")
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("_full").over(before), F.lit(0)))
             / F.sum("_weight").over(onward))
    return (sizes.groupBy(source_col).agg(F.sum("size").alias("source_size"), F.avg("size").alias("_mean"))
            .withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
            .withColumn("_full", F.col("source_size") * most)
            .withColumn("_level", level)
            .withColumn("target", F.least(F.col("_full").cast("double"),
                                          F.max("_level").over(everything) * F.col("_weight")))
            .select(source_col, "source_size", "target", "_mean"))


def _rank(id_col: str, seed: int) -> Column:
    """Random odds over inclusion odds; small ranks are taken first."""
    u = (F.xxhash64(F.col(id_col), F.lit(seed)).bitwiseAND((1 << 52) - 1) + 0.5) / float(1 << 52)
    # In proportion to size; small documents, even empty ones, keep a chance.
    by_size = F.greatest(F.coalesce(F.try_divide("size", "_mean"), F.lit(1.0)), F.lit(0.1))
    share = F.least(F.col("_share") * by_size, F.lit(0.999))
    return (u / (1 - u)) * ((1 - share) / share)


def mixture_plan(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = 3,
                 seed: int = 17, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """One row per source that says which of its documents the mixture takes.

    ``sizes`` has the id, the source and ``size`` in words, and must give the same rows when
    read again.  The last place of a sample goes to the document left over whose size comes
    closest to the words still missing.
    """
    # Ranks fall into buckets, as many as a bucket has rows, so that only one of a source's needs
    # an exact order.
    buckets = 1 << (sizes.count().bit_length() // 2)
    targets = (source_targets(sizes, weights, most, source_col)
               .withColumn("_rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
               .withColumn("_whole", F.floor("_rate"))
               .withColumn("_share", F.col("_rate") - F.col("_whole"))
              .withColumn("_buckets", F.lit(buckets))
               .withColumn("_missing", F.col("target") - F.col("_whole") * F.col("source_size")))
    targets = saved(targets, "mixture-targets")
    ranked = (_with_source(sizes, targets, source_col).where("_share > 0")
              .withColumn("_rank", _rank(id_col, seed))
              .withColumn("_bucket", _bucket()))

    # The bucket in which each source's words run out, then the exact place in it.
    filled = (ranked.groupBy(source_col, "_bucket")
               .agg(F.sum("size").alias("_words"), F.first("_missing").alias("_missing"))
               .withColumn("_through", F.sum("_words").over(
                   Window.partitionBy(source_col).orderBy("_bucket"))))
    edge = saved(filled.where("_through >= _missing").groupBy(source_col).agg(
        F.min("_bucket").alias("_edge"), F.min_by(F.col("_through") - F.col("_words"), "_bucket")
        .alias("_before")), "mixture-edge")
    order = Window.partitionBy(source_col).orderBy("_rank", id_col)
    inside = (_with_source(ranked, edge, source_col).where("_bucket = _edge")
              .withColumn("_through", F.col("_before") + F.sum("size").over(order)))
    cut = inside.where("_through <= _missing").groupBy(source_col).agg(
        F.max(F.struct("_rank", id_col)).alias("_last"), F.max("_through").alias("_taken"))
    cut = (edge.join(cut, edge[source_col].eqNullSafe(cut[source_col]), "left")
           .select(edge[source_col], "_edge", "_last", F.coalesce("_taken", "_before").alias("_taken")))
    plan = saved(_with_source(targets, cut, source_col, "left"), "mixture-cut")

    gap = F.col("_missing") - F.col("_taken")
    off = F.abs(F.col("size") - gap)
    left_over = (_with_source(sizes, plan, source_col).where("_share > 0")
                 .withColumn("_rank", _rank(id_col, seed)).where(~_in_sample(id_col))
                 .where(off < gap).groupBy(source_col)
                 .agg(F.min(F.struct(off.alias("off"), F.col("_rank").alias("rank"),
                                     F.col(id_col).alias("id"))).alias("_fill")))
    return saved(_with_source(plan, left_over, source_col, "left"), "mixture-plan")


def _with_source(rows: DataFrame, per_source: DataFrame, source_col: str,
                 how: str = "inner") -> DataFrame:
    """Join on the source, null included; a source is one row of ``per_source``."""
    other = per_source.withColumnRenamed(source_col, "_source")
    return rows.join(other, rows[source_col].eqNullSafe(other["_source"]), how).drop("_source")


def _bucket() -> Column:
    return F.floor(F.col("_rank") / (1 + F.col("_rank")) * F.col("_buckets"))


def _in_sample(id_col: str) -> Column:
    last = F.col("_last")
    return F.coalesce((_bucket() < F.col("_edge"))
                      | (F.struct(F.col("_rank"), F.col(id_col)) <= last), F.lit(False))


def apply_plan(docs: DataFrame, plan: DataFrame, seed: int = 17, id_col: str = "doc_id",
               source_col: str = "source") -> DataFrame:
    """``docs``, which have their ``size``, with ``source_size``, ``target`` and ``copies``: how often the mixture
    takes the document, 0 included.  Rows that share an id, a source and a size are taken alike.  Input
    columns named like a result column are replaced."""
    columns = without(docs, *PLAN_COLUMNS).columns
    rows = _with_source(without(docs, *PLAN_COLUMNS), plan, source_col)
    rows = rows.withColumn("_rank", F.when(F.col("_share") > 0, _rank(id_col, seed)))
    fills = F.col("_fill").isNotNull() & F.col("_fill.id").eqNullSafe(F.col(id_col))
    sampled = (F.col("_share") > 0) & (_in_sample(id_col) | fills)
    return rows.select(*columns, "source_size", "target",
                       (F.col("_whole") + sampled.cast("int")).cast("long").alias("copies"))


def document_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source") -> DataFrame:
    """The id, source and ``size`` in words of every document, as a table of its own."""
    return saved(docs.select(id_col, source_col, word_count(text_col).alias("size")),
                 "mixture-sizes")


def mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = 3, seed: int = 17,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixture: each row of ``docs`` as many times as the plan takes it.

    Null and empty texts have no words and are a tenth as likely as documents of their source's mean size.  Null
    is a source of its own.  An empty table gives an empty mixture."""
    sizes = document_sizes(docs, id_col, text_col, source_col)
    plan = mixture_plan(sizes, weights, most, seed, id_col, source_col)
    taken = apply_plan(docs.select(id_col, source_col, word_count(text_col).alias("size"), F.struct("*").alias("_row")),
                       plan, seed, id_col, source_col)
    return (taken.where("copies > 0")
            .select("_row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("_row.*"))
