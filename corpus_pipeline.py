"""From crawled documents to packed training sequences, one written table per stage.

Each stage is a function of ``(spark, docs, root)``; ``root`` is the folder of the landed tables.
Every stage works on all documents that the stage before it kept, and all but the last return
the columns of ``documents``.  ``run`` applies them in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.llm import exact_dedup, mixing, near_dup, packing, quality
from candlewick.llm.jobs import table, tokenizer_definition
from candlewick.llm.store import saved


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.fit_quality(docs, table(spark, root, "labels"))
    return quality.add_score(docs, model, name="_score").where(f"_score >= {quality.GOOD}").drop("_score")


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_dup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mixture of sources takes them."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document's pieces, with their places in sequences of 4,096 tokens."""
    return packing.pack(packing.token_pieces(docs, tokenizer_definition("word_bpe_49k.json")))


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table under ``root``."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
