"""The text operators applied to the landed tables, each job ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick import session
from candlewick.llm import (disclosure, divergence, exact_dedup, mixing, near_dup, ngram_lm, packing, quality,
                            secrets, vector_codes)
from candlewick.llm.store import text_of
from candlewick.sources.tables import table_path


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A landed text table, read with the session settings that the operators need."""
    session.configure(spark)
    return spark.read.parquet(table_path(root, name))


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The JSON of a tokenizer in ``folder`` (by default the one named by TOKENIZER_DIR).

    It is read once and sent along with the tasks, so workers need no such folder."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one kept of those with the same text."""
    docs = table(spark, root, "documents").select(
        "doc_id", "text", F.sha2(text_of("text").cast("binary"), 256).alias("text_sha256"))
    return exact_dedup.mark_copies(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mixture weighted 1, 2, 3 by source takes from every document."""
    sizes = mixing.document_sizes(table(spark, root, "documents"))
    taken = mixing.apply_plan(sizes, mixing.mixture_plan(sizes))
    return taken.select("doc_id", "size", "source_size", "target", "copies",
                        (F.col("copies") * F.col("size")).alias("taken"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 4,096 tokens."""
    pieces = packing.token_pieces(table(spark, root, "documents"),
                                  tokenizer_definition("word_bpe_49k.json"))
    pieces = pieces.select("doc_id", "start", F.col("length").cast("long").alias("length"),
                           F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack(pieces)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data, and of terms that reveal it, in every document."""
    found = disclosure.find_personal_data(table(spark, root, "documents").select("doc_id", "text"))
    return _listed_spans(found, disclosure.KINDS)


def leaked_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of credentials in every document, told apart from copied examples."""
    return _listed_spans(secrets.find_secrets(table(spark, root, "documents")), secrets.KINDS)


def _listed_spans(found: DataFrame, kinds: Iterable[str]) -> DataFrame:
    """How many spans of each of ``kinds`` a document has, a digest of these, and all spans as text."""
    kinds = list(kinds)

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    base = F.filter("spans", lambda s: s["rank"] < len(kinds))

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, kinds), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def _held_out(parts: int, part: int):
    """Whether a document belongs to the part set aside for testing, by its id's checksum."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labels."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    labels = table(spark, root, "labels").where(~_held_out(5, 0))
    scored = quality.add_score(docs, quality.fit_quality(docs, labels))
    return scored.select("doc_id", _held_out(5, 0).alias("held_out"), "score",
                         (F.col("score") >= quality.GOOD).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's class of near duplicates, and to how many others it is linked."""
    return near_dup.near_duplicates(table(spark, root, "documents"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely a language model of six sevenths of the documents finds every document."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    scores = ngram_lm.score_texts(docs, ~_held_out(7, 2))
    return scores.select("doc_id", _held_out(7, 2).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that mark each of them."""
    return divergence.source_divergence(table(spark, root, "documents"))


def vector_codes_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding as a code of eight parts, with its error and that of its label."""
    codes = vector_codes.compress(table(spark, root, "embeddings"))
    return vector_codes.with_group_error(codes, "label", "label_error").select(
        "vec_id", "code", "error", "label_error", "codebooks_sha256")
