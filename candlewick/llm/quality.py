"""A quality classifier made of a few readable rules.

Small trees are grown on statistics of the text; every path from a root is a rule, a conjunction
of thresholds.  A logistic regression with a lasso penalty gives most rules no weight, and the
rest are compiled into one Spark column expression, so that scoring is a plain projection.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.store import saved, text_of, without

GOOD = 0.3  # the least score of a document worth keeping


def _share(text: Column, others: str) -> Column:
    """Share of characters left when those in the class ``others`` are taken out."""
    return F.length(F.regexp_replace(text, f"[{others}]+", "")) / F.greatest(F.length(text), F.lit(1))


def statistics(text_col: str = "text") -> dict[str, Column]:
    """What the rules look at; all are 0 for an empty text."""
    text = text_of(text_col)
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    count = F.greatest(F.size(words), F.lit(1))
    return {
        "characters": F.log1p(F.length(text)),
        "word_length": F.length(text) / count,
        "capitals": _share(text, r"\P{Lu}"),
        "marks": _share(text, r"\p{L}\p{N}\s.,"),
        "digits": _share(text, r"\P{N}"),
        "different_words": F.size(F.array_distinct(words)) / count,
        "words_a_line": F.log1p(count / (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1)),
    }


@dataclass(frozen=True)
class Rule:
    """Holds where every statistic is above (or not above) its threshold."""

    conditions: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def holds(self) -> Column:
        return reduce(Column.__and__, [
            F.col(name) > value if above else F.col(name) <= value
            for name, above, value in self.conditions])


@dataclass(frozen=True)
class RuleModel:
    rules: tuple[Rule, ...]
    intercept: float

    def score(self) -> Column:
        """Probability of label 1, over the columns of ``statistics``."""
        total = reduce(Column.__add__, [F.when(r.holds(), r.weight).otherwise(0.0) for r in self.rules],
                       F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def _paths(node, names: Sequence[str], above: tuple = ()) -> list[tuple]:
    """All paths from the root of a fitted tree to its other nodes."""
    here = [above] if above else []
    if node.subtreeDepth() == 0:
        return here
    split = node.split()
    name, value = names[split.featureIndex()], split.threshold()
    return [*here, *_paths(node.leftChild(), names, (*above, (name, False, value))),
            *_paths(node.rightChild(), names, (*above, (name, True, value)))]


def fit_rules(rows: DataFrame, label_col: str = "label", trees: int = 20, depth: int = 3,
              penalty: float = 0.001, seed: int = 7) -> RuleModel:
    """Learn rules from ``rows``: the columns of ``statistics`` and a label, 0 or 1.

    All rows are used, on the cluster.  With one label only, or no rows, the model is a
    constant: that label, or a half."""
    names = [c for c in rows.columns if c != label_col]
    seen = rows.groupBy(label_col).count().collect()
    if len(seen) < 2:
        return RuleModel((), 0.0 if not seen else 20.0 if seen[0][0] else -20.0)
    vectors = rows.select(F.col(label_col).cast("double").alias("label"), *names, array_to_vector(
        F.array(*[F.col(n).cast("double") for n in names])).alias("features"))
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, subsamplingRate=0.5, featureSubsetStrategy="onethird",
        seed=seed).fit(vectors)
    found = dict.fromkeys(p for t in forest.trees for p in _paths(t._call_java("rootNode"), names))
    rules = [Rule(p) for p in found]
    if not rules:
        return RuleModel((), 0.0)
    held = vectors.select("label", array_to_vector(F.array(
        *[r.holds().cast("double") for r in rules])).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False,
                               maxIter=60).fit(held)
    return RuleModel(tuple(Rule(r.conditions, float(w)) for r, w in zip(rules, lasso.coefficients)
                           if w), float(lasso.intercept))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", **settings) -> RuleModel:
    """Learn what the labels mark from the texts of labelled documents.

    Rows without a label or without a document are left out; only the text is an input."""
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("_id"),
                                                              F.col(label_col).alias("label"))
    stats = docs.select(F.col(id_col).alias("_id"),
                        *[c.alias(n) for n, c in statistics(text_col).items()])
    return fit_rules(saved(stats.join(known, "_id").drop("_id"), "quality-rows"), **settings)


def add_score(docs: DataFrame, model: RuleModel, text_col: str = "text",
              name: str = "score") -> DataFrame:
    """``docs`` with the model's score, from 0 to 1; null counts as an empty text.  An input
    column of that name is replaced."""
    free = "_" * (1 + max(len(c) - len(c.lstrip("_")) for c in docs.columns))  # no column begins so
    stats = {free + n: c for n, c in statistics(text_col).items()}
    rules = tuple(Rule(tuple((free + n, a, v) for n, a, v in r.conditions), r.weight) for r in model.rules)
    return (without(docs, name).withColumns(stats)
            .withColumn(name, RuleModel(rules, model.intercept).score()).drop(*stats))
