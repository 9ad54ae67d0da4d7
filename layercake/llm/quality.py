"""Text quality by a sparse ensemble of rules.

Shallow trees are grown on simple statistics of the texts. Every path from a root to a node is a rule,
a conjunction of thresholds such as "few distinct words and short lines". A lasso logistic regression
gives most rules the weight 0; the others, compiled into one Spark expression over the statistics,
are the classifier, and can be read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.llm.language_id import held_out
from layercake.llm.toxicity import labelled_sample
from layercake.llm.words import SPACED, hashed_words, map_texts, text_blocks, utf8
from layercake.sources.storage import checkpoint

STATISTICS = ("words", "word_length", "distinct_share", "top_share", "lines", "upper_share", "digit_share", "mark_share", "bar_share", "symbol_share", "end_share", "beyond_ascii_share")

#: Which bytes each share counts.
_SHARES = {
    "upper_share": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit_share": b"0123456789",
    "mark_share": b"!?",
    "bar_share": b"|<>[]{}\\_=",
    "symbol_share": b"#$%&*@^~+/",
    "end_share": b".,;:",
    "beyond_ascii_share": bytes(range(128, 256)),
}


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """The statistics of each text as arrays; all are 0 for null and wordless texts."""
    data, rows = utf8(texts)
    words, first = hashed_words(texts, SPACED)
    count = np.diff(first)
    size = np.maximum(np.diff(rows), 1)
    distinct, top = np.zeros(len(texts)), np.zeros(len(texts))
    for i in np.flatnonzero(count):
        own = np.sort(words[first[i] : first[i + 1]])
        ends = np.flatnonzero(np.append(own[1:] != own[:-1], True))
        distinct[i], top[i] = len(ends), np.diff(ends, prepend=-1).max()

    def share(kind: bytes) -> np.ndarray:
        table = np.zeros(256, np.int64)
        table[list(kind)] = 1
        sums = np.concatenate([[0], np.cumsum(table[data])])
        return sums[rows[1:]] - sums[rows[:-1]]

    found = {
        "words": count.astype(float),
        "word_length": size / np.maximum(count, 1),
        "distinct_share": distinct / np.maximum(count, 1),
        "top_share": top / np.maximum(count, 1),
        "lines": (share(b"\n") + 1) / np.maximum(count, 1),
        **{name: share(kind) / size for name, kind in _SHARES.items()},
    }
    return {name: np.where(count > 0, values, 0.0) for name, values in found.items()}


def with_statistics(documents: DataFrame, *, text_col: str = "text") -> DataFrame:
    """``documents`` with the statistics of their texts as ``_words`` and so on, without the texts."""
    docs = documents.withColumns({f"_{name}": F.lit(0.0) for name in STATISTICS})
    kept = [c for c in docs.columns if c != text_col]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text_col):
            found = text_statistics(block.column(text_col))
            yield pa.record_batch([pa.array(found[c[1:]]) if c[1:] in found and c[0] == "_" else block.column(c) for c in kept], kept)

    return map_texts(docs, describe, docs.drop(text_col).schema)


Rule = tuple[tuple[str, str, float], ...]


def tree_rules(described: str) -> list[Rule]:
    """The conditions that lead to every node of a tree, from its printed form."""
    rules, path = [], []
    for line in described.splitlines():
        found = re.match(r"(\s*)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1])
            path = [p for p in path if p[0] < depth] + [(depth, (STATISTICS[int(found[2])], found[3], float(found[4])))]
            rules.append(tuple(condition for _, condition in path))
    return rules


def rule_column(rule: Rule) -> Column:
    """1 where all conditions of the rule hold, else 0."""
    holds = F.lit(True)
    for name, sign, bound in rule:
        holds &= F.col(f"_{name}") <= bound if sign == "<=" else F.col(f"_{name}") > bound
    return holds.cast("double")


@dataclass
class QualityRules:
    rules: list[tuple[Rule, float]]
    intercept: float

    def score(self) -> Column:
        """The probability of good quality, over the statistics' columns."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total += F.lit(weight) * rule_column(rule)
        return 1 / (1 + F.exp(-total))


def fit_quality(
    documents: DataFrame, labels: DataFrame, *, label_col: str = "quality", rows: int = 10_000, trees: int = 20, depth: int = 3, lasso: float = 2e-3, seed: int = 7
) -> QualityRules | None:
    """Learn from a sample of about ``rows`` labelled documents; None if a class is missing."""
    sample, counts = labelled_sample(documents, labels, label_col, rows)
    if sample is None:
        return None
    sample = checkpoint(with_statistics(sample))
    n = {label: n for label, n in sample.groupBy("label").count().collect()}
    if len(n) < 2:
        return None
    # Few partitions in a fixed order, so that the same sample gives the same trees.
    sample = checkpoint(sample.repartitionByRange(2, *[f"_{s}" for s in STATISTICS]).sortWithinPartitions(*sample.columns))
    table = VectorAssembler(inputCols=[f"_{s}" for s in STATISTICS], outputCol="features").transform(sample)
    forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird").fit(table)
    rules = sorted({rule for tree in forest.trees for rule in tree_rules(tree.toDebugString)})
    if not rules:
        return None

    held = sample.select("label", *[rule_column(rule).alias(f"r{i}") for i, rule in enumerate(rules)])
    held = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(held).select("label", "features")
    fitted = LogisticRegression(labelCol="label", elasticNetParam=1.0, regParam=lasso, maxIter=60, standardization=False).fit(held)
    weights = fitted.coefficients.toArray()
    # The sample holds both classes in another proportion than the documents.
    prior = float(np.log(counts[1] / counts[0]) - np.log(n[1] / n[0]))
    return QualityRules([(rule, float(w)) for rule, w in zip(rules, weights, strict=True) if w], float(fitted.intercept) + prior)


def score_quality(documents: DataFrame, model: QualityRules | None, *, text_col: str = "text") -> DataFrame:
    """``documents`` without their texts, with ``score`` from 0 to 1 in place of any column so named.

    Null and empty texts have statistics of 0 and are scored by them; without a model all scores are 0.
    """
    described = with_statistics(documents.drop("score"), text_col=text_col)
    score = model.score() if model else F.lit(0.0)
    return described.withColumn("score", score).drop(*[f"_{s}" for s in STATISTICS])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four of five folds of the labelled ones."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(0, 5))
    scored = score_quality(documents, fit_quality(documents, labels))
    return scored.select("doc_id", held_out(0, 5).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
