"""Toxicity of texts: a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

Whether a text contains a gram counts, not how often. A gram's value is the logarithm of how much
more frequent it is among toxic texts than among others, so the classifier starts from what naive
Bayes knows and only has to correct it. Grams of four to six letters catch the stems of insults in
any inflection.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.llm.grams import drawn, hashed_grams, letters
from layercake.llm.language_id import held_out
from layercake.llm.logistic import fit_logistic, sigmoid
from layercake.llm.words import map_texts, text_blocks

BITS = 20
SIZES = range(4, 7)


def _contained(texts: pa.Array, feature_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) for every feature a text contains, once each; ``feature_of`` a bucket is -1 if it is none."""
    codes, rows = letters(texts)
    pairs = []
    for bucket in hashed_grams(codes, SIZES, BITS):
        feature = feature_of[bucket[: rows[-1]]]
        at = np.flatnonzero(feature >= 0)
        pairs.append((np.searchsorted(rows, at, "right") - 1) * (1 << BITS) + feature[at])
    found = np.unique(np.concatenate(pairs))
    return found >> BITS, found & ((1 << BITS) - 1)


@dataclass
class ToxicityModel:
    feature_of: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        text, feature = _contained(texts, self.feature_of)
        return sigmoid(np.bincount(text, self.weights[feature], minlength=len(texts)) + self.intercept)


def labelled_sample(documents: DataFrame, labels: DataFrame, label_col: str, rows: int, *, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame | None, dict[int, int]]:
    """((text, label) of about ``rows`` labelled documents, half of each class if there are enough; rows by class).

    Labels are sampled before the join, so their side is small enough to be sent to every task.
    Labels other than 0 and 1 and labels without a document are ignored. None if a class is missing.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col), F.col(label_col).cast("int").alias("label")).distinct()
    counts = {label: n for label, n in known.groupBy("label").count().collect()}
    if len(counts) < 2:
        return None, counts
    share = F.when(F.col("label") == 1, rows / 2 / counts[1]).otherwise(rows / 2 / counts[0])
    chosen = known.where(drawn(share, F.lit(label_col), F.col(id_col)))
    return documents.join(F.broadcast(chosen), id_col).select(F.col(text_col).alias("text"), "label"), counts


def fit_toxicity(documents: DataFrame, labels: DataFrame, *, label_col: str = "toxic", rows: int = 6000, features: int = 3000, penalty: float = 1e-4) -> ToxicityModel | None:
    """Learn from a sample of about ``rows`` labelled documents; None if a class is missing.

    Grams are counted in the tasks, which return one table each; the ``features`` grams whose frequency
    differs most clearly between the classes are kept.
    """
    sample, counts = labelled_sample(documents, labels, label_col, rows)
    if sample is None:
        return None
    every = np.arange(1 << BITS, dtype=np.int32)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, 1 << BITS), np.uint16)
        n = np.zeros(2, np.int64)
        for block in text_blocks(batches):
            label = block.column("label").to_numpy()
            text, bucket = _contained(block.column("text"), every)
            for side in (0, 1):
                seen[side] += np.bincount(bucket[label[text] == side], minlength=1 << BITS).astype(np.uint16)
                n[side] += (label == side).sum()
        yield pa.record_batch([pa.array([seen.tobytes()]), pa.array([n.tolist()])], ["seen", "n"])

    # Four tables of 4 MB reach the driver.
    parts = map_texts(sample.repartition(4, F.xxhash64("text")), count, "seen binary, n array<long>").toLocalIterator()
    seen, n = np.zeros((2, 1 << BITS)), np.zeros(2)
    for part in parts:
        seen += np.frombuffer(part["seen"], np.uint16).reshape(2, -1)
        n += part["n"]
    if not n.all():
        return None
    rate = (seen + 1) / (n[:, None] + 2)
    ratio = np.log(rate[1] / rate[0])
    clear = abs(rate[1] - rate[0]) / np.sqrt(rate.mean(axis=0) * (1 - rate.mean(axis=0)) * (1 / n).sum())
    kept = np.argsort(-clear, kind="stable")[:features]
    feature_of = np.full(1 << BITS, -1, np.int32)
    feature_of[kept] = np.arange(len(kept))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            x = np.zeros((len(block), len(kept)), np.uint8)
            x[_contained(block.column("text"), feature_of)] = 1
            yield pa.record_batch([pa.array([r.tobytes() for r in np.packbits(x, axis=1)]), block.column("label")], ["x", "label"])

    table = map_texts(sample, describe, "x binary, label int").orderBy("label", "x").toPandas()
    x = np.unpackbits(np.frombuffer(b"".join(table["x"]), np.uint8).reshape(len(table), -1), axis=1, count=len(kept))
    weights, intercept = fit_logistic(x * ratio[kept].astype(np.float32), table["label"].to_numpy(), penalty)
    # The sample has as many toxic texts as others; the documents don't.
    intercept += np.log(counts[1] / counts[0]) - np.log(n[1] / n[0])
    return ToxicityModel(feature_of, weights * ratio[kept], float(intercept))


def score_toxicity(documents: DataFrame, model: ToxicityModel | None, *, text_col: str = "text") -> DataFrame:
    """``documents`` with ``score``, from 0 to 1, in place of any column so named.

    Null and empty texts contain no gram and get the score of such texts; without a model all get 0.
    """
    docs = documents.drop("score").withColumn("score", F.lit(0.0))
    if model is None:
        return docs

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text_col):
            yield block.set_column(block.num_columns - 1, "score", pa.array(model.scores(block.column(text_col)), pa.float64()))

    return map_texts(docs, score, docs.schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four of five folds of the labelled ones."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(0, 5))
    scored = score_toxicity(documents, fit_toxicity(documents, labels))
    return scored.select("doc_id", held_out(0, 5).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
