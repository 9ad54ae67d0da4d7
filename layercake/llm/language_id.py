"""Language identification with string kernels.

Two texts are alike by how many character n-grams of one to three letters both contain (a blended
spectrum kernel on presence), in relation to how many each contains. A text is described by its
likeness to a few hundred landmark texts (Nystroem's approximation of the full kernel matrix), and one
ridge regression for each language, against all others, turns that into scores. A block of texts is
scored by two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.llm.grams import drawn, hashed_grams, letters
from layercake.llm.words import map_texts, text_blocks

BITS = 14
#: Likenesses are summed over so many hashed grams at a time; all as floats would take 30 MB more of each task's memory.
SLICE = 1024
SIZES = range(1, 4)
UNDETERMINED = "und"


def gram_presence(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(which grams each text contains, whether it has any letter)."""
    codes, rows = letters(texts)
    row = np.repeat(np.arange(len(texts)), np.diff(rows))
    present = np.zeros((len(texts), 1 << BITS), np.uint8)
    for bucket in hashed_grams(codes, SIZES, BITS):
        present[row, bucket[: len(row)]] = 1
    letters_seen = np.add.reduceat((codes != 32).astype(np.int64), rows[:-1]) if len(texts) else np.zeros(0)
    return present, letters_seen > 0


def _kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Shared grams of each pair, divided by the geometric mean of how many each has."""
    shared = np.zeros((len(a), len(b)), np.float32)
    for start in range(0, a.shape[1], SLICE):
        part = slice(start, start + SLICE)
        shared += a[:, part].astype(np.float32) @ b[:, part].astype(np.float32).T
    return shared / np.sqrt(np.outer(a.sum(axis=1), b.sum(axis=1)))


@dataclass
class LanguageModel:
    """What tasks need to score texts; the grams of a landmark travel as 2 KB of bits."""

    languages: list[str]
    packed_landmarks: np.ndarray
    weights: np.ndarray

    @cached_property
    def landmarks(self) -> np.ndarray:
        return np.unpackbits(self.packed_landmarks, axis=1)

    def scores(self, present: np.ndarray) -> np.ndarray:
        return _kernel(present, self.landmarks) @ self.weights


def fit_languages(
    documents: DataFrame, *, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", rows: int = 3000, landmarks: int = 256, ridge: float = 1e-3
) -> LanguageModel | None:
    """Learn from about ``rows`` labelled documents, as many of each language as there are; None without any.

    The sample is drawn by a hash of the id. Its texts are described where they lie; the driver gets
    2 KB for each. Rows without a language, an id or a letter are not learned from.
    """
    known = documents.where(F.col(lang_col).isNotNull())
    counts = {lang: n for lang, n in known.groupBy(lang_col).count().collect()}
    if not counts:
        return None
    each = rows / len(counts)
    share = F.element_at(F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, each / n))]), F.col(lang_col))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            present, seen = gram_presence(block.column("text"))
            packed = [x.tobytes() if ok else None for x, ok in zip(np.packbits(present, axis=1), seen, strict=True)]
            yield pa.record_batch([block.column("lang"), pa.array(packed, pa.binary())], ["lang", "grams"])

    sample = known.where(drawn(share, F.lit("language"), F.col(id_col))).select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    table = map_texts(sample, describe, "lang string, grams binary").where("grams is not null").orderBy("lang", "grams").toPandas()
    if table.empty:
        return None
    present = np.unpackbits(np.frombuffer(b"".join(table["grams"]), np.uint8).reshape(len(table), -1), axis=1)
    languages = sorted(set(table["lang"]))
    wanted = (table["lang"].to_numpy()[:, None] == np.array(languages, object)[None, :]).astype(np.float64)

    marks = present[np.linspace(0, len(table) - 1, min(landmarks, len(table))).astype(int)]
    values, vectors = np.linalg.eigh(_kernel(marks, marks).astype(np.float64))
    good = values > 1e-6 * values.max()
    root = vectors[:, good] / np.sqrt(values[good])
    features = _kernel(present, marks) @ root
    weights = np.linalg.solve(features.T @ features + ridge * len(table) * np.eye(features.shape[1]), features.T @ wanted)
    return LanguageModel(languages, np.packbits(marks, axis=1), (root @ weights).astype(np.float32))


def identify_language(documents: DataFrame, model: LanguageModel | None, *, text_col: str = "text") -> DataFrame:
    """``documents`` with lang_pred and score (0 to 1) in place of any columns so named.

    Texts that are null or have no letter are ``und`` with score 0, as all are without a model.
    """
    docs = documents.drop("lang_pred", "score").withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)})

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text_col):
            best, score = [UNDETERMINED] * len(block), np.zeros(len(block))
            if model is not None:
                present, seen = gram_presence(block.column(text_col))
                scores = model.scores(present)
                best = [model.languages[i] if ok else UNDETERMINED for i, ok in zip(scores.argmax(axis=1), seen, strict=True)]
                score = np.where(seen, np.clip(scores.max(axis=1), 0, 1), 0).astype(np.float64)
            block = block.set_column(block.num_columns - 2, "lang_pred", pa.array(best, pa.string()))
            yield block.set_column(block.num_columns - 1, "score", pa.array(score))

    return map_texts(docs, predict, docs.schema)


def held_out(fold: int, folds: int, id_col: str = "doc_id") -> Column:
    """Whether a document belongs to the fold that nothing is learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds of the labelled ones."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = fit_languages(documents.where(~held_out(2, 4)))
    found = identify_language(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(2, 4).alias("held_out"), "lang_pred", "score")
