"""Hard negatives: rows of another label that come close to an anchor's best rows of its own label.

Scores are exact inner products of whole numbers. Several candidates share each multiplication:
their components, made non-negative by a common shift, stand side by side in the bits of one wide
integer, far enough apart that no sum runs over into the next field. One matrix product per block
then holds the scores of all its candidates, and shifts and masks take them out again.

Anchors are sent to the tasks a bounded number at a time, and every row is compared where it lies.
A task returns only the few best rows that it has for each anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layercake.sources.storage import fresh_folder

#: Doubles hold whole numbers of so many bits exactly, and their matrix products are the fast ones.
EXACT_BITS = 53
#: Anchors are sent out in parts of about so many bytes.
ANCHOR_BYTES = 32_000_000
#: So many searches and candidates are compared at once in a task.
SEARCHES_AT_ONCE = 1024
ROWS_AT_ONCE = 2048

_LEAST, _MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def packed_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of all anchors with all rows, both whole numbers (one vector a line)."""
    if not anchors.size or not rows.size:
        return np.zeros((len(anchors), len(rows)), np.int64)
    lowest = int(rows.min())
    reach = int(np.abs(anchors).sum(axis=1).max()) * (int(rows.max()) - lowest)
    width = reach.bit_length() + 1
    if width > EXACT_BITS:
        return anchors @ rows.T
    fields = EXACT_BITS // width
    shifts = width * np.arange(fields)
    shifted = np.zeros((-(-len(rows) // fields), fields, rows.shape[1]))
    shifted.reshape(-1, rows.shape[1])[: len(rows)] = rows - lowest
    packed = np.einsum("pfd,f->pd", shifted, 2.0**shifts)
    # Half a field more for each makes all of them non-negative, so that none borrows from the next.
    half = 1 << (width - 1)
    products = (anchors.astype(float) @ packed.T).astype(np.int64) + int((half << shifts).sum())
    scores = (products[:, :, None] >> shifts & ((1 << width) - 1)) - half
    return scores.reshape(len(anchors), -1)[:, : len(rows)] + lowest * anchors.sum(axis=1)[:, None]


def whole_vectors(vectors: pa.Array, size: int, scale: float) -> np.ndarray:
    """floor(scale * component) of each vector, in ``size`` columns; missing components are 0, further ones are left out."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(float))
    row = np.repeat(np.arange(len(lengths)), lengths)
    column = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.zeros((len(lengths), size), np.int64)
    inside = column < size
    out[row[inside], column[inside]] = np.clip(values[inside], -(2.0**62), 2.0**62)
    return out


def best_rows(search: np.ndarray, score: np.ndarray, row_id: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(search, rank from 0, score, id) of each search's ``most`` highest scores; ties by smaller id, repeated rows once."""
    order = np.lexsort((row_id, -score, search))
    search, score, row_id = search[order], score[order], row_id[order]
    new = np.ones(len(search), bool)
    new[1:] = (search[1:] != search[:-1]) | (score[1:] != score[:-1]) | (row_id[1:] != row_id[:-1])
    search, score, row_id = search[new], score[new], row_id[new]
    rank = np.arange(len(search)) - np.searchsorted(search, search)
    kept = rank < most
    return search[kept], rank[kept], score[kept], row_id[kept]


@dataclass(frozen=True)
class Searches:
    """Anchors, and what is searched for each: rows of its own or of another label with scores between two limits."""

    ids: np.ndarray
    labels: pa.Array
    vectors: np.ndarray
    #: For each search the number of its anchor, ascending, and its limits.
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    own_label: bool
    most: int
    #: What to return with each row found: one line a search.
    about: pa.RecordBatch

    def run(self, batches: Iterator[pa.RecordBatch], scale: float) -> Iterator[pa.RecordBatch]:
        """For batches of (id, label, vector), the best rows of each search as ``about``, row_id and score."""
        scores = np.full((len(self.anchor), self.most), _LEAST)
        row_ids = np.zeros_like(scores)
        filled = np.zeros(scores.shape, bool)
        known = self.labels.dictionary_encode()
        codes = known.indices.to_numpy()
        for batch in batches:
            for lo in range(0, batch.num_rows, ROWS_AT_ONCE):
                ids, labels, vectors = batch.slice(lo, ROWS_AT_ONCE).columns
                ids = ids.to_numpy()
                rows = whole_vectors(vectors, self.vectors.shape[1], scale)
                label = pc.index_in(labels, known.dictionary).fill_null(-1).to_numpy()
                for start in range(0, len(self.anchor), SEARCHES_AT_ONCE):
                    some = slice(start, start + SEARCHES_AT_ONCE)
                    first, last = self.anchor[some][0], self.anchor[some][-1] + 1
                    fits = (codes[first:last, None] == label) == self.own_label
                    fits &= self.ids[first:last, None] != ids
                    own = self.anchor[some] - first
                    found = packed_scores(self.vectors[first:last], rows)[own]
                    floor = np.maximum(self.low[some], scores[some, -1])
                    search, at = np.nonzero(fits[own] & (found >= floor[:, None]) & (found <= self.high[some, None]))
                    if not len(search):
                        continue
                    had = np.nonzero(filled[some])
                    kept, rank, score, row_id = best_rows(
                        np.concatenate([search, had[0]]),
                        np.concatenate([found[search, at], scores[some][had]]),
                        np.concatenate([ids[at], row_ids[some][had]]),
                        self.most,
                    )
                    place = start + kept, rank
                    scores[place], row_ids[place], filled[place] = score, row_id, True
        search, rank = np.nonzero(filled)
        about = self.about.take(pa.array(search))
        columns = [*about.columns, pa.array(row_ids[search, rank]), pa.array(scores[search, rank])]
        yield pa.RecordBatch.from_arrays(columns, names=[*about.schema.names, "row_id", "score"])


def _best(rows: DataFrame, searches: Searches, scale: float) -> DataFrame:
    """The best rows of each search over all tasks, with their rank."""
    shared = rows.sparkSession.sparkContext.broadcast(searches)
    names = searches.about.schema.names
    schema = ", ".join(f"{n} long" for n in [*names, "row_id", "score"])
    found = rows.mapInArrow(lambda batches: shared.value.run(batches, scale), schema)
    # Repeated rows share their rank and count once.
    rank = F.dense_rank().over(Window.partitionBy(*names).orderBy(F.desc("score"), "row_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= searches.most).distinct()


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
    scale: float = 256,
    anchor_bytes: int = ANCHOR_BYTES,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor.

    An anchor's positives are the ``positives`` rows of its label with the highest scores; the negatives
    of each are the ``negatives`` best rows of other labels that score between ``least_percent`` and
    ``most_percent`` of it. Ties go to the smaller id. A score is the inner product of floor(``scale`` * x)
    over the components x, exact while it fits 64 bits.

    Ids are whole numbers. Rows take no part if their id, label, vector or any component is null, or a
    component isn't finite. Vectors may differ in length; missing components count as 0. Identical rows
    count once, and no row is compared with another of its own id. Positives without negatives, and so
    all positives that score below 0, give no rows.
    """
    spark = vectors.sparkSession
    unusable = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & ~unusable
    columns = [F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")]
    rows = vectors.where(usable).select(*columns)
    anchors = vectors.where(usable & is_anchor).select(*columns)
    size = anchors.agg(F.sum(F.size("vector") + 2).alias("numbers")).first()["numbers"] or 0
    parts = -(-size * 8 // anchor_bytes)

    folder = fresh_folder(spark, "hard-negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(folder)
    for part in range(parts):
        table = anchors.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).distinct().toArrow().combine_chunks()
        if not table.num_rows:
            continue
        ids, labels, held = (table.column(c).combine_chunks() for c in ("id", "label", "vector"))
        own = {"ids": ids.to_numpy(), "labels": labels}
        own["vectors"] = whole_vectors(held, pc.max(pc.list_value_length(held)).as_py(), scale)
        n = len(ids)
        number = np.arange(n)
        about = pa.RecordBatch.from_arrays([pa.array(number), ids], names=["anchor", "anchor_id"])
        search = Searches(**own, anchor=number, low=np.full(n, _LEAST), high=np.full(n, _MOST), own_label=True, most=positives, about=about)
        best = _best(rows, search, scale).orderBy("anchor", "rank").toArrow()

        score = best["score"].to_numpy()
        low, high = -(-least_percent * score // 100), most_percent * score // 100
        able = low <= high
        best, low, high = best.filter(pa.array(able)), low[able], high[able]
        names = {"anchor_id": "anchor_id", "row_id": "positive_id", "score": "positive_score"}
        about = pa.RecordBatch.from_arrays([best[c].combine_chunks() for c in names], names=list(names.values()))
        search = Searches(**own, anchor=best["anchor"].to_numpy(), low=low, high=high, own_label=False, most=negatives, about=about)
        found = _best(rows, search, scale).withColumnsRenamed({"row_id": "negative_id", "score": "negative_score"})
        found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder)
