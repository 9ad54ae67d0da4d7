"""Benchmark passages inside documents, found by binary search in suffix arrays of the documents.

Documents are taken in shards of about half a million bytes. Each shard's words form one
sequence, whose suffixes are sorted by as many words as a window has. Every suffix of every
benchmark item is then looked up by binary search, which gives all places in the shard that
begin like it; places that follow each other join into the longest verbatim matches. A shard needs nothing from other shards, so documents are never shuffled. The benchmark is
sent to all tasks in blocks of bounded size; a larger benchmark takes more passes.

The arrays sort 16-bit codes of words, four to a number; matches are confirmed on 64-bit
word hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.llm.words import PLAIN, hashed_words, map_texts, text_blocks
from layercake.sources.storage import checkpoint

#: Bytes of benchmark text looked up in one pass; every task holds their windows, some 20 bytes for each.
PASS_BYTES = 2_000_000


def _packed(codes: np.ndarray) -> np.ndarray:
    """For every position, the codes of its word and the next three as one sortable number."""
    wide = codes.astype(np.uint64)
    wide = (wide[:-1] << np.uint64(16)) | wide[1:]
    return (wide[:-2] << np.uint64(32)) | wide[2:]


class SuffixArray:
    """The sorted suffixes of a sequence of word hashes, compared up to ``depth`` words."""

    def __init__(self, words: np.ndarray, depth: int) -> None:
        self.words = words
        codes = np.concatenate([(words >> np.uint64(48)).astype(np.uint16), np.zeros(depth + 8, np.uint16)])
        self.keys = _packed(codes)
        n = len(words)
        self.order = np.argsort(self.keys[:n])
        # Suffixes alike so far are sorted by their next four words, until the depth is reached.
        for level in range(4, depth, 4):
            before = self._alike(level)
            tied = np.zeros(n, bool)
            tied[1:] |= before
            tied[:-1] |= before
            at = np.flatnonzero(tied)
            if not len(at):
                break
            group = np.cumsum(np.concatenate([[True], ~before]))[at]
            places = self.order[at]
            self.order[at] = places[np.lexsort((self.keys[places + level], group))]

    def _alike(self, level: int) -> np.ndarray:
        """Whether neighbours in the order agree in their first ``level`` words."""
        if level == 4:
            first = self.keys[self.order]
            self._equal = first[1:] == first[:-1]
        else:
            at = np.flatnonzero(self._equal)
            key = self.keys
            same = key[self.order[at] + level - 4] == key[self.order[at + 1] + level - 4]
            self._equal[at[~same]] = False
        return self._equal

    def find(self, queries: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(first, end) in the order of the suffixes that begin with each query's first ``lengths`` words.

        ``queries`` has one row of word hashes for each query.
        """
        codes = (queries >> np.uint64(48)).astype(np.uint64)
        low = np.zeros(len(queries), np.int64)
        high = np.full(len(queries), len(self.words), np.int64)
        for level in range(0, queries.shape[1], 4):
            part = codes[:, level : level + 4]
            shifts = np.array([48, 32, 16, 0], np.uint64)[: part.shape[1]]
            inside = np.clip(lengths[:, None] - level - np.arange(part.shape[1]), 0, 1).astype(bool)
            least = np.where(inside, part << shifts, np.uint64(0)).sum(axis=1, dtype=np.uint64)
            used = np.clip(lengths - level, 0, 4)
            free = np.array([0xFFFFFFFFFFFFFFFF, 0xFFFFFFFFFFFF, 0xFFFFFFFF, 0xFFFF, 0], np.uint64)[used]
            low, high = self._bound(least, low, high, level, False), self._bound(least | free, low, high, level, True)
        return low, high

    def _bound(self, key: np.ndarray, low: np.ndarray, high: np.ndarray, level: int, after: bool) -> np.ndarray:
        """Binary search of all queries at once, each within its own range."""
        low, high = low.copy(), high.copy()
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            found = self.keys[self.order[middle] + level]
            right = found <= key[open_] if after else found < key[open_]
            low[open_[right]] = middle[right] + 1
            high[open_[~right]] = middle[~right]
        return low


class Windows:
    """The distinct windows of some benchmark items and where in which items each stands."""

    def __init__(self, benchmark: pa.Table, window: int) -> None:
        words, rows = hashed_words(benchmark.column("text").combine_chunks(), PLAIN)
        held: dict[bytes, list[tuple[str, int]]] = {}
        for item, start, end in zip(benchmark.column("item_id").to_pylist(), rows[:-1], rows[1:], strict=True):
            own = words[start:end]
            for i in range(max(1, len(own) - window + 1) if len(own) else 0):
                held.setdefault(own[i : i + window].tobytes(), []).append((item, i))
        self.lengths = np.array([len(k) // 8 for k in held], np.int64)
        self.table = np.zeros((len(held), window), np.uint64)
        for i, key in enumerate(held):
            self.table[i, : self.lengths[i]] = np.frombuffer(key, np.uint64)
        self.owners = list(held.values())

    def places(self, words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(window, position of its first word), by position, of all places inside single documents."""
        if not len(words) or not len(self.table):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        array = SuffixArray(words, self.table.shape[1])
        low, high = array.find(self.table, self.lengths)
        count = high - low
        window = np.repeat(np.arange(len(count)), count)
        place = array.order[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
        fits = place + self.lengths[window] <= rows[np.searchsorted(rows, place, "right")]
        window, place = window[fits], place[fits]
        right = np.ones(len(place), bool)
        for i in range(self.table.shape[1]):
            inside = i < self.lengths[window]
            right &= ~inside | (words[np.minimum(place + i, len(words) - 1)] == self.table[window, i])
        window, place = window[right], place[right]
        order = np.argsort(place, kind="stable")
        return window[order], place[order]

    def matches(self, window: np.ndarray, place: np.ndarray) -> list[dict]:
        """The longest verbatim matches of one document: windows that follow each other in an item are one."""
        open_: dict[tuple[str, int], dict] = {}
        done = []
        for w, at in zip(window.tolist(), place.tolist(), strict=True):
            for item, i in self.owners[w]:
                last = open_.get((item, at - i))
                if last is None or last["end"] < at + self.lengths[w] - 1:
                    last = open_[item, at - i] = {"item_id": item, "start": at, "end": at}
                    done.append(last)
                last["end"] = at + int(self.lengths[w])
        return done


MATCH = pa.struct([("item_id", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


def _searched(docs: DataFrame, windows: Windows, text_col: str) -> DataFrame:
    """The documents with the matches of one benchmark block added to their own."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text_col):
            words, rows = hashed_words(block.column(text_col), PLAIN)
            found, place = windows.places(words, rows)
            bounds = np.searchsorted(place, rows)
            matches = [
                (known or []) + windows.matches(found[i:j], place[i:j] - start)
                for known, i, j, start in zip(block.column("matches").to_pylist(), bounds[:-1], bounds[1:], rows[:-1], strict=True)
            ]
            block = block.set_column(block.schema.get_field_index("matches"), "matches", pa.array(matches, pa.list_(MATCH)))
            yield block.set_column(block.schema.get_field_index("n_words"), "n_words", pa.array(np.diff(rows), pa.int64()))

    return map_texts(docs, search, docs.schema)


def benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, *, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", window: int = 13
) -> DataFrame:
    """``documents`` with n_words, n_hit and matches in place of any columns so named.

    matches lists every longest verbatim match of ``window`` or more words with an item, as
    (item_id, start, end) in words of the document; a shorter item matches as a whole. n_hit is
    the number of words inside any match. Null and wordless texts and items match nothing;
    repeated rows are kept, each with the same result.
    """
    docs = documents.drop("n_words", "n_hit", "matches").withColumns(
        {"n_words": F.lit(0).cast("long"), "matches": F.lit(None).cast("array<struct<item_id:string,start:long,end:long>>")}
    )
    items = benchmark.select(F.col(item_col).cast("string").alias("item_id"), F.col(item_text_col).alias("text"))
    passes = items.agg(F.ceil(F.coalesce(F.sum(F.octet_length("text")), F.lit(1)) / PASS_BYTES)).first()[0]
    for i in range(max(1, passes)):
        own = items if passes <= 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i)
        docs = _searched(docs, Windows(own.toArrow(), window), text_col)
        if passes > 1:
            # One pass at a time: together they would hold all of the benchmark in every task.
            docs = checkpoint(docs)
    # Matches ordered by their start; the words of each that no earlier one covers are counted.
    spans = F.array_sort(F.transform("matches", lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))))
    covered = F.aggregate(
        spans,
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto")),
        lambda a, m: F.struct((a["n"] + F.greatest(F.lit(0), m["end"] - F.greatest(m["start"], a["upto"]))).alias("n"), F.greatest(a["upto"], m["end"]).alias("upto")),
    )["n"]
    return docs.withColumn("n_hit", covered)


def is_contaminated(percent: int = 5) -> Column:
    """Whether hit words make up ``percent`` of a document's words or more."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and the items they come from."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = benchmark_matches(documents, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
