"""Words of many texts at once, as 64-bit hashes computed on the UTF-8 bytes of an Arrow column.

A word is a maximal run of word bytes; A-Z counts as a-z. Hashing whole columns with
numpy costs a few nanoseconds a byte, where a regular expression per text costs a hundred.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Texts are worked on in blocks of about this many bytes, so memory does not follow the batch size.
BLOCK_BYTES = 500_000
BLOCK_ROWS = 200
#: Texts reach the tasks' Python in batches of this many bytes, unless the session says otherwise.
BATCH_BYTES = 1_000_000

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_MULTIPLIER = 0x9E3779B97F4A7C15


def word_bytes(separators: bytes) -> np.ndarray:
    """For each byte value, whether it belongs to a word."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


#: Words between white space.
SPACED = word_bytes(b" \t\n\v\f\r")
#: Words of digits, letters and everything beyond ASCII.
PLAIN = word_bytes(bytes(c for c in range(128) if not chr(c).isalnum()))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def giving_back(function: Callable) -> Callable:
    """The same function of batches, after which its task's worker gives memory back to the system.

    Workers live on for other tasks and would keep what the largest of them needed.
    """

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()
        release = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
        if release:
            release(0)

    return bounded


def map_texts(documents: DataFrame, function: Callable, schema: StructType | str) -> DataFrame:
    """mapInArrow in batches of bounded bytes: ten thousand long texts would fill a task's memory."""
    conf = documents.sparkSession.conf
    if _BATCH_SETTING not in conf.getAll:
        conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    return documents.mapInArrow(giving_back(function), schema)


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in slices of at most BLOCK_ROWS texts and about BLOCK_BYTES bytes (one text at least)."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, min(start + BLOCK_ROWS, int(np.searchsorted(ends, done + BLOCK_BYTES, "right"))))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset of each row in them; nulls are empty."""
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def hashed_words(texts: pa.Array, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, offset of each row's first word), rows in order.

    The hash of a word is the difference of two prefix sums of byte values times powers
    of an odd number, brought back to the word's start by the inverse power.
    """
    data, rows = utf8(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    edge = inside[1:] != inside[:-1]
    # A row's edge also parts two words, when word bytes stand on both sides of it.
    inner = np.unique(rows[1:-1])
    inner = inner[(inner > 0) & (inner < len(data))]
    split = inner[inside[inner] & inside[inner + 1]]
    edges = np.flatnonzero(edge)
    if len(split):
        edges = np.sort(np.concatenate([edges, split, split]))
    starts, ends = edges[::2], edges[1::2]

    size = max(1 << BLOCK_BYTES.bit_length(), 1 << len(data).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(_MULTIPLIER, size)[: len(data)], out=sums[1:])
    inverse = _powers(pow(_MULTIPLIER, -1, 1 << 64), size)
    return mix((sums[ends] - sums[starts]) * inverse[starts]), np.searchsorted(starts, rows)
