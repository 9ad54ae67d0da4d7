"""Context-triggered piecewise hashing: fingerprints that stay alike when texts are edited.

A rolling hash of the last seven bytes decides where a text is cut, so an edit moves only the
cuts near it. Each chunk gives one character of the signature. The block size sets how often
cuts occur and is chosen so that a signature has about 64 characters; a second signature at
twice the block size makes texts of half or double the length comparable. Fingerprints are
"block size:signature:signature at twice the block size"; whatever the text, a signature has at
most MOST_CUTS + 1 characters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layercake.llm.words import map_texts, mix, text_blocks, utf8

WINDOW = 7
LEAST_BLOCK = 3
SIGNATURE_LENGTH = 64
#: Only texts that repeat the same few bytes have so many cuts; they get a larger block size.
MOST_CUTS = 4 * SIGNATURE_LENGTH
ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)

_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
#: Chunks of up to this length differ when bytes change places; in longer ones the weights repeat.
_WEIGHTS = mix(np.arange(1, 4097, dtype=np.uint64)) | np.uint64(1)


def _rolling(data: np.ndarray) -> np.ndarray:
    """A hash of the seven bytes that end at each position (fewer at the start of the text)."""
    values = _VALUES[data].astype(np.uint32)
    total = values.copy()
    for i in range(1, WINDOW):
        total[i:] += values[:-i] * np.uint32(2 * i + 1) ** np.uint32(3)
    return (total ^ (total >> np.uint32(15))) * np.uint32(0x2C1B3C6D)


def _signature(data: np.ndarray, cuts: np.ndarray) -> str:
    """One character for each chunk; a chunk ends with the byte that triggered the cut."""
    starts = np.concatenate([[0], cuts + 1])
    starts = starts[starts < len(data)]
    if not len(starts):
        return ""
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    sums = mix(np.add.reduceat(_VALUES[data] * _WEIGHTS[place % len(_WEIGHTS)], starts))
    return ALPHABET[(sums >> np.uint64(58)).astype(np.int64)].tobytes().decode()


def fingerprint(data: np.ndarray) -> str:
    """The fingerprint of a text given as UTF-8 bytes."""
    if not len(data):
        return f"{LEAST_BLOCK}::"
    rolling = _rolling(data)

    def cuts_at(block: int) -> np.ndarray:
        return np.flatnonzero(rolling % np.uint32(block) == block - 1)

    block = LEAST_BLOCK
    while block * SIGNATURE_LENGTH < len(data):
        block *= 2
    # Multiples of twice the block size are multiples of it, so the coarse cuts are among the fine ones.
    cuts = cuts_at(block)
    while len(cuts) > MOST_CUTS:
        block *= 2
        cuts = cuts_at(block) if block < 1 << 30 else cuts[:0]
    while len(cuts) < SIGNATURE_LENGTH // 2 and block > LEAST_BLOCK:
        finer = cuts_at(block // 2)
        if len(finer) > MOST_CUTS:
            break
        block, cuts = block // 2, finer
    coarse = cuts[rolling[cuts] % np.uint32(2 * block) == 2 * block - 1]
    return f"{block}:{_signature(data, cuts)}:{_signature(data, coarse)}"


def with_fingerprints(documents: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``documents`` with a fingerprint column for each text column: {text column: new column}.

    Equal texts have equal fingerprints. Null and empty texts have an empty signature. New columns
    take the place of any so named.
    """
    docs = documents.drop(*columns.values()).withColumns({new: F.lit("") for new in columns.values()})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, next(iter(columns))):
            known: dict[bytes, str] = {}  # copies, and texts that stand in several columns
            for text, new in columns.items():
                data, rows = utf8(block.column(text))
                marks = []
                for i, j in zip(rows[:-1], rows[1:], strict=True):
                    key = hashlib.blake2b(data[i:j], digest_size=16).digest()
                    if key not in known:
                        known[key] = fingerprint(data[i:j])
                    marks.append(known[key])
                at = block.schema.get_field_index(new)
                block = block.set_column(at, block.schema.field(at), pa.array(marks, pa.string()))
            yield block

    return map_texts(docs, add, docs.schema)


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: one less the edit distance by length.

    Signatures are compared at equal block sizes: both if the texts have the same, the coarse one with
    the fine one if they differ by two, otherwise the likeness is 0. Two empty texts are alike.
    """
    a, b = F.split(a, ":"), F.split(b, ":")
    size_a, size_b = a[0].cast("long"), b[0].cast("long")

    def near(x: Column, y: Column) -> Column:
        longest = F.greatest(F.length(x), F.length(y))
        return F.when(longest == 0, 0.0).otherwise(1 - F.levenshtein(x, y) / longest)

    return (
        F.when((size_a == size_b) & (a[1] == b[1]) & (a[2] == b[2]), 1.0)
        .when(size_a == size_b, F.greatest(near(a[1], b[1]), near(a[2], b[2])))
        .when(size_a == 2 * size_b, near(a[1], b[2]))
        .when(size_b == 2 * size_a, near(a[2], b[1]))
        .otherwise(0.0)
    )
