"""Hashed character n-grams of many texts at once.

Texts are lower-cased and everything but letters becomes a space, so grams see words and
their edges only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_PAD = " " * 7


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point of the basic plane, itself if it is a letter, else a space."""
    return np.array([c if chr(c).isalpha() else 32 for c in range(65536)], np.uint32)


def letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(code points of all texts, offset of each); a gram from one text never reaches into the next."""
    padded = [_PAD + (t or "").lower() for t in texts.to_pylist()]
    rows = np.concatenate([[0], np.cumsum([len(t) for t in padded])])
    codes = np.frombuffer(("".join(padded) + _PAD).encode("utf-32-le", "surrogatepass"), np.uint32)
    found = _letters()[np.minimum(codes, 65535)]
    beyond = np.flatnonzero(codes > 65535)
    if len(beyond):
        distinct, at = np.unique(codes[beyond], return_inverse=True)
        found[beyond] = np.array([c if chr(c).isalpha() else 32 for c in distinct.tolist()], np.uint32)[at]
    return found, rows


def hashed_grams(codes: np.ndarray, sizes: range, bits: int) -> Iterator[np.ndarray]:
    """For each size, the bucket of the gram that starts at each position."""
    total = codes.astype(np.uint32)
    for size in range(1, sizes.stop):
        if size > 1:
            total = total[:-1] * np.uint32(0x01000193) + codes[size - 1 :]
        if size in sizes:
            mixed = (total ^ (total >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * size)
            yield (mixed ^ (mixed >> np.uint32(13))) * np.uint32(0x9E3779B1) >> np.uint32(32 - bits)


def drawn(share: Column, *key: Column) -> Column:
    """Whether a row belongs to a random but repeatable sample that holds ``share`` of all rows."""
    return F.shiftrightunsigned(F.xxhash64(*key), 11) / F.lit(float(1 << 53)) < share
