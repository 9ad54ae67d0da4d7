"""Telling apart rows that can't be in a long list from those that may be, without a shuffle.

A list of millions of keys is too long to send to every task, and joining it would shuffle every row, though
few rows are in it. Its keys are marked in one field of bits, which is sent instead. A row whose bit isn't
set is in no list; the others, with some few that only share a bit with a listed key, are left to an exact step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the field, sent as up to a 64th of so many rows. Five million keys set about 7 % of them.
BITS = 2**26


def split_by_list(rows: DataFrame, key: str, listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows whose ``key`` is not in ``listed``, rows whose key may be); ``listed`` has a column ``key`` too.

    A null key counts as listed if the list holds a null.
    """
    place = F.pmod(F.xxhash64(key), F.lit(BITS))
    marks = listed.select(place.alias("_place")).groupBy(F.expr("_place div 64").alias("_word"))
    marks = marks.agg(F.expr("bit_or(shiftleft(1L, cast(_place % 64 AS INT)))").alias("_bits"))
    marked = rows.withColumn("_place", place).join(F.broadcast(marks), F.expr("_place div 64 = _word"), "left")
    may_be = F.expr("coalesce(getbit(_bits, cast(_place % 64 AS INT)) = 1, false)")
    return marked.where(~may_be).select(*rows.columns), marked.where(may_be).select(*rows.columns)
