"""Words one slip of the keyboard apart, without comparing every word with every other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _shortened(words: DataFrame, word: str, name: str) -> DataFrame:
    """(word, key, at, lost): the word itself at 0, and what is left of it without each of its characters."""
    places = F.sequence(F.lit(0), F.length(word))
    keys = F.transform(
        places,
        lambda i: F.struct(
            F.when(i == 0, F.col(word)).otherwise(F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word)))).alias("key"),
            i.alias(f"{name}_at"),
            F.when(i > 0, F.substring(word, i, F.lit(1))).alias(f"{name}_lost"),
        ),
    )
    return words.select(F.col(word).alias(name), F.inline(keys))


def one_slip_apart(words: DataFrame, targets: DataFrame, word: str = "word", target: str = "target") -> DataFrame:
    """(word, target) pairs that differ by exactly one slip, from two tables of distinct words.

    A slip is one character added, dropped or replaced, or two neighbours swapped. Words that are one slip
    apart are equal once a character is taken out of one or both, so each word is listed under what
    is left of it without each of its characters, and only words listed together are compared.
    """
    both = _shortened(words, word, "_a").join(_shortened(targets, target, "_b"), "key")
    at, other = F.col("_a_at"), F.col("_b_at")
    dropped = (at == 0) != (other == 0)
    replaced = (at == other) & (at > 0)
    swapped = (F.abs(at - other) == 1) & (F.col("_a_lost") == F.col("_b_lost"))
    one = both.where((F.col("_a") != F.col("_b")) & (dropped | replaced | swapped))
    return one.select(F.col("_a").alias(word), F.col("_b").alias(target)).distinct()
