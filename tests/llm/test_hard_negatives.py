"""Packed products against plain ones, and mined negatives against a search of all pairs. All vectors are made up."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from layercake.llm.hard_negatives import hard_negatives, packed_scores

SCHEMA = "vec_id long, embedding array<float>, label string, score int"


@pytest.mark.parametrize("largest", [0, 1, 90, 256, 40_000, 3_000_000, 150_000_000])
def test_packed_scores_are_exact(largest):
    rng = np.random.default_rng(largest)
    for size, anchors, rows in ((1, 1, 1), (64, 9, 50), (7, 3, 1), (300, 2, 5), (0, 2, 3), (5, 0, 3)):
        a, r = (rng.integers(-largest, largest + 1, (n, size)) for n in (anchors, rows))
        want = [[sum(x * y for x, y in zip(p, q, strict=True)) for q in r.tolist()] for p in a.tolist()]
        assert packed_scores(a, r).tolist() == want
        extreme = np.full_like(a, -largest), np.where(r > 0, largest, -largest)
        assert packed_scores(*extreme).tolist() == (extreme[0] @ extreme[1].T).tolist()


def plain(rows, positives, negatives):
    usable = {}
    for i, v, label, _ in rows:
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v):
            usable[i] = ([math.floor(256 * float(np.float32(x))) for x in v], label)
    found = []
    for a, (v, label) in usable.items():
        if a % 5:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w, strict=False)), i, other == label) for i, (w, other) in usable.items() if i != a)
        for p, i, _ in [s for s in scores if s[2]][:positives]:
            fitting = [s for s in scores if not s[2] and -50 * p <= -100 * s[0] <= -95 * p][:negatives]
            found += [(a, i, rank, n, -p, -s) for rank, (s, n, _) in enumerate(fitting, 1)]
    return sorted(found)


def made_up(rnd, n):
    rows = []
    for i in range(n):
        vector = [rnd.gauss(0.1, 0.3) for _ in range(6)]
        if rnd.random() < 0.3:
            # Ties: few different values.
            vector = [rnd.choice([0.25, 0.5]) for _ in range(6)]
        rows.append((i, vector, rnd.choice("aaab"), 1))
    odd = [(None, [0.5] * 6, "a", 1), (n + 1, None, "a", 1), (n + 2, [0.5] * 6, None, 1), (n + 3, [0.5, None], "a", 1)]
    odd += [(n + 4, [float("nan")] * 6, "a", 1), (n + 5, [float("inf")] * 6, "b", 1), (n + 6, [], "a", 1), (n + 7, [0.5] * 3, "b", 1), (n + 8, [0.5] * 9, "a", 1)]
    return rows + odd + rows[:9]


@pytest.mark.parametrize("anchor_bytes", [32_000_000, 2500])
def test_negatives_match_a_search_of_all_pairs(spark, anchor_bytes):
    rows = made_up(random.Random(4), 150)
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    result = hard_negatives(vectors, F.col("vec_id") % 5 == 0, positives=4, negatives=2, anchor_bytes=anchor_bytes)
    got = sorted(tuple(r) for r in result.collect())
    assert got and got == plain(rows, 4, 2)


def test_nothing_to_mine(spark):
    vectors = spark.createDataFrame([(0, [1.0], "a", 1), (1, [1.0], "b", 1)], SCHEMA)
    for some in (vectors, vectors.limit(0)):
        assert hard_negatives(some, F.col("vec_id") == 0).count() == 0
