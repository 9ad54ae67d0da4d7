"""Runs found on the grammar against runs found by comparing all words. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from layercake.llm.periodic_runs import find_runs, with_runs


def plain_runs(words, least):
    """Every maximal stretch of three or more of its smallest periods, by trying all periods."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, 3 * period) and (start, length) not in found:
                found[start, length] = period
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def found(texts, least):
    rows = np.cumsum([0] + [len(t) for t in texts])
    start, end, period = find_runs(np.array([w for t in texts for w in t], np.int32), rows, least)
    text = np.searchsorted(rows, start, "right") - 1
    got = [[] for _ in texts]
    for t, s, e, p in zip(text, start, end, period, strict=True):
        got[t].append((int(s - rows[t]), int(e - s), int(p)))
    return got


def fibonacci(n):
    a, b = [1], [1, 0]
    while len(b) < n:
        a, b = b, b + a
    return b[:n]


def texts_of(rnd, kind):
    if kind == "letters":
        return [[rnd.randrange(rnd.choice([1, 2, 2, 3])) for _ in range(rnd.randrange(120))] for _ in range(60)]
    texts = []
    for _ in range(40):
        text = [rnd.randrange(50) for _ in range(rnd.randrange(60))]
        for _ in range(rnd.randrange(1, 4)):
            unit = [rnd.randrange(rnd.choice([2, 50])) for _ in range(rnd.randrange(1, 30))]
            text += unit * rnd.randrange(2, 6) + unit[: rnd.randrange(len(unit) + 1)] + [rnd.randrange(50) for _ in range(rnd.randrange(5))]
        texts.append(text * rnd.choice([1, 1, 1, 3]))
    return texts


@pytest.mark.parametrize("kind", ["letters", "stretches"])
@pytest.mark.parametrize("least", [3, 7, 24])
def test_runs_match_all_periods(kind, least):
    rnd = random.Random(least)
    for _ in range(12):
        texts = texts_of(rnd, kind)
        assert found(texts, least) == [plain_runs(t, least) for t in texts]


def test_words_that_are_full_of_repeats():
    thue_morse = [bin(i).count("1") % 2 for i in range(1024)]
    texts = [fibonacci(600), thue_morse, [], [5], [7] * 23, [7] * 24, ([1, 1, 2] * 9 + [3]) * 4]
    for least in (3, 24):
        assert found(texts, least) == [plain_runs(t, least) for t in texts]
    assert found([thue_morse], 3) == [[]]


def test_one_word_a_hundred_thousand_times():
    assert found([[4] * 100_000, [1, 2] * 50_000], 24) == [[(0, 100_000, 1)], [(0, 100_000, 2)]]


def test_runs_of_documents(spark):
    song = "la la LA " * 10
    texts = [None, "", " \n\t ", "one two", song, f"so \x0b{song}\n end", song, "la " * 24, "la\xa0" * 30]
    rows = [(i, t, "mine", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[4]], "doc_id long, text string, runs string, collapsed int")
    result = with_runs(docs)
    assert result.columns == ["doc_id", "text", "runs", "collapsed"]
    got = sorted((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in result.collect())
    nothing = [(0, [], ""), (1, [], ""), (2, [], ""), (3, [], "one two")]
    sung = [(4, [(0, 30, 3)], "la la LA")] * 2
    more = [(5, [(1, 30, 3)], "so la la LA end"), (6, [(0, 30, 3)], "la la LA"), (7, [(0, 24, 1)], "la")]
    assert got == [*nothing, *sung, *more, (8, [], "la\xa0" * 30)]
    assert with_runs(docs.limit(0)).count() == 0
