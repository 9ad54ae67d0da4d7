"""Changes between neighbouring rows of a key, and words one slip apart, against plain definitions."""

from __future__ import annotations

import random
import string

import pytest

from layercake.operators.changes import value_changes
from layercake.operators.slips import one_slip_apart


@pytest.mark.parametrize("ids_per_task", [1, 7, 10_000])
def test_changes_do_not_depend_on_the_ranges(spark, ids_per_task):
    rnd = random.Random(1)
    rows = [(i, rnd.choice("aaab"), rnd.choice("xyz")) for i in rnd.sample(range(900), 400)]
    last, want = {}, []
    for i, key, value in sorted(rows):
        if last.get(key, value) != value:
            want.append((i, key, value, last[key]))
        last[key] = value
    # Replayed copies change nothing.
    df = spark.createDataFrame(rows + rows[:50], "row_id LONG, k STRING, v STRING")
    changes = value_changes(df, "k", "v", ids_per_task=ids_per_task)
    assert changes.columns == ["row_id", "k", "v", "previous"]
    assert sorted({tuple(r) for r in changes.collect()}) == sorted(want)


def slips_of(word):
    letters = "ab."
    for i in range(len(word) + 1):
        for c in letters:
            yield word[:i] + c + word[i:]
            yield word[:i] + c + word[i + 1 :]
        yield word[:i] + word[i + 1 :]
        yield word[:i] + word[i + 1 : i + 2] + word[i : i + 1] + word[i + 2 :]


def test_words_one_slip_apart(spark):
    rnd = random.Random(2)
    words, targets = ({"".join(rnd.choice("ab.") for _ in range(rnd.randrange(1, 6))) for _ in range(120)} for _ in range(2))
    got = one_slip_apart(*(spark.createDataFrame([(w,) for w in x], f"{n} STRING") for x, n in ((words, "word"), (targets, "target"))))
    want = {(w, t) for w in words for t in targets & set(slips_of(w)) if t != w}
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(want) and set(rows) == want


def test_slips_of_a_domain(spark):
    typed = ["gmial.test", "gmal.test", "gmaill.test", "gmsil.test", "gmaill.tst", "gmail.com", "gmail.test", "gamli.test"]
    words = spark.createDataFrame([(w,) for w in [*typed, *string.ascii_lowercase]], "word STRING")
    found = one_slip_apart(words, spark.createDataFrame([("gmail.test",)], "target STRING"))
    assert sorted(r.word for r in found.collect()) == ["gmaill.test", "gmal.test", "gmial.test", "gmsil.test"]
