"""Name and e-mail rules, case by case, plus their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from layercake.functions import text


def _apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, v STRING")
    return [r.o for r in df.select("i", fn(F.col("v")).alias("o")).orderBy("i").collect()]


# Made-up names and addresses for the test, with the kinds of damage found at intake.
NAMES = [
    ("  Ana LIMA ", "ana lima"),
    ("Ana   Lima", "ana   lima"),
    ("\tJOÃO \n", "joão"),
    ("   ", ""),
    ("　Zé ", "zé"),
    ("JÕ", "jõ"),
    (None, None),
]

EMAILS = [
    (" Ana@Example.COM ", "ana@example.com"),
    ("anaexample.com", "ana@example.com"),
    ("ANAHOTMAIL.com.br", "ana@hotmail.com.br"),
    ("ANAHOTMAIL.test", "ana@hotmail.test"),
    ("ana@outlook", "ana@outlook.com"),
    ("ana.limayahoo", "ana.lima@yahoo.com"),
    ("gmailfanexample.com", "gmailfan@example.com"),
    ("gmail.fangmail.com", None),
    ("anaproton.me", None),
    ("ana@example.", "ana@example..com"),
    ("ana@site.c", "ana@site.c.com"),
    ("a+b_c%d@x-y.org", "a+b_c%d@x-y.org"),
    ("ana@", None),
    ("ana lima@example.com", None),
    ("joão@example.com", None),
    ("invalid-email", None),
    ("broken-ana", None),
    ("  ", None),
    (None, None),
]


def test_name_normalize_cases(spark):
    got = _apply(spark, text.name_normalize, [v for v, _ in NAMES])
    assert got == [w for _, w in NAMES]


def test_email_clean_cases(spark):
    got = _apply(spark, text.email_clean, [v for v, _ in EMAILS])
    assert got == [w for _, w in EMAILS]


@pytest.mark.parametrize(
    "step,value,want",
    [
        (text.email_repair_at, "anagmail.test", "ana@gmail.test"),
        (text.email_repair_at, "gmail.fangmail.test", "@gmail.fan@gmail.test"),
        (text.email_repair_at, "anaproton.me", "anaproton.me"),
        (text.email_repair_at, "a@gmail", "a@gmail"),
        (text.email_repair_suffix, "", ".com"),
        (text.email_repair_suffix, "ana@example.", "ana@example..com"),
        (text.email_validate, "@gmail.fan@gmail.test", None),
        (text.email_validate, "ana@.com", None),
    ],
)
def test_email_steps(spark, step, value, want):
    assert _apply(spark, step, [value]) == [want]


def test_laws_idempotent_and_case_blind(spark):
    values = [v for v, _ in EMAILS + NAMES]
    once = _apply(spark, text.email_clean, values)
    twice = _apply(spark, text.email_clean, once)
    assert once == twice
    upper = _apply(spark, text.email_clean, [None if v is None else v.upper() for v in values])
    assert upper == once
    n1 = _apply(spark, text.name_normalize, values)
    assert _apply(spark, text.name_normalize, n1) == n1


def test_null_tokens_are_exact(spark):
    got = _apply(spark, text.null_tokens_to_null, ["NA", " NA", "na", "", "None", "#N/A N/A", "007"])
    assert got == [None, " NA", "na", None, None, None, "007"]


def test_only_white_ends_are_trimmed(spark):
    values = ["", " ", "a", " a", "a\u3000", "\u2003a b\u0085", "\u00e9", "\u00a0\u00e9\u00a0", "\u200ba\u200b", "a\tb", None]
    assert _apply(spark, text.strip_ws, values) == [v and v.strip() for v in values]
