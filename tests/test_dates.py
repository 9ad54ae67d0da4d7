"""Date parsing, ages and bands, case by case."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from layercake.functions import dates
from layercake.operators.cleaning import with_parsed_dates

D = dt.datetime
PARSE = [
    ("1990-01-31", D(1990, 1, 31)),
    ("1990-01-31 08:30:00", D(1990, 1, 31, 8, 30)),
    ("1990-01-31T08:30:00", D(1990, 1, 31, 8, 30)),
    ("1990/01/31", D(1990, 1, 31)),
    ("02/03/1990", D(1990, 2, 3)),
    ("31/01/1990", D(1990, 1, 31)),
    ("19900131", D(1990, 1, 31)),
    ("Jan 31, 1990", D(1990, 1, 31)),
    ("  1990-1-5 ", D(1990, 1, 5)),
    ("1990-02-30", None),
    ("0000-00-00", None),
    ("not-a-date", None),
    ("1500-01-01", None),
    ("1677-09-21", None),
    ("1677-09-22", D(1677, 9, 22)),
    ("2262-04-11", D(2262, 4, 11)),
    ("2262-04-12", None),
    ("01/02/90", None),
    ("1990-01-31 25:00:00", None),
    ("", None),
    (None, None),
]


def test_date_coerce_cases(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(PARSE)], "i INT, v STRING")
    got = [r.o for r in df.select("i", dates.date_coerce(F.col("v")).alias("o")).orderBy("i").collect()]
    assert got == [w for _, w in PARSE]


def test_parsing_both_dates_is_code_that_the_jvm_compiles(spark, capsys):
    df = spark.createDataFrame([("1990-01-31", "02/03/2025")], "date_of_birth STRING, signup_date STRING")
    with_parsed_dates(df).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # longer methods are interpreted, many times slower


def test_date_form_names(spark):
    values = ["1990-01-31", "02/03/1990", "31/01/1990", "Jan 31, 1990", "19900131", "junk", None, "1990-02-30"]
    want = ["yyyy-M-d", "M/d/yyyy", "d/M/yyyy", "Mon d, yyyy", "yyyyMMdd", "unparsed", "null", "unparsed"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, v STRING")
    got = [r.o for r in df.select("i", dates.date_form(F.col("v")).alias("o")).orderBy("i").collect()]
    assert got == want


@pytest.mark.parametrize(
    "birth,as_of,want",
    [
        ("1990-04-10", "2025-04-10", 35),
        ("1990-04-11", "2025-04-10", 34),
        ("2000-02-29", "2025-02-28", 24),
        ("2000-02-29", "2025-03-01", 25),
        ("2025-06-01", "2025-04-10", -1),
        (None, "2025-04-10", None),
    ],
)
def test_age_years(spark, birth, as_of, want):
    df = spark.createDataFrame([(birth,)], "b STRING")
    got = df.select(dates.age_years(F.to_timestamp("b"), as_of).alias("a")).first().a
    assert got == want


def test_age_band_edges(spark):
    ages = [-1, 0, 9, 10, 20, 99, 100, 109, 110, None]
    want = [None, "0-10", "0-10", "11-20", "21-30", "91-100", "101+", "101+", None, None]
    df = spark.createDataFrame([(i, a) for i, a in enumerate(ages)], "i INT, a INT")
    got = [r.o for r in df.select("i", dates.age_band(F.col("a")).alias("o")).orderBy("i").collect()]
    assert got == want


def test_both_ends_of_the_range_are_whole_days(spark):
    texts = ["1677-09-21 23:59:59", "1677-09-22", "2262-04-11 23:59:59", "2262-04-12"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", dates.date_coerce(F.col("t")).alias("d"))
    assert [r.d is not None for r in rows.orderBy("i").collect()] == [False, True, True, False]
