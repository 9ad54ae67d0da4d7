"""Wall-clock values do not move with the session time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from layercake.plans import layers
from layercake.sources.csv import csv_lines
from tests.conftest import raw_rows

D = dt.datetime


@pytest.fixture()
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_time_in_a_daylight_saving_gap_is_written_as_typed(new_york):
    # A made-up registration. 02:30 on 2025-03-09 does not exist in New York; the value has no zone, so it stays.
    rows = [(1, "Ann", "ann@x.org", "1990-01-01", "2025-03-09 02:30:00", "active", D(2025, 3, 9, 23))]
    silver = layers.positioned_silver(layers.silver_of(layers.bronze_of(raw_rows(new_york, rows)), "2025-04-10"))
    lines = {r.line_no: r.line for r in csv_lines(silver, ["email", "signup_date"], F.col("position")).collect()}
    assert lines[2] == "ann@x.org,2025-03-09 02:30:00"


def test_day_limits_follow_the_wall_clock(new_york):
    # Made-up registrations landing one second apart across midnight.
    rows = [
        (1, "Ann", "ann@x.org", "1990-01-01", None, "active", D(2025, 1, 1, 23, 59, 59)),
        (2, "Bo", "bo@x.org", "1990-01-01", None, "active", D(2025, 1, 2, 0, 0, 0)),
    ]
    kept = layers.landed_through(raw_rows(new_york, rows), dt.date(2025, 1, 1)).collect()
    assert [r.row_id for r in kept] == [1]
