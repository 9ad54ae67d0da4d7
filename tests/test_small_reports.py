"""Reports on a few made-up registrations, with the rows they return written out."""

from __future__ import annotations

import tempfile

import pytest

from layercake.plans import dedup, layers, profiling, reports
from tests.conftest import raw_rows

# Made up: ana registers twice and once as a replayed copy, two rows have no valid address.
ROWS = [
    (1, "Ana", "ana@lake.test", "1990-01-01", "2024-01-02", "active"),
    (2, "Ana B", " ANA@lake.test", "NA", "2024-02-01", "Active"),
    (2, "Ana B", " ANA@lake.test", "NA", "2024-02-01", "Active"),
    (3, "Bo", "bo@hill.test", "2000-05-06", None, "pending"),
    (4, "Cy", "cy@hill.test", "1985-01-01", "2024-04-01", "inactive"),
    (5, "Di", "di(at)hill", "1980-01-01", "N/A", "active"),
    (6, "Ed", None, "1980-01-01", "2024-04-01", "null"),
]


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw_rows(spark, ROWS).write.parquet(f"{path}/raw_users.parquet")
    return path


def test_gold_as_csv(spark, folder):
    lines = [r.line for r in layers.csv_sink(spark, folder).orderBy("line_no").collect()]
    assert lines[0] == "age_group,active,inactive,total" and len(lines) == 12
    assert [x for x in lines[1:] if not x.endswith(",0,0,0")] == ["31-40,1,0,1", "41-50,0,1,1"]


def test_rows_of_one_address(spark, folder):
    # The report looks up the shared placeholder address unless told otherwise.
    found = dedup.rows_for_key(spark, folder, "ana@lake.test")
    assert sorted((r.row_id, r.name, r.subscription_status) for r in found.collect()) == [(1, "ana", "active"), (2, "ana b", "Active")]
    assert dedup.rows_for_key(spark, folder, "ANA@lake.test").count() == 0


def test_rows_of_addresses_that_occur_again(spark, folder):
    assert sorted((r.row_id, r.group_rows) for r in dedup.duplicate_rows(spark, folder).collect()) == [(1, 2), (2, 2), (5, 2), (6, 2)]


def test_statuses_as_columns(spark, folder):
    few = {r.age_group: (r.active, r.pending) for r in reports.status_pivot(spark, folder, ["active", "pending"]).collect()}
    assert len(few) == 11 and {k: v for k, v in few.items() if any(v)} == {"31-40": (1, 0), "21-30": (0, 1)}
    every = reports.status_pivot(spark, folder, None)
    assert every.columns == ["age_group", "active", "inactive", "pending"]
    assert {tuple(r) for r in every.collect() if any(r[1:])} == {("21-30", 0, 0, 1), ("31-40", 1, 0, 0), ("41-50", 0, 1, 0)}


def test_value_counts(spark, folder):
    counts = sorted(tuple(r) for r in profiling.value_counts(spark, folder).select("rank", "value", "rows").collect())
    assert counts == [(1, "active", 2), (2, "Active", 1), (3, "inactive", 1), (4, "pending", 1)]


def test_column_profile(spark, folder):
    profile = {r.column_name: (r.ordinal, r.data_type, r.non_null, r.rows) for r in profiling.column_profile(spark, folder).collect()}
    assert profile["row_id"] == (1, "bigint", 6, 6) and profile["landed_at"] == (4, "timestamp_ntz", 6, 6)
    counts = {name: values[2] for name, values in profile.items()}
    assert counts["email"] == 5 and counts["date_of_birth"] == 5 and counts["signup_date"] == 4 and counts["subscription_status"] == 5


def test_surplus_rows_by_address(spark, folder):
    # As typed all addresses differ; cleaned, ana's two are one, and so are the two without a valid address.
    assert tuple(profiling.duplicate_count(spark, folder).first()) == (0, 2)
