"""Merge, silver, gold and the layer jobs on small made-up registrations."""

from __future__ import annotations

import datetime as dt

import pytest
from layercake.operators import dedup
from layercake.operators.cleaning import MissingColumnsError, clean_columns
from layercake.operators.report import band_status_counts, gold_report
from layercake.plans import layers
from tests.conftest import raw_rows

D = dt.datetime

# Made-up registrations for the merge: duplicates disagree, gaps are filled from later rows.
MERGE_INPUT = [
    (1, None, "ana@example.com", "junk", "2023-05-01", None),
    (2, "Ana B", "ANAexample.com", None, "2023-01-01", "inactive"),
    (3, "Ana C", "ana@example", "1990-01-01", "2023-02-01", "active"),
    (4, "  ", "bo@gmail.com", "1980-06-01", None, "active"),
    (5, "Bo", "bo@gmail.com", "1981-06-01", None, "inactive"),
    (6, "Cy", "broken", "1970-01-01", "2023-01-01", "active"),
    (7, "Di", None, "1970-01-01", "2023-01-01", "active"),
    (8, "Ed", "ed@yahoo.com", None, "2023-01-01", "active"),
    (9, "Flo", "flo@outlook.com", "2005-04-10", "2023-03-01", "Active"),
]
SILVER_WANT = [
    (1, 9, "flo", "flo@outlook.com", D(2005, 4, 10), D(2023, 3, 1), "Active", 20),
    (2, 1, "ana b", "ana@example.com", D(1990, 1, 1), D(2023, 5, 1), "inactive", 35),
    (3, 4, "", "bo@gmail.com", D(1980, 6, 1), None, "active", 44),
]
COLS = ["position", "row_id", "name", "email", "date_of_birth", "signup_date", "subscription_status", "age"]


def _silver(spark, rows, parts=1):
    raw = raw_rows(spark, rows).repartition(parts)
    return layers.positioned_silver(layers.silver_of(layers.bronze_of(raw), "2025-04-10"))


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_silver_merges_in_arrival_order_under_any_partitioning(spark, parts):
    got = [tuple(r) for r in _silver(spark, MERGE_INPUT, parts).select(*COLS).orderBy("position").collect()]
    assert got == SILVER_WANT


def test_merge_is_order_independent(spark):
    rows = MERGE_INPUT[::-1]
    cleaned = clean_columns(layers.bronze_of(raw_rows(spark, rows)))
    a = sorted(tuple(r) for r in dedup.merge_duplicates(cleaned).collect())
    b = sorted(tuple(r) for r in dedup.merge_duplicates(cleaned.repartition(5)).collect())
    assert a == b


def test_duplicate_rows_and_counts(spark):
    # e-mails a, a, a, b, null, null: five rows in groups of two or more.
    emails = ["a@x.org", "a@x.org", "a@x.org", "b@x.org", None, None]
    cleaned = spark.createDataFrame([(i + 1, e) for i, e in enumerate(emails)], "row_id BIGINT, email STRING")
    rows = dedup.duplicate_rows(cleaned).collect()
    assert sorted((r.row_id, r.group_rows) for r in rows) == [(1, 3), (2, 3), (3, 3), (5, 2), (6, 2)]
    keys = dedup.duplicate_keys(cleaned).collect()
    assert [(r.email, r.rows) for r in keys] == [("a@x.org", 3)]
    firsts = dedup.dedup_keep_first(cleaned).collect()
    assert sorted(r.row_id for r in firsts) == [1, 4, 5]


def test_backfill_first_only_fills_the_first_row(spark):
    cleaned = clean_columns(layers.bronze_of(raw_rows(spark, MERGE_INPUT))).select(
        "row_id", "name", "email", "date_of_birth", "signup_date", "subscription_status"
    )
    got = {r.row_id: r for r in dedup.backfill_first(cleaned).collect()}
    assert got[1].name == "ana b" and got[1].date_of_birth == D(1990, 1, 1) and got[1].subscription_status == "inactive"
    assert got[2].date_of_birth is None  # a later row is left as it is
    assert got[7].email is None and got[7].name == "di"
    assert len(got) == 9


def test_gold_counts_and_extra_status(spark):
    silver = _silver(spark, MERGE_INPUT)
    gold = {r.age_group: tuple(r)[1:] for r in gold_report(silver).collect()}
    assert len(gold) == 11
    assert gold["31-40"] == (0, 1, 1)
    assert gold["41-50"] == (1, 0, 1)
    assert gold["21-30"] == (0, 0, 0)  # 'Active' is not 'active'
    counts = {(r.age_group, r.subscription_status): r.users for r in band_status_counts(silver).collect()}
    assert counts[("21-30", "Active")] == 1 and len(counts) == 33


def test_gold_with_only_active_users_and_unbanded_ages(spark):
    rows = [
        (1, "A", "a@x.org", "1990-01-01", None, "active"),
        (2, "B", "b@x.org", "2030-01-01", None, "active"),  # future birth: no band
        (3, "C", "c@x.org", "1900-01-01", None, "active"),  # 125 years: no band
        (4, "D", "d@x.org", "1990-01-01", None, None),  # no status
    ]
    gold = gold_report(_silver(spark, rows)).collect()
    assert sum(r.active for r in gold) == 1 and all(r.inactive == 0 for r in gold)


def test_layer_jobs_through_files(spark, scratch_dir):
    # Made up for the test: two full records, one without a birth date, one whose address can't be repaired.
    rows = [
        (11, "  Ilse  Varga", "ILSE.varga(at)lake.test", "1961-12-24", "2024-06-01", "active"),
        (12, "Tomas Okoro", "tomas@hill.test", "03/09/2004", "2024-05-30", "inactive"),
        (13, "Wren Abadi", "wren@hill.test", "n/a", "2024-06-02", "active"),
        (14, "Noor Lindqvist", " Noor@Lake.test ", "19990704", "2024-06-03", "active"),
    ]
    paths = layers.LayerPaths(scratch_dir)
    raw = raw_rows(spark, rows)
    gold = layers.full_refresh_job(raw, paths, "2025-04-10")
    assert spark.read.parquet(paths.bronze).count() == 4
    silver = spark.read.parquet(paths.silver).orderBy("position").collect()
    assert [(r.email, r.age) for r in silver if r.email] == [("tomas@hill.test", 21), ("noor@lake.test", 25)]
    g = {r.age_group: (r.active, r.inactive, r.total) for r in gold.collect()}
    assert g["21-30"] == (1, 1, 2)
    again = layers.full_refresh_job(raw, paths, "2025-04-10")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, gold.collect()))
    assert spark.read.parquet(paths.bronze).count() == 4


def test_missing_required_column_stops_the_chain(spark, scratch_dir):
    raw = raw_rows(spark, [(1, "A", "a@x.org", "1990-01-01", None, "active")]).withColumnRenamed(
        "subscription_status", "status"
    )
    with pytest.raises(layers.StageFailed) as err:
        layers.full_refresh_job(raw, layers.LayerPaths(scratch_dir), "2025-04-10")
    assert err.value.stage == "raw_to_bronze"
    assert isinstance(err.value.cause, MissingColumnsError)


def test_quarantine_plus_silver_is_bronze(spark):
    bronze = layers.bronze_of(raw_rows(spark, MERGE_INPUT))
    cleaned = clean_columns(bronze)
    fates = {r.row_id: r.reason for r in layers.row_fates(cleaned, dedup.merge_duplicates(cleaned)).collect()}
    assert fates == {
        1: "kept",
        2: "merged",
        3: "merged",
        4: "kept",
        5: "merged",
        6: "invalid_email",
        7: "invalid_email",
        8: "incomplete",
        9: "kept",
    }


def test_every_status_has_a_column_in_written_gold(spark, scratch_dir):
    # Made up: names of other columns, names that differ in case only, and a user without a band.
    statuses = ["active", "Active", " active", "pending", "TOTAL", "age_group", "a.b`c", "", None]
    rows = [(30, s) for s in statuses] + [(5, "inactive"), (200, "old")]
    gold = layers.silver_to_gold_job(spark.createDataFrame(rows, "age INT, subscription_status STRING"), scratch_dir)
    more = [" active", "Active_2", "TOTAL_2", "a.b`c", "age_group_2", "old", "pending"]
    assert gold.columns[:4] == ["age_group", "active", "inactive", "total"]
    assert sorted(gold.columns[4:]) == sorted([*more, "empty"])
    counts = {r.age_group: r.asDict() for r in gold.collect()}
    assert len(counts) == 11 and counts["0-10"] == {**dict.fromkeys(gold.columns, 0), "age_group": "0-10", "inactive": 1, "total": 1}
    assert counts["31-40"] == {**dict.fromkeys(gold.columns, 1), "age_group": "31-40", "inactive": 0, "old": 0}
