"""Guarded refresh and erasure on small made-up registrations and requests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from layercake.operators import suppression
from layercake.operators.cleaning import with_clean_email
from layercake.plans import layers, publishing
from layercake.sources.tables import USER_REQUESTS_SCHEMA
from tests.conftest import raw_rows

# Made up: ana registers twice, bo without a birth date, the last address can't be repaired.
PEOPLE = [
    (1, "Ana", "ana@lake.test", "1990-01-01", "2024-01-01", "active"),
    (2, "Ana B", " ANA@lake.test", None, "2024-02-01", "inactive"),
    (3, "Bo", "bo@hill.test", None, "2024-03-01", "active"),
    (4, "Cy", "cy@hill.test", "1980-01-01", "2024-04-01", "Active"),
    (5, "Di", "di(at)hill", "1980-01-01", "2024-05-01", "active"),
]
REQUESTS = [
    (1, "erase", "Ana@Lake.test "),
    (2, "erase", "bo@hill.test"),
    (3, "erase", "ana@lake.test"),
    (4, "erase", "eve@hill.test"),
    (5, "erase", None),
    (6, "export", "cy@hill.test"),
    (7, None, "cy@hill.test"),
]
OUTCOMES = [
    (1, "erased", 2, True),
    (2, "erased", 1, False),
    (3, "erased", 2, True),
    (4, "not_found", 0, False),
    (5, "invalid_email", 0, False),
]


def contents(folder):
    """Every file below a folder, byte for byte."""
    return {os.path.join(d, f): open(os.path.join(d, f), "rb").read() for d, _, files in os.walk(folder) for f in files}


def requests_of(spark, rows):
    return spark.createDataFrame([(i, dt.datetime(2025, 4, 1), kind, email) for i, kind, email in rows], USER_REQUESTS_SCHEMA)


def emails(spark, root):
    paths = publishing.published(spark, root)
    bronze = with_clean_email(spark.read.parquet(paths.bronze))
    return [sorted(r.email for r in t.where("email is not null").collect()) for t in (bronze, spark.read.parquet(paths.silver))]


def test_layers_are_published_only_when_all_checks_pass(spark, scratch_dir):
    raw = raw_rows(spark, PEOPLE)
    checks = {r.check_name: tuple(r)[1:] for r in publishing.guarded_refresh_job(raw, scratch_dir).collect()}
    assert checks == {"bronze_rows": (5, 5, True), "rows_accounted": (5, 5, True), "silver_kept": (2, 2, True), "gold_total": (1, 1, True)}
    current = publishing.published(spark, scratch_dir)

    def in_use():
        return [contents(folder) for folder in (current.bronze, current.silver, current.gold)]

    before = in_use()

    # A row without an arrival id can't be told from its replays.
    spoilt = raw_rows(spark, [*PEOPLE, (6, "Flo", "flo@hill.test", "1990-01-01", None, "active")]).selectExpr(
        "nullif(row_id, 6) AS row_id", *[c for c in raw.columns if c != "row_id"]
    )
    failed = {r.check_name for r in publishing.guarded_refresh_job(spoilt, scratch_dir).collect() if not r.passed}
    assert "bronze_rows" in failed
    assert publishing.published(spark, scratch_dir) == current and in_use() == before

    publishing.guarded_refresh_job(raw_rows(spark, PEOPLE[:4]), scratch_dir)
    assert publishing.published(spark, scratch_dir) != current
    assert in_use() == before


def test_people_whose_address_is_lost_on_the_way_to_bronze_are_missed(spark, scratch_dir):
    # Made up: as many rows as landed, but Cy's address didn't arrive.
    lost = [(i, name, None if name == "Cy" else email, *rest) for i, name, email, *rest in PEOPLE]
    publishing.guarded_refresh_job(raw_rows(spark, lost), scratch_dir)
    checks = publishing.layer_checks(raw_rows(spark, PEOPLE), publishing.published(spark, scratch_dir))
    assert [r.check_name for r in checks.collect() if not r.passed] == ["silver_kept"]


def test_erased_people_leave_all_layers_for_good(spark, scratch_dir):
    with pytest.raises(ValueError, match="nothing is published"):
        publishing.erase_people_job(requests_of(spark, REQUESTS), scratch_dir)
    publishing.guarded_refresh_job(raw_rows(spark, PEOPLE), scratch_dir)
    audit = publishing.erase_people_job(requests_of(spark, REQUESTS), scratch_dir)
    assert audit.columns == ["request_id", "outcome", "erased_rows", "was_user"]
    assert sorted(map(tuple, audit.collect())) == OUTCOMES
    assert emails(spark, scratch_dir) == [["cy@hill.test"], ["cy@hill.test"]]
    silver = spark.read.parquet(publishing.published(spark, scratch_dir).silver)
    assert [(r.position, r.email) for r in silver.collect()] == [(1, "cy@hill.test")]
    left = b"".join(contents(scratch_dir).values())
    assert b"ana@lake.test" not in left and b"bo@hill.test" not in left

    # The next refreshes read the same lines again, and one more of an erased address.
    more = raw_rows(spark, [*PEOPLE, (6, "Ana", "ANA@LAKE.TEST", "1990-01-01", None, "active")])
    assert all(r.passed for r in publishing.guarded_refresh_job(more, scratch_dir).collect())
    assert emails(spark, scratch_dir) == [["cy@hill.test"], ["cy@hill.test"]]
    paths = layers.LayerPaths(scratch_dir)
    layers.full_refresh_job(more, paths)
    assert [r.email for r in spark.read.parquet(paths.silver).collect()] == ["cy@hill.test"]

    again = publishing.erase_people_job(requests_of(spark, [*REQUESTS, (8, "erase", "cy@hill.test")]), scratch_dir)
    assert sorted(map(tuple, again.collect())) == [*OUTCOMES, (8, "erased", 1, True)]
    assert emails(spark, scratch_dir) == [[], []]


def test_a_long_list_of_erased_people_is_kept_out_too(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(suppression, "BROADCAST_ROWS", 0)
    test_erased_people_leave_all_layers_for_good(spark, scratch_dir)


def test_an_erasure_cleans_each_request_once(spark, scratch_dir):
    publishing.guarded_refresh_job(raw_rows(spark, PEOPLE), scratch_dir)
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(email):
        read.add(1)
        return email

    requests = requests_of(spark, REQUESTS).withColumn("email", counted.asNondeterministic()("email"))
    assert sorted(map(tuple, publishing.erase_people_job(requests, scratch_dir).collect())) == OUTCOMES
    assert read.value == len(REQUESTS)


def test_an_erasure_that_was_stopped_is_finished_by_the_next(spark, scratch_dir, monkeypatch):
    publishing.guarded_refresh_job(raw_rows(spark, PEOPLE), scratch_dir)
    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(publishing, "publish", lambda *_: (_ for _ in ()).throw(OSError("made up: storage is away")))
        publishing.erase_people_job(requests_of(spark, REQUESTS), scratch_dir)
    assert emails(spark, scratch_dir)[1] == ["ana@lake.test", "cy@hill.test"]
    # This time only somebody else asks.
    audit = publishing.erase_people_job(requests_of(spark, [(9, "erase", "eve@hill.test")]), scratch_dir)
    assert list(map(tuple, audit.collect())) == [(9, "not_found", 0, False)]
    assert emails(spark, scratch_dir) == [["cy@hill.test"], ["cy@hill.test"]]


def test_ages_follow_the_calendar(spark, scratch_dir):
    # Made up: birthdays before, on and after the new day, and one user who leaves the last band.
    births = ["1990-04-10", "1990-04-11", "1990-10-10", "1990-10-11", "1915-06-01"]
    publishing.guarded_refresh_job(raw_rows(spark, [(i, "X", f"x{i}@lake.test", b, None, "active") for i, b in enumerate(births)]), scratch_dir)
    before = publishing.published(spark, scratch_dir)
    changed = publishing.refresh_ages_job(spark, scratch_dir, "2025-10-10")
    assert sorted(map(tuple, changed.collect())) == [
        ("x1@lake.test", 34, 35, "31-40", "31-40"),
        ("x2@lake.test", 34, 35, "31-40", "31-40"),
        ("x4@lake.test", 109, 110, "101+", None),
    ]
    now = publishing.published(spark, scratch_dir)
    assert now.bronze == before.bronze and now.silver != before.silver
    assert sorted((r.email, r.age) for r in spark.read.parquet(now.silver).collect())[3] == ("x3@lake.test", 34)
    assert {r.age_group: r.total for r in spark.read.parquet(now.gold).collect() if r.total} == {"31-40": 4}
    assert publishing.refresh_ages_job(spark, scratch_dir, "2025-10-10").isEmpty()
    assert publishing.published(spark, scratch_dir) == now
    assert publishing.refresh_ages_job(spark, scratch_dir, None) is not None


def test_a_stage_that_fails_twice_stops_the_chain_and_changes_nothing(spark, scratch_dir):
    day = dt.date(2025, 1, 1)
    attempts = publishing.refresh_with_retry_job(raw_rows(spark, PEOPLE), day, scratch_dir, 0, [("raw_to_bronze", 1)])
    assert sorted(map(tuple, attempts.collect())) == [
        ("bronze_to_silver", 1, "success", 2),
        ("raw_to_bronze", 1, "failed", None),
        ("raw_to_bronze", 2, "success", 5),
        ("silver_to_gold", 1, "success", 11),
    ]
    before = publishing.published(spark, scratch_dir)
    silver = contents(before.silver)
    with pytest.raises(layers.StageFailed, match="bronze_to_silver"):
        publishing.refresh_with_retry_job(raw_rows(spark, PEOPLE[:2]), day, scratch_dir, 0, [("bronze_to_silver", 1), ("bronze_to_silver", 2)])
    now = publishing.published(spark, scratch_dir)
    assert (now.silver, now.gold) == (before.silver, before.gold) and contents(now.silver) == silver
    assert spark.read.parquet(now.bronze).count() == 2
    log = {(r.task_id, r.try_number, r.state) for r in spark.read.parquet(f"{scratch_dir}/attempts").collect()}
    assert log == {("raw_to_bronze", 1, "success"), ("bronze_to_silver", 1, "failed"), ("bronze_to_silver", 2, "failed")}


@pytest.mark.parametrize("kept_rows_are_lost", [False, True])
def test_a_second_attempt_writes_the_silver_rows_of_the_first(spark, scratch_dir, monkeypatch, kept_rows_are_lost):
    builds, writes = [], []
    silver_of, write_table = layers.silver_of, layers.write_table

    def write(df, path):
        writes.append(path)
        if kept_rows_are_lost and [p.endswith("silver") for p in writes].count(True) == 2 and path.endswith("silver"):
            raise OSError("made up: the checkpoint is gone")
        return write_table(df, path)

    monkeypatch.setattr(layers, "silver_of", lambda *a: builds.append(a) or silver_of(*a))
    monkeypatch.setattr(layers, "write_table", write)
    attempts = publishing.refresh_with_retry_job(raw_rows(spark, PEOPLE), dt.date(2025, 1, 1), scratch_dir, 0, [("bronze_to_silver", 1)])
    assert {(r.try_number, r.state, r.rows) for r in attempts.where("task_id = 'bronze_to_silver'").collect()} == {(1, "failed", None), (2, "success", 2)}
    assert len(builds) == 1 + kept_rows_are_lost
    assert emails(spark, scratch_dir)[1] == ["ana@lake.test", "cy@hill.test"]


def test_complete_addresses_count_all_rows(spark):
    rows = [
        (1, "Ann", "ann@x.org", None, None, None),
        (2, None, " ANN@x.org", "1990-01-01", None, None),
        (3, "Bob", "bob@x.org", "no date", None, None),
        (4, "Eve", "not valid", "1990-01-01", None, None),
        (5, None, None, None, None, None),
    ]
    found = publishing.complete_addresses(raw_rows(spark, rows)).collect()
    counts = {r.email: (r.rows, r.complete) for r in found}
    assert counts.pop(None)[0] == 2
    assert counts == {"ann@x.org": (2, True), "bob@x.org": (1, False)}
