"""Streams stopped and restarted end with the same tables as one batch run."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest

from layercake.operators.cleaning import clean_columns
from layercake.operators.report import gold_report
from layercake.plans import layers
from layercake.streaming import ingest, merge, quarantine
from tests.conftest import raw_rows

D = dt.datetime

# Made-up landings: a replay of row 2 arrives with the second file, and row 5 (smaller
# row_id than row 6 of the first file) arrives later and must still win the merge.
FIRST = [
    (1, "Ann", "ann@x.org", None, "2024-12-30", "active", D(2025, 1, 1, 9)),
    (2, "Bo", "bo@x.org", "1980-01-01", "2025-01-01", "inactive", D(2025, 1, 1, 9)),
    (6, "Zed", "cy@x.org", "1970-01-01", "2024-01-01", "inactive", D(2025, 1, 1, 9)),
]
SECOND = [
    (2, "Bo", "bo@x.org", "1980-01-01", "2025-01-01", "inactive", D(2025, 1, 1, 9)),
    (3, None, "ann@x.org", "1990-01-01", None, "inactive", D(2025, 1, 2, 9)),
    (5, "Cy", "cy@x.org", "1971-01-01", None, "active", D(2025, 1, 2, 10)),
]


def test_restart_gives_the_batch_result(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    raw_rows(spark, FIRST).coalesce(1).write.mode("append").parquet(landing)
    ingest.run_ingest(spark, landing, f"{scratch_dir}/ingest")
    merge.run_merge(spark, landing, f"{scratch_dir}/merge", "2025-04-10")
    raw_rows(spark, SECOND).coalesce(1).write.mode("append").parquet(landing)
    sink = ingest.run_ingest(spark, landing, f"{scratch_dir}/ingest")
    msink = merge.run_merge(spark, landing, f"{scratch_dir}/merge", "2025-04-10")

    raw = raw_rows(spark, FIRST + SECOND)
    bronze = sorted(map(tuple, layers.bronze_of(raw).collect()))
    assert sorted(map(tuple, ingest.bronze_of_stream(spark, sink).select(*layers.bronze_of(raw).columns).collect())) == bronze

    silver = layers.positioned_silver(layers.silver_of(layers.bronze_of(raw), "2025-04-10"))
    want = sorted(map(tuple, silver.select(*merge.SILVER_COLUMNS).collect()))
    assert sorted(map(tuple, merge.silver_of_stream(spark, msink).collect())) == want
    cy = [r for r in merge.silver_of_stream(spark, msink).collect() if r.email == "cy@x.org"][0]
    assert cy.name == "cy" and cy.row_id == 5

    gold = sorted(map(tuple, gold_report(silver).collect()))
    assert sorted(map(tuple, spark.read.parquet(msink.gold).collect())) == gold

    hours = {r.landing_hour: r.lines for r in ingest.landing_hour_counts(spark, sink).collect()}
    assert hours == {D(2025, 1, 1, 9): 3, D(2025, 1, 2, 9): 1, D(2025, 1, 2, 10): 1}


def test_gold_follows_records_from_an_empty_start(spark, scratch_dir):
    # Made-up rows: none with a valid address, then a shared address without a status, then its status.
    landings = [
        [(1, "Ann", "junk", "1990-01-01", None, "active")],
        [(i, "Bo", "bo@x.org", "1990-01-01", None, None) for i in range(2, 50)],
        [(50, None, "bo@x.org", None, None, "inactive"), (51, "Cy", "cy@x.org", "1990-01-01", None, "active")],
        [(0, None, "bo@x.org", "1950-01-01", None, "active")],
    ]
    counts = []
    for rows in landings:
        raw_rows(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/landing")
        sink = merge.run_merge(spark, f"{scratch_dir}/landing", f"{scratch_dir}/out", "2025-04-10")
        counts.append({r.age_group: (r.active, r.inactive) for r in spark.read.parquet(sink.gold).collect() if r.total})
    assert counts == [{}, {}, {"31-40": (1, 1)}, {"31-40": (1, 0), "71-80": (1, 0)}]
    # However many rows an address has in a batch, its state grows by one.
    assert spark.read.parquet(sink.state).count() == 4


def test_silver_comes_from_the_state_table_alone(spark, scratch_dir):
    # Made-up rows: the second landing fills in the birth date.
    for row in [(2, "Ann", "ann@x.org", None, None, "active"), (3, "Eve", "ann@x.org", "1990-01-01", None, None)]:
        raw_rows(spark, [row]).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/landing")
        merge.run_merge(spark, f"{scratch_dir}/landing", f"{scratch_dir}/out", "2025-04-10")
    # The checkpoint keeps the stream's progress, and no second copy of the state.
    assert not os.path.exists(f"{scratch_dir}/out/_checkpoints/merge/state")
    silver = merge.silver_of_stream(spark, merge.MergeSink(f"{scratch_dir}/out", "2025-04-10")).collect()
    assert [(r.row_id, r.name, r.age, r.subscription_status) for r in silver] == [(2, "ann", 35, "active")]


def test_batch_replayed_after_a_crash_is_not_doubled(spark, scratch_dir, monkeypatch):
    landing = f"{scratch_dir}/landing"
    raw_rows(spark, FIRST).coalesce(1).write.mode("append").parquet(landing)
    raw_rows(spark, SECOND).coalesce(1).write.mode("append").parquet(landing)
    real = ingest.IngestSink._signup_day_deltas
    calls = {"n": 0}

    def crash_on_second_batch(fresh):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("driver stopped")  # bronze of this batch is already written
        return real(fresh)

    monkeypatch.setattr(ingest.IngestSink, "_signup_day_deltas", staticmethod(crash_on_second_batch))
    try:
        ingest.run_ingest(spark, landing, f"{scratch_dir}/ingest")
    except Exception:
        pass
    monkeypatch.setattr(ingest.IngestSink, "_signup_day_deltas", staticmethod(real))
    sink = ingest.run_ingest(spark, landing, f"{scratch_dir}/ingest")

    raw = raw_rows(spark, FIRST + SECOND)
    want = sorted(map(tuple, layers.bronze_of(raw).collect()))
    got = ingest.bronze_of_stream(spark, sink).select(*layers.bronze_of(raw).columns).collect()
    assert sorted(map(tuple, got)) == want
    days = {r.signup_day: (r.on_time, r.late) for r in ingest.signup_day_counts(spark, sink).collect()}
    dated = clean_columns(layers.bronze_of(raw)).where("signup_date IS NOT NULL").count()
    assert sum(a + b for a, b in days.values()) == dated == 3  # rows 3 and 5 have no sign-up date


def test_each_signup_text_is_parsed_once_for_a_landing_day(spark, scratch_dir, monkeypatch):
    # Made-up rows: forty people who sign up on one day, written in two ways, and one whose date is no date.
    rows = [(i, "Bo", f"b{i}@x.test", None, "2025-01-01" if i % 4 else "2025/1/1", "active") for i in range(40)]
    raw_rows(spark, [*rows, (40, "Cy", "c@x.test", None, "soon", "active")]).write.parquet(f"{scratch_dir}/landing")
    parsed = []
    real = ingest.with_parsed_dates
    monkeypatch.setattr(ingest, "with_parsed_dates", lambda df, columns: parsed.append(df.count()) or real(df, columns))
    sink = ingest.run_ingest(spark, f"{scratch_dir}/landing", f"{scratch_dir}/out", files_per_batch=100)
    assert parsed == [3]
    assert [tuple(r) for r in ingest.signup_day_counts(spark, sink).collect()] == [(dt.date(2025, 1, 1), 40, 0)]


def _quarantine_of(spark, rows):
    return sorted(tuple(r) for r in layers.quarantine_job(layers.bronze_of(raw_rows(spark, rows)), tempfile.mkdtemp(prefix="run-", dir="/tmp")).collect())


@pytest.mark.parametrize("seed", [1, 2])
def test_quarantine_follows_the_stream_in_any_order(spark, scratch_dir, seed):
    # Made-up rows of few addresses that arrive in four files in random order, some of them twice.
    rnd = random.Random(seed)
    rows = [
        (i, rnd.choice([None, "Ann"]), rnd.choice(["a@x.org", "b@x.org", "c@x.org", "d@x.org", "junk"]), rnd.choice(["NA", "NA", "1990-01-01"]), None, "active", D(2025, 1, 1 + i % 3))
        for i in range(24)
    ]
    arriving = rnd.sample(rows, len(rows)) + rnd.sample(rows, 8)
    landed = []
    for batch in range(4):
        part = arriving[batch * 8 : batch * 8 + 8]
        landed += part
        raw_rows(spark, part).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/landing")
        sink = quarantine.run_quarantine(spark, f"{scratch_dir}/landing", f"{scratch_dir}/out")
        assert sorted(map(tuple, sink.table(spark).collect())) == _quarantine_of(spark, landed)


def test_quarantine_batch_repeated_after_a_crash(spark, scratch_dir, monkeypatch):
    raw_rows(spark, FIRST).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/landing")
    quarantine.run_quarantine(spark, f"{scratch_dir}/landing", f"{scratch_dir}/out")
    raw_rows(spark, SECOND).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/landing")
    whole = quarantine.QuarantineSink.__call__

    def crash_at_the_end(sink, changes, batch_id):
        whole(sink, changes, batch_id)
        raise RuntimeError("driver stopped")

    monkeypatch.setattr(quarantine.QuarantineSink, "__call__", crash_at_the_end)
    with pytest.raises(Exception, match="driver stopped"):
        quarantine.run_quarantine(spark, f"{scratch_dir}/landing", f"{scratch_dir}/out")
    monkeypatch.setattr(quarantine.QuarantineSink, "__call__", whole)
    sink = quarantine.run_quarantine(spark, f"{scratch_dir}/landing", f"{scratch_dir}/out")
    assert sorted(map(tuple, sink.table(spark).collect())) == _quarantine_of(spark, FIRST + SECOND)


def test_quarantine_keeps_one_row_per_address_and_batch(spark, scratch_dir):
    # Made-up rows of one shared address; the earliest arrives last.
    for ids in (range(10, 60), range(60, 90), range(5, 6)):
        raw_rows(spark, [(i, None, "a@x.org", "1990-01-01", None, "active") for i in ids]).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/landing")
        sink = quarantine.run_quarantine(spark, f"{scratch_dir}/landing", f"{scratch_dir}/out")
    heads = spark.read.parquet(f"{scratch_dir}/out/heads").orderBy("batch_id").collect()
    assert [(h.row_id, h.replaced and h.replaced.row_id) for h in heads] == [(10, None), (10, None), (5, 10)]
    assert sorted(r.row_id for r in sink.table(spark).where("reason = 'merged'").collect()) == list(range(10, 90))


def test_bronze_has_few_files_for_a_landing_day(spark, scratch_dir):
    # Made-up rows of two days, each twice, in files that mix the days.
    rows = [(i, "Ann", f"a{i}@x.org", "1990-01-01", None, "active", D(2025, 1, 1 + i % 2)) for i in range(200)] * 2
    raw_rows(spark, rows).repartition(4).write.parquet(f"{scratch_dir}/landing")
    sink = ingest.run_ingest(spark, f"{scratch_dir}/landing", f"{scratch_dir}/out", 4)
    bronze = spark.read.parquet(sink.bronze)
    assert bronze.count() == 200
    assert len(bronze.inputFiles()) == 2
