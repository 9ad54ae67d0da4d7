"""A daily run stopped in a stage resumes there and ends as one clean run."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from layercake.plans import history, layers
from tests.conftest import raw_rows

D = dt.datetime

# Made-up landings on two days; the second day's row fills a gap and the third lands
# after the run's day, so it must not count.
ROWS = [
    (1, "Ann", "ann@x.org", None, "2024-12-30", "active", D(2025, 1, 1, 9)),
    (2, None, "ann@x.org", "1990-01-01", None, "inactive", D(2025, 1, 2, 9)),
    (3, "Bo", "bo@x.org", "1980-01-01", None, "inactive", D(2025, 1, 2, 10)),
    (4, "Cy", "cy@x.org", "1970-01-01", None, "active", D(2025, 1, 3, 10)),
]
DAY = dt.date(2025, 1, 2)


def _gold(df):
    return sorted(map(tuple, df.collect()))


def test_resume_after_a_failed_stage(spark, scratch_dir, monkeypatch):
    raw = raw_rows(spark, ROWS)
    clean_root = os.path.join(scratch_dir, "clean")
    want = _gold(history.daily_refresh_job(raw, DAY, clean_root))
    assert sum(r[3] for r in want) == 2  # Ann and Bo; Cy landed after the day

    root = os.path.join(scratch_dir, "stopped")
    real = history.bronze_to_silver_job

    def broken(*args, **kwargs):
        raise RuntimeError("executor lost")

    monkeypatch.setattr(history, "bronze_to_silver_job", broken)
    with pytest.raises(layers.StageFailed) as err:
        history.daily_refresh_job(raw, DAY, root)
    assert err.value.stage == "bronze_to_silver"
    bronze_files = sorted(os.listdir(os.path.join(root, "bronze", f"logical_date={DAY}")))

    monkeypatch.setattr(history, "bronze_to_silver_job", real)
    got = _gold(history.daily_refresh_job(raw, DAY, root))
    assert got == want
    # bronze was not rebuilt on resume
    assert sorted(os.listdir(os.path.join(root, "bronze", f"logical_date={DAY}"))) == bronze_files
    log = {(r.task_id, r.state) for r in spark.read.parquet(os.path.join(root, "runs")).collect()}
    assert log == {
        ("raw_to_bronze", "success"),
        ("bronze_to_silver", "failed"),
        ("bronze_to_silver", "success"),
        ("silver_to_gold", "success"),
    }
    # a second run of the same day changes nothing
    assert _gold(history.daily_refresh_job(raw, DAY, root)) == want


def test_resume_job_finishes_stopped_and_missing_days(spark, scratch_dir, monkeypatch):
    raw = raw_rows(spark, ROWS)
    days = [DAY - dt.timedelta(days=1), DAY, DAY + dt.timedelta(days=1)]
    assert history.resume_refresh_job(raw, scratch_dir) == []
    history.daily_refresh_job(raw, days[2], scratch_dir)

    def broken(*args, **kwargs):
        raise RuntimeError("executor lost")

    with monkeypatch.context() as m:
        m.setattr(history, "silver_to_gold_job", broken)
        with pytest.raises(layers.StageFailed):
            history.daily_refresh_job(raw, days[0], scratch_dir)
    assert history.resume_refresh_job(raw, scratch_dir) == days[:2]
    assert history.resume_refresh_job(raw, scratch_dir) == []
    totals = [sum(r.total for r in spark.read.parquet(f"{scratch_dir}/gold/logical_date={d}").collect()) for d in days]
    assert totals == [0, 2, 3]


def test_kept_state_gives_way_to_late_arrivals(spark, scratch_dir):
    def emails(rows):
        return {r.email for r in history.silver_upsert_job(raw_rows(spark, rows), DAY, scratch_dir, "2025-01-03").collect()}

    assert emails(ROWS) == {"ann@x.org", "bo@x.org"}
    late = (5, "Eve", "eve@x.org", "1985-01-01", None, "active", D(2025, 1, 1, 11))
    assert emails([*ROWS, late]) == {"ann@x.org", "bo@x.org", "eve@x.org"}
    assert emails(ROWS) == {"ann@x.org", "bo@x.org"}


def test_upsert_brings_rows_together_by_address_only(spark, scratch_dir, monkeypatch):
    plans, write = [], history.write_state

    def recorded(state, path, buckets):
        plans.append(state._jdf.queryExecution().optimizedPlan().toString())
        return write(state, path, buckets)

    monkeypatch.setattr(history, "write_state", recorded)
    ann = (1, "Ann", "ann@x.org", "1990-01-01", None, "active", D(2025, 1, 1, 9))
    bob = (2, "Bob", "bob@x.org", "1991-01-01", None, "active", D(2025, 1, 2, 9))
    silver = history.silver_upsert_job(raw_rows(spark, [ann, ann, bob, bob]), dt.date(2025, 1, 2), scratch_dir, "2025-01-03")
    assert sorted(r.row_id for r in silver.collect()) == [1, 2]
    assert len(plans) == 2 and not any("Aggregate [row_id" in plan for plan in plans)
