"""Physical plans: no Python in the hot path, one e-mail shuffle, pushed-down filters."""

from __future__ import annotations

import os

from layercake.plans import layers


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_plan_is_jvm_only_with_one_email_exchange(spark, data_root):
    silver = layers.silver_table(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(silver)
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert plan.count("hashpartitioning(email") == 1
    assert "hashpartitioning(row_id" not in plan


def test_landing_cut_is_pushed_to_the_scan(spark, data_root):
    import datetime as dt

    from layercake.sources.tables import read_raw_users

    raw = read_raw_users(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(layers.landed_through(raw, dt.date(2025, 2, 1)))
    assert "PushedFilters: [IsNotNull(landed_at), LessThan(landed_at" in plan


def test_column_report_reads_only_its_columns(spark, data_root):
    from layercake.plans import columns

    plan = _plan(columns.name_normalize(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<row_id:bigint,name:string>" in plan
