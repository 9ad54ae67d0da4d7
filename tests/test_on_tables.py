"""Queries over the given tables agree with DuckDB SQL, brute force or error bounds."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from layercake.plans import (
    approx,
    columns,
    dedup,
    history,
    identity,
    landing,
    layers,
    model,
    operations,
    profiling,
    publishing,
    reports,
)

FOLDERS = ("sf0.001", "odd")
TABLES = ("raw_users", "landing_files", "task_runs", "user_requests")

# (query function, DuckDB SQL) pairs; names follow the functions.
WITH_SQL = [
    (columns.name_normalize, columns.NAME_NORMALIZE_SQL),
    (columns.email_clean, columns.EMAIL_CLEAN_SQL),
    (columns.date_coerce, columns.DATE_COERCE_SQL),
    (columns.age_band, columns.AGE_BAND_SQL),
    (columns.drop_incomplete, columns.DROP_INCOMPLETE_SQL),
    (dedup.duplicate_rows, dedup.DUPLICATE_ROWS_SQL),
    (dedup.backfill_first, dedup.BACKFILL_FIRST_SQL),
    (dedup.dedup_keep_first, dedup.DEDUP_KEEP_FIRST_SQL),
    (dedup.merge_duplicates, dedup.MERGE_DUPLICATES_SQL),
    (dedup.sort_by_signup, dedup.SORT_BY_SIGNUP_SQL),
    (dedup.conflicting_duplicates, dedup.CONFLICTING_DUPLICATES_SQL),
    (dedup.merge_lineage, dedup.MERGE_LINEAGE_SQL),
    (dedup.hot_email_report, dedup.HOT_EMAIL_REPORT_SQL),
    (layers.raw_to_bronze, layers.RAW_TO_BRONZE_SQL),
    (layers.bronze_to_silver, layers.BRONZE_TO_SILVER_SQL),
    (layers.silver_to_gold, layers.SILVER_TO_GOLD_SQL),
    (layers.quarantine_rows, layers.QUARANTINE_ROWS_SQL),
    (layers.silver_csv_export, layers.SILVER_CSV_EXPORT_SQL),
    (layers.csv_sink, layers.CSV_SINK_SQL),
    (reports.band_status_counts, reports.BAND_STATUS_COUNTS_SQL),
    (reports.gold_normalized_status, reports.GOLD_NORMALIZED_STATUS_SQL),
    (reports.top_email_domains, reports.TOP_EMAIL_DOMAINS_SQL),
    (profiling.value_counts, profiling.VALUE_COUNTS_SQL),
    (profiling.null_token_profile, profiling.NULL_TOKEN_PROFILE_SQL),
    (profiling.date_format_profile, profiling.DATE_FORMAT_PROFILE_SQL),
    (profiling.email_repair_summary, profiling.EMAIL_REPAIR_SUMMARY_SQL),
    (landing.landing_file_checks, landing.LANDING_FILE_CHECKS_SQL),
    (landing.daily_landing_volume, landing.DAILY_LANDING_VOLUME_SQL),
    (operations.resume_plan, operations.RESUME_PLAN_SQL),
    (operations.task_run_summary, operations.TASK_RUN_SUMMARY_SQL),
    (history.gold_daily_history, history.GOLD_DAILY_HISTORY_SQL),
    (history.user_history_versions, history.USER_HISTORY_VERSIONS_SQL),
    (history.silver_upsert, history.SILVER_UPSERT_SQL),
    (history.daily_refresh, history.DAILY_REFRESH_SQL),
    (identity.similar_user_groups, identity.SIMILAR_USER_GROUPS_SQL),
    (columns.email_normalize, columns.EMAIL_NORMALIZE_SQL),
    (columns.email_repair_at, columns.EMAIL_REPAIR_AT_SQL),
    (columns.email_repair_suffix, columns.EMAIL_REPAIR_SUFFIX_SQL),
    (columns.email_validate, columns.EMAIL_VALIDATE_SQL),
    (columns.age_years, columns.AGE_YEARS_SQL),
    (columns.clean_columns_report, columns.CLEAN_COLUMNS_SQL),
    (dedup.rows_for_key, dedup.ROWS_FOR_KEY_SQL),
    (dedup.duplicate_keys, dedup.DUPLICATE_KEYS_SQL),
    (dedup.cross_file_duplicates, dedup.CROSS_FILE_DUPLICATES_SQL),
    (dedup.duplicate_group_histogram, dedup.DUPLICATE_GROUP_HISTOGRAM_SQL),
    (layers.full_refresh, layers.FULL_REFRESH_SQL),
    (publishing.guarded_refresh, publishing.GUARDED_REFRESH_SQL),
    (publishing.erase_user_data, publishing.ERASE_USER_DATA_SQL),
    (publishing.age_refresh, publishing.AGE_REFRESH_SQL),
    (reports.publish_reports, reports.PUBLISH_REPORTS_SQL),
    (landing.landing_file_rejects, landing.LANDING_FILE_REJECTS_SQL),
    (profiling.email_domain_typos, profiling.EMAIL_DOMAIN_TYPOS_SQL),
    (history.status_changes_by_month, history.STATUS_CHANGES_BY_MONTH_SQL),
    (layers.rejection_reasons_summary, layers.REJECTION_REASONS_SUMMARY_SQL),
    (reports.status_pivot, reports.STATUS_PIVOT_SQL),
    (reports.ensure_columns, reports.ENSURE_COLUMNS_SQL),
    (reports.row_total, reports.ROW_TOTAL_SQL),
    (reports.gold_band_shares, reports.GOLD_BAND_SHARES_SQL),
    (reports.age_band_by_signup_year, reports.AGE_BAND_BY_SIGNUP_YEAR_SQL),
    (reports.signup_month_status_counts, reports.SIGNUP_MONTH_STATUS_COUNTS_SQL),
    (reports.email_domain_counts, reports.EMAIL_DOMAIN_COUNTS_SQL),
    (reports.age_anomalies, reports.AGE_ANOMALIES_SQL),
    (reports.signup_before_birth, reports.SIGNUP_BEFORE_BIRTH_SQL),
    (profiling.column_profile, profiling.COLUMN_PROFILE_SQL),
    (profiling.duplicate_count, profiling.DUPLICATE_COUNT_SQL),
    (profiling.status_value_audit, profiling.STATUS_VALUE_AUDIT_SQL),
    (profiling.signup_lag_distribution, profiling.SIGNUP_LAG_DISTRIBUTION_SQL),
    (profiling.future_signups, profiling.FUTURE_SIGNUPS_SQL),
    (landing.resent_files, landing.RESENT_FILES_SQL),
    (landing.replayed_rows, landing.REPLAYED_ROWS_SQL),
    (landing.header_variants, landing.HEADER_VARIANTS_SQL),
    (history.silver_change_log, history.SILVER_CHANGE_LOG_SQL),
]


def _value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else round(float(v), 9)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_value(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _rows(df: pd.DataFrame):
    return sorted((tuple(_value(x) for x in r) for r in df.itertuples(index=False, name=None)), key=repr)


def _duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("fn,sql", WITH_SQL, ids=[f.__name__ for f, _ in WITH_SQL])
def test_matches_duckdb_sql(spark, data_root, folder, fn, sql):
    path = os.path.join(data_root, folder)
    got = fn(spark, path).toPandas()
    want = _duck(path).sql(sql).df()
    assert list(got.columns) == list(want.columns)
    assert _rows(got) == _rows(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_identity_clusters_match_union_find(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = {r.row_id: (r.cluster_id, r.cluster_rows) for r in identity.identity_clusters(spark, path).collect()}
    rows = columns.cleaned_table(spark, path).select("row_id", "email", "name", "date_of_birth").collect()
    parent = {r.row_id: r.row_id for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for r in rows:
        keys = [("e", r.email)] if r.email is not None else []
        if r.name not in (None, "") and r.date_of_birth is not None:
            keys.append(("p", r.name, r.date_of_birth))
        for k in keys:
            if k in first:
                a, b = find(first[k]), find(r.row_id)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                first[k] = r.row_id
    comp = {x: find(x) for x in parent}
    size = collections.Counter(comp.values())
    assert got == {x: (c, size[c]) for x, c in comp.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximations_within_bounds(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    con = _duck(path)
    est = approx.approx_distinct_emails(spark, path).first()
    exact, rows = con.sql(approx.EXACT_DISTINCT_EMAILS_SQL).fetchall()[0]
    assert est.exact_rows == rows and abs(est.estimate - exact) <= 0.05 * exact
    top = {r.domain: r.estimated_rows for r in approx.approx_top_domains(spark, path).collect()}
    for domain, count, n in con.sql(approx.EXACT_DOMAIN_COUNTS_SQL).fetchall():
        if count > 0.01 * n:
            assert domain in top
        if count < 0.005 * n:
            assert domain not in top
        if domain in top:
            assert abs(top[domain] - count) <= 0.001 * n
    q = {r.subscription_status: r for r in approx.approx_age_quantiles(spark, path).collect()}
    for status, ages in con.sql(approx.EXACT_AGE_SORTED_SQL).fetchall():
        n = len(ages)
        assert q[status].users == n
        for p, v in ((0.5, q[status].p50), (0.9, q[status].p90)):
            assert any(abs(i - p * n) <= 0.01 * n for i, a in enumerate(ages) if a == v)


def test_sampled_gold_within_bounds(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    exact = {r.age_group: r for r in layers.silver_to_gold(spark, path).collect()}
    f = 0.1
    for r in approx.sampled_gold_estimate(spark, path, fraction=f).collect():
        e = exact[r.age_group]
        assert r.total_est == r.active_est + r.inactive_est
        for c, x in ((e.active, r.active_est), (e.inactive, r.inactive_est), (e.total, r.total_est)):
            if c >= 1000:
                assert abs(x - c) <= 5 * math.sqrt(c * (1 - f) / f)


def test_model_beats_the_majority_baseline(spark, data_root):
    r = model.inactive_status_model(spark, os.path.join(data_root, "sf0.01")).first()
    assert r.train_rows > 0 and r.test_rows > 0
    assert r.accuracy >= r.baseline - 0.01


def test_sample_rows_is_exact_size_and_repeatable(spark, data_root):
    path = os.path.join(data_root, "odd")
    a = profiling.sample_rows(spark, path, n=10, seed=5).collect()
    b = profiling.sample_rows(spark, path, n=10, seed=5).collect()
    assert len(a) == 10 and {r.row_id for r in a} == {r.row_id for r in b}
    bronze = {r.row_id: tuple(r) for r in layers.bronze_table(spark, path).select(*profiling.SAMPLE_COLUMNS).collect()}
    assert all(bronze[r.row_id] == tuple(r) for r in a)
