"""Duplicate reports and merge steps over cleaned bronze, keyed by cleaned e-mail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layercake.operators import dedup as D
from layercake.operators.ordering import sort_by_signup as sort_rows_by_signup
from layercake.plans import sqltext as S
from layercake.plans.columns import CLEANED_COLUMNS, ROW_COLUMNS, cleaned_table

DEFAULT_LOOKUP_KEY = "promo.signup@example.com"
VALUES = ("name", "date_of_birth", "signup_date", "subscription_status")


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned row whose e-mail group (nulls forming one group) has 2+ rows."""
    return D.duplicate_rows(cleaned_table(spark, data_dir).select("row_id", "email")).select("row_id", "email", "group_rows")


def rows_for_key(spark: SparkSession, data_dir: str, key: str | None = DEFAULT_LOOKUP_KEY) -> DataFrame:
    """All cleaned rows of one e-mail address (compared exactly, not cleaned)."""
    return D.rows_for_key(cleaned_table(spark, data_dir), key).select(*ROW_COLUMNS)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mails held by two or more cleaned rows, with the row count."""
    return D.duplicate_keys(cleaned_table(spark, data_dir)).select("email", "rows")


def backfill_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each e-mail's earliest row with its gaps filled from later rows; others unchanged."""
    return D.backfill_first(cleaned_table(spark, data_dir).select(*ROW_COLUMNS)).select(*ROW_COLUMNS)


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest cleaned row of each e-mail (nulls one group), unmerged."""
    return D.dedup_keep_first(cleaned_table(spark, data_dir).select(*ROW_COLUMNS)).select(*ROW_COLUMNS)


def merge_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per e-mail, each column its earliest non-null value."""
    return D.merge_duplicates(cleaned_table(spark, data_dir)).select(*CLEANED_COLUMNS)


def sort_by_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows numbered by sign-up date, missing dates last, ties by row_id."""
    rows = cleaned_table(spark, data_dir).select("row_id", "signup_date")
    return sort_rows_by_signup(rows).select("position", "row_id", "signup_date")


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mails whose rows disagree on birth date or status, with the values the merge kept.

    The distinct counts shuffle on (e-mail, value) first, so a hot address spreads
    over its many values before the per-address count.
    """
    c = cleaned_table(spark, data_dir).where(F.col("email").isNotNull())
    out = c.groupBy("email").agg(
        F.count_distinct("date_of_birth").alias("birth_dates"),
        F.count_distinct("subscription_status").alias("statuses"),
        D.first_non_null("date_of_birth").alias("kept_birth"),
        D.first_non_null("subscription_status").alias("kept_status"),
    )
    return out.where((F.col("birth_dates") >= 2) | (F.col("statuses") >= 2))


def cross_file_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mails found in two or more landed files, with first and last landing."""
    c = cleaned_table(spark, data_dir).where(F.col("email").isNotNull())
    out = c.groupBy("email").agg(
        F.count_distinct("file_id").alias("files"),
        F.count(F.lit(1)).alias("rows"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return out.where(F.col("files") >= 2)


def hot_email_report(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` cleaned e-mails with the most rows and their share of all keyed rows.

    The limit is the feature: a per-partition top-k, then a merge of small lists.
    """
    counts = D.key_counts(cleaned_table(spark, data_dir))
    keyed_rows = counts.select(F.sum("rows")).scalar()
    best = counts.orderBy(F.desc("rows"), F.asc("email")).limit(top)
    w = Window.orderBy(F.desc("rows"), F.asc("email"))
    return best.select(
        F.row_number().over(w).cast("long").alias("rank"),
        "email",
        "rows",
        (F.col("rows") / keyed_rows).cast("double").alias("share"),
    )


def duplicate_group_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many e-mails have each group size (rows per cleaned e-mail)."""
    counts = D.key_counts(cleaned_table(spark, data_dir), count_col="group_size")
    return counts.groupBy("group_size").agg(F.count(F.lit(1)).alias("emails"))


def merge_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merged e-mail: rows merged, first and last row_id, columns later rows filled."""
    c = cleaned_table(spark, data_dir).where(F.col("email").isNotNull())
    first_row = F.min(F.struct("row_id", *VALUES)).alias("_first")
    agg = c.groupBy("email").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
        first_row,
        *[D.first_non_null(v).alias(f"_m_{v}") for v in VALUES],
    )
    flags = F.array(
        *[F.when(F.col(f"_m_{v}").isNotNull() & F.col(f"_first.{v}").isNull(), F.lit(v)) for v in VALUES]
    )
    return agg.select(
        "email", "rows", "first_row_id", "last_row_id", F.filter(flags, lambda x: x.isNotNull()).alias("filled_columns")
    )


_C = S.CLEANED_CTES
_COLS = ", ".join(ROW_COLUMNS)

DUPLICATE_ROWS_SQL = (
    f"WITH {_C}, g AS (SELECT row_id, email, count(*) OVER (PARTITION BY email) AS group_rows FROM cleaned) "
    "SELECT row_id, email, group_rows FROM g WHERE group_rows >= 2"
)
ROWS_FOR_KEY_SQL = f"WITH {_C} SELECT {_COLS} FROM cleaned WHERE email = {S.q(DEFAULT_LOOKUP_KEY)}"
DUPLICATE_KEYS_SQL = (
    f"WITH {_C} SELECT email, count(*) AS rows FROM cleaned WHERE email IS NOT NULL GROUP BY email HAVING count(*) >= 2"
)
BACKFILL_FIRST_SQL = (
    f"WITH {S.CLEANED_CTES}, {S.MERGED_CTE} SELECT c.row_id, coalesce(c.name, m.name) AS name, c.email, "
    "coalesce(c.date_of_birth, m.date_of_birth) AS date_of_birth, coalesce(c.signup_date, m.signup_date) AS signup_date, "
    "coalesce(c.subscription_status, m.subscription_status) AS subscription_status "
    "FROM cleaned c LEFT JOIN merged m ON c.row_id = m.row_id"
)
DEDUP_KEEP_FIRST_SQL = f"WITH {_C} SELECT DISTINCT ON (email) {_COLS} FROM cleaned ORDER BY email, row_id"
MERGE_DUPLICATES_SQL = f"WITH {S.CLEANED_CTES}, {S.MERGED_CTE} SELECT {', '.join(CLEANED_COLUMNS)} FROM merged"
SORT_BY_SIGNUP_SQL = (
    f"WITH {_C} SELECT row_number() OVER (ORDER BY signup_date ASC NULLS LAST, row_id) AS position, "
    "row_id, signup_date FROM cleaned"
)
CONFLICTING_DUPLICATES_SQL = (
    f"WITH {S.CLEANED_CTES}, {S.MERGED_CTE}, d AS (SELECT email, count(DISTINCT date_of_birth) AS birth_dates, "
    "count(DISTINCT subscription_status) AS statuses FROM cleaned WHERE email IS NOT NULL GROUP BY email) "
    "SELECT d.email, d.birth_dates, d.statuses, m.date_of_birth AS kept_birth, m.subscription_status AS kept_status "
    "FROM d JOIN merged m USING (email) WHERE d.birth_dates >= 2 OR d.statuses >= 2"
)
CROSS_FILE_DUPLICATES_SQL = (
    f"WITH {_C} SELECT email, count(DISTINCT file_id) AS files, count(*) AS rows, min(landed_at) AS first_landed_at, "
    "max(landed_at) AS last_landed_at FROM cleaned WHERE email IS NOT NULL GROUP BY email HAVING count(DISTINCT file_id) >= 2"
)
HOT_EMAIL_REPORT_SQL = (
    f"WITH {_C}, k AS (SELECT email, count(*) AS rows FROM cleaned WHERE email IS NOT NULL GROUP BY email), "
    "r AS (SELECT row_number() OVER (ORDER BY rows DESC, email) AS rank, email, rows, "
    "rows / sum(rows) OVER () AS share FROM k) SELECT rank, email, rows, CAST(share AS DOUBLE) AS share FROM r WHERE rank <= 20"
)
DUPLICATE_GROUP_HISTOGRAM_SQL = (
    f"WITH {_C}, k AS (SELECT email, count(*) AS group_size FROM cleaned WHERE email IS NOT NULL GROUP BY email) "
    "SELECT group_size, count(*) AS emails FROM k GROUP BY group_size"
)
MERGE_LINEAGE_SQL = (
    f"WITH {S.CLEANED_CTES}, {S.MERGED_CTE}, f AS (SELECT DISTINCT ON (email) * FROM cleaned WHERE email IS NOT NULL "
    "ORDER BY email, row_id), k AS (SELECT email, count(*) AS rows, min(row_id) AS first_row_id, "
    "max(row_id) AS last_row_id FROM cleaned WHERE email IS NOT NULL GROUP BY email) "
    "SELECT k.email, k.rows, k.first_row_id, k.last_row_id, list_filter(["
    + ", ".join(f"CASE WHEN m.{v} IS NOT NULL AND f.{v} IS NULL THEN '{v}' END" for v in VALUES)
    + "], lambda x: x IS NOT NULL) AS filled_columns FROM k JOIN merged m USING (email) JOIN f USING (email)"
)
