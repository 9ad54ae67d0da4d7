"""Profiling jobs: what the landed data holds before and after cleaning.

Every profile is one scan with map-side partial aggregation; multi-column
profiles count all columns in the same aggregation and unpivot the one-row result
instead of multiplying the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layercake.functions import text
from layercake.operators.cleaning import fence, land_bronze, with_clean_email, with_parsed_dates
from layercake.operators.ordering import with_position
from layercake.operators.slips import one_slip_apart
from layercake.plans import sqltext as S
from layercake.plans.layers import bronze_table
from layercake.sources.storage import checkpoint
from layercake.sources.tables import TEXT_COLUMNS, read_raw_users, read_user_requests

SAMPLE_COLUMNS = ("row_id", "name", "email", "date_of_birth", "signup_date", "subscription_status")


def value_counts(spark: SparkSession, data_dir: str, column: str = "subscription_status") -> DataFrame:
    """Each distinct non-null value of a bronze column with its count and rank.

    The rank is a distributed position (see with_position), not a single-task window,
    since a column such as e-mail has as many values as rows.
    """
    b = bronze_table(spark, data_dir)
    counts = b.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    ranked = with_position(counts, (F.desc("rows"), F.asc("value")), name="rank")
    return ranked.select("value", "rows", "rank")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bronze column's position, type and non-null count, and the row count."""
    b = bronze_table(spark, data_dir)
    fields = b.schema.fields
    counts = b.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)])
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("ordinal"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_nn{i}").alias("non_null"),
                F.col("_rows").alias("rows"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(entries))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus rows per e-mail (rows minus distinct values, nulls one value), raw and cleaned."""
    b = bronze_table(spark, data_dir).select("email")
    b = with_clean_email(b.withColumn("clean", F.col("email")), "clean")
    return b.agg(
        (F.count(F.lit(1)) - F.count_distinct(F.struct("email"))).alias("raw_surplus"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct("clean"))).alias("clean_surplus"),
    )


def sample_rows(spark: SparkSession, data_dir: str, n: int = 10, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) bronze rows, uniformly at random without replacement.

    Each row gets a pseudo-random key from a hash of (seed, row_id); the n smallest
    keys win. That is a per-partition top-n, so no task sees more than n rows per
    partition, and the same seed returns the same rows.
    """
    b = bronze_table(spark, data_dir).select(*SAMPLE_COLUMNS)
    key = F.xxhash64(F.lit(seed), F.col("row_id"))
    return b.orderBy(key, F.col("row_id")).limit(n)


def _unpivot_one_row(row: DataFrame, entries: list[tuple[str, str, str]], names=("column_name", "token", "rows")) -> DataFrame:
    arr = F.array(
        *[
            F.struct(F.lit(a).alias(names[0]), F.lit(b).alias(names[1]), F.col(c).alias(names[2]))
            for a, b, c in entries
        ]
    )
    return row.select(F.inline(arr))


def null_token_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw text column, real nulls and each missing-value token that becomes null."""
    raw = read_raw_users(spark, data_dir).dropDuplicates(["row_id"])
    aggs, entries = [], []
    for i, c in enumerate(TEXT_COLUMNS):
        aggs.append(F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"c{i}_null"))
        entries.append((c, "<null>", f"c{i}_null"))
        for j, tok in enumerate(text.NULL_TOKENS):
            aggs.append(F.count(F.when(F.col(c) == F.lit(tok), F.lit(1))).alias(f"c{i}_t{j}"))
            entries.append((c, tok, f"c{i}_t{j}"))
    return _unpivot_one_row(raw.agg(*aggs), entries).where(F.col("rows") > 0)


def date_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (date column, layout name), with 'unparsed' and 'null'."""
    b = with_parsed_dates(bronze_table(spark, data_dir).select("date_of_birth", "signup_date"), form_suffix="_form")
    pairs = F.array(
        F.struct(F.lit("date_of_birth").alias("column_name"), F.col("date_of_birth_form").alias("form")),
        F.struct(F.lit("signup_date").alias("column_name"), F.col("signup_date_form").alias("form")),
    )
    return b.select(F.inline(pairs)).groupBy("column_name", "form").agg(F.count(F.lit(1)).alias("rows"))


def status_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze status spelling, its count, its normalised form and how gold counts it."""
    b = bronze_table(spark, data_dir).where(F.col("subscription_status").isNotNull())
    counts = b.groupBy("subscription_status").agg(F.count(F.lit(1)).alias("rows"))
    s = F.col("subscription_status")
    return counts.select(
        s,
        F.lower(text.strip_ws(s)).alias("normalized"),
        "rows",
        F.when(s.isin("active", "inactive"), s).alias("counted_as"),
    )


def email_repair_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How bronze e-mails fared: missing, invalid, repaired (@, suffix, both) or clean."""
    b = bronze_table(spark, data_dir).select("email")
    b = b.withColumn("n", text.email_normalize(F.col("email")))
    b = b.withColumn("a", text.email_repair_at(F.col("n")))
    b = b.withColumn("s", text.email_repair_suffix(F.col("a")))
    b = b.withColumn("c", text.email_validate(F.col("s")))
    at, suffix = F.col("a") != F.col("n"), F.col("s") != F.col("a")
    outcome = (
        F.when(F.col("email").isNull(), F.lit("missing"))
        .when(F.col("c").isNull(), F.lit("invalid"))
        .when(at & suffix, F.lit("at_and_suffix"))
        .when(at, F.lit("at_added"))
        .when(suffix, F.lit("suffix_added"))
        .otherwise(F.lit("clean"))
    )
    return b.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("rows"))


def signup_lag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per whole-day lag from sign-up to landing, with the cumulative share.

    The window runs over the distinct lag values only (a few thousand days at most),
    after the rows were counted.
    """
    b = with_parsed_dates(bronze_table(spark, data_dir).select("landed_at", "signup_date"), ["signup_date"])
    lag = F.datediff(F.to_date("landed_at"), F.to_date("signup_date")).cast("int")
    counts = b.select(lag.alias("lag_days")).where(F.col("lag_days").isNotNull()).groupBy("lag_days").agg(
        F.count(F.lit(1)).alias("rows")
    )
    total = counts.select(F.sum("rows")).scalar()
    w = Window.orderBy("lag_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.select("lag_days", "rows", (F.sum("rows").over(w) / total).cast("double").alias("cumulative_share"))


def future_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows whose parsed sign-up moment lies after their file landed."""
    b = bronze_table(spark, data_dir).select("row_id", "file_id", "landed_at", "signup_date")
    b = fence(with_parsed_dates(b, ["signup_date"]), "signup_date")
    out = b.where(F.col("signup_date") > F.col("landed_at"))
    return out.select(
        "row_id",
        "file_id",
        "signup_date",
        "landed_at",
        F.datediff(F.to_date("signup_date"), F.to_date("landed_at")).cast("int").alias("ahead_days"),
    )


def email_domain_typos(spark: SparkSession, data_dir: str, provider_share: float = 0.01) -> DataFrame:
    """E-mail domains one slip away from one that ``provider_share`` of all addresses have, with both row counts.

    Counts the addresses of registrations and of people's requests. They show what the repair rules miss.
    """
    typed = land_bronze(read_raw_users(spark, data_dir).select("row_id", "email"), ["email"]).select("email")
    typed = typed.unionByName(read_user_requests(spark, data_dir).select("email"))
    valid = with_clean_email(typed).where(F.col("email").isNotNull())
    domains = checkpoint(valid.groupBy(text.email_domain(F.col("email")).alias("domain")).agg(F.count(F.lit(1)).alias("rows")))
    least = provider_share * (domains.agg(F.sum("rows")).first()[0] or 0)
    providers = domains.where(F.col("rows") >= least).select(F.col("domain").alias("provider"), F.col("rows").alias("provider_rows"))
    others = domains.where(F.col("rows") < least)
    # At most 1 / provider_share domains are providers.
    pairs = one_slip_apart(others.select("domain"), F.broadcast(providers.select("provider")), "domain", "provider")
    found = pairs.join(others, "domain").join(F.broadcast(providers), "provider")
    return found.select("domain", "provider", "rows", "provider_rows")



_C = S.CLEANED_CTES

VALUE_COUNTS_SQL = (
    f"WITH {S.BRONZE_CTE}, c AS (SELECT subscription_status AS value, count(*) AS rows FROM bronze "
    "WHERE subscription_status IS NOT NULL GROUP BY 1) SELECT value, rows, "
    "row_number() OVER (ORDER BY rows DESC, CAST(value AS BLOB)) AS rank FROM c"
)
COLUMN_PROFILE_SQL = (
    f"WITH {S.BRONZE_CTE} SELECT * FROM (VALUES "
    + ", ".join(
        f"({i + 1}, '{c}', '{t}', (SELECT count({c}) FROM bronze), (SELECT count(*) FROM bronze))"
        for i, (c, t) in enumerate(
            [
                ("row_id", "bigint"),
                ("file_id", "bigint"),
                ("line_no", "int"),
                ("landed_at", "timestamp_ntz"),
                ("name", "string"),
                ("email", "string"),
                ("date_of_birth", "string"),
                ("signup_date", "string"),
                ("subscription_status", "string"),
            ]
        )
    )
    + ") t(ordinal, column_name, data_type, non_null, rows)"
)
DUPLICATE_COUNT_SQL = (
    f"WITH {_C} SELECT count(*) - count(DISTINCT coalesce(b.email, chr(0) || 'null')) AS raw_surplus, "
    "count(*) - count(DISTINCT coalesce(s.e_clean, chr(0) || 'null')) AS clean_surplus "
    "FROM bronze b JOIN email_steps s USING (row_id)"
)
NULL_TOKEN_PROFILE_SQL = (
    "WITH r AS (SELECT DISTINCT ON (row_id) * FROM raw_users ORDER BY row_id), u AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS v FROM r" for c in TEXT_COLUMNS)
    + f") SELECT column_name, CASE WHEN v IS NULL THEN '<null>' ELSE v END AS token, count(*) AS rows FROM u "
    f"WHERE v IS NULL OR v IN ({S.TOKENS}) GROUP BY ALL"
)
DATE_FORMAT_PROFILE_SQL = (
    f"WITH {S.BRONZE_CTE}, u AS (SELECT 'date_of_birth' AS column_name, {S.date_form('date_of_birth')} AS form FROM bronze "
    f"UNION ALL SELECT 'signup_date', {S.date_form('signup_date')} FROM bronze) "
    "SELECT column_name, form, count(*) AS rows FROM u GROUP BY ALL"
)
STATUS_VALUE_AUDIT_SQL = (
    f"WITH {S.BRONZE_CTE} SELECT subscription_status, {S.norm('subscription_status')} AS normalized, count(*) AS rows, "
    "CASE WHEN subscription_status IN ('active', 'inactive') THEN subscription_status END AS counted_as "
    "FROM bronze WHERE subscription_status IS NOT NULL GROUP BY subscription_status"
)
EMAIL_REPAIR_SUMMARY_SQL = (
    f"WITH {_C} SELECT CASE WHEN email IS NULL THEN 'missing' WHEN e_clean IS NULL THEN 'invalid' "
    "WHEN e_at <> e_norm AND e_suffix <> e_at THEN 'at_and_suffix' WHEN e_at <> e_norm THEN 'at_added' "
    "WHEN e_suffix <> e_at THEN 'suffix_added' ELSE 'clean' END AS outcome, count(*) AS rows FROM email_steps GROUP BY 1"
)
SIGNUP_LAG_DISTRIBUTION_SQL = (
    f"WITH {_C}, c AS (SELECT CAST(CAST(landed_at AS DATE) - CAST(signup_date AS DATE) AS INTEGER) AS lag_days, "
    "count(*) AS rows FROM cleaned WHERE signup_date IS NOT NULL GROUP BY 1) "
    "SELECT lag_days, rows, CAST(sum(rows) OVER (ORDER BY lag_days) AS DOUBLE) / sum(rows) OVER () AS cumulative_share FROM c"
)
FUTURE_SIGNUPS_SQL = (
    f"WITH {_C} SELECT row_id, file_id, signup_date, landed_at, "
    "CAST(CAST(signup_date AS DATE) - CAST(landed_at AS DATE) AS INTEGER) AS ahead_days "
    "FROM cleaned WHERE signup_date > landed_at"
)
EMAIL_DOMAIN_TYPOS_SQL = (
    f"WITH {S.BRONZE_CTE}, t AS (SELECT email FROM bronze UNION ALL SELECT email FROM user_requests), "
    f"d AS (SELECT split_part(address, '@', 2) AS domain, count(*) AS rows FROM {S.addresses('t')} WHERE address IS NOT NULL GROUP BY ALL), "
    "n AS (SELECT *, rows >= 0.01 * sum(rows) OVER () AS provider FROM d) "
    "SELECT a.domain, b.domain AS provider, a.rows, b.rows AS provider_rows FROM n a JOIN n b "
    "ON NOT a.provider AND b.provider AND damerau_levenshtein(a.domain, b.domain) = 1"
)
