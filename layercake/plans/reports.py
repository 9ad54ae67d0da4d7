"""Reports over silver: the age-band report and its variants, domains, anomalies.

Silver here is computed in the plan without its position column, which none of
these reports needs, so no global sort is paid for.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layercake.functions import dates, text
from layercake.operators import report as R
from layercake.plans import sqltext as S
from layercake.plans.layers import bronze_to_silver, gold_sql, silver_table
from layercake.sources.storage import data_key, workspace, write_table


def band_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users for every (band, status value) pair, zero-filled."""
    return R.band_status_counts(silver_table(spark, data_dir))


def status_pivot(spark: SparkSession, data_dir: str, statuses: Iterable[str] = R.REPORT_STATUSES) -> DataFrame:
    """One row per band with one zero-filled column per listed status."""
    return R.status_pivot(R.band_status_counts(silver_table(spark, data_dir)), statuses)


def ensure_columns(spark: SparkSession, data_dir: str, keep: Iterable[str] = ("active",)) -> DataFrame:
    """Band counts of silver restricted to ``keep``; active and inactive always present."""
    keep = list(keep)
    silver = silver_table(spark, data_dir).where(F.col(R.STATUS).isin(*keep))
    report = R.ensure_columns(R.band_counts(silver, keep))
    return report.select("age_group", "active", "inactive")


def row_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """status_pivot with the default list plus total = active + inactive."""
    return R.row_total(status_pivot(spark, data_dir))


def gold_band_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each band's share of all counted users and its share of active users."""
    gold = R.gold_report(silver_table(spark, data_dir))
    everyone = gold.select(F.sum("total")).scalar()
    return gold.select(
        "age_group",
        "total",
        F.when(everyone > 0, F.col("total") / everyone).cast("double").alias("share"),
        F.when(F.col("total") > 0, F.col("active") / F.col("total")).cast("double").alias("active_share"),
    )


def gold_normalized_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold with statuses trimmed and lower-cased before counting."""
    status = F.lower(text.strip_ws(F.col(R.STATUS)))
    return R.gold_report(silver_table(spark, data_dir), status_expr=status)


def age_band_by_signup_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver users per sign-up year and age band."""
    s = R.with_band(silver_table(spark, data_dir))
    s = s.where(F.col("age_group").isNotNull() & F.col("signup_date").isNotNull())
    return s.groupBy(F.year("signup_date").cast("int").alias("signup_year"), "age_group").agg(
        F.count(F.lit(1)).alias("users")
    )


def signup_month_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver users per sign-up month and status; nulls form their own groups."""
    s = silver_table(spark, data_dir)
    month = F.trunc(F.to_date("signup_date"), "month").alias("signup_month")
    return s.groupBy(month, R.STATUS).agg(F.count(F.lit(1)).alias("users"))


def email_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver users per e-mail domain."""
    s = silver_table(spark, data_dir)
    return s.groupBy(text.email_domain(F.col("email")).alias("domain")).agg(F.count(F.lit(1)).alias("users"))


def top_email_domains(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` domains with the most silver users, ranked."""
    best = email_domain_counts(spark, data_dir).orderBy(F.desc("users"), F.asc("domain")).limit(top)
    w = Window.orderBy(F.desc("users"), F.asc("domain"))
    return best.select(F.row_number().over(w).cast("long").alias("rank"), "domain", "users")


def age_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver users whose age has no band: future births and ages of 110 or more."""
    s = silver_table(spark, data_dir)
    top = dates.BAND_WIDTH * len(dates.BAND_LABELS)
    kind = F.when(F.col("age") < 0, F.lit("future_birth")).when(F.col("age") >= top, F.lit("over_109"))
    return s.select("email", "date_of_birth", "age", kind.alias("kind")).where(F.col("kind").isNotNull())


def signup_before_birth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver users signed up before they were born."""
    s = silver_table(spark, data_dir)
    return s.where(F.col("signup_date") < F.col("date_of_birth")).select("email", "date_of_birth", "signup_date")


REPORTS = ("gold", "email_domain_counts", "signup_month_status_counts", "age_anomalies")


def report_counts(silver: DataFrame) -> DataFrame:
    """(report, label, status, users) of all REPORTS, from one pass over silver.

    Grouping sets count each user once for every report; bands that nobody is in are added as zeros.
    """
    top = dates.BAND_WIDTH * len(dates.BAND_LABELS)
    people = silver.select(
        dates.age_band(F.col("age")).alias("gold"),
        F.when(F.col(R.STATUS).isin(*R.REPORT_STATUSES), F.col(R.STATUS)).alias("counted"),
        text.email_domain(F.col("email")).alias("email_domain_counts"),
        F.substring(F.to_date("signup_date").cast("string"), 1, 7).alias("signup_month_status_counts"),
        F.col(R.STATUS).alias("status"),
        F.when(F.col("age") < 0, "future_birth").when(F.col("age") >= top, "over_109").alias("age_anomalies"),
    )
    gold, domain, month, kind = REPORTS
    sets = [[gold, "counted"], [domain], [month, "status"], [kind]]
    counts = people.groupingSets(sets, gold, "counted", domain, month, "status", kind).agg(
        *[F.grouping(name).alias(f"_{name}") for name in REPORTS], F.count(F.lit(1)).alias("users")
    )
    report, label = F.lit(None), F.lit(None)
    for name in REPORTS:
        report = F.when(F.col(f"_{name}") == 0, name).otherwise(report)
        label = F.when(F.col(f"_{name}") == 0, F.col(name)).otherwise(label)
    counts = counts.select(report.alias("report"), label.alias("label"), F.coalesce("counted", "status").alias("status"), "users")
    counts = counts.where(~F.col("report").isin(gold, kind) | (F.col("label").isNotNull() & ((F.col("report") == kind) | F.col("status").isNotNull())))
    cells = [(gold, band, status, 0) for band in dates.BAND_LABELS for status in R.REPORT_STATUSES]
    zeros = silver.sparkSession.createDataFrame(cells, "report STRING, label STRING, status STRING, users LONG")
    return counts.unionByName(zeros).groupBy("report", "label", "status").agg(F.sum("users").alias("users"))


def publish_reports_job(silver: DataFrame, root: str) -> DataFrame:
    """Write each of REPORTS as a table (label, status, users) under ``root``, from a written silver table; returns all."""
    counts = write_table(report_counts(silver), f"{root}/all")
    for name in REPORTS:
        write_table(counts.where(F.col("report") == name).drop("report").coalesce(1), f"{root}/{name}")
    return counts


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """All reports on the folder's silver table, which is written first."""
    return publish_reports_job(bronze_to_silver(spark, data_dir), workspace(spark, data_key(data_dir), "reports"))


_S = S.SILVER_CTES
_BANDED = f"{_S}, banded AS (SELECT *, {S.band('age')} AS age_group, {S.band_index('age')} AS band_index FROM silver)"


GOLD_NORMALIZED_STATUS_SQL = gold_sql(S.norm("subscription_status"))
BAND_STATUS_COUNTS_SQL = (
    f"WITH {_BANDED}, {S.BANDS_CTE}, st AS (SELECT DISTINCT subscription_status FROM silver WHERE subscription_status IS NOT NULL), "
    "c AS (SELECT age_group, subscription_status, count(*) AS users FROM banded WHERE age_group IS NOT NULL "
    "AND subscription_status IS NOT NULL GROUP BY ALL) "
    "SELECT b.age_group, st.subscription_status, CAST(coalesce(c.users, 0) AS BIGINT) AS users "
    "FROM bands b CROSS JOIN st LEFT JOIN c ON c.age_group = b.age_group AND c.subscription_status = st.subscription_status"
)
STATUS_PIVOT_SQL = (
    f"WITH {_BANDED}, {S.BANDS_CTE}, c AS (SELECT band_index, count(*) FILTER (WHERE subscription_status = 'active') AS active, "
    "count(*) FILTER (WHERE subscription_status = 'inactive') AS inactive FROM banded WHERE band_index IS NOT NULL GROUP BY band_index) "
    "SELECT b.age_group, CAST(coalesce(c.active, 0) AS BIGINT) AS active, CAST(coalesce(c.inactive, 0) AS BIGINT) AS inactive "
    "FROM bands b LEFT JOIN c USING (band_index)"
)
ENSURE_COLUMNS_SQL = (
    f"WITH {_BANDED}, {S.BANDS_CTE}, c AS (SELECT band_index, count(*) AS active FROM banded "
    "WHERE band_index IS NOT NULL AND subscription_status = 'active' GROUP BY band_index) "
    "SELECT b.age_group, CAST(coalesce(c.active, 0) AS BIGINT) AS active, CAST(0 AS BIGINT) AS inactive "
    "FROM bands b LEFT JOIN c USING (band_index)"
)
ROW_TOTAL_SQL = gold_sql()
GOLD_BAND_SHARES_SQL = (
    f"WITH g AS ({gold_sql()}) SELECT age_group, total, "
    "CASE WHEN sum(total) OVER () > 0 THEN CAST(total AS DOUBLE) / sum(total) OVER () END AS share, "
    "CASE WHEN total > 0 THEN CAST(active AS DOUBLE) / total END AS active_share FROM g"
)
AGE_BAND_BY_SIGNUP_YEAR_SQL = (
    f"WITH {_BANDED} SELECT CAST(year(signup_date) AS INTEGER) AS signup_year, age_group, count(*) AS users "
    "FROM banded WHERE age_group IS NOT NULL AND signup_date IS NOT NULL GROUP BY ALL"
)
SIGNUP_MONTH_STATUS_COUNTS_SQL = (
    f"WITH {_S} SELECT CAST(date_trunc('month', signup_date) AS DATE) AS signup_month, subscription_status, "
    "count(*) AS users FROM silver GROUP BY ALL"
)
EMAIL_DOMAIN_COUNTS_SQL = f"WITH {_S} SELECT split_part(email, '@', 2) AS domain, count(*) AS users FROM silver GROUP BY ALL"
TOP_EMAIL_DOMAINS_SQL = (
    f"WITH d AS ({EMAIL_DOMAIN_COUNTS_SQL}), r AS (SELECT row_number() OVER (ORDER BY users DESC, domain) AS rank, "
    "domain, users FROM d) SELECT rank, domain, users FROM r WHERE rank <= 10"
)
AGE_ANOMALIES_SQL = (
    f"WITH {_S} SELECT email, date_of_birth, age, CASE WHEN age < 0 THEN 'future_birth' ELSE 'over_109' END AS kind "
    "FROM silver WHERE age < 0 OR age >= 110"
)
SIGNUP_BEFORE_BIRTH_SQL = f"WITH {_S} SELECT email, date_of_birth, signup_date FROM silver WHERE signup_date < date_of_birth"
PUBLISH_REPORTS_SQL = (
    f"WITH {_BANDED}, g AS ({gold_sql()}) "
    "SELECT 'gold' AS report, age_group AS label, 'active' AS status, active AS users FROM g "
    "UNION ALL SELECT 'gold', age_group, 'inactive', inactive FROM g "
    "UNION ALL SELECT 'email_domain_counts', split_part(email, '@', 2), NULL, count(*) FROM silver GROUP BY ALL "
    "UNION ALL SELECT 'signup_month_status_counts', strftime(signup_date, '%Y-%m'), subscription_status, count(*) FROM silver GROUP BY ALL "
    "UNION ALL SELECT 'age_anomalies', CASE WHEN age < 0 THEN 'future_birth' ELSE 'over_109' END, NULL, count(*) FROM silver "
    "WHERE age < 0 OR age >= 110 GROUP BY ALL"
)
