"""Approximate reports: quick answers with stated error bounds, in one pass each.

* distinct e-mails: HyperLogLog++ (approx_count_distinct) at 1% relative error;
* age quantiles: percentile_approx with accuracy 10,000 (rank error at most n/10,000);
* heavy-hitter domains: approx_top_k, a frequent-items sketch whose count error is
  at most about 3.5 N / max_items_tracked;
* sampled gold: each silver user kept with probability f by a seeded hash of its
  e-mail, so the sample does not depend on partitioning, counts scaled by 1/f.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.functions import text
from layercake.operators import report as R
from layercake.plans import sqltext as S
from layercake.plans.columns import cleaned_table
from layercake.plans.layers import bronze_table, silver_table

HH_TRACKED = 10_000
HH_K = 200
HH_SHOW = 0.0075  # report a domain when its estimate exceeds this share of N


def approx_distinct_emails(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct cleaned e-mails, and the exact count of rows that have one."""
    c = cleaned_table(spark, data_dir)
    return c.agg(
        F.approx_count_distinct("email", rsd).cast("double").alias("estimate"),
        F.count("email").alias("exact_rows"),
    )


def approx_age_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile age of active and inactive silver users."""
    s = silver_table(spark, data_dir).where(F.col(R.STATUS).isin("active", "inactive") & F.col("age").isNotNull())
    q = F.percentile_approx("age", [0.5, 0.9], accuracy)
    out = s.groupBy(R.STATUS).agg(F.count(F.lit(1)).alias("users"), q.alias("_q"))
    return out.select(R.STATUS, "users", F.col("_q")[0].cast("double").alias("p50"), F.col("_q")[1].cast("double").alias("p90"))


def approx_top_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter domains of cleaned bronze e-mails with estimated row counts."""
    b = bronze_table(spark, data_dir).select(text.email_domain(text.email_clean(F.col("email"))).alias("domain"))
    sk = b.where(F.col("domain").isNotNull()).agg(
        F.expr(f"approx_top_k(domain, {HH_K}, {HH_TRACKED})").alias("top"), F.count("domain").alias("n")
    )
    items = sk.select(F.explode("top").alias("t"), "n")
    return items.where(F.col("t.count") > F.col("n") * F.lit(HH_SHOW)).select(
        F.col("t.item").alias("domain"), F.col("t.count").cast("double").alias("estimated_rows")
    )


def _keep(seed: int, fraction: float, on: str) -> F.Column:
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(on)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return u < F.lit(fraction)


def sampled_gold_estimate(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Gold estimated from a Bernoulli sample of silver, counts divided by the fraction."""
    sample = silver_table(spark, data_dir).where(_keep(seed, fraction, "email"))
    g = R.gold_report(sample)
    return g.select(
        "age_group",
        (F.col("active") / fraction).alias("active_est"),
        (F.col("inactive") / fraction).alias("inactive_est"),
        ((F.col("active") + F.col("inactive")) / fraction).alias("total_est"),
    )


# Exact counterparts (DuckDB) that the estimates are checked against in tests.
EXACT_DISTINCT_EMAILS_SQL = (
    f"WITH {S.CLEANED_CTES} SELECT CAST(count(DISTINCT email) AS DOUBLE) AS estimate, count(email) AS exact_rows FROM cleaned"
)
EXACT_DOMAIN_COUNTS_SQL = (
    f"WITH {S.CLEANED_CTES} SELECT split_part(email, '@', 2) AS domain, count(*) AS rows, sum(count(*)) OVER () AS n "
    "FROM cleaned WHERE email IS NOT NULL GROUP BY 1"
)
EXACT_AGE_SORTED_SQL = (
    f"WITH {S.SILVER_CTES} SELECT subscription_status, list_sort(list(age)) AS ages FROM silver "
    "WHERE subscription_status IN ('active', 'inactive') AND age IS NOT NULL GROUP BY 1"
)
