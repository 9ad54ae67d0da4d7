"""Column-rule reports: each cleaning rule applied to every bronze row.

These let an operator look at one rule's effect in isolation, keyed by row_id.
The ``*_SQL`` constants state the same results in DuckDB SQL for cross-checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.functions import dates, text
from layercake.operators.cleaning import clean_columns, with_parsed_dates
from layercake.operators.cleaning import drop_incomplete as drop_incomplete_rows
from layercake.plans import sqltext as S
from layercake.plans.layers import bronze_table

CLEANED_COLUMNS = (
    "row_id",
    "file_id",
    "line_no",
    "landed_at",
    "name",
    "email",
    "date_of_birth",
    "signup_date",
    "subscription_status",
)
ROW_COLUMNS = ("row_id", "name", "email", "date_of_birth", "signup_date", "subscription_status")


def cleaned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned bronze: every rule applied, no row added, merged or dropped."""
    return clean_columns(bronze_table(spark, data_dir)).select(*CLEANED_COLUMNS)


def name_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    b = bronze_table(spark, data_dir)
    return b.select("row_id", text.name_normalize(F.col("name")).alias("name"))


def email_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    b = bronze_table(spark, data_dir)
    return b.select("row_id", text.email_normalize(F.col("email")).alias("email"))


def email_repair_at(spark: SparkSession, data_dir: str) -> DataFrame:
    b = email_normalize(spark, data_dir)
    return b.select("row_id", text.email_repair_at(F.col("email")).alias("email"))


def email_repair_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    b = email_repair_at(spark, data_dir)
    return b.select("row_id", text.email_repair_suffix(F.col("email")).alias("email"))


def email_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    b = email_repair_suffix(spark, data_dir)
    return b.select("row_id", text.email_validate(F.col("email")).alias("email"))


def email_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return email_validate(spark, data_dir)


def date_coerce(spark: SparkSession, data_dir: str) -> DataFrame:
    b = bronze_table(spark, data_dir).select("row_id", "date_of_birth", "signup_date")
    return with_parsed_dates(b)


def age_years(spark: SparkSession, data_dir: str, as_of: str = dates.DEFAULT_AS_OF) -> DataFrame:
    b = date_coerce(spark, data_dir)
    return b.select("row_id", dates.age_years(F.col("date_of_birth"), as_of).alias("age"))


def age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    b = age_years(spark, data_dir)
    return b.select("row_id", "age", dates.age_band(F.col("age")).alias("age_group"))


def clean_columns_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_table(spark, data_dir)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_incomplete_rows(cleaned_table(spark, data_dir)).select(*ROW_COLUMNS)


NAME_NORMALIZE_SQL = f"WITH {S.BRONZE_CTE} SELECT row_id, {S.norm('name')} AS name FROM bronze"
EMAIL_NORMALIZE_SQL = f"WITH {S.CLEANED_CTES} SELECT row_id, e_norm AS email FROM email_steps"
EMAIL_REPAIR_AT_SQL = f"WITH {S.CLEANED_CTES} SELECT row_id, e_at AS email FROM email_steps"
EMAIL_REPAIR_SUFFIX_SQL = f"WITH {S.CLEANED_CTES} SELECT row_id, e_suffix AS email FROM email_steps"
EMAIL_VALIDATE_SQL = f"WITH {S.CLEANED_CTES} SELECT row_id, e_clean AS email FROM email_steps"
EMAIL_CLEAN_SQL = EMAIL_VALIDATE_SQL
DATE_COERCE_SQL = f"WITH {S.CLEANED_CTES} SELECT row_id, date_of_birth, signup_date FROM cleaned"
AGE_YEARS_SQL = f"WITH {S.CLEANED_CTES} SELECT row_id, {S.age('date_of_birth')} AS age FROM cleaned"
AGE_BAND_SQL = (
    f"WITH {S.CLEANED_CTES}, aged AS (SELECT row_id, {S.age('date_of_birth')} AS age FROM cleaned) "
    f"SELECT row_id, age, {S.band('age')} AS age_group FROM aged"
)
CLEAN_COLUMNS_SQL = f"WITH {S.CLEANED_CTES} SELECT * FROM cleaned"
DROP_INCOMPLETE_SQL = (
    f"WITH {S.CLEANED_CTES} SELECT {', '.join(ROW_COLUMNS)} FROM cleaned "
    "WHERE email IS NOT NULL AND name IS NOT NULL AND date_of_birth IS NOT NULL"
)
