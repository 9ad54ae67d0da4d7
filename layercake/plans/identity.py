"""Identity reports: rows of one person linked by e-mail or by name and birth date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layercake.operators.components import connected_components
from layercake.operators.skew import join_per_key
from layercake.plans import sqltext as S
from layercake.plans.columns import cleaned_table
from layercake.plans.layers import silver_table


def identity_key_columns(cleaned: DataFrame) -> DataFrame:
    """row_id with the two link keys: the cleaned e-mail and (name, birth date).

    The name key is null when the name is null or empty or the birth date is null.
    """
    person = F.when(
        F.col("name").isNotNull() & (F.col("name") != F.lit("")) & F.col("date_of_birth").isNotNull(),
        F.struct("name", "date_of_birth"),
    )
    return cleaned.select("row_id", "email", person.alias("person"))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every cleaned row: smallest row_id in it and its row count."""
    keyed = identity_key_columns(cleaned_table(spark, data_dir))
    comps = connected_components(keyed, ["email", "person"])
    return comps.select("row_id", F.col("component").alias("cluster_id"), F.col("component_rows").alias("cluster_rows"))


def similar_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver users sharing a non-empty name and a birth date with another e-mail.

    One row per such user with the group's smallest e-mail and size, rather than every
    pair: a group of k users is k rows, not k(k-1)/2.
    """
    s = silver_table(spark, data_dir).where(F.col("name") != F.lit(""))
    s = s.withColumn("person", F.struct("name", "date_of_birth"))
    groups = s.groupBy("person").agg(F.min("email").alias("first_email"), F.count(F.lit(1)).alias("group_size"))
    groups = groups.where(F.col("group_size") >= 2)
    out = join_per_key(s, groups, "person", "group_size", how="inner", salt_by=["email"])
    return out.select("email", "name", "date_of_birth", "first_email", "group_size")


NAME_TOKEN_SPLIT = r"[\s\-'.]+"
CLOSE_DAYS = 3


def _phonetic_name(name: F.Column) -> F.Column:
    """Order-free phonetic key: the sorted Soundex codes of the name's words."""
    words = F.filter(F.split(name, NAME_TOKEN_SPLIT), lambda w: w != F.lit(""))
    return F.concat_ws(" ", F.array_sort(F.transform(words, lambda w: F.soundex(w))))


def close_namesakes(silver: DataFrame, close_days: int = CLOSE_DAYS) -> DataFrame:
    """Silver users with an alike name and a birth date at most ``close_days`` from another user's.

    Names are alike when their words have the same Soundex codes in any order. Users are counted
    for each name and day, the counts of the days around are summed, and users look up their own
    day: no pairs are made, and a chain of close dates doesn't tie distant ones together. One row per
    user: e-mail, name, birth date and how many others are close.
    """
    day = F.datediff(F.to_date("date_of_birth"), F.lit("1900-01-01"))
    users = silver.where((F.col("name") != F.lit("")) & day.isNotNull())
    users = users.select("email", "name", "date_of_birth", F.struct(_phonetic_name(F.col("name")).alias("p"), day.alias("d")).alias("near"))
    counts = users.groupBy("near").agg(F.count(F.lit(1)).alias("n"))
    # A name has one row for each day, however many users share it.
    around = Window.partitionBy("near.p").orderBy("near.d").rangeBetween(-close_days, close_days)
    known = counts.withColumn("close_users", F.sum("n").over(around) - 1).where("close_users > 0")
    return join_per_key(users, known, "near", "n", how="inner", salt_by=["email"]).select("email", "name", "date_of_birth", "close_users")


def fuzzy_duplicate_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver users who may be registered twice under different e-mails (see close_namesakes)."""
    return close_namesakes(silver_table(spark, data_dir))


SIMILAR_USER_GROUPS_SQL = (
        f"WITH {S.SILVER_CTES}, g AS (SELECT *, min(email) OVER (PARTITION BY name, date_of_birth) AS first_email, "
        "count(*) OVER (PARTITION BY name, date_of_birth) AS group_size FROM silver WHERE name <> '') "
        "SELECT email, name, date_of_birth, first_email, group_size FROM g WHERE group_size >= 2"
)
