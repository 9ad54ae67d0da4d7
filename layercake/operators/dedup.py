"""Duplicate handling on cleaned rows keyed by e-mail.

Arrival order (``row_id``) decides which record wins, never the order on disk. All
per-key work is an aggregation, which Spark pre-aggregates on the map side, so a
very hot key collapses to one partial row per task before the shuffle. Windows
partitioned by the key are avoided: they would put a hot key in one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake.operators.cleaning import KEY
from layercake.operators.skew import join_per_key

ORDER = "row_id"
# Columns that describe where a record came from; they are taken from the earliest row.
LINE_COLUMNS = ("row_id", "file_id", "line_no", "landed_at")
VALUE_COLUMNS = ("name", "date_of_birth", "signup_date", "subscription_status")


def first_non_null(c: str, order: str = ORDER) -> F.Column:
    """Aggregate: the value of ``c`` in the earliest row where it is not null."""
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(c)


def _value_columns(df: DataFrame, key: str, line_columns: Iterable[str]) -> list[str]:
    skip = {key, *line_columns}
    return [c for c in df.columns if c not in skip]


def merge_duplicates(
    cleaned: DataFrame,
    key: str = KEY,
    order: str = ORDER,
    line_columns: Iterable[str] = LINE_COLUMNS,
) -> DataFrame:
    """One record per non-null key, every column its earliest non-null value.

    One output row may draw on several inputs. The line columns are those of the
    group's earliest row. Rows with a null key are dropped. The result does not
    depend on partitioning or on-disk order.
    """
    line = [c for c in line_columns if c in cleaned.columns]
    values = _value_columns(cleaned, key, line)
    first_row = F.min(F.struct(*[F.col(c) for c in [order, *[c for c in line if c != order]]]))
    merged = (
        cleaned.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(first_row.alias("_first"), *[first_non_null(c, order) for c in values])
    )
    out_cols = [F.col(f"_first.{c}").alias(c) for c in line] + [F.col(key)] + [F.col(c) for c in values]
    ordered = [c for c in cleaned.columns]
    return merged.select(*out_cols).select(*ordered)


def dedup_keep_first(cleaned: DataFrame, key: str = KEY, order: str = ORDER) -> DataFrame:
    """The earliest row of each key with its own values; all null keys form one group."""
    cols = cleaned.columns
    rest = [c for c in cols if c != order]
    first = F.min(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_first")
    return cleaned.groupBy(key).agg(first).select(*[F.col(f"_first.{c}").alias(c) for c in cols])


def key_counts(cleaned: DataFrame, key: str = KEY, count_col: str = "rows") -> DataFrame:
    """Row count per non-null key (pre-aggregated on the map side)."""
    return cleaned.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_col))


def duplicate_keys(cleaned: DataFrame, key: str = KEY) -> DataFrame:
    """Non-null keys held by two or more rows, with their row count."""
    return key_counts(cleaned, key).where(F.col("rows") >= 2)


# Stands for the null key where nulls form a group of their own; a NUL character can
# never appear in a validated address.
NULL_GROUP = "\u0000"


def duplicate_rows(cleaned: DataFrame, key: str = KEY, **skew) -> DataFrame:
    """Every row whose key group has two or more rows, with the group's size.

    All null keys form one group of their own. It is keyed by a sentinel, so one
    aggregation counts every group and the hot-key join treats a large null group
    like any other hot key.
    """
    grouped = cleaned.withColumn("_group", F.coalesce(F.col(key), F.lit(NULL_GROUP)))
    counts = grouped.groupBy("_group").agg(F.count(F.lit(1)).alias("group_rows"))
    salt = ["row_id"] if "row_id" in cleaned.columns else None
    joined = join_per_key(grouped, counts, "_group", "group_rows", how="inner", salt_by=salt, **skew)
    return joined.where(F.col("group_rows") >= 2).drop("_group")


def rows_for_key(cleaned: DataFrame, value: str | None, key: str = KEY) -> DataFrame:
    """Rows whose key equals ``value`` exactly; a null value matches nothing."""
    if value is None:
        return cleaned.where(F.lit(False))
    return cleaned.where(F.col(key) == F.lit(value))


def backfill_first(cleaned: DataFrame, key: str = KEY, order: str = ORDER) -> DataFrame:
    """Fill each null of a key's earliest row from the earliest later row with a value.

    Every other row, including all rows with a null key, is unchanged and no row is
    removed. The merged values are joined back on the earliest row's ``row_id``,
    which is unique, so a hot key costs nothing extra.
    """
    values = _value_columns(cleaned, key, LINE_COLUMNS)
    merged = (
        cleaned.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(order).alias("_first_id"), *[first_non_null(c, order).alias(f"_m_{c}") for c in values])
        .drop(key)
    )
    joined = cleaned.join(merged, F.col(order) == F.col("_first_id"), "left")
    filled = {c: F.coalesce(F.col(c), F.col(f"_m_{c}")) for c in values}
    return joined.withColumns(filled).select(*cleaned.columns)
