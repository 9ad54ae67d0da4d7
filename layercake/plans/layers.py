"""The three layer jobs and the refresh that chains them.

raw lines -> bronze (one row per arrival id, tokens as null)
          -> silver (cleaned, merged per e-mail, complete, with age, positioned)
          -> gold   (users per age band: active, inactive, total, and every other status)

Each job checks its input columns before doing any work, writes its table with
``mode("overwrite")`` so a rerun replaces it, and reads the next stage's input from
what the previous stage wrote. Query functions named after the jobs take
``(spark, data_dir)`` and keep their tables under the session's shared folder.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.functions.dates import BAND_LABELS, DEFAULT_AS_OF, ntz
from layercake.operators.cleaning import (
    REQUIRED_COLUMNS,
    clean_columns,
    drop_incomplete,
    land_bronze,
    require_columns,
    with_age,
)
from layercake.operators.dedup import merge_duplicates
from layercake.operators.suppression import without_suppressed
from layercake.operators.ordering import signup_order, with_position
from layercake.operators.report import gold_report, gold_table
from layercake.plans import sqltext as S
from layercake.sources.csv import csv_lines, read_complete_files, write_lines
from layercake.sources.storage import checkpoint, data_key, workspace, write_table
from layercake.sources.tables import read_raw_users

SILVER_COLUMNS = (
    "position",
    "row_id",
    "file_id",
    "line_no",
    "landed_at",
    "name",
    "email",
    "date_of_birth",
    "signup_date",
    "subscription_status",
    "age",
)
GOLD_COLUMNS = ("age_group", "active", "inactive", "total")
STAGES = ("raw_to_bronze", "bronze_to_silver", "silver_to_gold")


@dataclass(frozen=True)
class LayerPaths:
    """Folders of the three layer tables under one root."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def runs(self) -> str:
        return f"{self.root}/runs"

    @property
    def suppressed(self) -> str:
        """People who asked to be erased; refreshes under this root leave their rows out."""
        return f"{self.root}/suppressed"


class StageFailed(RuntimeError):
    """A refresh stage failed; earlier layers stay as written."""

    def __init__(self, stage: str, cause: BaseException):
        super().__init__(f"stage {stage} failed: {cause}")
        self.stage = stage
        self.cause = cause


# ---------------------------------------------------------------- transformations


def bronze_of(raw: DataFrame) -> DataFrame:
    """Bronze from raw lines (see land_bronze)."""
    require_columns(raw, ("row_id", *REQUIRED_COLUMNS))
    return land_bronze(raw)


def silver_of(bronze: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Silver without its position: clean, merge per e-mail, drop incomplete, add age.

    The order matters: cleaning comes first (repair can create duplicates and turn a
    bad date into a gap another row fills), the completeness filter after the merge.
    """
    require_columns(bronze, ("row_id", *REQUIRED_COLUMNS))
    merged = merge_duplicates(clean_columns(bronze))
    return with_age(drop_incomplete(merged), as_of)


def positioned_silver(silver: DataFrame) -> DataFrame:
    """Silver ordered by sign-up date (nulls last, ties by row_id) with ``position``."""
    return with_position(silver, signup_order())


# ---------------------------------------------------------------- jobs with storage


def raw_to_bronze_job(raw: DataFrame, path: str) -> DataFrame:
    """Land every raw line in the bronze table, replacing the previous one."""
    return write_table(bronze_of(raw), path)


def csv_to_bronze_job(spark: SparkSession, folder: str, paths: LayerPaths) -> DataFrame:
    """Land a folder of CSV files in the bronze table, each by its own header, and report those left out.

    A file that lacks a required column loads no line; ``files_left_out`` beside the layers names its columns.
    """
    lines, left_out = read_complete_files(spark, folder, REQUIRED_COLUMNS)
    write_table(left_out.coalesce(1), f"{paths.root}/files_left_out")
    return write_table(lines, paths.bronze)


def bronze_to_silver_job(bronze: DataFrame, path: str, as_of=DEFAULT_AS_OF, built: list[DataFrame] | None = None) -> DataFrame:
    """Build and write silver from bronze, replacing the previous table.

    A caller that may have to repeat the job passes the same list ``built`` each time. It keeps the numbered rows,
    which lie in a checkpoint, so a repetition only writes them again, or builds them anew if that fails.
    """
    built = [] if built is None else built
    if built:
        try:
            return write_table(built[0], path)
        except Exception:
            built.clear()
    built.append(positioned_silver(silver_of(bronze, as_of)))
    return write_table(built[0], path)


def silver_to_gold_job(silver: DataFrame, path: str) -> DataFrame:
    """Build and write gold (11 rows, band order) from silver, with a column for every status."""
    require_columns(silver, ("age", "subscription_status"))
    # Eleven rows: a single ordered file keeps the bands in order for readers.
    return write_table(gold_table(silver).coalesce(1), path).orderBy(
        F.array_position(F.array(*[F.lit(x) for x in BAND_LABELS]), F.col("age_group"))
    )


def full_refresh_job(raw: DataFrame, paths: LayerPaths, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rebuild bronze, silver and gold in order; stop at the first failing stage.

    Each stage reads what the previous one wrote, so a failure leaves the earlier
    layers as written and raises StageFailed naming the stage. Rows of people who asked
    to be erased (see plans.publishing) stay out.
    """
    spark = raw.sparkSession
    try:
        raw_to_bronze_job(without_suppressed(raw, paths.suppressed), paths.bronze)
    except Exception as e:
        raise StageFailed("raw_to_bronze", e) from e
    try:
        bronze_to_silver_job(spark.read.parquet(paths.bronze), paths.silver, as_of)
    except Exception as e:
        raise StageFailed("bronze_to_silver", e) from e
    try:
        return silver_to_gold_job(spark.read.parquet(paths.silver), paths.gold)
    except Exception as e:
        raise StageFailed("silver_to_gold", e) from e


def landed_through(raw: DataFrame, day: dt.date) -> DataFrame:
    """Raw lines that landed before the start of the day after ``day``."""
    end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
    return raw.where(F.col("landed_at") < ntz(end))


# ---------------------------------------------------------------- query functions


def _paths(spark: SparkSession, data_dir: str, *parts: str) -> LayerPaths:
    return LayerPaths(workspace(spark, data_key(data_dir), *parts))


def bronze_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze of a data folder, computed in the plan (not written)."""
    return bronze_of(read_raw_users(spark, data_dir))


def silver_table(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Silver of a data folder without position, computed in the plan (not written).

    Replayed copies are not removed first: the merge keeps, per column, the value of
    the smallest row_id, which exact copies of a row cannot change, so silver is the
    same and one full shuffle of the raw lines is saved.
    """
    raw = read_raw_users(spark, data_dir)
    require_columns(raw, ("row_id", *REQUIRED_COLUMNS))
    return silver_of(land_bronze(raw, dedupe=False), as_of)


def raw_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze from the folder's raw lines and return the written table."""
    return raw_to_bronze_job(read_raw_users(spark, data_dir), _paths(spark, data_dir).bronze)


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver (as of 2025-04-10) from the folder's bronze and return it."""
    silver = write_table(positioned_silver(silver_table(spark, data_dir)), _paths(spark, data_dir).silver)
    return silver.select(*SILVER_COLUMNS)


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write gold from the folder's silver and return its 11 rows."""
    silver = silver_table(spark, data_dir)
    return silver_to_gold_job(silver, _paths(spark, data_dir).gold).select(*GOLD_COLUMNS)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three stages over all raw lines with as_of 2025-04-10; return gold."""
    paths = _paths(spark, data_dir, "refresh")
    return full_refresh_job(read_raw_users(spark, data_dir), paths).select(*GOLD_COLUMNS)



# ---------------------------------------------------------------- quarantine


def row_fates(cleaned: DataFrame, merged: DataFrame) -> DataFrame:
    """(row_id, email, reason) for every cleaned row: kept or why it was set aside.

    The merged table holds each e-mail's earliest row_id, so rows meet it on row_id,
    which is unique, rather than on e-mail, which may be very hot.
    """
    first = merged.select(
        F.col("row_id").alias("_first_id"),
        (F.col("name").isNotNull() & F.col("date_of_birth").isNotNull()).alias("_complete"),
    )
    joined = cleaned.select("row_id", "email").join(first, F.col("row_id") == F.col("_first_id"), "left")
    reason = (
        F.when(F.col("email").isNull(), F.lit("invalid_email"))
        .when(F.col("_first_id").isNull(), F.lit("merged"))
        .when(~F.col("_complete"), F.lit("incomplete"))
        .otherwise(F.lit("kept"))
    )
    return joined.select("row_id", "email", reason.alias("reason"))


def quarantine_job(bronze: DataFrame, path: str) -> DataFrame:
    """Write every bronze row that does not become a silver row, with the reason."""
    cleaned = clean_columns(bronze)
    fates = row_fates(cleaned, merge_duplicates(cleaned))
    return write_table(fates.where(F.col("reason") != F.lit("kept")), path)


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows set aside by silver (invalid e-mail, merged, incomplete), written."""
    return quarantine_job(bronze_table(spark, data_dir), _paths(spark, data_dir).quarantine)


def rejection_reasons_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows per fate in silver: kept, invalid_email, merged or incomplete."""
    cleaned = clean_columns(bronze_table(spark, data_dir))
    fates = row_fates(cleaned, merge_duplicates(cleaned))
    return fates.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- DuckDB cross-check SQL


def gold_sql(status: str = "subscription_status", silver_ctes: str = S.SILVER_CTES) -> str:
    """Gold counted from silver, with ``status`` as the expression matched."""
    banded = f"banded AS (SELECT *, {S.band_index('age')} AS band_index FROM silver)"
    return (
        f"WITH {silver_ctes}, {banded}, {S.BANDS_CTE}, c AS (SELECT band_index, "
        f"count(*) FILTER (WHERE {status} = 'active') AS active, "
        f"count(*) FILTER (WHERE {status} = 'inactive') AS inactive FROM banded WHERE band_index IS NOT NULL "
        "GROUP BY band_index) SELECT b.age_group, CAST(coalesce(c.active, 0) AS BIGINT) AS active, "
        "CAST(coalesce(c.inactive, 0) AS BIGINT) AS inactive, "
        "CAST(coalesce(c.active, 0) + coalesce(c.inactive, 0) AS BIGINT) AS total "
        "FROM bands b LEFT JOIN c USING (band_index) ORDER BY b.band_index"
    )


RAW_TO_BRONZE_SQL = f"WITH {S.BRONZE_CTE} SELECT * FROM bronze"
BRONZE_TO_SILVER_SQL = f"WITH {S.SILVER_CTES} SELECT * FROM silver"
SILVER_TO_GOLD_SQL = gold_sql()
FULL_REFRESH_SQL = SILVER_TO_GOLD_SQL
_FATES = (
    f"WITH {S.CLEANED_CTES}, {S.MERGED_CTE}, fates AS (SELECT c.row_id, c.email, CASE WHEN c.email IS NULL "
    "THEN 'invalid_email' WHEN m.row_id IS NULL THEN 'merged' WHEN m.name IS NULL OR m.date_of_birth IS NULL "
    "THEN 'incomplete' ELSE 'kept' END AS reason FROM cleaned c LEFT JOIN merged m ON c.row_id = m.row_id) "
)
QUARANTINE_ROWS_SQL = _FATES + "SELECT row_id, email, reason FROM fates WHERE reason <> 'kept'"
REJECTION_REASONS_SUMMARY_SQL = _FATES + "SELECT reason, count(*) AS rows FROM fates GROUP BY reason"


# ---------------------------------------------------------------- CSV exports


def gold_csv_job(gold: DataFrame, path: str) -> DataFrame:
    """Write the gold report as one CSV file (11 rows) and return its lines."""
    order = F.array_position(F.array(*[F.lit(x) for x in BAND_LABELS]), F.col("age_group")).cast("long")
    lines = checkpoint(csv_lines(gold, GOLD_COLUMNS, order))  # twelve lines, counted once
    write_lines(lines, path, single_file=True)
    return lines


def silver_csv_job(silver: DataFrame, path: str) -> DataFrame:
    """Write positioned silver (as positioned_silver returns it) as CSV text in order."""
    columns = ("name", "email", "date_of_birth", "signup_date", "subscription_status", "age")
    lines = csv_lines(silver, columns, F.col("position"))
    write_lines(lines, path, presorted=True)
    return lines


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold (as of 2025-04-10) written as a CSV file; returns (line_no, line)."""
    gold = gold_report(silver_table(spark, data_dir))
    return gold_csv_job(gold, _paths(spark, data_dir).root + "/gold_csv")


def silver_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver (as of 2025-04-10) written as CSV in position order; returns (line_no, line).

    The positioned rows are already materialised by the position step, so they are
    exported directly instead of being written as a Parquet table first.
    """
    silver = positioned_silver(silver_table(spark, data_dir))
    return silver_csv_job(silver, _paths(spark, data_dir).root + "/silver_csv")


def _csv_field_sql(x: str) -> str:
    pat = "[,\"\\r\\n]|^[" + S.WHITESPACE_CLASS + "]|[" + S.WHITESPACE_CLASS + "]$"
    return (
        f"coalesce(CASE WHEN regexp_matches({x}, {S.q(pat)}) THEN '\"' || replace({x}, '\"', '\"\"') || '\"' "
        f"ELSE {x} END, '')"
    )


CSV_SINK_SQL = (
    "WITH g AS (" + gold_sql() + ") SELECT 1 AS line_no, 'age_group,active,inactive,total' AS line UNION ALL "
    "SELECT CAST(list_position(" + S.BAND_LABELS_SQL + ", age_group) + 1 AS BIGINT), "
    "age_group || ',' || active || ',' || inactive || ',' || total FROM g"
)
SILVER_CSV_EXPORT_SQL = (
    f"WITH {S.SILVER_CTES} SELECT CAST(1 AS BIGINT) AS line_no, "
    "'name,email,date_of_birth,signup_date,subscription_status,age' AS line UNION ALL "
    "SELECT position + 1, "
    + " || ',' || ".join(
        _csv_field_sql(c)
        for c in (
            "name",
            "email",
            "strftime(date_of_birth, '%Y-%m-%d %H:%M:%S')",
            "strftime(signup_date, '%Y-%m-%d %H:%M:%S')",
            "subscription_status",
            "CAST(age AS VARCHAR)",
        )
    )
    + " FROM silver"
)
