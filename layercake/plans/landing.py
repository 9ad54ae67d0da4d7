"""Landing checks: files, headers, replays and re-sent copies.

File-level numbers come from one aggregation of raw lines per file, so no raw line
is ever joined to its file; only per-file rows meet the file list. Per-group
statistics joined back to files use the hot-key split of operators.skew, because a
group of re-sent copies may be very large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.operators.cleaning import REQUIRED_COLUMNS
from layercake.operators.skew import join_per_key
from layercake.sources.storage import data_key, workspace, write_table
from layercake.sources.tables import read_landing_files, read_raw_users

CHECK_COLUMNS = (
    "file_id",
    "file_name",
    "missing_columns",
    "header_ok",
    "declared_rows",
    "landed_rows",
    "count_ok",
    "resent",
)


def lines_per_file(raw: DataFrame) -> DataFrame:
    """Per file: raw rows and distinct arrival ids (replays count once)."""
    return raw.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_distinct("row_id").alias("landed_rows")
    )


def missing_columns(header: F.Column, required=REQUIRED_COLUMNS) -> F.Column:
    """Required names absent from a header, in the required order (case-sensitive)."""
    req = F.array(*[F.lit(c) for c in required])
    return F.filter(req, lambda x: ~F.array_contains(header, x))


def with_resent_flag(files: DataFrame) -> DataFrame:
    """Add ``resent``: an earlier file (landed_at, then file_id) has the same name and checksum."""
    keyed = files.withColumn("_copy_of", F.struct("file_name", "checksum"))
    first = keyed.groupBy("_copy_of").agg(
        F.min(F.struct("landed_at", "file_id")).alias("_first"), F.count(F.lit(1)).alias("_copies")
    )
    joined = join_per_key(keyed, first, "_copy_of", "_copies", salt_by=["file_id"])
    resent = F.struct("landed_at", "file_id") != F.col("_first")
    return joined.withColumn("resent", resent).drop("_copy_of", "_first", "_copies")


def file_checks(files: DataFrame, raw: DataFrame) -> DataFrame:
    """One row per landed file: header, line count and re-sent checks."""
    per_file = lines_per_file(raw)
    checked = with_resent_flag(files).join(per_file, "file_id", "left")
    landed = F.coalesce(F.col("landed_rows"), F.lit(0)).cast("long")
    miss = missing_columns(F.col("header"))
    return checked.select(
        "file_id",
        "file_name",
        miss.alias("missing_columns"),
        (F.size(miss) == 0).alias("header_ok"),
        "declared_rows",
        landed.alias("landed_rows"),
        F.when(F.col("declared_rows").isNotNull(), F.col("declared_rows") == landed).alias("count_ok"),
        "resent",
        "header",
        "landed_at",
        "checksum",
        F.coalesce(F.col("raw_rows"), F.lit(0)).cast("long").alias("raw_rows"),
    )


def landing_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every landed file and write the results as the file-checks table."""
    checks = file_checks(read_landing_files(spark, data_dir), read_raw_users(spark, data_dir))
    path = workspace(spark, data_key(data_dir), "file_checks")
    return write_table(checks.select(*CHECK_COLUMNS), path)


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of files delivered more than once under one name and checksum."""
    checks = file_checks(read_landing_files(spark, data_dir), read_raw_users(spark, data_dir))
    groups = checks.groupBy("file_name", "checksum").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("landed_at", "file_id")).alias("_first"),
        F.max("landed_at").alias("last_landed_at"),
        F.sum(F.when(F.col("resent"), F.col("landed_rows")).otherwise(F.lit(0))).cast("long").alias("repeated_lines"),
    )
    return groups.where(F.col("copies") >= 2).select(
        "file_name",
        "checksum",
        "copies",
        F.col("_first.file_id").alias("first_file_id"),
        F.col("_first.landed_at").alias("first_landed_at"),
        "last_landed_at",
        "repeated_lines",
    )


def replayed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival ids delivered more than once, with their file and number of copies."""
    raw = read_raw_users(spark, data_dir)
    out = raw.groupBy("row_id").agg(F.min("file_id").alias("file_id"), F.count(F.lit(1)).alias("copies"))
    return out.where(F.col("copies") >= 2)


def header_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct header lists with their files, lines, first landing and header check."""
    checks = file_checks(read_landing_files(spark, data_dir), read_raw_users(spark, data_dir))
    return checks.groupBy("header").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("landed_rows").cast("long").alias("lines"),
        F.min("landed_at").alias("first_landed_at"),
        F.first("header_ok").alias("header_ok"),
    )


def landing_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of files whose header lacks required columns, as typed and with these columns, written.

    Senders can be asked for them again. Copies of a replayed line count once.
    """
    files = read_landing_files(spark, data_dir).select("file_id", "file_name", missing_columns(F.col("header")).alias("missing_columns"))
    lines = read_raw_users(spark, data_dir).join(files.where(F.size("missing_columns") > 0), "file_id").dropDuplicates(["row_id"])
    lines = lines.select("row_id", "file_id", "file_name", "line_no", "missing_columns", *REQUIRED_COLUMNS)
    return write_table(lines, workspace(spark, data_key(data_dir), "landing_rejects"))


def daily_landing_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day: files, distinct lines, replayed rows and lines of re-sent files."""
    checks = file_checks(read_landing_files(spark, data_dir), read_raw_users(spark, data_dir))
    per_day = checks.groupBy(F.to_date("landed_at").alias("landing_day")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("landed_rows").cast("long").alias("lines"),
        F.sum(F.col("raw_rows") - F.col("landed_rows")).cast("long").alias("replayed_rows"),
        F.sum(F.when(F.col("resent"), F.col("landed_rows")).otherwise(F.lit(0))).cast("long").alias("resent_lines"),
    )
    return per_day


_FILES = (
    "f AS (SELECT l.*, coalesce(r.landed_rows, 0) AS landed_rows, coalesce(r.raw_rows, 0) AS raw_rows, "
    "EXISTS (SELECT 1 FROM landing_files e WHERE e.file_name = l.file_name AND e.checksum = l.checksum "
    "AND (e.landed_at < l.landed_at OR (e.landed_at = l.landed_at AND e.file_id < l.file_id))) AS resent, "
    "list_filter(['name','email','date_of_birth','signup_date','subscription_status'], "
    "lambda x: NOT list_contains(l.header, x)) AS missing_columns "
    "FROM landing_files l LEFT JOIN (SELECT file_id, count(DISTINCT row_id) AS landed_rows, count(*) AS raw_rows "
    "FROM raw_users GROUP BY file_id) r USING (file_id))"
)
LANDING_FILE_CHECKS_SQL = (
    f"WITH {_FILES} SELECT file_id, file_name, missing_columns, len(missing_columns) = 0 AS header_ok, declared_rows, "
    "landed_rows, CASE WHEN declared_rows IS NOT NULL THEN declared_rows = landed_rows END AS count_ok, resent FROM f"
)
RESENT_FILES_SQL = (
    f"WITH {_FILES} SELECT file_name, checksum, count(*) AS copies, arg_min(file_id, (landed_at, file_id)) AS first_file_id, "
    "min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at, "
    "CAST(sum(CASE WHEN resent THEN landed_rows ELSE 0 END) AS BIGINT) AS repeated_lines "
    "FROM f GROUP BY file_name, checksum HAVING count(*) >= 2"
)
REPLAYED_ROWS_SQL = "SELECT row_id, min(file_id) AS file_id, count(*) AS copies FROM raw_users GROUP BY row_id HAVING count(*) >= 2"
HEADER_VARIANTS_SQL = (
    f"WITH {_FILES} SELECT header, count(*) AS files, CAST(sum(landed_rows) AS BIGINT) AS lines, "
    "min(landed_at) AS first_landed_at, bool_and(len(missing_columns) = 0) AS header_ok FROM f GROUP BY header"
)
DAILY_LANDING_VOLUME_SQL = (
    f"WITH {_FILES} SELECT CAST(landed_at AS DATE) AS landing_day, count(*) AS files, "
    "CAST(sum(landed_rows) AS BIGINT) AS lines, CAST(sum(raw_rows - landed_rows) AS BIGINT) AS replayed_rows, "
    "CAST(sum(CASE WHEN resent THEN landed_rows ELSE 0 END) AS BIGINT) AS resent_lines FROM f GROUP BY 1"
)
LANDING_FILE_REJECTS_SQL = (
    f"WITH {_FILES} SELECT DISTINCT ON (row_id) row_id, file_id, file_name, line_no, missing_columns, name, email, date_of_birth, "
    "signup_date, subscription_status FROM raw_users JOIN f USING (file_id) WHERE len(missing_columns) > 0"
)
