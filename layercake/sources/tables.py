"""Declared schemas and readers for the landed tables.

Readers bind a declared schema instead of inferring one, so a drifted file fails
loudly and column pruning reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from layercake.sources.errors import MissingColumnsError

TEXT_COLUMNS = ("name", "email", "date_of_birth", "signup_date", "subscription_status")
LINE_COLUMNS = ("row_id", "file_id", "line_no", "landed_at")

# One row per landed CSV line; the five text columns are kept exactly as typed.
RAW_USERS_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        *[T.StructField(c, T.StringType()) for c in TEXT_COLUMNS],
    ]
)

LANDING_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("declared_rows", T.LongType()),
        T.StructField("byte_size", T.LongType()),
        T.StructField("checksum", T.StringType()),
    ]
)

TASK_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("ti_id", T.LongType()),
        T.StructField("dag_id", T.StringType()),
        T.StructField("logical_date", T.DateType()),
        T.StructField("task_id", T.StringType()),
        T.StructField("try_number", T.IntegerType()),
        T.StructField("state", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("ended_at", T.TimestampNTZType()),
    ]
)

USER_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("kind", T.StringType()),
        T.StructField("email", T.StringType()),
    ]
)


def _read(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """The table with its declared types; a column that the files lack raises instead of reading as nulls."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    found = spark.read.parquet(path).columns
    missing = [c for c in schema.names if c not in found]
    if missing:
        raise MissingColumnsError(f"{name} lacks columns: {', '.join(missing)}")
    return spark.read.schema(schema).parquet(path)


def read_raw_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed registration lines, replayed copies included."""
    return _read(spark, data_dir, "raw_users", RAW_USERS_SCHEMA)


def read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per landed file with its header and the sender's declared line count."""
    return _read(spark, data_dir, "landing_files", LANDING_FILES_SCHEMA)


def read_task_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per attempt of a daily refresh task."""
    return _read(spark, data_dir, "task_runs", TASK_RUNS_SCHEMA)


def read_user_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request of a person about their own data: to erase, export or correct it."""
    return _read(spark, data_dir, "user_requests", USER_REQUESTS_SCHEMA)
