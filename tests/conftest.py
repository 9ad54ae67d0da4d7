"""Shared fixtures: a local Spark session and helpers to build small registration tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import DataFrame, SparkSession

from layercake.sources.tables import RAW_USERS_SCHEMA


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = (
        SparkSession.builder.master("local[4]")
        .appName("layercake-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", scratch)
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def raw_rows(spark: SparkSession, rows, landed_at=dt.datetime(2025, 1, 1, 12, 0)) -> DataFrame:
    """A raw_users-shaped table from (row_id, name, email, birth, signup, status[, landed_at]).

    file_id and line_no are derived from row_id; landed_at defaults to one moment.
    """
    out = []
    for r in rows:
        row_id, name, email, birth, signup, status, *rest = r
        out.append((row_id, 1, row_id, rest[0] if rest else landed_at, name, email, birth, signup, status))
    return spark.createDataFrame(out, RAW_USERS_SCHEMA)
