"""CSV written with exact quoting reads back byte for byte."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from layercake.operators.cleaning import MissingColumnsError
from layercake.plans import layers
from layercake.sources.csv import csv_lines, read_arrivals, read_complete_files, read_csv, write_lines

# Made-up field values covering the quoting rules.
ODD = [
    (1, "plain", "007"),
    (2, "a,b", 'say "hi"'),
    (3, " lead", "trail "),
    (4, "line\nbreak", "cr\rhere"),
    (5, "", None),
    (6, "NA", " NA"),
    (7, " nbsp", "é"),
]


def test_round_trip(spark, scratch_dir):
    df = spark.createDataFrame(ODD, "row_id BIGINT, a STRING, b STRING")
    lines = csv_lines(df, ["row_id", "a", "b"], F.col("row_id"))
    got_lines = {r.line_no: r.line for r in lines.collect()}
    assert got_lines[1] == "row_id,a,b"
    assert got_lines[3] == '2,"a,b","say ""hi"""'
    assert got_lines[6] == "5,,"
    write_lines(lines, scratch_dir, single_file=True)
    back = read_csv(spark, scratch_dir, required=["a", "b"])
    got = {int(r.row_id): (r.a, r.b) for r in back.collect()}
    want = {i: (None if a in ("", "NA") else a, None if b in (None, "") else b) for i, a, b in ODD}
    assert got == want


def test_missing_column_fails(spark, scratch_dir):
    df = spark.createDataFrame([(1, "x")], "row_id BIGINT, a STRING")
    write_lines(csv_lines(df, ["row_id", "a"], F.col("row_id")), scratch_dir, single_file=True)
    try:
        read_csv(spark, scratch_dir, required=["a", "email"])
    except MissingColumnsError as e:
        assert "email" in str(e)
    else:
        raise AssertionError("expected a missing-column error")


def _land(folder, name, text, seconds):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    os.utime(path, (seconds, seconds))


def test_files_with_differing_headers_reach_gold(spark, scratch_dir):
    # Made-up registrations; the file that landed first sorts last by name.
    _land(scratch_dir, "z [1].csv", "name,email,date_of_birth,signup_date,subscription_status\nOna,ona@x.org,1990-02-03,2024-01-01,active\n", 1000)
    late = '\ufeffemail,note,name,subscription_status,signup_date,date_of_birth\nona@x.org,"a\nb",Una,inactive,2024-01-02,1991-02-03\npim@x.org,,Pim,inactive,NA,1960-05-06\n'
    _land(scratch_dir, "a.csv", late, 2000)
    _land(scratch_dir, "empty.csv", "", 3000)
    raw = read_arrivals(spark, scratch_dir, required=layers.REQUIRED_COLUMNS)
    got = [tuple(r) for r in raw.orderBy("row_id").select("row_id", "name", "email", "signup_date", "note").collect()]
    assert got == [(1, "Ona", "ona@x.org", "2024-01-01", None), (2, "Una", "ona@x.org", "2024-01-02", "a\nb"), (3, "Pim", "pim@x.org", None, None)]
    gold = layers.full_refresh_job(raw, layers.LayerPaths(scratch_dir + "/layers"), "2025-04-10")
    assert {tuple(r)[1:] for r in gold.where("total > 0").collect()} == {(1, 0, 1), (0, 1, 1)}


def test_one_file_without_a_required_column_fails(spark, scratch_dir):
    _land(scratch_dir, "a.csv", "name,email\nOna,ona@x.org\n", 1000)
    _land(scratch_dir, "b.csv", "name,mail\nPim,pim@x.org\n", 2000)
    with pytest.raises(MissingColumnsError, match="email.*b.csv"):
        read_csv(spark, scratch_dir, required=["email"])


def test_files_without_a_required_column_are_set_aside(spark, scratch_dir):
    # Made-up registrations: a value with a line break, two files with a bad header, one without a line.
    texts = {
        1: 'email,name,date_of_birth,signup_date,subscription_status\nona@x.org,"Ona\nMay",1990-02-03,NA,active\npim@x.org,Pim,,,\n',
        2: "name,Email,date_of_birth,signup_date,subscription_status\nRoy,roy@x.org,1990-02-03,,active\n",
        3: "name,email,signup_date\nSue,sue@x.org,\n",
        4: "subscription_status,signup_date,date_of_birth,email,name\n",
    }
    for file_id, text in texts.items():
        os.makedirs(f"{scratch_dir}/in/file_id={file_id}")
        _land(f"{scratch_dir}/in/file_id={file_id}", "part.csv", text, 1000)
    paths = layers.LayerPaths(f"{scratch_dir}/out")
    for _ in range(2):
        bronze = layers.csv_to_bronze_job(spark, f"{scratch_dir}/in", paths)
        rows = [tuple(r) for r in bronze.orderBy("row_id").collect()]
        assert [r[1:5] for r in rows] == [(1, 1, "Ona\nMay", "ona@x.org"), (1, 2, "Pim", "pim@x.org")]
        assert rows[0][5:] == ("1990-02-03", None, "active") and rows[1][5:] == (None, None, None)
        left = spark.read.parquet(f"{scratch_dir}/out/files_left_out").orderBy("file_id").collect()
        assert [tuple(r) for r in left] == [(2, ["email"]), (3, ["date_of_birth", "subscription_status"])]


def test_lines_are_numbered_where_they_were_read(spark, scratch_dir):
    for file_id in range(40):
        os.makedirs(f"{scratch_dir}/file_id={file_id}")
        _land(f"{scratch_dir}/file_id={file_id}", "part.csv", "a,b\n" + f"x,{file_id}\n" * (file_id % 3), 1000)
    lines, left_out = read_complete_files(spark, scratch_dir, ["a", "b"])
    assert "Exchange hashpartitioning(file" not in lines._jdf.queryExecution().executedPlan().toString()
    assert lines.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    got = sorted((r.row_id, r.file_id, r.line_no, r.b) for r in lines.collect())
    assert got == [((i << 32) + n, i, n, str(i)) for i in range(40) for n in range(1, i % 3 + 1)]
    assert left_out.isEmpty()
