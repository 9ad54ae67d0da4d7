"""CSV in and out, with exact quoting.

Writing builds each CSV line with Spark string functions, so the quoting rule is
explicit: a field is quoted only when it holds a comma, a double quote, a line
break or outer white space, and inner quotes are doubled; null is an empty field.
Lines are written in order as text part files, the header in the first, so readers
that concatenate the parts by name get one CSV. Reading binds columns by the names
in each file's header, keeps every field as text and fails when a required column is
missing.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layercake.functions.text import WHITESPACE, null_tokens_to_null
from layercake.operators.cleaning import MissingColumnsError
from layercake.operators.ordering import with_position
from layercake.sources.storage import checkpoint

_SPECIAL = '[,"\\r\\n]'
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
#: Lines of small files that one task hands on together.
LINES_PER_TASK = 1_000_000


def csv_field(c: Column, dtype: T.DataType | None = None) -> Column:
    """One CSV field: text of the value, quoted only when needed; null is empty."""
    if isinstance(dtype, T.TimestampNTZType):
        # A cast keeps the wall-clock text; date_format would pass through the session
        # time zone and move times inside a daylight-saving gap.
        s = c.cast("string")
    elif isinstance(dtype, T.TimestampType):
        s = F.date_format(c, TIMESTAMP_FORMAT)
    elif dtype is None or isinstance(dtype, T.StringType):
        s = c
    else:
        s = c.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(s, F.lit('"'), F.lit('""')), F.lit('"'))
    needs_quotes = s.rlike(_SPECIAL) | (F.btrim(s, F.lit(WHITESPACE)) != s)
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(s), F.lit(""))


def csv_line(df: DataFrame, columns: Iterable[str]) -> Column:
    """The CSV line of a row for the given columns, comma separated."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return F.concat_ws(",", *[csv_field(F.col(c), types[c]) for c in columns])


def csv_lines(df: DataFrame, columns: Iterable[str], order: Column | None = None) -> DataFrame:
    """(line_no, line): the header as line 1, then one line per row in ``order``.

    ``order`` must be a unique, increasing BIGINT numbering rows from 1, such as a
    position column; line_no is order + 1. The header is the first partition and the
    rows keep their partitions, so rows already ordered by partition stay in order.
    """
    columns = list(columns)
    spark = df.sparkSession
    header = spark.createDataFrame([(1, ",".join(columns))], "line_no BIGINT, line STRING")
    body = df.select((order + F.lit(1)).cast("long").alias("line_no"), csv_line(df, columns).alias("line"))
    return header.unionByName(body)


def write_lines(lines: DataFrame, path: str, single_file: bool = False, presorted: bool = False) -> None:
    """Write (line_no, line) as text files in line order, replacing earlier output.

    Rows are range-partitioned by line number, so part files hold consecutive lines
    and sort by name in line order: concatenated by name they are one CSV document
    with one header. (A CSV reader that takes each file's first line as its header,
    such as Spark's, needs ``single_file`` or one header per file.) ``presorted`` says the partitions already hold
    consecutive lines in order (as csv_lines over a positioned table does), which
    saves that shuffle. ``single_file`` is for small outputs only.
    """
    if single_file:
        ordered = lines.coalesce(1).sortWithinPartitions("line_no")
    elif presorted:
        ordered = lines
    else:
        ordered = lines.repartitionByRange("line_no").sortWithinPartitions("line_no")
    ordered.select("line").write.mode("overwrite").option("lineSep", "\n").text(path)


def _files_by_header(spark: SparkSession, path: str) -> list[tuple[list[str], list[str]]]:
    """(column names, files) of every distinct header; files without a line have none.

    Files may order their columns differently, and Spark's reader takes one order for all.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path)
    lines = lines.select("value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("_line"))
    first = lines.where((F.col("file_block_start") == 0) & (F.btrim("value") != "")).groupBy("file_path").agg(F.min_by("value", "_line").alias("header"))
    found = []
    for row in first.groupBy("header").agg(F.sort_array(F.collect_list("file_path")).alias("files")).orderBy("header").collect():
        names = []
        for i, name in enumerate(next(csv.reader([row.header.removeprefix("\ufeff")]))):
            # As in Spark's own reader, an unnamed column is named for its place, and so is a repeated one.
            taken = name.lower() in [x.lower() for x in names]
            names.append(f"_c{i}" if not name else f"{name}{i}" if taken else name)
        found.append((names, row.files))
    return found


def _read_files(spark: SparkSession, path: str, required: Iterable[str], multi_line: bool, null_tokens: bool) -> DataFrame:
    """All files by their own headers, with the place of each line in ``_arrival``."""
    found = _files_by_header(spark, path)
    for names, files in found:
        missing = [c for c in required if c not in names]
        if missing:
            raise MissingColumnsError(f"missing required columns: {', '.join(missing)} in {len(files)} files such as {files[:1]}")
    return _read_groups(spark, path, found or [([], [])], len(found) > 1, multi_line, null_tokens)


def _read_groups(
    spark: SparkSession, path: str, found: list[tuple[list[str], list[str]]], others: bool, multi_line: bool, null_tokens: bool
) -> DataFrame:
    """The files of each header; ``others`` says that the folder holds more than those of one header."""
    parts = []
    for names, files in found:
        part = (
            spark.read.schema(T.StructType([T.StructField(c, T.StringType()) for c in names]))
            .option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", multi_line)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("recursiveFileLookup", True)
            .option("mode", "FAILFAST")
            .csv(path)
        )
        if others:
            # Spark leaves the other files out when it lists the folder.
            part = part.where(F.col("_metadata.file_path").isin(files))
        place = [F.col(f"_metadata.{c}") for c in ("file_modification_time", "file_path", "file_block_start")]
        values = [null_tokens_to_null(F.col(f"`{c}`")).alias(c) if null_tokens else F.col(f"`{c}`") for c in names]
        parts.append(part.select(*values, F.struct(*place, F.monotonically_increasing_id().alias("line")).alias("_arrival")))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def read_csv(
    spark: SparkSession,
    path: str,
    required: Iterable[str] = (),
    multi_line: bool = True,
    null_tokens: bool = True,
) -> DataFrame:
    """Read CSV files with headers into an all-text table, each file's columns named by its own header.

    Files may differ in the order of their columns; one that lacks a column has nulls there, unless
    it is ``required``: then nothing is read. Empty fields and missing-value tokens become null. ``multi_line``
    allows quoted line breaks; it reads each file in one task, so turn it off for large files that
    are known to have none.
    """
    return _read_files(spark, path, tuple(required), multi_line, null_tokens).drop("_arrival")


def read_arrivals(spark: SparkSession, path: str, required: Iterable[str] = (), multi_line: bool = True) -> DataFrame:
    """read_csv with ``row_id``: the lines numbered from 1 as they arrived.

    Files arrive in the order of their modification times (ties by path), lines in the order of
    their file. A column row_id in the files gives way to the number.
    """
    lines = _read_files(spark, path, tuple(required), multi_line, null_tokens=True).drop("row_id")
    return with_position(lines, [F.col("_arrival")], name="row_id").drop("_arrival")


def read_complete_files(
    spark: SparkSession, path: str, required: Iterable[str], file_id_pattern: str = r"file_id=(\d+)/"
) -> tuple[DataFrame, DataFrame]:
    """(lines, files left out): the lines of files that have all required columns, and why others have none.

    Lines have row_id, file_id, line_no and the required columns. A file's id is what the pattern finds in its
    path, its lines are numbered from 1, and row_id grows with both. Quoted values may hold line breaks.
    Files left out have file_id and missing_columns.
    """
    required = list(required)
    found = _files_by_header(spark, path)
    missing = [[c for c in required if c not in names] for names, _ in found]
    left = [(file, lacks) for (_, files), lacks in zip(found, missing, strict=True) if lacks for file in files]
    whole = [group for group, lacks in zip(found, missing, strict=True) if not lacks] or [(required, [])]

    file_id = F.regexp_extract("file", file_id_pattern, 1).cast("long").alias("file_id")
    rejected = spark.createDataFrame(left, "file STRING, missing_columns ARRAY<STRING>").select(file_id, "missing_columns")
    lines = _read_groups(spark, path, whole, True, multi_line=True, null_tokens=True)
    # A file with quoted line breaks is read by one task, so its lines are numbered without gaps.
    lines = checkpoint(lines.select(F.col("_arrival.file_path").alias("file"), F.col("_arrival.line").alias("_line"), *required))
    files = checkpoint(lines.groupBy("file").agg(F.min("_line").alias("_first"), F.count(F.lit(1)).alias("_lines")))
    # Spark gives a task few small files; tables written from them would have as many small ones.
    tasks = -(-(files.agg(F.sum("_lines")).first()[0] or 0) // LINES_PER_TASK)
    lines = lines.coalesce(max(tasks, spark.sparkContext.defaultParallelism))
    # One small row for each file goes to every task, so the lines stay where they are.
    numbered = lines.join(F.broadcast(files), "file").select(file_id, (F.col("_line") - F.col("_first") + 1).cast("int").alias("line_no"), *required)
    return numbered.select((F.shiftleft("file_id", 32) + F.col("line_no")).alias("row_id"), "*"), rejected


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines of written files, for inspection (order is not kept)."""
    return spark.read.text(path)
