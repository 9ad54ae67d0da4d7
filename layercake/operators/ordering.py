"""Global ordering with a dense position number, without a single-task window.

``row_number()`` over an unpartitioned window would pull every row into one task.
Instead the rows are range-partitioned and sorted, checkpointed so the partitioning
is fixed, and each row's position is its partition's offset (from a per-partition
count, one small row per partition) plus its index within the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layercake.sources.storage import checkpoint

#: Positions that share one row of counts when rows are taken out.
BLOCK = 1024


def signup_order() -> tuple[Column, Column]:
    """Sign-up date ascending with missing dates last, ties by arrival id."""
    return (F.asc_nulls_last("signup_date"), F.asc("row_id"))


def with_position(df: DataFrame, order: tuple[Column, ...] | list[Column], name: str = "position") -> DataFrame:
    """Sort by ``order`` and number rows from 1 in that order, as the first column.

    ``order`` must be a total order (end it with a unique column) for the numbering
    to be repeatable.
    """
    ordered = checkpoint(df.orderBy(*order))
    pid = F.spark_partition_id()
    sizes = dict(ordered.groupBy(pid.alias("pid")).count().collect())  # one row per partition
    parts = ordered.rdd.getNumPartitions()
    offsets, running = [], 0
    for p in range(parts):
        offsets.append(running)
        running += sizes.get(p, 0)
    offset = F.get(F.array(*[F.lit(o).cast("long") for o in offsets]), pid)
    index_in_part = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    return ordered.select((offset + index_in_part + 1).alias(name), *df.columns)


def without_positions(df: DataFrame, gone: DataFrame, name: str = "position") -> DataFrame:
    """A numbered table without the positions in ``gone``, numbered from 1 again in the same order.

    Nothing is sorted or shuffled again: each row steps forward by the gaps before it. These are counted for each block
    of positions and, within its block, from the short list of those that are gone.
    """
    block, place = F.floor(F.col(name) / BLOCK).alias("_block"), (F.col(name) % BLOCK).cast("short")
    gaps = gone.select(block, place.alias("_place")).groupBy("_block").agg(F.collect_set("_place").alias("_gone"))
    blocks = df.select(block).distinct().join(gaps, "_block", "left").withColumn("_gone", F.coalesce("_gone", F.array().cast("array<short>")))
    # One small row for a thousand positions.
    earlier = F.sum(F.size("_gone")).over(Window.orderBy("_block")) - F.size("_gone")
    blocks = blocks.select(F.col("_block").alias("_of"), "_gone", earlier.alias("_earlier"))
    kept = df.withColumn("_block", block).join(F.broadcast(blocks), F.col("_block") == F.col("_of")).where(~F.array_contains("_gone", place))
    steps = F.col("_earlier") + F.size(F.filter("_gone", lambda x: x < place))
    return kept.withColumn(name, F.col(name) - steps).select(*df.columns)


def sort_by_signup(df: DataFrame) -> DataFrame:
    """Rows by sign-up date, earliest first, missing dates last, ties by row_id."""
    return with_position(df, signup_order())
