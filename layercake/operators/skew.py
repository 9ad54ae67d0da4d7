"""Joining per-key values back onto rows when some keys are very hot.

A placeholder address can hold a large share of all rows. A plain shuffle join on
that key would send all of them to one task. Here every key with more rows than one
task should take is split: its rows are spread over several salted partitions, and its
per-key row is replicated to each salt. The short list of these keys is sent to every task, so
rows are shuffled once, already split. Rows whose key is null match nothing and are spread over
all partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 1_000_000
#: So many keys are split at most, the largest first.
MOST_SPLIT = 50_000


def join_per_key(
    rows: DataFrame,
    per_key: DataFrame,
    key: str,
    count_col: str,
    *,
    rows_per_task: int = ROWS_PER_TASK,
    how: str = "left",
    salt_by: list[str] | None = None,
) -> DataFrame:
    """Join ``per_key`` (one row per non-null key, with its row count) onto ``rows``.

    A key with more than ``rows_per_task`` rows is split into ceil(count / rows_per_task)
    salted parts. The result has the columns of ``rows`` followed by those of
    ``per_key`` other than ``key``. ``salt_by`` names the columns whose hash spreads
    a hot key's rows (default: all columns of ``rows``); a row id is cheapest, and
    hashing only it keeps unused columns from being computed.
    """
    salts = F.ceil(F.col(count_col) / F.lit(rows_per_task)).cast("int")
    is_hot = F.col(count_col) > rows_per_task
    # The limit bounds what is sent to every task; a key beyond it has less than a MOST_SPLIT-th of all rows.
    hot = per_key.where(is_hot).orderBy(F.desc(count_col), key).limit(MOST_SPLIT)
    hot = F.broadcast(hot.select(F.col(key).alias("_hot_key"), salts.alias("_salts")))
    null_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    salt_on = F.xxhash64(*[F.col(c) for c in (salt_by or rows.columns)])
    tagged = rows.join(hot, F.col(key) == F.col("_hot_key"), "left")
    spread = F.coalesce(F.col("_salts"), F.when(F.col(key).isNull(), F.lit(null_salts)))
    tagged = tagged.withColumn(
        "_salt", F.when(spread.isNotNull(), F.pmod(salt_on, spread).cast("int")).otherwise(F.lit(0))
    ).drop("_hot_key", "_salts")

    replicated = per_key.withColumn(
        "_salt",
        F.explode(F.when(is_hot, F.sequence(F.lit(0), salts - 1)).otherwise(F.array(F.lit(0)))),
    )
    joined = tagged.join(replicated, [key, "_salt"], how)
    return joined.select(*rows.columns, *[c for c in per_key.columns if c != key])
