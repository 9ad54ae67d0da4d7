"""Values that differ from the one before them in the same key, however many rows a key has."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A task compares the rows of a key for so many arrival ids at a time.
IDS_PER_TASK = 1_000_000


def value_changes(rows: DataFrame, key: str, value: str, order: str = "row_id", ids_per_task: int = IDS_PER_TASK) -> DataFrame:
    """Rows whose ``value`` differs from that of the row before in the same key, with it as ``previous``.

    A window over a whole key would put a shared address into one task. Rows are therefore compared
    within ranges of ``order`` (whole numbers), and what each range begins and ends with is then compared
    across the ranges: two rows at most for every ``ids_per_task`` ids. Null values should be filtered before.
    """
    part = F.floor(F.col(order) / ids_per_task)
    near = Window.partitionBy(key, "_part").orderBy(order)
    rows = rows.withColumn("_part", part)
    rows = rows.withColumns({"previous": F.lag(value).over(near), "_next": F.lead(value).over(near)})
    at_border = F.col("previous").isNull() | F.col("_next").isNull()
    rows = rows.where(at_border | (F.col("previous") != F.col(value)))
    # Rows inside a range keep to it; those at borders meet each other.
    far = Window.partitionBy(key, F.when(~at_border, F.col("_part"))).orderBy(order)
    rows = rows.withColumn("previous", F.coalesce("previous", F.lag(value).over(far)))
    return rows.where(F.col("previous") != F.col(value)).drop("_part", "_next")
