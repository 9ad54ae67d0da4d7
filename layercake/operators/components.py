"""Connected components of rows linked through shared keys.

Rows are linked when they share a non-null value of any key column. Every value held by
several rows links them to the smallest of their ids. Values only decide who is linked, so they
travel as 128-bit hashes, and from then on only ids do. The components of the links are found in
few rounds (see operators.graph), and rows get theirs in one join on their id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake.operators.graph import component_labels
from layercake.operators.skew import join_per_key
from layercake.sources.storage import checkpoint


def connected_components(rows: DataFrame, keys: Sequence[str], id_col: str = "row_id") -> DataFrame:
    """(id_col, component, component_rows) per row; component is the smallest id in it.

    Ids are unique. A row whose keys are all null is a component of its own. A key may be a struct whose fields are
    not null.
    """
    halves = [
        F.when(F.col(k).isNotNull(), F.xxhash64(F.lit(2 * i + half), F.col(k))).alias(f"_{i}_{half}") for i, k in enumerate(keys) for half in (0, 1)
    ]
    # The hashes of the keyed rows are read several times; materialise them once.
    base = checkpoint(rows.select(F.col(id_col).alias("_id"), *halves))
    values = F.array(*[F.struct(F.col(f"_{i}_0").alias("h"), F.col(f"_{i}_1").alias("l")) for i in range(len(keys))])
    held = base.select("_id", F.explode(values).alias("_value")).where("_value.h is not null")
    shared = held.groupBy("_value").agg(F.min("_id").alias("_to"), F.count(F.lit(1)).alias("_n"))
    shared = checkpoint(shared.where("_n > 1"))
    links = join_per_key(held, shared, "_value", "_n", how="inner", salt_by=["_id"]).where("_id != _to")
    labels = checkpoint(component_labels(links, "_id", "_to"))

    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_rows"))
    named = join_per_key(labels, sizes, "label", "component_rows", salt_by=["node"])
    component, size = F.coalesce("label", "_id").alias("component"), F.coalesce("component_rows", F.lit(1).cast("long")).alias("component_rows")
    return base.select("_id").join(named, F.col("_id") == F.col("node"), "left").select(F.col("_id").alias(id_col), component, size)
