"""Connected components of a graph given as edges, in few rounds whatever its shape.

Alternates two steps on the edge list. The large star links every neighbour above a node
to the smallest node near it; the small star does so for the neighbours below. Chains
halve with every round, so the rounds grow with the logarithm of the longest chain, and
each step is one aggregation and one join, so a node with very many edges is
pre-aggregated and its partition can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake.sources.storage import checkpoint


def _star(edges: DataFrame, keep_above: bool) -> DataFrame:
    """Relink each node's neighbours (above it, or all of those given) to its smallest one."""
    least = edges.groupBy("a").agg(F.min("b").alias("_least")).withColumn("_least", F.least("a", "_least"))
    joined = edges.join(least, "a")
    moved = joined.select(F.col("b").alias("a"), F.col("_least").alias("b"))
    if keep_above:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("_least").alias("b"))
    else:
        moved = moved.unionByName(least.select("a", F.col("_least").alias("b")))
    return moved.where("a != b").distinct()


def component_labels(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, label) for every node of an edge; label is the smallest node of its component.

    Direction, repeats and self-loops don't matter; rows with a null end are ignored.
    """
    ends = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null")
    nodes = checkpoint(ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    now = nodes.where("a != b")
    mark = None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both, keep_above=True)
        # Every edge of the large star points down already.
        now = checkpoint(_star(large, keep_above=False))
        seen = now.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))"), F.expr("sum(xxhash64(b, a) % 1000003)")).first()
        if seen == mark:
            break
        mark = seen
    alone = nodes.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return alone.join(now.select(F.col("a").alias("node"), F.col("b").alias("label")), "node", "left").select(
        "node", F.coalesce("label", "node").alias("label")
    )
