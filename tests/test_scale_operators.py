"""Operators built for scale agree with their simple definitions on small inputs."""

from __future__ import annotations

import collections
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from layercake.operators.components import connected_components
from layercake.operators import components, sketch
from layercake.operators.cleaning import drop_replays
from layercake.operators.ordering import with_position, without_positions
from layercake.operators.skew import join_per_key


def test_with_position_matches_row_number(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice([None, 1, 2, 3, 4])) for i in range(500)]
    df = spark.createDataFrame(rows, "id BIGINT, k INT").repartition(7)
    order = (F.asc_nulls_last("k"), F.asc("id"))
    got = sorted((r.id, r.position) for r in with_position(df, order).collect())
    want = sorted((r.id, r.rn) for r in df.select("id", F.row_number().over(Window.orderBy(*order)).alias("rn")).collect())
    assert got == want


def test_join_per_key_splits_hot_keys_without_changing_the_result(spark):
    # One made-up key holds most rows, another is null; rows_per_task is tiny to force salting.
    keys = ["hot"] * 300 + ["a", "b", "b"] + [None] * 20
    rows = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "id BIGINT, k STRING")
    per_key = rows.where("k IS NOT NULL").groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"))
    got = sorted(tuple(r) for r in join_per_key(rows, per_key, "k", "n", rows_per_task=10).collect())
    want = sorted(tuple(r) for r in rows.join(per_key, "k", "left").select("id", "k", "n", "first").collect())
    assert got == want


def test_connected_components_match_union_find(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(400):
        a = rnd.choice([None] + [f"a{j}" for j in range(60)])
        b = rnd.choice([None] + [f"b{j}" for j in range(60)])
        rows.append((i, a, b))
    df = spark.createDataFrame(rows, "row_id BIGINT, a STRING, b STRING")
    got = {r.row_id: (r.component, r.component_rows) for r in connected_components(df, ["a", "b"]).collect()}
    parent = list(range(400))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for i, a, b in rows:
        for key in (("a", a), ("b", b)):
            if key[1] is None:
                continue
            if key in first:
                x, y = find(first[key]), find(i)
                if x != y:
                    parent[max(x, y)] = min(x, y)
            else:
                first[key] = i
    comp = {i: find(i) for i in range(400)}
    size = collections.Counter(comp.values())
    assert got == {i: (c, size[c]) for i, c in comp.items()}


def test_components_keep_only_ids_and_hashes(spark, monkeypatch):
    # Made up: "x" stands in both columns but links nobody across them.
    rows = [(1, "x", None), (2, None, "x"), (3, "x", "y"), (4, None, None), (5, "z", "y")]
    kept = []
    real = components.checkpoint
    monkeypatch.setattr(components, "checkpoint", lambda df: kept.append(df.schema.simpleString()) or real(df))
    got = components.connected_components(spark.createDataFrame(rows, "row_id BIGINT, a STRING, b STRING"), ["a", "b"])
    assert sorted(map(tuple, got.collect())) == [(1, 1, 3), (2, 2, 1), (3, 1, 3), (4, 4, 1), (5, 1, 3)]
    assert not [schema for schema in kept if "string" in schema]


def test_hot_key_rows_are_spread_over_tasks(spark):
    # 2,000 made-up rows share one key; with at most 100 rows per task they need 20 salts.
    rows = spark.createDataFrame([(i, "hot" if i < 2000 else f"k{i}") for i in range(2100)], "id BIGINT, k STRING")
    per_key = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    joined = join_per_key(rows, per_key, "k", "n", rows_per_task=100, salt_by=["id"])
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        per_task = joined.where("k = 'hot'").groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(r["count"] for r in per_task) == 2000
    assert len(per_task) > 1 and max(r["count"] for r in per_task) < 2000


def test_only_possible_replays_are_shuffled(spark, monkeypatch):
    # Made up: ids 3 and null come twice. A field of few bits makes other ids look like them.
    rows = [(i, f"text {i}") for i in range(200)] + [(3, "text 3"), (None, "none"), (None, "none")]
    raw = spark.createDataFrame(rows, "row_id BIGINT, name STRING")
    want = sorted(map(tuple, raw.dropDuplicates(["row_id"]).collect()), key=str)
    for bits in (64, 2**26):
        monkeypatch.setattr(sketch, "BITS", bits)
        assert sorted(map(tuple, drop_replays(raw).collect()), key=str) == want
    repeated = spark.createDataFrame([(3,)], "row_id BIGINT")
    once, perhaps_more = sketch.split_by_list(raw, "row_id", repeated)
    assert once.count() >= 199 and "hashpartitioning(row_id" not in once._jdf.queryExecution().executedPlan().toString()
    assert {r.row_id for r in perhaps_more.collect()} >= {3}


def test_positions_close_up_where_rows_are_gone(spark):
    df = spark.range(1, 5001).select(F.col("id").alias("position"), (F.col("id") * 7).alias("v")).repartition(5)
    gone = {1, 2, 1023, 1024, 1025, 3000, *range(4096, 5001)}
    got = without_positions(df, spark.createDataFrame([(p,) for p in gone], "position BIGINT"))
    left = [p * 7 for p in range(1, 5001) if p not in gone]
    assert sorted(map(tuple, got.collect())) == list(enumerate(left, 1))
