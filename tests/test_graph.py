"""Components settle in few rounds, and namesakes are close to someone."""

from __future__ import annotations

from pyspark.sql import functions as F

from layercake.operators import graph
from layercake.plans.identity import close_namesakes


def test_a_long_chain_settles_in_few_rounds(spark, monkeypatch):
    rounds = []
    real = graph.checkpoint
    monkeypatch.setattr(graph, "checkpoint", lambda df: rounds.append(1) or real(df))
    edges = spark.range(5000).select(((F.col("id") * 7919) % 5003).alias("a"), (((F.col("id") + 1) * 7919) % 5003).alias("b"))
    labels = graph.component_labels(edges)
    assert labels.agg(F.countDistinct("label"), F.count("node")).first() == (1, 5001)
    assert len(rounds) < 30


def test_components_of_odd_edges(spark):
    edges = spark.createDataFrame([(1, 2), (2, 1), (3, 3), (5, 4), (None, 9), (4, 6)], "a long, b long")
    assert dict(graph.component_labels(edges).collect()) == {1: 1, 2: 1, 3: 3, 4: 4, 5: 4, 6: 4}


def test_distant_namesakes_are_not_tied_together(spark):
    # Made-up people: two born two days apart, one far away, and a chain that never closes up.
    rows = [("a@x.test", "Jon Smith", "1990-01-01"), ("b@x.test", "Smith John", "1990-01-03"), ("c@x.test", "John Smith", "1990-02-01"), ("d@x.test", "Ann Lee", "1990-01-01")]
    users = spark.createDataFrame(rows, "email string, name string, date_of_birth string")
    assert {r.email: r.close_users for r in close_namesakes(users).collect()} == {"a@x.test": 1, "b@x.test": 1}


def test_namesakes_aren_t_copied_to_every_day_around(spark):
    # Made-up people born a century apart; the days between them are too many to list for each.
    rows = [("a@x.test", "Jon Smith", "1890-01-01"), ("b@x.test", "Smith John", "1990-01-03"), ("c@x.test", "John Smith", "1990-01-03"), ("d@x.test", "Ann Lee", "1990-01-01")]
    users = spark.createDataFrame(rows, "email string, name string, date_of_birth string")
    assert {r.email: r.close_users for r in close_namesakes(users, close_days=2**30).collect()} == {"a@x.test": 2, "b@x.test": 2, "c@x.test": 2}
