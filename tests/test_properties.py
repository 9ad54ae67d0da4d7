"""Laws that hold for any input: silver keys, gold totals, repeatable cleaning."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from layercake.functions.text import ADDRESS_PATTERN
from layercake.operators.report import gold_report
from layercake.plans import layers

FOLDERS = ("sf0.001", "odd")
VALID = re.compile(ADDRESS_PATTERN.replace("\\z", "\\Z"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_silver_emails_are_unique_and_valid(spark, data_root, folder):
    silver = layers.silver_table(spark, os.path.join(data_root, folder))
    emails = [r.email for r in silver.select("email").collect()]
    assert len(emails) == len(set(emails))
    assert all(VALID.match(e) for e in emails)
    assert silver.where(F.col("name").isNull() | F.col("date_of_birth").isNull()).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_gold_total_counts_banded_active_and_inactive_users(spark, data_root, folder):
    silver = layers.silver_table(spark, os.path.join(data_root, folder))
    gold = gold_report(silver).collect()
    assert [r.age_group for r in gold] == ["0-10", "11-20", "21-30", "31-40", "41-50", "51-60", "61-70", "71-80", "81-90", "91-100", "101+"]
    assert all(r.total == r.active + r.inactive for r in gold)
    counted = silver.where(F.col("age").between(0, 109) & F.col("subscription_status").isin("active", "inactive")).count()
    assert sum(r.total for r in gold) == counted


def test_silver_does_not_depend_on_replay_removal(spark, data_root):
    path = os.path.join(data_root, "odd")
    direct = layers.silver_table(spark, path)
    via_bronze = layers.silver_of(layers.bronze_table(spark, path))
    assert sorted(map(tuple, direct.collect())) == sorted(map(tuple, via_bronze.collect()))
