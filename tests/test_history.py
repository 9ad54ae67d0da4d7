"""Day-by-day results agree with rebuilding silver and gold for each day."""

from __future__ import annotations

import datetime as dt

from layercake.operators.cleaning import clean_columns
from layercake.operators.history import daily_states, gold_history, silver_versions
from layercake.operators.report import gold_report
from layercake.plans import layers
from tests.conftest import raw_rows

D = dt.datetime
DAY1 = dt.date(2025, 1, 1)
DAYS = [DAY1 + dt.timedelta(days=i) for i in range(6)]


def _at(i: int) -> D:
    return D.combine(DAYS[i], dt.time(10, 0))


# Made-up landings over six days: gaps filled on later days, a status that changes
# cell, one person turning 10 (band change) and one turning 110 (leaves the report).
ROWS = [
    (1, "Ann", "ann@x.org", None, "2024-12-30", "active", _at(0)),
    (2, None, "ann@x.org", "1990-01-01", None, "inactive", _at(2)),
    (3, "Kid", "kid@x.org", "2015-01-03", None, "active", _at(0)),
    (4, "Old", "old@x.org", "1915-01-04", None, "inactive", _at(1)),
    (5, "Sam", "sam@x.org", "1980-05-05", None, None, _at(1)),
    (6, None, "sam@x.org", None, None, "inactive", _at(4)),
    (7, "Hot", "promo@x.org", "1970-01-01", None, "active", _at(0)),
    (8, "Hot2", "promo@x.org", "1971-01-01", None, "inactive", _at(3)),
]


def _per_day_gold(spark, raw, day):
    silver = layers.silver_of(layers.bronze_of(layers.landed_through(raw, day)), day + dt.timedelta(days=1))
    return {r.age_group: (r.active, r.inactive, r.total) for r in gold_report(silver).collect()}


def test_gold_history_equals_a_rebuild_per_day(spark):
    raw = raw_rows(spark, ROWS)
    versions = silver_versions(daily_states(clean_columns(layers.bronze_of(raw))), DAYS[0], DAYS[-1])
    hist = gold_history(versions, DAYS[0], DAYS[-1]).collect()
    for day in DAYS:
        got = {r.age_group: (r.active, r.inactive, r.total) for r in hist if r.day == day}
        assert got == _per_day_gold(spark, raw, day), day


def test_versions_follow_changes(spark):
    raw = raw_rows(spark, ROWS)
    versions = silver_versions(daily_states(clean_columns(layers.bronze_of(raw))), DAYS[0], DAYS[-1]).collect()
    ann = sorted((v.valid_from, v.valid_to, v.change) for v in versions if v.email == "ann@x.org")
    assert ann == [(DAYS[2], None, "insert")]
    sam = sorted((v.valid_from, v.valid_to, v.change, v.subscription_status) for v in versions if v.email == "sam@x.org")
    assert sam == [(DAYS[1], DAYS[4], "insert", None), (DAYS[4], None, "update", "inactive")]
    promo = [v for v in versions if v.email == "promo@x.org"]
    assert len(promo) == 1 and promo[0].name == "hot"  # the later row fills nothing
