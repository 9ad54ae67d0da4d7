"""Day-by-day views of silver without recomputing it once per day.

A record's merged value as of day D is the value of its earliest non-null row among
the rows landed through D. So rows are first merged per (e-mail, landing day), which
collapses even a very hot address to one row per day, and a running merge across
the days of each e-mail (a window over at most one row per landing day) gives the
record as of every day on which it changed. Gold for every day follows from +1/-1
events at the days a record enters a (band, status) cell or leaves it, summed
cumulatively per cell.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layercake.functions.dates import BAND_LABELS, BAND_WIDTH, age_band_index, age_years
from layercake.operators.dedup import LINE_COLUMNS, VALUE_COLUMNS

KEY = "email"


def _earliest(c: str) -> Column:
    return F.min(F.when(F.col(c).isNotNull(), F.struct(F.col("row_id").alias("rid"), F.col(c).alias("v")))).alias(f"_{c}")


def daily_states(cleaned: DataFrame, values=VALUE_COLUMNS) -> DataFrame:
    """Merged record of each e-mail as of each landing day on which it got rows.

    Columns: email, day, the line columns of the earliest row, the merged values and
    ``complete`` (name and date_of_birth present, i.e. the record is in silver).
    """
    day = F.to_date("landed_at").alias("day")
    per_day = (
        cleaned.where(F.col(KEY).isNotNull())
        .groupBy(KEY, day)
        .agg(F.min(F.struct(*[F.col(c) for c in LINE_COLUMNS])).alias("_first"), *[_earliest(c) for c in values])
    )
    upto = Window.partitionBy(KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_day.select(
        KEY, "day", F.min("_first").over(upto).alias("_first"), *[F.min(f"_{c}").over(upto).alias(f"_{c}") for c in values]
    )
    return running.select(
        KEY,
        "day",
        *[F.col(f"_first.{c}").alias(c) for c in LINE_COLUMNS],
        *[F.col(f"_{c}.v").alias(c) for c in values],
        (F.col("_name").isNotNull() & F.col("_date_of_birth").isNotNull()).alias("complete"),
    )


def _same(a: str, b: str) -> Column:
    return F.col(a).eqNullSafe(F.col(b))


def silver_versions(states: DataFrame, start: dt.date, end: dt.date, values=VALUE_COLUMNS) -> DataFrame:
    """Versions of silver records between ``start`` and ``end`` (inclusive days).

    One row per (email, valid_from) where the record entered silver or changed one of
    ``values``; valid_to is the next version's valid_from, else null. States from
    before ``start`` count as of ``start``.
    """
    cols = [c for c in states.columns if c not in (KEY, "day")]
    st = states.where(F.col("day") <= F.lit(end)).select(
        KEY, F.greatest(F.col("day"), F.lit(start)).alias("day"), F.col("day").alias("_orig"), *cols
    )
    # Several states may fall on ``start``; the running merge only fills gaps, so the
    # latest of them is the record as of ``start``.
    last = st.groupBy(KEY, "day").agg(F.max_by(F.struct(*cols), "_orig").alias("s")).select(KEY, "day", "s.*")
    w = Window.partitionBy(KEY).orderBy("day")
    prev = last.select(
        "*",
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in values],
        F.coalesce(F.lag("complete").over(w), F.lit(False)).alias("_prev_complete"),
    )
    changed = ~F.col("_prev_complete")
    for c in values:
        changed = changed | ~_same(c, f"_prev_{c}")
    versions = prev.where(F.col("complete") & changed)
    vw = Window.partitionBy(KEY).orderBy("day")
    return versions.select(
        KEY,
        F.col("day").alias("valid_from"),
        F.lead("day").over(vw).alias("valid_to"),
        F.when(F.col("_prev_complete"), F.lit("update")).otherwise(F.lit("insert")).alias("change"),
        "row_id",
        *values,
    ).withColumn("is_current", F.col("valid_to").isNull())


def _decade_birthdays(birth: Column) -> Column:
    """For ages 0, 10, ..., the first day D with age(birth, D + 1) at least that age."""
    b = F.to_date(birth)
    days = []
    for i in range(len(BAND_LABELS) + 1):
        turns = F.date_add(F.make_date(F.year(b) + i * BAND_WIDTH, F.month(b), F.lit(1)), F.dayofmonth(b) - 1)
        days.append(F.date_sub(turns, 1))
    return F.array(*days)


def gold_history(
    versions: DataFrame,
    start: dt.date,
    end: dt.date,
    statuses: tuple[str, ...] = ("active", "inactive"),
) -> DataFrame:
    """Gold as it was on every day from start to end, with as_of = day + 1.

    Each version is cut at the days its age band changes; each piece adds one user to
    its (band, status) cell on its first day and removes it after its last day.
    """
    after_end = end + dt.timedelta(days=1)
    v = versions.where(F.col("subscription_status").isin(*statuses)).select(
        "date_of_birth",
        "subscription_status",
        F.col("valid_from").alias("s"),
        F.coalesce(F.col("valid_to"), F.lit(after_end)).alias("e"),
    )
    cuts = F.filter(_decade_birthdays(F.col("date_of_birth")), lambda d: (d > F.col("s")) & (d < F.col("e")))
    bounds = F.array_sort(F.array_distinct(F.concat(F.array(F.col("s"), F.col("e")), cuts)))
    pieces = v.select(
        "date_of_birth",
        "subscription_status",
        F.inline(
            F.transform(
                F.sequence(F.lit(0), F.size(bounds) - 2),
                lambda i: F.struct(bounds[i].alias("p_from"), bounds[i + 1].alias("p_to")),
            )
        ),
    )
    pieces = pieces.withColumn(
        "band_index", age_band_index(age_years(F.col("date_of_birth"), F.date_add(F.col("p_from"), 1)))
    ).where(F.col("band_index").isNotNull())
    events = pieces.select(
        F.inline(
            F.array(
                F.struct(F.col("p_from").alias("day"), F.lit(1).alias("delta")),
                F.struct(F.col("p_to").alias("day"), F.lit(-1).alias("delta")),
            )
        ),
        "band_index",
        "subscription_status",
    ).where(F.col("day") <= F.lit(end))
    deltas = events.groupBy("day", "band_index").agg(
        *[F.sum(F.when(F.col("subscription_status") == F.lit(s), F.col("delta")).otherwise(F.lit(0))).alias(s) for s in statuses]
    )
    spark = versions.sparkSession
    grid = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"),
    ).select("day", F.explode(F.sequence(F.lit(0), F.lit(len(BAND_LABELS) - 1))).alias("band_index"))
    filled = grid.join(deltas, ["day", "band_index"], "left").fillna(0, subset=list(statuses))
    upto = Window.partitionBy("band_index").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    labels = F.array(*[F.lit(x) for x in BAND_LABELS])
    out = filled.select(
        "day",
        F.get(labels, F.col("band_index")).alias("age_group"),
        *[F.sum(s).over(upto).cast("long").alias(s) for s in statuses],
    )
    return out.withColumn("total", (F.col("active") + F.col("inactive")).cast("long"))

