"""The age-band report: counts per band and status, pivoted, with a total.

The band dimension has a fixed, small size (11 labels), so it is the only side ever
broadcast. Counts are conditional sums in one aggregation, which Spark
pre-aggregates on the map side.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.functions.dates import BAND_LABELS, age_band, age_band_index
from layercake.sources.storage import checkpoint

STATUS = "subscription_status"
REPORT_STATUSES = ("active", "inactive")


def bands(spark: SparkSession, labels: tuple[str, ...] = BAND_LABELS) -> DataFrame:
    """The band dimension: one row per label with its order, 11 rows by default."""
    return spark.createDataFrame(list(enumerate(labels)), "band_index INT, age_group STRING")


def with_band(df: DataFrame, age: str = "age") -> DataFrame:
    return df.withColumns({"age_group": age_band(F.col(age)), "band_index": age_band_index(F.col(age))})


def band_status_counts(silver: DataFrame) -> DataFrame:
    """Users for every pair of band and non-null status value, zero when none.

    Statuses are the distinct values as stored, also those held only by users without a band.
    One aggregation counts all bands of a status side by side.
    """
    per_status = (
        silver.where(F.col(STATUS).isNotNull())
        .withColumn("band_index", age_band_index(F.col("age")))
        .groupBy(STATUS)
        .agg(*[F.count(F.when(F.col("band_index") == i, 1)).alias(f"_{i}") for i in range(len(BAND_LABELS))])
    )
    pairs = [F.struct(F.lit(label).alias("age_group"), F.col(f"_{i}").alias("users")) for i, label in enumerate(BAND_LABELS)]
    return per_status.select(STATUS, F.explode(F.array(*pairs)).alias("_")).select("_.age_group", STATUS, "_.users")


def status_names(statuses: Iterable[str], taken: Iterable[str] = ()) -> dict[str, str]:
    """A column name for each status: the status itself, numbered where another column differs in case only.

    Names in ``taken`` belong to other columns. A status that is empty counts as ``empty``.
    """
    used = {name.lower() for name in taken}
    names = {}
    for status in sorted(statuses):
        name, number = status or "empty", 1
        while name.lower() in used:
            number += 1
            name = f"{status or 'empty'}_{number}"
        used.add(name.lower())
        names[status] = name
    return names


def status_pivot(counts: DataFrame, statuses: Iterable[str] | None = REPORT_STATUSES) -> DataFrame:
    """One row per band (all of them, in band order), one zero-filled column per status.

    Without ``statuses``, every status in ``counts`` gets a column, after those of the report, under
    its name in :func:`status_names`. ``counts`` is then read twice; its statuses pass through the driver.
    """
    if statuses is None:
        found = [r[0] for r in counts.select(STATUS).distinct().collect() if r[0] not in REPORT_STATUSES]
        columns = {s: s for s in REPORT_STATUSES} | status_names(found, ("age_group", *REPORT_STATUSES, "total", "band_index"))
    else:
        columns = {s: s for s in statuses}
    users = [F.sum(F.when(F.col(STATUS) == F.lit(s), F.col("users"))).alias(f"_{i}") for i, s in enumerate(columns)]
    per_band = counts.groupBy("age_group").agg(*users)
    return (
        bands(counts.sparkSession)
        .join(F.broadcast(per_band), "age_group", "left")
        .orderBy("band_index")
        .select("age_group", *[F.coalesce(f"_{i}", F.lit(0)).cast("long").alias(name) for i, name in enumerate(columns.values())])
    )


def band_counts(silver: DataFrame, statuses: Iterable[str] = REPORT_STATUSES, status_expr=None) -> DataFrame:
    """Per band, the number of rows of each listed status; all bands, in band order.

    ``status_expr`` optionally rewrites the status before matching (for example a
    trimmed, lower-cased status).
    """
    statuses = list(statuses)
    status = F.col(STATUS) if status_expr is None else status_expr
    banded = with_band(silver).where(F.col("band_index").isNotNull())
    per_band = banded.groupBy("band_index").agg(
        *[F.count(F.when(status == F.lit(s), F.lit(1))).alias(s) for s in statuses]
    )
    return (
        bands(silver.sparkSession)
        .join(F.broadcast(per_band), "band_index", "left")
        .orderBy("band_index")
        .select("age_group", *[F.coalesce(F.col(f"`{s}`"), F.lit(0)).cast("long").alias(s) for s in statuses])
    )


def ensure_columns(report: DataFrame, names: Iterable[str] = REPORT_STATUSES) -> DataFrame:
    """Add each named count column as zeros when the report lacks it."""
    missing = {n: F.lit(0).cast("long") for n in names if n not in report.columns}
    return report.withColumns(missing) if missing else report


def row_total(report: DataFrame, parts: Iterable[str] = REPORT_STATUSES) -> DataFrame:
    """total = the sum of the listed status columns; other statuses never enter it."""
    parts = list(parts)
    total = F.col(f"`{parts[0]}`")
    for p in parts[1:]:
        total = total + F.col(f"`{p}`")
    return report.withColumn("total", total.cast("long"))


def gold_report(silver: DataFrame, statuses: Iterable[str] = REPORT_STATUSES, status_expr=None) -> DataFrame:
    """Gold: one row per band in band order with active, inactive and their total."""
    statuses = list(statuses)
    report = ensure_columns(band_counts(silver, statuses, status_expr), REPORT_STATUSES)
    return row_total(report).select("age_group", *REPORT_STATUSES, "total")


def gold_table(silver: DataFrame) -> DataFrame:
    """Gold as :func:`gold_report` has it, and one more column for every other status in silver.

    ``Active``, `` active`` and ``pending`` are counted apart and never enter ``total``.
    """
    report = status_pivot(checkpoint(band_status_counts(silver)), None)
    more = [name for name in report.columns if name not in ("age_group", *REPORT_STATUSES)]
    return row_total(report).select("age_group", *REPORT_STATUSES, "total", *[F.col(f"`{name.replace('`', '``')}`") for name in more])
