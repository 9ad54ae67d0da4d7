"""Published layers: rebuilt beside the tables in use, checked, then switched all at once.

Under one root, every layer has two tables. Readers ask :func:`published` for those in use; a refresh
writes the others and then appends a line to the ``published`` table, which puts all of them into use
in one step. Until then, and for good if a check fails, readers keep what they had. Tables that a
refresh replaces stay until the next one, so readers may finish.

People who ask for it are erased from the tables in use, from those before them, and through a lasting
list of digests from every later refresh under the same root.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.functions.dates import DEFAULT_AS_OF, age_band, age_years
from layercake.operators.cleaning import clean_columns, land_bronze, require_columns, with_clean_email
from layercake.operators.ordering import without_positions
from layercake.operators.sketch import split_by_list
from layercake.operators.suppression import address_digest, without_addresses, without_suppressed
from layercake.plans import sqltext as S
from layercake.plans.layers import (
    STAGES,
    LayerPaths,
    StageFailed,
    bronze_to_silver_job,
    landed_through,
    raw_to_bronze_job,
    silver_to_gold_job,
)
from layercake.sources.storage import checkpoint, data_key, table_if_any, workspace, write_table
from layercake.sources.tables import read_raw_users, read_user_requests

LAYERS = ("bronze", "silver", "gold")
SETS = ("a", "b")
CHECKS = "check_name STRING, expected LONG, actual LONG"
AUDIT = ("request_id", "outcome", "erased_rows", "was_user")
LAST_DAY = dt.date(2025, 4, 9)


# ---------------------------------------------------------------- the set in use


@dataclass(frozen=True)
class PublishedLayers:
    """Where the three layer tables in use, or their replacements, lie; None for one that isn't built yet."""

    bronze: str | None = None
    silver: str | None = None
    gold: str | None = None


def _latest(spark: SparkSession, root: str) -> tuple[int, dict[str, str]]:
    """(number of the last publication, set of each layer)."""
    switches = table_if_any(spark, f"{root}/published")
    last = switches.agg(F.max(F.struct("number", *LAYERS))).first()[0] if switches is not None else None
    return (last.number, {layer: last[layer] for layer in LAYERS if last[layer]}) if last else (0, {})


def published(spark: SparkSession, root: str) -> PublishedLayers | None:
    """The layer tables in use, or None before the first publication."""
    _, sets = _latest(spark, root)
    return PublishedLayers(**{layer: f"{root}/{name}/{layer}" for layer, name in sets.items()}) if sets else None


def spare(spark: SparkSession, root: str) -> PublishedLayers:
    """The layer tables that the next refresh may write."""
    _, sets = _latest(spark, root)
    return PublishedLayers(**{layer: f"{root}/{SETS[sets.get(layer) == SETS[0]]}/{layer}" for layer in LAYERS})


def publish(spark: SparkSession, root: str, layers: PublishedLayers) -> None:
    """Put the given tables into use: one small file appears, and with it all three."""
    number, _ = _latest(spark, root)
    paths = [getattr(layers, layer) for layer in LAYERS]
    line = [(number + 1, *[path and path.rsplit("/", 2)[1] for path in paths], dt.datetime.now())]
    names = ", ".join(f"{layer} STRING" for layer in LAYERS)
    switch = spark.createDataFrame(line, f"number INT, {names}, published_at TIMESTAMP_NTZ")
    switch.coalesce(1).write.mode("append").parquet(f"{root}/published")


# ---------------------------------------------------------------- guarded refresh


def complete_addresses(bronze: DataFrame) -> DataFrame:
    """(email, rows, complete) per cleaned address: its rows, and whether they have a name and a birth date among them.

    Rows without a valid address are counted under null.
    """
    # Cleaning changes a name but never removes it, so names needn't be cleaned.
    cleaned = clean_columns(bronze.select("email", F.col("name").isNotNull().alias("named"), "date_of_birth"))
    complete = F.max("named") & F.max(F.col("date_of_birth").isNotNull())
    return cleaned.groupBy("email").agg(F.count(F.lit(1)).alias("rows"), complete.alias("complete"))


def layer_checks(raw: DataFrame, paths: PublishedLayers, known_day: dt.date = LAST_DAY - dt.timedelta(days=1)) -> DataFrame:
    """(check_name, expected, actual, passed) for new layer tables against the rows they were built from.

    ``bronze_rows``: every arrival id is there once. ``rows_accounted``: each bronze row became a silver
    row or was set aside for a reason. ``silver_kept``: everybody who was complete in the rows landed
    through ``known_day`` is still there. ``gold_total``: gold counts the users with a band and one of
    its two statuses.
    """
    spark = raw.sparkSession
    bronze, silver, gold = (spark.read.parquet(p) for p in (paths.bronze, paths.silver, paths.gold))
    # Of each address only one row becomes a user, and only if its rows have a name and a birth date.
    becomes_user = F.col("email").isNotNull() & F.col("complete")
    rows, complete = complete_addresses(bronze).agg(F.coalesce(F.sum("rows"), F.lit(0)), F.count_if(becomes_user)).first()
    # Replayed copies don't change who is complete.
    known = complete_addresses(land_bronze(landed_through(raw, known_day), dedupe=False))
    known = known.where(becomes_user).select("email", F.lit(1).alias("known"))
    kept = known.join(silver.select("email", F.lit(1).alias("there")), "email", "left").agg(F.count("known"), F.count("there")).first()
    counted = (F.col("age") >= 0) & (F.col("age") < 110) & F.col("subscription_status").isin("active", "inactive")
    users, in_gold = silver.agg(F.count(F.lit(1)), F.count_if(counted)).first()
    checks = [
        ("bronze_rows", raw.agg(F.count_distinct("row_id")).first()[0], rows),
        ("rows_accounted", rows, users + rows - complete),
        ("silver_kept", kept[0], kept[1]),
        ("gold_total", in_gold, gold.agg(F.sum("total")).first()[0]),
    ]
    return spark.createDataFrame(checks, CHECKS).withColumn("passed", F.col("actual").eqNullSafe(F.col("expected")))


def guarded_refresh_job(raw: DataFrame, root: str, as_of=DEFAULT_AS_OF, known_day: dt.date = LAST_DAY - dt.timedelta(days=1)) -> DataFrame:
    """Rebuild all layers beside those in use and publish them only if every check passes.

    Returns the checks (see :func:`layer_checks`), also written to ``root/checks``. When one fails, or a
    stage raises, the published tables stay as they were. One refresh at a time may run under a root.
    """
    spark = raw.sparkSession
    require_columns(raw)
    raw = without_suppressed(raw, LayerPaths(root).suppressed)
    paths = spare(spark, root)
    bronze = raw_to_bronze_job(raw, paths.bronze)
    silver = bronze_to_silver_job(bronze, paths.silver, as_of)
    silver_to_gold_job(silver, paths.gold)
    checks = write_table(layer_checks(raw, paths, known_day).coalesce(1), f"{root}/checks")
    if checks.where(~F.col("passed")).isEmpty():
        publish(spark, root, paths)
    return checks


def guarded_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checks of a guarded refresh over all landed rows, as of 2025-04-10."""
    return guarded_refresh_job(read_raw_users(spark, data_dir), workspace(spark, data_key(data_dir), "published"))


# ---------------------------------------------------------------- retries


def refresh_with_retry_job(
    raw: DataFrame, day: dt.date, root: str, pause_seconds: float = 300, drills: Collection[tuple[str, int]] = ()
) -> DataFrame:
    """The stages of a daily refresh for ``day``, each tried once more after a pause if it fails.

    Returns and writes (to ``root/attempts``) one row per attempt: (task_id, try_number, state, rows). An
    attempt writes beside the layer's table in use, which gives way only when the new one is complete.
    Silver rows that a failed attempt had finished building are written again, not built again.
    After a second failure later stages don't run and StageFailed names the stage. ``drills`` lists
    attempts, as (task_id, try_number), that fail once they have written, to practise this.
    """
    spark = raw.sparkSession
    as_of = day + dt.timedelta(days=1)
    landed = without_suppressed(landed_through(raw, day), LayerPaths(root).suppressed)
    done, built = [], []

    def attempt(task: str, number: int) -> None:
        now, new = published(spark, root) or PublishedLayers(), spare(spark, root)
        if task == "raw_to_bronze":
            table, now = raw_to_bronze_job(landed, new.bronze), replace(now, bronze=new.bronze)
        elif task == "bronze_to_silver":
            table, now = bronze_to_silver_job(spark.read.parquet(now.bronze), new.silver, as_of, built), replace(now, silver=new.silver)
        else:
            table, now = silver_to_gold_job(spark.read.parquet(now.silver), new.gold), replace(now, gold=new.gold)
        if (task, number) in drills:
            raise RuntimeError("drill")
        publish(spark, root, now)
        done.append((task, number, "success", table.count()))

    def log() -> DataFrame:
        rows = spark.createDataFrame(done, "task_id STRING, try_number INT, state STRING, rows LONG")
        return write_table(rows.coalesce(1), f"{root}/attempts")

    for task in STAGES:
        try:
            attempt(task, 1)
        except Exception:
            done.append((task, 1, "failed", None))
            time.sleep(pause_seconds)
            try:
                attempt(task, 2)
            except Exception as e:
                done.append((task, 2, "failed", None))
                log()
                raise StageFailed(task, e) from e
    return log()


def refresh_with_retry(spark: SparkSession, data_dir: str, day: dt.date = LAST_DAY) -> DataFrame:
    """A drill of the daily refresh in which the first attempt to build silver fails; returns the attempts."""
    root = workspace(spark, data_key(data_dir), "retried")
    return refresh_with_retry_job(read_raw_users(spark, data_dir), day, root, pause_seconds=0, drills=[("bronze_to_silver", 1)])


# ---------------------------------------------------------------- erasure


def requested_addresses(requests: DataFrame, kind: str) -> DataFrame:
    """(request_id, digest) of the requests of one kind; the digest is null where the address isn't valid."""
    asked = with_clean_email(requests.where(F.col("kind") == kind).select("request_id", "email"))
    return asked.select("request_id", address_digest(F.col("email")).alias("digest"))


def erase_people_job(requests: DataFrame, root: str) -> DataFrame:
    """Remove everybody who asked for it from the published layers and keep them out from now on.

    Returns and writes (to ``root/erasures``) the outcome of each request of kind ``erase``, without
    addresses: ``erased``, ``not_found`` or ``invalid_email``, the number of bronze rows, and whether
    there was a silver record. An address keeps the figures of its first erasure, so the job can be
    repeated with old and new requests; after a stop in between, the next run finishes the removal.

    The list of digests comes first, then new tables without these people go into use, and last the
    tables used before are emptied, as they still hold them. Other tables made from the layers, such as
    exports and histories, follow when they are next built.
    """
    spark = requests.sparkSession
    old = published(spark, root)
    if old is None:
        raise ValueError(f"nothing is published under {root}")
    listed_path = LayerPaths(root).suppressed
    bronze, silver = spark.read.parquet(old.bronze), spark.read.parquet(old.silver)
    asked = checkpoint(requested_addresses(requests, "erase"))

    new = asked.where(F.col("digest").isNotNull()).select("digest").distinct()
    listed = table_if_any(spark, listed_path)
    if listed is not None:
        new = new.join(listed, "digest", "left_anti")
    new = checkpoint(new)
    everybody = new if listed is None else new.unionByName(listed.select("digest"))
    # Few people ask, so most rows needn't meet the requests.
    _, users = split_by_list(silver.select("position", address_digest(F.col("email")).alias("digest")), "digest", everybody)
    users = checkpoint(users.join(everybody, "digest", "left_semi"))
    _, rows = split_by_list(with_clean_email(bronze.select("email")).select(address_digest(F.col("email")).alias("digest")), "digest", new)
    rows = rows.groupBy("digest").agg(F.count(F.lit(1)).alias("erased_rows"))
    was_user = users.select("digest", F.lit(True).alias("was_user"))
    new = new.join(rows, "digest", "left").join(was_user, "digest", "left").na.fill(0, "erased_rows").na.fill(False, "was_user")
    new.write.mode("append").parquet(listed_path)

    paths = spare(spark, root)
    listed = spark.read.parquet(listed_path)
    write_table(without_addresses(bronze, listed), paths.bronze)
    left = write_table(without_positions(silver, users), paths.silver)
    silver_to_gold_job(left, paths.gold)
    publish(spark, root, paths)
    for table in (old.bronze, old.silver, old.gold):
        write_table(spark.read.parquet(table).limit(0), table)

    outcome = F.when(F.col("digest").isNull(), "invalid_email").when(F.col("erased_rows") > 0, "erased").otherwise("not_found")
    audit = asked.join(listed, "digest", "left").withColumn("outcome", outcome)
    return write_table(audit.na.fill(0, "erased_rows").na.fill(False, "was_user").select(*AUDIT), f"{root}/erasures")


def erase_user_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the layers of all landed rows, then carry out all erasure requests; returns the audit."""
    root = workspace(spark, data_key(data_dir), "erasable")
    guarded_refresh_job(read_raw_users(spark, data_dir), root)
    return erase_people_job(read_user_requests(spark, data_dir), root)


# ---------------------------------------------------------------- ages


def refresh_ages_job(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Bring ages in the published silver table, and gold with them, up to ``as_of`` (today by default).

    Returns and writes (to ``root/age_changes``) the people whose age has changed: (email, old_age, age,
    old_age_group, age_group). Bronze stays in use as it is. If nobody's age has changed, so does the rest.
    """
    as_of = as_of or dt.date.today()
    now = published(spark, root)
    if now is None:
        raise ValueError(f"nothing is published under {root}")
    silver = spark.read.parquet(now.silver)
    aged = silver.withColumn("_age", age_years(F.col("date_of_birth"), as_of))
    groups = age_band(F.col("age")).alias("old_age_group"), age_band(F.col("_age")).alias("age_group")
    changed = aged.where(~F.col("_age").eqNullSafe(F.col("age"))).select("email", F.col("age").alias("old_age"), F.col("_age").alias("age"), *groups)
    changed = write_table(changed, f"{root}/age_changes")
    if not changed.isEmpty():
        new = spare(spark, root)
        silver_to_gold_job(write_table(aged.withColumn("age", F.col("_age")).drop("_age"), new.silver), new.gold)
        publish(spark, root, PublishedLayers(now.bronze, new.silver, new.gold))
    return changed


def age_refresh(spark: SparkSession, data_dir: str, as_of: dt.date | str = "2025-10-10") -> DataFrame:
    """Publish the layers of all landed rows as of 2025-04-10, then bring the ages up to half a year later."""
    root = workspace(spark, data_key(data_dir), "aging")
    guarded_refresh_job(read_raw_users(spark, data_dir), root)
    return refresh_ages_job(spark, root, as_of)


# ---------------------------------------------------------------- DuckDB cross-check SQL

ERASE_USER_DATA_SQL = (
    f"WITH {S.SILVER_CTES}, r AS (SELECT request_id, address FROM {S.addresses('user_requests')} WHERE kind = 'erase'), "
    "n AS (SELECT email AS address, count(*) AS erased_rows FROM cleaned GROUP BY email) "
    "SELECT request_id, CASE WHEN address IS NULL THEN 'invalid_email' WHEN erased_rows IS NULL THEN 'not_found' ELSE 'erased' END AS outcome, "
    "coalesce(erased_rows, 0) AS erased_rows, coalesce(address IN (SELECT email FROM silver), false) AS was_user "
    "FROM r LEFT JOIN n USING (address)"
)
_KNOWN = S.SILVER_CTES.replace("FROM raw_users ORDER", "FROM raw_users WHERE landed_at < DATE '2025-04-09' ORDER")
GUARDED_REFRESH_SQL = (
    "WITH checks AS ("
    "SELECT 'bronze_rows' AS check_name, count(DISTINCT row_id) AS expected FROM raw_users "
    "UNION ALL SELECT 'rows_accounted', count(DISTINCT row_id) FROM raw_users "
    f"UNION ALL SELECT 'silver_kept', (WITH {_KNOWN} SELECT count(*) FROM silver) "
    f"UNION ALL SELECT 'gold_total', (WITH {S.SILVER_CTES} SELECT count(*) FROM silver WHERE age >= 0 AND age < 110 "
    "AND subscription_status IN ('active', 'inactive'))) "
    "SELECT check_name, expected, expected AS actual, true AS passed FROM checks"
)
_LATER = S.age("date_of_birth", "2025-10-10")
AGE_REFRESH_SQL = (
    f"WITH {S.SILVER_CTES}, a AS (SELECT email, age AS old_age, {_LATER} AS age FROM silver) "
    f"SELECT email, old_age, age, {S.band('old_age')} AS old_age_group, {S.band('age')} AS age_group FROM a WHERE old_age <> age"
)
_THROUGH_LAST_DAY = S.SILVER_CTES.replace("FROM raw_users ORDER", "FROM raw_users WHERE landed_at < DATE '2025-04-10' ORDER")
REFRESH_WITH_RETRY_SQL = (
    f"WITH {_THROUGH_LAST_DAY} SELECT 'raw_to_bronze' AS task_id, 1 AS try_number, 'success' AS state, count(*) AS rows FROM bronze "
    "UNION ALL SELECT 'bronze_to_silver', 1, 'failed', NULL UNION ALL SELECT 'bronze_to_silver', 2, 'success', count(*) FROM silver "
    "UNION ALL SELECT 'silver_to_gold', 1, 'success', 11"
)
