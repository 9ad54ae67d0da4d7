"""History jobs: the daily refresh, incremental silver, change log, versions, daily gold.

All day-by-day results come from one pass over cleaned rows (see
operators.history), not from one silver rebuild per day.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.functions.dates import age_years, ntz
from layercake.functions.text import strip_ws
from layercake.operators.changes import value_changes
from layercake.operators.cleaning import REQUIRED_COLUMNS, clean_columns, land_bronze, require_columns, with_clean_email
from layercake.operators.dedup import LINE_COLUMNS, VALUE_COLUMNS
from layercake.operators.history import daily_states, gold_history, silver_versions
from layercake.operators.ordering import signup_order, with_position
from layercake.operators.suppression import without_suppressed
from layercake.plans import sqltext as S
from layercake.plans.landing import with_resent_flag
from layercake.plans.layers import (
    GOLD_COLUMNS,
    gold_sql,
    SILVER_COLUMNS,
    STAGES,
    LayerPaths,
    StageFailed,
    bronze_table,
    bronze_to_silver_job,
    landed_through,
    raw_to_bronze_job,
    silver_to_gold_job,
)
from layercake.plans.operations import next_tasks
from layercake.sources.storage import data_key, table_if_any, workspace, write_table
from layercake.sources.tables import read_landing_files, read_raw_users

FIRST_DAY = dt.date(2025, 1, 1)
LAST_DAY = dt.date(2025, 4, 9)
EARLIEST = dt.date(1900, 1, 1)


def _day(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


# ---------------------------------------------------------------- daily refresh


def daily_refresh_job(raw: DataFrame, day, root: str) -> DataFrame:
    """Rebuild bronze, silver and gold from rows landed through ``day``, as of day + 1.

    Outputs go to ``root/<layer>/logical_date=<day>``, each stage replacing its own
    partition, and every stage outcome is appended to ``root/runs``. A run stopped in any stage
    resumes there; after a complete run the next one rebuilds all stages, so rows that landed
    late are counted. Since each stage overwrites its output, nothing is ever doubled.
    """
    spark = raw.sparkSession
    day = _day(day)
    as_of = day + dt.timedelta(days=1)
    paths = LayerPaths(root)
    part = f"logical_date={day.isoformat()}"
    out = {"raw_to_bronze": f"{paths.bronze}/{part}", "bronze_to_silver": f"{paths.silver}/{part}", "silver_to_gold": f"{paths.gold}/{part}"}
    log = table_if_any(spark, paths.runs)
    finished = set()
    if log is not None:
        rows = log.where((F.col("logical_date") == F.lit(day)) & (F.col("state") == "success")).select("task_id").collect()
        times = Counter(r.task_id for r in rows)  # at most one row per stage and attempt of this day
        # Each complete run has added one success to every stage; what goes beyond belongs to a stopped run.
        complete = min(times[task] for task in STAGES)
        finished = {task for task in STAGES if times[task] > complete}

    def record(task: str, state: str, started: dt.datetime) -> None:
        entry = spark.createDataFrame(
            [(day, task, state, started, dt.datetime.now())],
            "logical_date DATE, task_id STRING, state STRING, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ",
        )
        entry.coalesce(1).write.mode("append").parquet(paths.runs)

    steps = {
        "raw_to_bronze": lambda: raw_to_bronze_job(without_suppressed(landed_through(raw, day), paths.suppressed), out["raw_to_bronze"]),
        "bronze_to_silver": lambda: bronze_to_silver_job(spark.read.parquet(out["raw_to_bronze"]), out["bronze_to_silver"], as_of),
        "silver_to_gold": lambda: silver_to_gold_job(spark.read.parquet(out["bronze_to_silver"]), out["silver_to_gold"]),
    }
    for task in STAGES:
        if task in finished:
            continue
        started = dt.datetime.now()
        try:
            steps[task]()
        except Exception as e:
            record(task, "failed", started)
            raise StageFailed(task, e) from e
        record(task, "success", started)
    return spark.read.parquet(out["silver_to_gold"])


def resume_refresh_job(raw: DataFrame, root: str) -> list[dt.date]:
    """Finish every day under ``root`` that stopped or was left out, earliest first; returns these days.

    Each starts at its first unfinished stage, between the first and the last day in the run log.
    """
    log = table_if_any(raw.sparkSession, LayerPaths(root).runs)
    if log is None:
        return []
    days = [r.logical_date for r in next_tasks(log, attempt="started_at").select("logical_date").orderBy("logical_date").collect()]
    for day in days:
        daily_refresh_job(raw, day, root)
    return days


def daily_refresh(spark: SparkSession, data_dir: str, day=LAST_DAY) -> DataFrame:
    """The scheduled run for one landing day (default 2025-04-09); returns its gold."""
    root = workspace(spark, data_key(data_dir), "daily")
    gold = daily_refresh_job(read_raw_users(spark, data_dir), day, root)
    return gold.select(*GOLD_COLUMNS)


# ---------------------------------------------------------------- history from daily states


def _states(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_states(clean_columns(bronze_table(spark, data_dir)))


def silver_change_log(spark: SparkSession, data_dir: str, day=LAST_DAY) -> DataFrame:
    """Silver records that landing day ``day`` inserted or changed, with their values."""
    day = _day(day)
    versions = silver_versions(_states(spark, data_dir), EARLIEST, day)
    return versions.where(F.col("valid_from") == F.lit(day)).select("email", "change", "row_id", *VALUE_COLUMNS)


def user_history_versions(spark: SparkSession, data_dir: str, start=FIRST_DAY, end=LAST_DAY) -> DataFrame:
    """Dated versions of each user's silver record across landing days, written."""
    versions = silver_versions(_states(spark, data_dir), _day(start), _day(end))
    out = versions.select("email", "valid_from", "valid_to", "is_current", *VALUE_COLUMNS)
    return write_table(out, workspace(spark, data_key(data_dir), "user_history"))


def gold_daily_history(spark: SparkSession, data_dir: str, start=FIRST_DAY, end=LAST_DAY) -> DataFrame:
    """Gold for every landing day as it was that day, one partition per day, written."""
    start, end = _day(start), _day(end)
    versions = silver_versions(_states(spark, data_dir), start, end)
    gold = gold_history(versions, start, end).select("day", *GOLD_COLUMNS)
    return write_table(gold, workspace(spark, data_key(data_dir), "gold_history"), partition_by=["day"]).select(
        "day", *GOLD_COLUMNS
    )


def status_changes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who switched status between two registrations, per month in which the later one landed.

    Statuses are compared without outer white space and case; rows without one are passed over, and so
    are the lines of re-sent files, whose repeats would look like changes.
    """
    resent = with_resent_flag(read_landing_files(spark, data_dir)).where("resent").select("file_id")
    raw = read_raw_users(spark, data_dir).select("row_id", "file_id", "landed_at", "email", "subscription_status")
    # Replayed copies of a row stand side by side and change nothing.
    bronze = land_bronze(raw.join(resent, "file_id", "left_anti"), dedupe=False)
    status = F.lower(strip_ws(F.col("subscription_status")))
    rows = with_clean_email(bronze).where(F.col("email").isNotNull()).select("email", "row_id", "landed_at", status.alias("status"))
    changes = value_changes(rows.where(F.col("status") != ""), "email", "status")
    month = F.trunc(F.to_date("landed_at"), "month").alias("change_month")
    return changes.groupBy(month, F.col("previous").alias("from_status"), F.col("status").alias("to_status")).agg(F.count_distinct("email").alias("users"))


# ---------------------------------------------------------------- incremental silver


def merge_state_of(cleaned: DataFrame) -> DataFrame:
    """Merge state per e-mail: earliest row's line columns and, per value, (row_id, value)."""
    first = F.min(F.struct(*[F.col(c) for c in LINE_COLUMNS])).alias("_first")
    vals = [
        F.min(F.when(F.col(c).isNotNull(), F.struct(F.col("row_id").alias("rid"), F.col(c).alias("v")))).alias(f"_{c}")
        for c in VALUE_COLUMNS
    ]
    return cleaned.where(F.col("email").isNotNull()).groupBy("email").agg(first, *vals)


STATE_COLUMNS = ("_first", *[f"_{c}" for c in VALUE_COLUMNS])
STATE_BUCKETS = 64


def merge_states(old: DataFrame, new: DataFrame) -> DataFrame:
    """Combine two merge states; the earliest row wins per column, so it is idempotent.

    A full outer join on e-mail: when ``old`` is a table bucketed by e-mail and ``new``
    is partitioned the same way, the old state is joined where it lies, unshuffled.
    """
    o = old.select("email", *[F.col(c).alias(f"o{c}") for c in STATE_COLUMNS])
    n = new.select("email", *[F.col(c).alias(f"n{c}") for c in STATE_COLUMNS])
    joined = o.join(n, "email", "full_outer")
    return joined.select("email", *[F.least(F.col(f"o{c}"), F.col(f"n{c}")).alias(c) for c in STATE_COLUMNS])


def _state_table(path: str) -> str:
    return "layercake_state_" + hashlib.sha1(path.encode()).hexdigest()[:16]


def write_state(state: DataFrame, path: str, buckets: int) -> DataFrame:
    """Write a merge state as a table bucketed by e-mail at ``path`` and return it."""
    name = _state_table(path)
    state.write.mode("overwrite").bucketBy(buckets, "email").option("path", path).saveAsTable(name)
    return state.sparkSession.table(name)


def read_state(spark: SparkSession, path: str, buckets: int) -> DataFrame:
    """The bucketed merge state at ``path``, registered in this session if needed."""
    name = _state_table(path)
    if not spark.catalog.tableExists(name):
        fields = spark.read.parquet(path).schema.fields
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
        spark.sql(
            f"CREATE TABLE {name} ({cols}) USING parquet CLUSTERED BY (email) INTO {buckets} BUCKETS LOCATION '{path}'"
        )
    return spark.table(name)


def silver_from_state(state: DataFrame, as_of) -> DataFrame:
    rec = state.select(
        *[F.col(f"_first.{c}").alias(c) for c in LINE_COLUMNS],
        "email",
        *[F.col(f"_{c}.v").alias(c) for c in VALUE_COLUMNS],
    )
    rec = rec.where(F.col("name").isNotNull() & F.col("date_of_birth").isNotNull())
    return rec.withColumn("age", age_years(F.col("date_of_birth"), as_of))


def _rows_mark(raw: DataFrame) -> str:
    """A short name for a set of landed rows: their number and a hash of their ids."""
    seen = raw.agg(F.count(F.lit(1)).alias("rows"), F.hex(F.bit_xor(F.xxhash64("row_id", "landed_at"))).alias("ids")).first()
    return f"{seen.rows}-{seen.ids}"


def silver_upsert_job(raw: DataFrame, day, root: str, as_of, buckets: int = STATE_BUCKETS) -> DataFrame:
    """Merge one landing day into the merge state kept from earlier days; write silver.

    The state (every e-mail seen, complete or not, with each value's row_id) lives in
    ``root/state/day=<D>``, in a folder named for the rows it was made of, as a table bucketed by e-mail, so each day only the day's
    rows (one per e-mail after pre-aggregation) are shuffled to meet it. It is built
    from all earlier rows when there is no state of exactly these rows, as after a late arrival. Applying the same
    day again merges the same rows into the same state and so changes nothing. Keep
    ``buckets`` fixed for the life of a state.
    """
    spark = raw.sparkSession
    day = _day(day)
    require_columns(raw, ("row_id", *REQUIRED_COLUMNS))
    raw = without_suppressed(raw, LayerPaths(root).suppressed)
    before = day - dt.timedelta(days=1)
    start = dt.datetime.combine(day, dt.time())
    earlier = landed_through(raw, before)
    prev_path = f"{root}/state/day={before.isoformat()}/{_rows_mark(earlier)}"
    if table_if_any(spark, prev_path) is not None:
        prev = read_state(spark, prev_path, buckets)
    else:
        # Replayed copies don't change the merge, so rows needn't meet on their ids first.
        prev = write_state(merge_state_of(clean_columns(land_bronze(earlier, dedupe=False))), prev_path, buckets)
    todays = landed_through(raw, day).where(F.col("landed_at") >= ntz(start))
    fresh = merge_state_of(clean_columns(land_bronze(todays, dedupe=False))).repartition(buckets, "email")
    path = f"{root}/state/day={day.isoformat()}/{_rows_mark(landed_through(raw, day))}"
    state = write_state(merge_states(prev, fresh), path, buckets)
    silver = with_position(silver_from_state(state, as_of), signup_order())
    return write_table(silver.select(*SILVER_COLUMNS), f"{root}/silver/day={day.isoformat()}")


def silver_upsert(spark: SparkSession, data_dir: str, day=LAST_DAY, as_of="2025-04-10") -> DataFrame:
    """Silver brought up to date with landing day ``day`` from the kept merge state."""
    root = workspace(spark, data_key(data_dir), "incremental")
    return silver_upsert_job(read_raw_users(spark, data_dir), day, root, as_of).select(*SILVER_COLUMNS)


# ---------------------------------------------------------------- DuckDB SQL (DuckDB, brute force per day)

_DAYS = (
    "days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2025-01-01', DATE '2025-04-09', INTERVAL 1 DAY) t(d))"
)
_PER_DAY = (
    "m AS (SELECT d.day, c.email, arg_min(c.row_id, c.row_id) AS row_id, "
    + ", ".join(f"arg_min(c.{v}, c.row_id) FILTER (WHERE c.{v} IS NOT NULL) AS {v}" for v in VALUE_COLUMNS)
    + " FROM days d JOIN cleaned c ON c.landed_at < d.day + INTERVAL 1 DAY WHERE c.email IS NOT NULL GROUP BY d.day, c.email), "
    "s AS (SELECT * FROM m WHERE name IS NOT NULL AND date_of_birth IS NOT NULL)"
)
GOLD_DAILY_HISTORY_SQL = (
    f"WITH {S.CLEANED_CTES}, {_DAYS}, {_PER_DAY}, {S.BANDS_CTE}, "
    f"a AS (SELECT day, {S.band_index(S.age('date_of_birth', as_of_sql='(day + 1)'))} AS band_index, subscription_status FROM s), "
    "c AS (SELECT day, band_index, count(*) FILTER (WHERE subscription_status = 'active') AS active, "
    "count(*) FILTER (WHERE subscription_status = 'inactive') AS inactive FROM a WHERE band_index IS NOT NULL GROUP BY ALL) "
    "SELECT d.day, b.age_group, CAST(coalesce(c.active, 0) AS BIGINT) AS active, CAST(coalesce(c.inactive, 0) AS BIGINT) AS inactive, "
    "CAST(coalesce(c.active, 0) + coalesce(c.inactive, 0) AS BIGINT) AS total "
    "FROM days d CROSS JOIN bands b LEFT JOIN c ON c.day = d.day AND c.band_index = b.band_index"
)
_VERS = (
    "v AS (SELECT s.*, lag(day) OVER (PARTITION BY email ORDER BY day) AS prev_day, "
    + ", ".join(f"lag({v}) OVER (PARTITION BY email ORDER BY day) AS p_{v}" for v in VALUE_COLUMNS)
    + " FROM s), ver AS (SELECT * FROM v WHERE prev_day IS NULL OR prev_day <> day - 1 OR "
    + " OR ".join(f"{v} IS DISTINCT FROM p_{v}" for v in VALUE_COLUMNS)
    + ")"
)
USER_HISTORY_VERSIONS_SQL = (
    f"WITH {S.CLEANED_CTES}, {_DAYS}, {_PER_DAY}, {_VERS} SELECT email, day AS valid_from, "
    "lead(day) OVER (PARTITION BY email ORDER BY day) AS valid_to, "
    "lead(day) OVER (PARTITION BY email ORDER BY day) IS NULL AS is_current, "
    + ", ".join(VALUE_COLUMNS)
    + " FROM ver"
)
SILVER_CHANGE_LOG_SQL = (
    f"WITH {S.CLEANED_CTES}, {_DAYS}, {_PER_DAY}, {_VERS} SELECT email, "
    "CASE WHEN prev_day = day - 1 THEN 'update' ELSE 'insert' END AS change, row_id, "
    + ", ".join(VALUE_COLUMNS)
    + " FROM ver WHERE day = DATE '2025-04-09'"
)


def _cut_sql(day: str) -> str:
    return (
        S.SILVER_CTES.replace(
            "FROM (SELECT DISTINCT ON (row_id) * FROM raw_users ORDER BY row_id)",
            f"FROM (SELECT DISTINCT ON (row_id) * FROM raw_users WHERE landed_at < DATE '{day}' + INTERVAL 1 DAY ORDER BY row_id)",
        )
    )


SILVER_UPSERT_SQL = f"WITH {_cut_sql('2025-04-09')} SELECT * FROM silver"
# Gold over the rows landed through 2025-04-09, with as_of the day after.
DAILY_REFRESH_SQL = gold_sql(silver_ctes=_cut_sql("2025-04-09"))
_RESENT = (
    "SELECT file_id FROM landing_files l WHERE EXISTS (SELECT 1 FROM landing_files e WHERE e.file_name = l.file_name "
    "AND e.checksum = l.checksum AND (e.landed_at, e.file_id) < (l.landed_at, l.file_id))"
)
STATUS_CHANGES_BY_MONTH_SQL = (
    f"WITH {S.CLEANED_CTES}, s AS (SELECT email, row_id, landed_at, {S.norm('subscription_status')} AS status FROM cleaned "
    f"WHERE email IS NOT NULL AND file_id NOT IN ({_RESENT})), "
    "p AS (SELECT *, lag(status) OVER (PARTITION BY email ORDER BY row_id) AS previous FROM s WHERE status <> '') "
    "SELECT CAST(date_trunc('month', landed_at) AS DATE) AS change_month, previous AS from_status, status AS to_status, "
    "count(DISTINCT email) AS users FROM p WHERE previous <> status GROUP BY ALL"
)
