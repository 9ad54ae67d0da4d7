"""Operations reports over the refresh task log: attempt summary and resume plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.plans.layers import STAGES
from layercake.sources.tables import read_task_runs


def _seconds(start: F.Column, end: F.Column) -> F.Column:
    return (F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000)).cast("double")


def task_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per task: attempts, successes, failures, days done and run times of successes."""
    runs = read_task_runs(spark, data_dir)
    ok = F.col("state") == F.lit("success")
    took = F.when(ok & F.col("ended_at").isNotNull(), _seconds(F.col("started_at"), F.col("ended_at")))
    return runs.groupBy("task_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(ok, F.lit(1))).alias("successes"),
        F.count(F.when(F.col("state") == F.lit("failed"), F.lit(1))).alias("failures"),
        F.count_distinct(F.when(ok, F.col("logical_date"))).alias("days"),
        F.avg(took).alias("mean_success_seconds"),
        F.max(took).alias("max_success_seconds"),
    )


def next_tasks(runs: DataFrame, chain: tuple[str, ...] = STAGES, attempt: str = "try_number") -> DataFrame:
    """For each day from the first to the last logged day, the first task still to run.

    Days with no log rows at all restart from the first task; days where every task
    succeeded are absent. ``attempt`` orders the attempts of a task.
    """
    per_task = runs.groupBy("logical_date", "task_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.col("state") == F.lit("success")).alias("done"),
        F.max_by("state", attempt).alias("last_state"),
    )
    span = runs.agg(F.min("logical_date").alias("lo"), F.max("logical_date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("logical_date"))
    steps = F.array(*[F.struct(F.lit(i).alias("step"), F.lit(t).alias("task_id")) for i, t in enumerate(chain)])
    grid = days.select("logical_date", F.inline(steps))
    todo = grid.join(per_task, ["logical_date", "task_id"], "left").where(F.coalesce("done", F.lit(False)) == F.lit(False))
    first = todo.groupBy("logical_date").agg(
        F.min(F.struct("step", "task_id", "attempts", "last_state")).alias("_next")
    )
    return first.select(
        "logical_date",
        F.col("_next.task_id").alias("next_task"),
        F.coalesce(F.col("_next.attempts"), F.lit(0)).cast("long").alias("attempts"),
        F.col("_next.last_state").alias("last_state"),
    )


def resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first task still to run of every unfinished day in the folder's task log."""
    return next_tasks(read_task_runs(spark, data_dir))


TASK_RUN_SUMMARY_SQL = (
    "SELECT task_id, count(*) AS attempts, count(*) FILTER (WHERE state = 'success') AS successes, "
    "count(*) FILTER (WHERE state = 'failed') AS failures, count(DISTINCT logical_date) FILTER (WHERE state = 'success') AS days, "
    "avg(epoch(ended_at - started_at)) FILTER (WHERE state = 'success' AND ended_at IS NOT NULL) AS mean_success_seconds, "
    "CAST(max(epoch(ended_at - started_at)) FILTER (WHERE state = 'success' AND ended_at IS NOT NULL) AS DOUBLE) AS max_success_seconds "
    "FROM task_runs GROUP BY task_id"
)
RESUME_PLAN_SQL = (
    "WITH days AS (SELECT CAST(unnest(generate_series(min(logical_date), max(logical_date), INTERVAL 1 DAY)) AS DATE) AS logical_date FROM task_runs), "
    "steps AS (SELECT * FROM (VALUES (0, 'raw_to_bronze'), (1, 'bronze_to_silver'), (2, 'silver_to_gold')) t(step, task_id)), "
    "pt AS (SELECT logical_date, task_id, count(*) AS attempts, bool_or(coalesce(state = 'success', false)) AS done, "
    "arg_max(state, try_number) AS last_state FROM task_runs GROUP BY ALL), "
    "todo AS (SELECT d.logical_date, s.step, s.task_id, coalesce(pt.attempts, 0) AS attempts, pt.last_state "
    "FROM days d CROSS JOIN steps s LEFT JOIN pt ON pt.logical_date = d.logical_date AND pt.task_id = s.task_id "
    "WHERE NOT coalesce(pt.done, false)) "
    "SELECT logical_date, arg_min(task_id, step) AS next_task, CAST(arg_min(attempts, step) AS BIGINT) AS attempts, "
    "arg_min(last_state, step) AS last_state FROM todo GROUP BY logical_date"
)
