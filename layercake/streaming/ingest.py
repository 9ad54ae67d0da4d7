"""Landing stream -> bronze, with intake monitoring counts.

Landed files are read as a file stream with a declared schema. Each micro-batch
keeps one row per arrival id that no earlier batch landed (replays of a line carry
its landing time, so only the bronze partitions of the batch's landing days are
consulted), turns missing-value tokens into null, and overwrites its own
``batch_id`` partition of bronze. A batch replayed after a failure therefore
rewrites the same rows instead of adding them twice, and the stream's checkpoint
records which files each batch took, so nothing is lost either. Per-batch counts by
landing hour and by sign-up day are kept the same way and summed on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.operators.cleaning import fence, land_bronze, with_clean_email, with_parsed_dates
from layercake.sources.storage import table_if_any
from layercake.sources.tables import RAW_USERS_SCHEMA

LATE_AFTER_DAYS = 7
#: A landing day with more rows in a batch is written by several tasks.
ROWS_PER_FILE = 250_000


def read_landing(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Landed Parquet files as a stream, oldest first, ``files_per_batch`` per batch."""
    return (
        spark.readStream.schema(RAW_USERS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .parquet(landing_dir)
    )


def _write_batch(df: DataFrame, path: str, partition_by: tuple[str, ...] = ("batch_id",)) -> None:
    """Write one micro-batch's rows, replacing only the partitions this batch produces."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def fresh_rows(rows: DataFrame, earlier: DataFrame | None, largest: int) -> DataFrame:
    """One row per arrival id that isn't among ``earlier``, with each landing day's rows in few tasks.

    ``largest`` is the most rows that one landing day has.

    Copies of a row have its landing day, so they meet where the day is written: the rows are shuffled
    once, and a day becomes a few files however many tasks there are.
    """
    if earlier is not None:
        rows = rows.join(earlier.select("row_id"), "row_id", "left_anti")
    part = F.pmod(F.hash("row_id"), F.lit(-(-largest // ROWS_PER_FILE) or 1))
    dealt = rows.withColumn("_part", part).repartition("landing_day", "_part")
    return dealt.dropDuplicates(["landing_day", "_part", "row_id"]).drop("_part")


class IngestSink:
    """foreachBatch sink writing bronze and monitoring deltas under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def hours(self) -> str:
        return f"{self.root}/landing_hours"

    @property
    def signup_days(self) -> str:
        return f"{self.root}/signup_days"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = land_bronze(batch, dedupe=False).withColumn("landing_day", F.to_date("landed_at"))
        # Every action on a batch reads its files anew, so one gives the days in it and their sizes.
        days = {r.landing_day: r["count"] for r in rows.groupBy("landing_day").count().collect()}
        earlier = table_if_any(spark, self.bronze)
        if earlier is not None:
            earlier = earlier.where((F.col("batch_id") < F.lit(batch_id)) & F.col("landing_day").isin(list(days)))
            # Most batches bring days of their own, and then no row can be a replay of an earlier batch's.
            earlier = None if earlier.isEmpty() else earlier
        # Partitioned by landing day first, so a later batch's replay check reads only
        # the folders of its own landing days.
        new = fresh_rows(rows, earlier, max(days.values(), default=0))
        _write_batch(new.withColumn("batch_id", F.lit(batch_id)), self.bronze, ("landing_day", "batch_id"))
        bronze = table_if_any(spark, self.bronze)
        if bronze is not None:
            fresh = bronze.where(F.col("batch_id") == batch_id)
            _write_batch(self._hour_deltas(fresh), self.hours)
            _write_batch(self._signup_day_deltas(fresh), self.signup_days)

    @staticmethod
    def _hour_deltas(fresh: DataFrame) -> DataFrame:
        # Step by step: as one expression, each step would repeat those before it.
        cleaned = with_clean_email(fresh.select("landed_at", "email", "batch_id"))
        return cleaned.groupBy(F.date_trunc("hour", "landed_at").cast("timestamp_ntz").alias("landing_hour"), "batch_id").agg(
            F.count(F.lit(1)).alias("lines"), F.count("email").alias("valid_email_lines")
        )

    @staticmethod
    def _signup_day_deltas(fresh: DataFrame) -> DataFrame:
        # Many people sign up on a day, so lines are counted by what is written there, and each text is parsed once.
        texts = fresh.groupBy("landing_day", "signup_date", "batch_id").agg(F.count(F.lit(1)).alias("lines"))
        day = F.to_date("signup_date")
        late = F.datediff("landing_day", day) > LATE_AFTER_DAYS
        # Without the fence, the filter below would parse every line's date before they are counted.
        d = with_parsed_dates(fence(texts, "signup_date"), ["signup_date"]).select(day.alias("signup_day"), late.alias("late"), "batch_id", "lines")
        lines = {name: F.sum(F.when(which, F.col("lines")).otherwise(0)) for name, which in (("on_time", ~F.col("late")), ("late", F.col("late")))}
        return d.where(F.col("signup_day").isNotNull()).groupBy("signup_day", "batch_id").agg(*[n.alias(name) for name, n in lines.items()])


def run_ingest(spark: SparkSession, landing_dir: str, root: str, files_per_batch: int = 1) -> IngestSink:
    """Process every file landed so far (resuming from the checkpoint) and stop."""
    sink = IngestSink(root)
    q = (
        read_landing(spark, landing_dir, files_per_batch)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{sink.root}/_checkpoints/ingest")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return sink


def bronze_of_stream(spark: SparkSession, sink: IngestSink) -> DataFrame:
    return spark.read.parquet(sink.bronze).drop("batch_id", "landing_day")


def landing_hour_counts(spark: SparkSession, sink: IngestSink) -> DataFrame:
    d = spark.read.parquet(sink.hours)
    return d.groupBy("landing_hour").agg(
        F.sum("lines").cast("long").alias("lines"), F.sum("valid_email_lines").cast("long").alias("valid_email_lines")
    )


def signup_day_counts(spark: SparkSession, sink: IngestSink) -> DataFrame:
    d = spark.read.parquet(sink.signup_days)
    return d.groupBy("signup_day").agg(F.sum("on_time").cast("long").alias("on_time"), F.sum("late").cast("long").alias("late"))
