"""Landing stream -> quarantine table that takes rows back once their record is complete.

A row is set aside for good when its address isn't valid or an earlier row has the same address.
Only the earliest row of an address can change: it is listed as incomplete until other rows have
filled in name and birth date, and becomes merged when a row with a smaller row_id arrives. For each
address the stream therefore keeps its earliest row and what is known by now, in a table to which each
batch adds the addresses it touches. Rows that are settled are appended; the open ones are a small
table of their own, rewritten with every batch from the one before it. A batch repeated after a failure
writes the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.operators.cleaning import clean_columns, land_bronze
from layercake.sources.storage import table_if_any, write_table
from layercake.streaming.ingest import _write_batch, read_landing


def heads_of(rows: DataFrame) -> DataFrame:
    """Per address: its earliest row, and whether any of its rows has a name and a birth date."""
    day = F.min_by("landing_day", "row_id").alias("landing_day")
    known = [F.max(c).alias(c) for c in ("named", "dated")]
    return rows.where(F.col("email").isNotNull()).groupBy("email").agg(F.min("row_id").alias("row_id"), day, *known)


def merge_heads(new: DataFrame, earlier: DataFrame) -> DataFrame:
    """A batch's heads with what earlier batches know; ``replaced`` is an earliest row that now comes second."""
    known = heads_of(earlier.join(new.select("email"), "email", "left_semi"))
    joined = new.join(known.select("email", *[F.col(c).alias(f"_{c}") for c in known.columns[1:]]), "email", "left")
    stays, replaced = F.col("_row_id") <= F.col("row_id"), F.col("row_id") < F.col("_row_id")
    return joined.select(
        "email",
        *[F.when(stays, F.col(f"_{c}")).otherwise(F.col(c)).alias(c) for c in ("row_id", "landing_day")],
        *[F.greatest(c, f"_{c}").alias(c) for c in ("named", "dated")],
        F.when(replaced, F.struct(F.col("_row_id").alias("row_id"), F.col("_landing_day").alias("landing_day"))).alias("replaced"),
    )


class QuarantineSink:
    """foreachBatch sink for (row_id, email, landing_day, named, dated): the quarantine as of each batch, under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _open(self, batch_id: int) -> str:
        # The table that a batch reads is never the one it writes.
        return f"{self.root}/open/{batch_id % 2}"

    def _last(self, spark: SparkSession, before: int | None = None) -> int | None:
        done = table_if_any(spark, f"{self.root}/batches")
        if done is None:
            return None
        return (done if before is None else done.where(F.col("batch_id") < before)).agg(F.max("batch_id")).first()[0]

    def _merged_heads(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Add the batch's addresses to the table of heads and return them as they stand now."""
        spark, path = rows.sparkSession, f"{self.root}/heads"
        new, earlier = heads_of(rows), table_if_any(spark, path)
        if earlier is None:
            new = new.withColumn("replaced", F.lit(None).cast("struct<row_id: long, landing_day: long>"))
        else:
            new = merge_heads(new, earlier.where(F.col("batch_id") < batch_id))
        _write_batch(new.withColumn("batch_id", F.lit(batch_id)), path)
        heads = table_if_any(spark, path)
        return new.limit(0) if heads is None else heads.where(F.col("batch_id") == batch_id)

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        rows = rows.persist()
        try:
            heads = self._merged_heads(rows, batch_id)
            # Rows meet the heads on row_id, which is unique, rather than on an address that many may share.
            settled = rows.select("row_id", "email", "landing_day").join(heads.select("row_id"), "row_id", "left_anti")
            listed = table_if_any(spark, f"{self.root}/settled")
            if listed is not None:
                # A replayed copy has the landing day of its original.
                first, last = rows.agg(F.min("landing_day"), F.max("landing_day")).first()
                earlier = listed.where((F.col("batch_id") < batch_id) & F.col("landing_day").between(first, last))
                settled = settled.join(earlier.select("row_id"), "row_id", "left_anti")
            replaced = heads.where(F.col("replaced").isNotNull()).select("replaced.row_id", "email", "replaced.landing_day")
            reason = F.when(F.col("email").isNull(), "invalid_email").otherwise("merged")
            settled = settled.unionByName(replaced).dropDuplicates(["row_id"]).withColumn("reason", reason)
            _write_batch(settled.withColumn("batch_id", F.lit(batch_id)), f"{self.root}/settled")

            now = heads.where(~(F.col("named") & F.col("dated"))).select("row_id", "email")
            before = self._last(spark, batch_id)
            if before is not None:
                now = now.unionByName(spark.read.parquet(self._open(before)).join(heads.select("email"), "email", "left_anti"))
            write_table(now, self._open(batch_id))
            _write_batch(spark.createDataFrame([(batch_id, True)], "batch_id INT, done BOOLEAN"), f"{self.root}/batches")
        finally:
            rows.unpersist()

    def table(self, spark: SparkSession) -> DataFrame:
        """The quarantine as of the last batch: (row_id, email, reason)."""
        last = self._last(spark)
        if last is None:
            return spark.createDataFrame([], "row_id LONG, email STRING, reason STRING")
        settled = spark.read.parquet(f"{self.root}/settled").where(F.col("batch_id") <= last).select("row_id", "email", "reason")
        still_open = spark.read.parquet(self._open(last)).select("row_id", "email", F.lit("incomplete").alias("reason"))
        return settled.unionByName(still_open)


def run_quarantine(spark: SparkSession, landing_dir: str, root: str, files_per_batch: int = 1) -> QuarantineSink:
    """Bring the quarantine up to date with every file landed so far (resuming from the checkpoint)."""
    sink = QuarantineSink(root)
    cleaned = clean_columns(land_bronze(read_landing(spark, landing_dir, files_per_batch), dedupe=False))
    known = [F.col("name").isNotNull().alias("named"), F.col("date_of_birth").isNotNull().alias("dated")]
    day = F.unix_date(F.to_date("landed_at")).cast("long").alias("landing_day")
    query = (
        cleaned.select("row_id", "email", day, *known)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{sink.root}/_checkpoints/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sink
