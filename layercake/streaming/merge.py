"""Landing stream -> per-e-mail merge state -> silver and gold.

Each batch is merged by itself first: per e-mail, the earliest row's line columns and, per
value column, the (row_id, value) pair with the smallest row_id among non-null values. These
partial states are appended to a state table, each batch in its own ``batch_id`` partition,
which is overwritten if the batch is replayed. An e-mail's state is the minimum of its partial
states. So a row arriving in a later batch with a smaller row_id still wins, and merging a row
twice changes nothing.

Gold is the sum of deltas: a batch adds 1 to the cell of each record it touches, and where the
e-mail was known before, takes 1 from the cell its record was in. So a record whose status or
birth date is filled later moves between cells. Only the state of the batch's own e-mails is
looked up for this.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.functions.dates import age_band_index, age_years
from layercake.operators.cleaning import clean_columns, land_bronze
from layercake.operators.dedup import LINE_COLUMNS, VALUE_COLUMNS
from layercake.operators.ordering import signup_order, with_position
from layercake.operators.report import REPORT_STATUSES, bands
from layercake.sources.storage import table_if_any
from layercake.streaming.ingest import _write_batch, read_landing

SILVER_COLUMNS = (
    "position",
    "row_id",
    "file_id",
    "line_no",
    "landed_at",
    "name",
    "email",
    "date_of_birth",
    "signup_date",
    "subscription_status",
    "age",
)


def merge_state(cleaned: DataFrame) -> DataFrame:
    """Merge state per e-mail of the given rows."""
    first = F.min(F.struct(*[F.col(c) for c in LINE_COLUMNS])).alias("_first")
    vals = [
        F.min(F.when(F.col(c).isNotNull(), F.struct(F.col("row_id").alias("rid"), F.col(c).alias("v")))).alias(f"_{c}")
        for c in VALUE_COLUMNS
    ]
    return cleaned.where(F.col("email").isNotNull()).groupBy("email").agg(first, *vals)


def records_of(state: DataFrame) -> DataFrame:
    return state.select(
        *[F.col(f"_first.{c}").alias(c) for c in LINE_COLUMNS],
        "email",
        *[F.col(f"_{c}.v").alias(c) for c in VALUE_COLUMNS],
    )


STATE_COLUMNS = ("_first", *[f"_{c}" for c in VALUE_COLUMNS])
#: What decides the cell of gold that a record is counted in.
CELL_COLUMNS = ("name", "date_of_birth", "subscription_status")


def _cell(as_of, prefix: str) -> F.Column:
    """The (band_index, status) in which a state is counted, or null; its columns start with ``prefix``."""
    name, birth, status = (F.col(f"{prefix}{c}") for c in CELL_COLUMNS)
    band = age_band_index(age_years(birth.getField("v"), as_of))
    counted = name.isNotNull() & band.isNotNull() & status.getField("v").isin(*REPORT_STATUSES)
    return F.when(counted, F.struct(band.alias("band_index"), status.getField("v").alias("status")))


def cell_deltas(new: DataFrame, earlier: DataFrame | None, as_of) -> DataFrame:
    """(band_index, status, delta): how a batch's partial states change gold, given those of earlier batches."""
    # Of the name only its presence counts.
    narrow = {"name": F.col("_name.rid"), **{c: F.col(f"_{c}") for c in CELL_COLUMNS[1:]}}
    added = new.select("email", *[c.alias(f"n_{k}") for k, c in narrow.items()])
    changes = added.select(_cell(as_of, "n_").alias("cell"), F.lit(1).alias("delta"))
    if earlier is not None:
        # For e-mails known before: the cell they are in now, less the one above and the one they were in.
        known = earlier.select("email", *[c.alias(f"o_{k}") for k, c in narrow.items()]).join(added, "email")
        known = known.groupBy("email").agg(*[F.min(f"{p}_{c}").alias(f"{p}_{c}") for p in "on" for c in CELL_COLUMNS])
        known = known.withColumns({f"m_{c}": F.least(f"o_{c}", f"n_{c}") for c in CELL_COLUMNS})
        moves = [F.struct(_cell(as_of, f"{p}_").alias("cell"), F.lit(d).alias("delta")) for p, d in (("m", 1), ("n", -1), ("o", -1))]
        changes = changes.unionByName(known.select(F.inline(F.array(*moves))))
    counts = changes.where(F.col("cell").isNotNull()).groupBy("cell.band_index", "cell.status")
    return counts.agg(F.sum("delta").cast("long").alias("delta"))


class MergeSink:
    """foreachBatch sink for cleaned rows: merge state and gold deltas under ``root``."""

    def __init__(self, root: str, as_of):
        self.root = root.rstrip("/")
        self.as_of = as_of

    @property
    def state(self) -> str:
        return f"{self.root}/state"

    @property
    def deltas(self) -> str:
        return f"{self.root}/gold_deltas"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    def __call__(self, cleaned: DataFrame, batch_id: int) -> None:
        spark = cleaned.sparkSession
        _write_batch(merge_state(cleaned).withColumn("batch_id", F.lit(batch_id)), self.state)
        state = table_if_any(spark, self.state)
        if state is not None:
            earlier = state.where(F.col("batch_id") < batch_id) if batch_id else None
            deltas = cell_deltas(state.where(F.col("batch_id") == batch_id), earlier, self.as_of)
            _write_batch(deltas.withColumn("batch_id", F.lit(batch_id)), self.deltas)
        gold_from_deltas(spark, self).coalesce(1).write.mode("overwrite").parquet(self.gold)


def gold_from_deltas(spark: SparkSession, sink: MergeSink) -> DataFrame:
    """Gold (11 bands, active, inactive, total) as the sum of all batch deltas."""
    d = table_if_any(spark, sink.deltas)
    if d is None:  # no row so far has a valid address
        d = spark.createDataFrame([], "band_index INT, status STRING, delta LONG")
    per_band = d.groupBy("band_index").agg(
        *[F.sum(F.when(F.col("status") == F.lit(s), F.col("delta")).otherwise(F.lit(0))).alias(s) for s in REPORT_STATUSES]
    )
    out = bands(spark).join(F.broadcast(per_band), "band_index", "left").orderBy("band_index")
    out = out.select("age_group", *[F.coalesce(F.col(s), F.lit(0)).cast("long").alias(s) for s in REPORT_STATUSES])
    return out.withColumn("total", (F.col("active") + F.col("inactive")).cast("long"))


def run_merge(spark: SparkSession, landing_dir: str, root: str, as_of, files_per_batch: int = 1) -> MergeSink:
    """Merge every file landed so far into the state (resuming from the checkpoint)."""
    sink = MergeSink(root, as_of)
    cleaned = clean_columns(land_bronze(read_landing(spark, landing_dir, files_per_batch), dedupe=False))
    q = (
        cleaned.writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{sink.root}/_checkpoints/merge")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return sink


def current_records(spark: SparkSession, sink: MergeSink) -> DataFrame:
    """One record per e-mail, merged from the partial states of all batches."""
    state = spark.read.parquet(sink.state)
    return records_of(state.groupBy("email").agg(*[F.min(c).alias(c) for c in STATE_COLUMNS]))


def silver_of_stream(spark: SparkSession, sink: MergeSink) -> DataFrame:
    """Silver from the current records: complete ones, with age and position."""
    rec = current_records(spark, sink).where(F.col("name").isNotNull() & F.col("date_of_birth").isNotNull())
    rec = rec.withColumn("age", age_years(F.col("date_of_birth"), sink.as_of))
    return with_position(rec, signup_order()).select(*SILVER_COLUMNS)
