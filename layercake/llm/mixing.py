"""Mixing sources to target weights, spread evenly over output shards.

Each source is cut into blocks of documents, by a hash of the document id. Its target in words
becomes a quota of blocks: every block as often as the target holds the whole source, and once
more the first blocks up to the rest. A splitting tree deals the quotas to the output shards:
each node halves its shards and draws how many blocks of each source go left from a multivariate
hypergeometric distribution, so every shard gets a random but exact share and all shares add up
to the quotas. Shards take disjoint stretches of each source's blocks in permuted order, and
their documents are shuffled inside the shard.

The driver holds a few numbers for each source and shard; documents only learn their shards from
a broadcast table and are moved once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layercake.sources.storage import fresh_folder, write_table

#: Weights of the sources in order of their names (no name last), repeated as often as needed.
WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
BLOCK_WORDS = 100_000

_STRETCHES = pa.list_(pa.struct([("first", pa.float64()), ("last", pa.float64())]))


def word_count(text: Column) -> Column:
    """Words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: list[int], weights: list[float], most: float = MOST_REPEATS) -> list[float]:
    """Words to take from each source: all sizes shared by weight, none above ``most`` times its size.

    What a source can't take is shared by the others, again by weight.
    """
    result = [0.0] * len(sizes)
    open_, left = [i for i, n in enumerate(sizes) if n > 0 and weights[i] > 0], float(sum(sizes))
    while open_:
        per_weight = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if per_weight * weights[i] > most * sizes[i]]
        for i in full or open_:
            result[i] = float(most * sizes[i]) if full else per_weight * weights[i]
            left -= result[i]
        open_ = [i for i in open_ if i not in full] if full else []
    return result


def split_quotas(quotas: np.ndarray, shards: int, seed: int, first: int = 0) -> np.ndarray:
    """Blocks of each source (columns) for each shard (rows); columns add up to the quotas."""
    if shards == 1:
        return quotas[None]
    left = shards // 2
    node = np.random.default_rng([seed, first, shards])
    share = node.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate([split_quotas(share, left, seed, first), split_quotas(quotas - share, shards - left, seed, first + left)])


def _stride(n: int, seed: int) -> int:
    """A step that visits all of n places before it returns."""
    step = int(np.random.default_rng([seed, n]).integers(1, n + 1))
    while math.gcd(step, n) != 1:
        step += 1
    return step


def _fitting(sizes: list[int], gap: float) -> np.ndarray:
    """Which documents to take for ``gap`` words: in order all that still fit, and one more if that comes nearer."""
    taken = np.zeros(len(sizes), bool)
    for i, size in enumerate(sizes):
        if size <= gap:
            taken[i] = True
            gap -= size
    # What was passed over is longer than the gap that is left.
    missed = np.where(taken, np.inf, np.array(sizes, float) - gap)
    if len(missed) and missed.min() < gap:
        taken[missed.argmin()] = True
    return taken


def _last_documents(rows: pa.Table) -> pa.Table:
    """Of the block in which a source's rest ends: the stretches of draws whose documents are taken."""
    rows = rows.group_by("draw").aggregate([("size", "sum"), ("at", "min"), ("gap", "min")]).sort_by("draw")
    draw = rows["draw"].to_numpy()
    taken = _fitting(rows["size_sum"].to_pylist(), rows["gap_min"][0].as_py())
    edges = np.flatnonzero(np.diff(np.concatenate([[False], taken, [False]])))
    stretches = [{"first": draw[a], "last": draw[b - 1]} for a, b in zip(edges[::2], edges[1::2], strict=True)]
    return pa.table({"at": rows["at_min"][:1], "taken": pa.array([stretches], _STRETCHES)})


def place_documents(
    documents: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    most: float = MOST_REPEATS,
    shards: int = 64,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> DataFrame:
    """``documents`` with size, source_size, target and shards in place of any columns so named.

    ``shards`` lists the output shard of every copy the mix takes; it is empty for documents left out.
    size is in words, target is what the mix takes from the document's source. The same rows and seed give
    the same mix. Null sources are one source; wordless documents are taken with their block.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11) / F.lit(float(1 << 53))
    docs = documents.drop("size", "source_size", "target", "shards").withColumns({"size": word_count(F.col(text_col)), "_draw": draw})

    # Texts are read twice: for this narrow table, and for the result.
    sized = write_table(docs.select(F.col(source_col).alias("_source"), "_draw", "size"), fresh_folder(documents.sparkSession, "document_sizes"))
    totals = [(name, size) for name, size in sized.groupBy("_source").agg(F.sum("size")).collect()]
    totals.sort(key=lambda s: (s[0] is None, s[0] or ""))
    sizes = [size for _, size in totals]
    goal = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], most)
    blocks = [max(1, math.ceil(n / block_words)) for n in sizes]
    whole = [int(g // n) if n else 0 for g, n in zip(goal, sizes, strict=True)]
    rest = [g - w * n for g, w, n in zip(goal, whole, sizes, strict=True)]
    if not totals:
        return docs.withColumns({"source_size": F.col("size"), "target": F.lit(0.0), "shards": F.array().cast("array<int>")}).drop("_draw")

    spark = documents.sparkSession
    facts = spark.createDataFrame(
        [(name, i, *f) for i, (name, *f) in enumerate(zip([t[0] for t in totals], sizes, goal, blocks, whole, rest, strict=True))],
        f"_source {dict(documents.dtypes)[source_col]}, _at int, source_size long, target double, _blocks int, _whole int, _rest double",
    )
    block = F.floor(F.col("_draw") * F.col("_blocks")).cast("int")
    known = sized.withColumnRenamed("_source", "_name").join(F.broadcast(facts), F.col("_name").eqNullSafe(F.col("_source"))).withColumn("_block", block)
    docs = docs.join(F.broadcast(facts), F.col(source_col).eqNullSafe(F.col("_source"))).withColumn("_block", block)

    sums = known.groupBy("_at", "_block", "_rest").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("_at").orderBy("_block")) - F.col("words")
    last = sums.withColumn("before", before).where("before <= _rest and _rest < before + words")
    last = spark.createDataFrame(last.select("_at", "_block", (F.col("_rest") - F.col("before")).alias("gap")).collect(), "_at int, _last int, gap double")
    inside = known.where("size > 0").join(F.broadcast(last), "_at").where("_block = _last")
    ends = inside.select(F.col("_at").alias("at"), F.col("_draw").alias("draw"), "size", "gap").groupBy("at").applyInArrow(_last_documents, "at int, taken array<struct<first:double,last:double>>")
    ends = spark.createDataFrame(ends.collect(), "_at int, _taken array<struct<first:double,last:double>>")

    last_block = {row["_at"]: row["_last"] for row in last.collect()}
    quotas = np.array([w * n + last_block.get(i, -1) + 1 for i, (w, n) in enumerate(zip(whole, blocks, strict=True))], np.int64)
    stretches = np.cumsum(split_quotas(quotas, shards, seed), axis=0)
    strides = [_stride(max(1, int(q)), seed) for q in quotas]

    @F.arrow_udf("array<int>")
    def shards_of(at: pa.Array, block: pa.Array, copies: pa.Array) -> pa.Array:
        found = []
        for i, b, n in zip(at.to_pylist(), block.to_pylist(), copies.to_pylist(), strict=True):
            places = (np.arange(n) * blocks[i] + b) * strides[i] % max(1, quotas[i])
            found.append(np.searchsorted(stretches[:, i], places, side="right").astype(np.int32))
        return pa.array(found, pa.list_(pa.int32()))

    # Blocks before the last one are taken whole, of the last one the documents that fit.
    docs = docs.join(F.broadcast(last.drop("gap")), "_at", "left").join(F.broadcast(ends), "_at", "left")
    fits = F.exists("_taken", lambda s: F.col("_draw").between(s["first"], s["last"]))
    again = (F.col("_block") < F.col("_last")) | ((F.col("_block") == F.col("_last")) & fits)
    copies = F.col("_whole") + F.coalesce(again.cast("int"), F.lit(0))
    placed = docs.withColumn("shards", shards_of("_at", "_block", copies))
    return placed.select(*[c for c in documents.columns if c not in ("size", "source_size", "target", "shards")], "size", "source_size", "target", "shards")


def mix_documents(documents: DataFrame, *, id_col: str = "doc_id", shards: int = 64, seed: int = 0, **options) -> DataFrame:
    """The mix itself: one row for every copy taken, with its ``shard``, shuffled inside each shard."""
    placed = place_documents(documents, id_col=id_col, shards=shards, seed=seed, **options)
    kept = [c for c in documents.columns if c in placed.columns and c != "shard"]
    copies = placed.select(*kept, F.posexplode("shards").alias("_copy", "shard"))
    return copies.repartition(shards, "shard").sortWithinPartitions("shard", F.xxhash64(F.lit(seed), F.col(id_col), "_copy")).drop("_copy")


def mixed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix of all documents takes from each document, repeats counted."""
    placed = place_documents(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source"))
    return placed.select("doc_id", "size", "source_size", "target", (F.size("shards") * F.col("size")).alias("taken"))
