"""Exact Jaccard self-join of documents on word shingles, by PartEnum signatures.

Two sets whose Jaccard similarity reaches a threshold t differ in few elements: at most
k = (1 - t) / (1 + t) * (size + size). PartEnum turns that into shared signatures. The
shingle domain is split by a hash into groups of two or three parts. With more than k / 2
groups, some group holds at most one difference, so all of its parts but one are equal in
both sets. Every set therefore emits, for every group, one signature for each subset that
leaves one part out, and two similar sets share at least one of them. Sets meet only within a band of
sizes, because similar sets have similar sizes and the number of groups follows the size.

Sharing a signature makes a candidate. Candidates are compared in two rounds, so that a
large group of copies never becomes all of its pairs:

1. every set is compared with the smallest one of each signature it shares;
2. signatures whose sets are still in several components are searched for further links
   between these components. A parity sketch of 512 bits, whose differing bits never
   outnumber the differing elements, rejects nearly all unlinked pairs at a few
   nanoseconds each inside the task; only the others leave it to be compared in full.

Both rounds end with the exact similarity of the two sets. Equal sets are one node of the
graph, so exact copies cost one row each.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layercake.llm.words import SPACED, giving_back, hashed_words, map_texts, mix, text_blocks
from layercake.operators.graph import component_labels
from layercake.sources.storage import checkpoint, fresh_folder, scratch_folder, write_table

SKETCH_BITS = 512
#: From this size on, parts of sets are long enough to be signatures one by one.
LONG_SET = 600
#: A table of (id, node) rows up to this long is sent to every task (16 MB); a longer one is shuffled.
BROADCAST_ROWS = 1_000_000
#: Sets of one signature are compared in blocks of this many, which different tasks can take.
BLOCK_SETS = 4096

#: So many signatures are sorted at once where they are made, and where they meet.
CHUNK = 300_000
MET_AT_ONCE = 100_000

_SEED = 0x632BE59BD9B4E019
_MASK = (1 << 64) - 1


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct hashes of the shingles of a text; a shorter text is one shingle."""
    if not len(words):
        return words
    n = max(1, len(words) - length + 1)
    total = np.full(n, len(words) if len(words) < length else 0, np.uint64)
    for i in range(min(length, len(words))):
        total = mix(total + words[i : i + n] + np.uint64(1))
    total.sort()
    return total[np.concatenate([[True], total[1:] != total[:-1]])]


def most_differences(size: float, other: float, threshold: float) -> int:
    """In how many elements two similar sets of these sizes can differ."""
    return math.floor((1 - threshold) / (1 + threshold) * (size + other) + 1e-9)


@lru_cache(maxsize=None)
def split_of(band: int, threshold: float) -> tuple[int, int, int, int]:
    """(largest set, groups, parts of each, groups that may have an empty subset) for a band of sizes.

    There are as many spare groups as the smallest sets of the band need.
    """
    ratio = band_ratio(threshold)
    largest, smallest = math.floor(ratio ** (band + 1)), ratio**band * threshold
    parts = 3 if largest < LONG_SET else 2
    most = most_differences(largest, largest, threshold)
    used = most_differences(smallest, smallest / threshold, threshold) // 2 + 1
    spare = 0
    while True:
        groups = most // 2 + 1 + spare
        empty = (used + spare) * parts * math.exp(-smallest / groups * (parts - 1) / parts)
        if empty <= max(0.1, 0.8 * spare) or spare > most:
            return largest, groups, parts, spare
        spare += 1


def band_ratio(threshold: float) -> float:
    """By how much the sizes of one band differ: wide bands for similar sets, which differ in few elements."""
    return 1.5 if threshold >= 0.85 else 1.25


def signatures(shingles: np.ndarray, threshold: float) -> np.ndarray:
    """The signatures of one set of distinct 64-bit shingle hashes.

    A band's sets share one split of the domain, but a smaller set can differ from a similar one in
    fewer elements, so it needs only the first groups. Long sets are told apart by single parts of
    groups of two, which makes fewer signatures.

    An empty subset is no signature: everything would share it. A set with too many of those for the
    guarantee to hold splits the domain again by another hash, until a split is good. A partner
    passes through the same splits, so the two still meet. Sets so small that only equal ones are
    similar have no signatures.
    """
    n = len(shingles)
    if not n or not most_differences(n, n / threshold, threshold):
        return np.zeros(0, np.uint64)
    step = math.log(band_ratio(threshold))
    bands = {math.floor(math.log(size) / step + 1e-9) for size in (n, n / threshold)}
    found = []
    for band in bands:
        largest, groups, parts, spare = split_of(band, threshold)
        used = min(groups, most_differences(n, min(n / threshold, largest), threshold) // 2 + 1 + spare)
        attempt, bad = 0, groups
        while bad > spare:
            attempt += 1
            key = np.uint64((band * 65536 + attempt) * _SEED & _MASK)
            mixed = np.sort(mix(shingles ^ key))
            # The part follows the hash's order, so the parts of a sorted set are its slices.
            part = ((mixed >> np.uint64(32)) * np.uint64(parts * groups) >> np.uint64(32)).astype(np.int64)
            first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            sums = np.zeros(parts * groups, np.uint64)
            sums[part[first]] = np.add.reduceat(mixed, first)
            own = sums.reshape(groups, parts)[:used].T
            # All parts of a group but one.
            subsets = own if parts == 2 else np.stack([own[0] + mix(own[1]), own[1] + mix(own[2]), own[2] + mix(own[0])])
            empty = subsets == 0
            which = np.arange(parts * used, dtype=np.uint64).reshape(used, parts).T + key
            found.append(mix(mix(which) ^ subsets)[~empty])
            bad = int(empty.any(axis=0).sum())
    return np.concatenate(found)


def parity_sketch(shingles: np.ndarray, bits: int = SKETCH_BITS) -> np.ndarray:
    """Bit i tells whether an odd number of elements falls into bucket i; ``bits`` is a power of two."""
    counts = np.bincount((shingles >> np.uint64(20)).astype(np.int64) % bits, minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def fine_sketch(shingles: np.ndarray, threshold: float) -> np.ndarray:
    """A sketch with eight bits or more for each element in which a similar set can differ.

    It tells sets apart that differ in a sixth more elements than the threshold allows. A set
    of twice the size has at most twice the bits; its sketch folds to the shorter one.
    """
    most = most_differences(len(shingles), len(shingles), threshold)
    return parity_sketch(shingles, max(SKETCH_BITS, 1 << (8 * most).bit_length()))


def _sets(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[object, np.ndarray]]:
    for block in text_blocks(batches):
        words, rows = hashed_words(block.column("text"), SPACED)
        for i, doc in enumerate(block.column("doc_id").to_pylist()):
            yield doc, shingle_set(words[rows[i] : rows[i + 1]], length)


def _node(shingles: np.ndarray) -> int | None:
    """One number for a set; null for the empty one."""
    return int(mix(shingles.sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0]) if len(shingles) else None


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema)


_DESCRIBED = pa.schema(
    [("doc_id", pa.int64()), ("number", pa.int64()), ("n_shingles", pa.int64()), ("node", pa.int64()), ("sketch", pa.list_(pa.int64())), ("slot", pa.int32()), ("signatures", pa.binary())]
)


def _described(docs: DataFrame, length: int, threshold: float, slots: int) -> DataFrame:
    """Two kinds of rows: the documents, and their signatures.

    A document has doc_id, its row number, n_shingles, node and sketch. Signatures are dealt into slots and
    packed, up to 65,536 documents together: 48 bits of the signature and 16 for the document, counted from
    ``number``. Signatures that agree in 48 bits by chance only add a candidate.
    """

    def describe(batches):
        start = number = TaskContext.get().partitionId() << 33
        seen, held, rows, size = set(), [], [], 0

        def packed():
            every = np.concatenate(held)
            slot = ((every >> np.uint64(40)) * np.uint64(slots) >> np.uint64(24)).astype(np.int32)
            every = every[np.argsort(slot, kind="stable")]
            own, first = np.unique(np.sort(slot), return_index=True)
            parts = [x.tobytes() for x in np.split(every, first[1:])]
            blank = [None] * len(own)
            return pa.record_batch([pa.array(c, f.type) for c, f in zip([blank, [start] * len(own), blank, blank, blank, own, parts], _DESCRIBED, strict=True)], _DESCRIBED)

        for doc, shingles in _sets(batches, length):
            node = _node(shingles)
            # Of the exact copies that a task meets, one is enough to meet other sets.
            if doc is not None and node not in seen:
                seen.add(node)
                held.append((signatures(shingles, threshold) & np.uint64(_MASK - 65535)) | np.uint64(number - start))
                size += len(held[-1])
            rows.append((doc, number, len(shingles), node, parity_sketch(shingles), None, None))
            number += 1
            if len(rows) >= 2000:
                yield _batch(rows, _DESCRIBED)
                rows = []
            if number - start == 65536 or size > CHUNK:
                # A long stretch of copies and short texts has no signatures.
                if size:
                    yield packed()
                start, held, size = number, [], 0
        if rows:
            yield _batch(rows, _DESCRIBED)
        if size:
            yield packed()

    return map_texts(docs, describe, "doc_id long, number long, n_shingles long, node long, sketch array<long>, slot int, signatures binary")


def _shared_signatures(packed: DataFrame, partitions: int) -> DataFrame:
    """What documents share signatures, as three kinds of rows.

    number and lead: two documents that share one. sig and number: the documents of a signature that has
    three or more. sig, documents and which: for each of these, how many it has and a hash of them. A task
    holds each signature of its slots once, however many documents share it.
    """

    def chunks(batches):
        held, size = [], 0
        for batch in batches:
            for start, part in zip(batch.column("number").to_pylist(), batch.column("signatures").to_pylist(), strict=True):
                every = np.frombuffer(part, np.uint64)
                held.append((every >> np.uint64(16), (every & np.uint64(65535)).astype(np.int64) + start))
                size += len(every)
            if size > MET_AT_ONCE:
                yield [np.concatenate(x) for x in zip(*held, strict=True)]
                held, size = [], 0
        if held:
            yield [np.concatenate(x) for x in zip(*held, strict=True)]

    schema = pa.schema([(name, pa.int64()) for name in ("sig", "number", "lead", "documents", "which")])

    def rows(**columns):
        size = len(next(iter(columns.values())))
        return pa.record_batch([pa.array(columns[f.name].view(np.int64)) if f.name in columns else pa.nulls(size, f.type) for f in schema], schema)

    def search(batches):
        known, which = np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        first, second, documents = (np.zeros(0, np.int64) for _ in range(3))
        for sig, number in chunks(batches):
            new, place = np.unique(sig, return_index=True)
            fresh = ~np.isin(new, known, assume_unique=True)
            new, holder = new[fresh], number[place[fresh]]
            place = np.searchsorted(known, new)
            known, first, second = np.insert(known, place, new), np.insert(first, place, holder), np.insert(second, place, holder)
            documents, which = np.insert(documents, place, 1), np.insert(which, place, mix(holder.view(np.uint64)))
            at = np.searchsorted(known, sig)
            again = first[at] != number
            at, number = at[again], number[again]
            pairs = np.unique(np.stack([number, first[at]], axis=1), axis=0)
            yield rows(number=pairs[:, 0].copy(), lead=pairs[:, 1].copy())

            before = documents.copy()
            np.add.at(documents, at, 1)
            np.bitwise_xor.at(which, at, mix(number.view(np.uint64)))
            second[at[before[at] == 1]] = number[before[at] == 1]
            many = documents[at] > 2
            # The first documents of a signature are told when its third one comes.
            late = np.flatnonzero((documents > 2) & (before < 3))
            later = late[before[late] == 2]
            yield rows(sig=np.concatenate([known[at[many]], known[late], known[later]]), number=np.concatenate([number[many], first[late], second[later]]))
        shared = documents > 2
        yield rows(sig=known[shared], documents=documents[shared], which=which[shared])

    return packed.repartition(partitions, "slot").mapInArrow(giving_back(search), "sig long, number long, lead long, documents long, which long")


def _full_sets(docs: DataFrame, nodes: DataFrame, members: DataFrame, length: int, threshold: float) -> DataFrame:
    """(node, n_shingles, sketch, shingles) of the given nodes, made again from one document of each."""
    ids = checkpoint(members.join(nodes, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id")).select("doc_id"))
    small = ids.count() <= BROADCAST_ROWS
    schema = pa.schema([("node", pa.int64()), ("n_shingles", pa.int64()), ("sketch", pa.list_(pa.int64())), ("shingles", pa.list_(pa.int64()))])

    def build(batches):
        for block in text_blocks(batches):
            rows = [(_node(x), len(x), fine_sketch(x, threshold), x.view(np.int64)) for _, x in _sets([block], length) if len(x)]
            if rows:
                yield _batch(rows, schema)

    chosen = docs.join(F.broadcast(ids) if small else ids, "doc_id", "left_semi")
    return map_texts(chosen, build, "node long, n_shingles long, sketch array<long>, shingles array<long>")


def _linked(pairs: DataFrame, docs: DataFrame, members: DataFrame, length: int, percent: int) -> DataFrame:
    """Those (a, b) whose sets have a Jaccard similarity of percent / 100 or more.

    Sets are as long as their texts, so they travel only for pairs whose fine sketches leave it open.
    """
    pairs = checkpoint(pairs)
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    with scratch_folder(docs.sparkSession, "shingle_sets") as folder:
        sets = write_table(_full_sets(docs, nodes, members, length, percent / 100), folder)
        named = checkpoint(_possible(pairs, sets, percent / 100))
        small = named.count() <= BROADCAST_ROWS
        leads = named.select("a").distinct()
        if small:
            named, leads = F.broadcast(named), F.broadcast(leads)
        # Few sets lead many pairs, so it is the others that travel, once for each pair.
        right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("_b")).join(named, "b")
        left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("_a")).join(leads, "a", "left_semi")
        both = right.join(left, "a").withColumn("_shared", F.size(F.array_intersect("_a", "_b")))
        alike = 100 * F.col("_shared") >= percent * (F.size("_a") + F.size("_b") - F.col("_shared"))
        return checkpoint(both.where(alike).select("a", "b").distinct())


def _close(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs the sketches and sizes leave possible, as a matrix."""
    differ = np.zeros((len(a), len(b)), np.int64)
    for i in range(a.shape[1]):
        differ += np.bitwise_count(a[:, i, None] ^ b[None, :, i])
    total = size_a[:, None] + size_b[None, :]
    return np.maximum(differ, abs(size_a[:, None] - size_b[None, :])) <= (1 - threshold) / (1 + threshold) * total + 1e-9


def _possible(pairs: DataFrame, facts: DataFrame, threshold: float) -> DataFrame:
    """Those (a, b) that the sizes and sketches of both sets leave possible.

    Where one sketch is twice as long as the other, the exclusive or of its halves is compared.
    """
    for side in "ab":
        pairs = pairs.join(facts.select(F.col("node").alias(side), F.col("n_shingles").alias(f"_n{side}"), F.col("sketch").alias(f"_s{side}")), side)
    width = F.least(F.size("_sa"), F.size("_sb"))

    def fitted(sketch: str) -> Column:
        halves = F.slice(sketch, 1, width), F.slice(sketch, width + 1, width)
        return F.when(F.size(sketch) > width, F.zip_with(*halves, lambda x, y: x.bitwiseXOR(y))).otherwise(F.col(sketch))

    bits = F.zip_with(fitted("_sa"), fitted("_sb"), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differ = F.aggregate(bits, F.lit(0), lambda n, x: n + x)
    most = (1 - threshold) / (1 + threshold) * (F.col("_na") + F.col("_nb")) + 1e-9
    return pairs.where((F.abs(F.col("_na") - F.col("_nb")) <= most) & (differ <= most)).select("a", "b")


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each key as one table, from rows sorted by it; a group may reach over several batches."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held is not None else table
        group = table.column(key).to_numpy()
        starts = [0, *(np.flatnonzero(group[1:] != group[:-1]) + 1).tolist()]
        for start, end in itertools.pairwise(starts):
            yield table.slice(start, end - start)
        held = table.slice(starts[-1])
    if held is not None and len(held):
        yield held


def _cross_links(rows: DataFrame, threshold: float) -> DataFrame:
    """Possible links between different components among sets of one signature.

    ``rows``: sig, node, label, n_shingles, sketch, n_sets. The sets of a signature with more than
    BLOCK_SETS of them are dealt into blocks; each pair of blocks is a group of its own.
    """
    blocks = F.ceil(F.col("n_sets") / BLOCK_SETS).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    dealt = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    dealt = dealt.withColumn("group", F.xxhash64("sig", F.least("own", "other"), F.greatest("own", "other")))
    dealt = dealt.select("group", "node", "label", "n_shingles", "sketch").repartition("group").sortWithinPartitions("group")

    def links(group: pa.Table) -> np.ndarray:
        sketch = group.column("sketch").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(group), -1)
        node, label, size = (group.column(c).to_numpy() for c in ("node", "label", "n_shingles"))
        found = []
        for start in range(0, len(group), 128):
            part = slice(start, start + 128)
            near = _close(sketch[part], sketch, size[part], size, threshold)
            near &= (label[part, None] != label[None, :]) & (node[part, None] < node[None, :])
            i, j = np.nonzero(near)
            found.append(np.stack([node[part][i], node[j]], axis=1))
        return np.concatenate(found)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _whole_groups(batches, "group"):
            pairs = links(group)
            if len(pairs):
                yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return dealt.mapInArrow(giving_back(search), "a long, b long").distinct()


def similar_documents(
    documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, percent: int = 85
) -> DataFrame:
    """(doc_id, n_shingles, component_id) per row of ``documents``.

    ``percent`` can be 80 or more; for less similar sets the signatures would be too many.

    component_id is the smallest id reachable over links; two documents are linked when
    their sets of shingles have a Jaccard similarity of percent / 100 or more. Null and
    wordless texts have an empty set and are linked with nothing. Rows that repeat an id are
    documents of their own; rows with a null id are compared with none and keep a null component.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must be between 80 and 100")
    threshold = percent / 100
    spark = documents.sparkSession
    docs = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    # Tasks that hold signatures in memory get a quarter of what others do, in four slots each.
    partitions = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    with scratch_folder(spark, "shared_signatures") as shared_folder, scratch_folder(spark, "candidates") as candidate_folder:
        with scratch_folder(spark, "signatures") as folder:
            written = write_table(_described(docs, shingle_words, threshold, 4 * partitions), folder)
            described = write_table(written.where("slot is null").drop("slot", "signatures"), fresh_folder(spark, "described"))
            packed = written.where("slot is not null").select("slot", "number", "signatures")
            shared = write_table(_shared_signatures(packed, partitions), shared_folder)
        members = described.select("doc_id", "node").where("doc_id is not null and node is not null")
        holders = described.where("doc_id is not null").select("number", "node")

        stars = shared.where("lead is not null").select("number", "lead").distinct().join(holders, "number").withColumnRenamed("node", "b")
        stars = stars.join(holders.select(F.col("number").alias("lead"), F.col("node").alias("a")), "lead").where("a != b").select("a", "b").distinct()
        facts = checkpoint(described.where("node is not null").groupBy("node").agg(F.min("n_shingles").alias("n_shingles"), F.min("sketch").alias("sketch")))
        stars = _possible(stars, facts, threshold)
        links = _linked(stars, docs, members, shingle_words, percent)
        labels = component_labels(links)

        label = F.coalesce("label", "node").alias("label")
        named = holders.join(labels, "node", "left").select("number", "node", label)
        # Similar documents share many signatures; those with the same documents are searched once.
        # Of two documents the first round has compared the only pair.
        chosen = shared.where("documents is not null").groupBy("documents", "which").agg(F.min("sig").alias("sig"))
        labelled = shared.where("sig is not null and number is not null").select("sig", "number").join(chosen.select("sig"), "sig", "left_semi")
        labelled = write_table(labelled.join(named, "number").select("sig", "node", "label").distinct(), candidate_folder)
        open_ = labelled.groupBy("sig").agg(F.min("label").alias("_x"), F.max("label").alias("_y"), F.count(F.lit(1)).alias("n_sets"))
        open_ = open_.where("_x != _y and n_sets > 2")
        rows = labelled.join(open_.select("sig", "n_sets"), "sig").join(facts, "node")
        further = _linked(_cross_links(rows, threshold), docs, members, shingle_words, percent)
    labels = component_labels(links.unionByName(further))

    grouped = members.join(labels, "node", "left").select("doc_id", "node", label)
    least = grouped.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    named = grouped.select("node", "label").distinct().join(least, "label").select("node", "component_id")
    out = described.select("doc_id", "n_shingles", "node").join(named, "node", "left")
    return out.select(F.col("doc_id").alias(id_col), "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def near_duplicates(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, similarity 0.85 or more."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
