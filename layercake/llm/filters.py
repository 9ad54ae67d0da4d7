"""Steps that take documents and return documents: the operators' decisions carried out.

All of them return the columns they were given, whatever these are called, and accept empty
tables, null texts and repeated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake.llm.decontamination import benchmark_matches, is_contaminated
from layercake.llm.jaccard_join import BROADCAST_ROWS, similar_documents
from layercake.llm.language_id import UNDETERMINED, fit_languages, identify_language
from layercake.llm.mixing import mix_documents
from layercake.llm.secrets import scan_secrets
from layercake.sources.storage import checkpoint


def _set_aside(documents: DataFrame, *names: str) -> DataFrame:
    """The documents with their own columns of these names renamed, so that an operator's can be added."""
    return documents.withColumnsRenamed({c: f"_own_{c}" for c in names})


def _given_back(result: DataFrame, documents: DataFrame, *more: str) -> DataFrame:
    own = [F.col(f"_own_{c}" if f"_own_{c}" in result.columns else c).alias(c) for c in documents.columns]
    return result.select(*own, *more)


def keep_identified(documents: DataFrame, *, least_score: float = 0.1) -> DataFrame:
    """Without texts in no known language: null, without letters, or unlike every language learned.

    Learns from the documents that have a language; if none has, all texts are rejected.
    """
    model = fit_languages(documents)
    found = identify_language(_set_aside(documents, "lang_pred", "score"), model)
    return _given_back(found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least_score)), documents)


def keep_one_of_each_group(documents: DataFrame, **options) -> DataFrame:
    """Without near duplicates: of each group of similar documents, the one with the smallest id.

    Of rows that are the same in every column, one stays. Rows without an id are kept.
    """
    groups = checkpoint(similar_documents(documents.select("doc_id", "text"), **options).where("doc_id is not null"))
    ids = groups.groupBy("doc_id").agg(F.max((F.col("component_id") == F.col("doc_id")).cast("int")).alias("_first"), F.count(F.lit(1)).alias("_rows"))
    ids = checkpoint(ids.where("_first = 0 or _rows > 1"))
    small = ids.count() <= BROADCAST_ROWS

    def listed(rule: str) -> DataFrame:
        found = ids.where(rule).select("doc_id")
        return F.broadcast(found) if small else found

    once = documents.join(listed("true"), "doc_id", "left_anti")
    repeated = documents.join(listed("_first = 1"), "doc_id", "left_semi").dropDuplicates()
    return once.unionByName(repeated).select(*documents.columns)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, *, percent: int = 5, **options) -> DataFrame:
    """Without documents of whose words ``percent`` or more stand in passages of the benchmark."""
    found = benchmark_matches(_set_aside(documents, "n_words", "n_hit", "matches"), benchmark, **options)
    return _given_back(found.where(~is_contaminated(percent)), documents)


def redact_secrets(documents: DataFrame, **options) -> DataFrame:
    """All documents, with the secrets in their texts replaced by their kinds and n_chars counted again."""
    found = scan_secrets(_set_aside(documents, "secrets"), redacted=True, **options)
    if "n_chars" in documents.columns:
        changed = F.when(F.size("secrets") > 0, F.length("text")).otherwise(F.col("n_chars"))
        found = found.withColumn("n_chars", changed.cast(documents.schema["n_chars"].dataType))
    return _given_back(found, documents)


def mix_sources(documents: DataFrame, **options) -> DataFrame:
    """The documents repeated or left out so that sources reach their weights, with the output ``shard`` of each row."""
    own = _set_aside(documents, "size", "source_size", "target", "shards", "shard")
    return _given_back(mix_documents(own, **options), documents.drop("shard"), "shard")
