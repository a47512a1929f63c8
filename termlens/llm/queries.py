"""Queries that run each operator with production parameters on a folder's `documents` table.

Queries return metrics and digests for comparing runs. Call the operators directly to get the
texts, spans and token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, regexp_replace, size, trim

from termlens.llm.bpe import encode_texts, load_vocabulary
from termlens.llm.documents import SPACES, in_fold
from termlens.llm.exact_dedup import find_exact_duplicates, sha256
from termlens.llm.language_id import identify_languages, train_language_identifier
from termlens.llm.lm_scoring import score_documents, train_language_model
from termlens.llm.near_dedup import find_near_duplicates
from termlens.llm.packing import Packer
from termlens.llm.quality_rules import evaluate_quality, learn_quality_rules
from termlens.llm.sharding import assign_shards
from termlens.llm.substring_dedup import find_repeated_passages
from termlens.llm.suffix_dedup import find_repeated_bytes
from termlens.sources.tables import Warehouse


def _load_documents(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).table("documents")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Compute document statistics and apply quality rules learned from the `labels` table."""
    documents_df = _load_documents(spark, folder)
    rules = learn_quality_rules(documents_df, Warehouse(spark, folder).table("labels"))
    return evaluate_quality(documents_df, rules)


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring ASCII case."""
    return find_exact_duplicates(_load_documents(spark, folder)).select(
        "doc_id", "keep_id", "group_size", "kept", col("digest").alias("text_sha256")
    )


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates using five-word shingles and a similarity of at least 0.75."""
    return find_near_duplicates(_load_documents(spark, folder)).drop("key")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing 13-word windows found in an earlier document."""
    normalized_text = trim(regexp_replace("text", f"[{SPACES}]+", " "))
    return find_repeated_passages(_load_documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", sha256(normalized_text).alias("kept_sha256")
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing 400-byte substrings that repeat in the corpus."""
    return find_repeated_bytes(_load_documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha256(col("kept")).alias("kept_sha256"),
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents_df = _load_documents(spark, folder)
    is_held_out = in_fold(2, 4)
    predictions_df = identify_languages(
        documents_df, train_language_identifier(documents_df.where(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def lm_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a language model, holding out a seventh of them from training."""
    documents_df = _load_documents(spark, folder)
    is_held_out = in_fold(2, 7)
    model = train_language_model(documents_df.where(~is_held_out))
    return score_documents(documents_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return encode_texts(
        _load_documents(spark, folder), load_vocabulary(spark), decoded=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha256(concat_ws(" ", col("ids").cast("array<string>"))).alias("ids_sha256"),
        sha256(col("decoded")).alias("decoded_sha256"),
    )


def packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk when packed into 2,048-token sequences."""
    return Packer(load_vocabulary(spark)).layout(_load_documents(spark, folder))


def sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, co-locating identical texts."""
    return assign_shards(_load_documents(spark, folder), n_shards=24).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )
