"""Five-stage pipeline that turns a directory's raw `documents` into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. Its result is
written to Parquet and read back by the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from termlens.llm.bpe import load_vocabulary
from termlens.llm.exact_dedup import drop_exact_duplicates
from termlens.llm.near_dedup import drop_near_duplicates
from termlens.llm.packing import Packer
from termlens.llm.quality_rules import drop_low_quality_documents, learn_quality_rules
from termlens.llm.staging import store
from termlens.llm.substring_dedup import drop_repeated_passages
from termlens.sources.tables import Warehouse


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the rules learned from `labels`, or have null or empty text."""
    rules = learn_quality_rules(docs, Warehouse(spark, sf_dir).table("labels"))
    return drop_low_quality_documents(docs, rules)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Also removes duplicate rows."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, and all texts without words."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages found in an earlier document and recompute `n_chars`. Keeps all rows."""
    deduplicated = drop_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences of 2,048. A null or empty text yields only its end token."""
    return Packer(load_vocabulary(spark)).layout(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input gives an empty layout."""
    docs = Warehouse(spark, sf_dir).table("documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
