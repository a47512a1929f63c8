"""Persistent inverted index from each term to the reviews that contain it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from termlens.corpus import Corpus
from termlens.operators.cleaning import build_postings
from termlens.operators.joins import get_shuffle_partitions
from termlens.operators.wordlists import remove_stopwords
from termlens.sources.files import write_table

_PARTITION_COLUMNS = ("buckets", "bucket")
_SCHEMA = "term STRING, review_id BIGINT, category STRING, occurrences BIGINT, buckets INT, bucket INT"


def _term_bucket(term: Column) -> Column:
    return pmod(xxhash64(term), "buckets").cast("int")


def write_index(corpus: Corpus, path: str, buckets: int | None = None) -> DataFrame:
    """Write and return one posting per term and deduplicated review, with its `occurrences`.

    Terms are hash-partitioned into `buckets` directories, by default one per shuffle partition, and
    sorted within each file. A bucket skewed by a very common term is written by several tasks.
    """
    postings = build_postings(corpus.without_copies().tokenized())
    bucketed_postings = (
        remove_stopwords(postings, corpus.stopwords)
        .select("term", "review_id", "category", "occurrences")
        .withColumn(
            "buckets", lit(buckets or get_shuffle_partitions(corpus.docs.sparkSession))
        )
        .withColumn("bucket", _term_bucket(col("term")))
        .hint("rebalance", "bucket")
        .sortWithinPartitions(*_PARTITION_COLUMNS, "term")
    )
    return write_table(bucketed_postings, path, partition_by=_PARTITION_COLUMNS).drop(
        *_PARTITION_COLUMNS
    )


def look_up(spark: SparkSession, path: str, term: str) -> DataFrame:
    """Return the postings for a term. Partition pruning limits the scan to the term's bucket."""
    index = spark.read.schema(_SCHEMA).parquet(path)
    in_bucket = col("bucket") == _term_bucket(lit(term))
    return index.where(in_bucket & (col("term") == term)).drop(*_PARTITION_COLUMNS)
