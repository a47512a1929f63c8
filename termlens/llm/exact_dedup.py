"""Skew-safe exact deduplication by salted aggregation, using only built-in DataFrame functions.

Duplicates are aggregated in three steps: within each task, per digest and salt, and across salts.
The full text is always part of the grouping key, so the digest only speeds up comparisons and hash
collisions can never merge different texts. Salts are derived from the partition id, so even a text
that makes up a third of the table produces one row per normal-sized task, and one row per salt in
the final step.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    explode,
    inline,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    sha2,
    size,
    spark_partition_id,
    struct,
    translate,
    when,
    xxhash64,
)

from termlens.llm.documents import Documents
from termlens.llm.staging import store

TextFunction = Callable[[Column], Column]

# Partitions with more rows than this are split across several salts to bound the collected id lists.
ROWS_PER_SALT = 1 << 16


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    # `lower` is many times faster than `translate`, but would also change non-ASCII letters.
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 text as lowercase hex."""
    return sha2(text, 256)


def _task_salt(documents: Documents, rows_per_salt: int) -> Column:
    """Build a partition-based salt. It is independent of row order, so it is stable across retries."""
    partition_sizes_df = documents.rows.groupBy(spark_partition_id()).count()
    n_buckets = (
        partition_sizes_df.agg(F.max("count")).first()[0] or 0
    ) // rows_per_salt + 1
    bucket = spark_partition_id().cast("long") * n_buckets + pmod(
        xxhash64("key"), lit(n_buckets)
    )
    # Limit each text to about sqrt(n) salts, and therefore as many `salt_winner` values.
    return bucket % (math.isqrt(documents.n_rows) + 1)


def aggregate_by_salt(
    documents: Documents,
    normalize: TextFunction = lower_ascii,
    digest: TextFunction = sha256,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run the first two steps, returning `members` and `salt_winner` per `digest`, `salt` and `content`."""
    normalized_df = documents.texts.select(
        struct("doc_id", "key").alias("member"),
        _task_salt(documents, rows_per_salt).alias("salt"),
        normalize(col("text")).alias("content"),
    ).withColumn("digest", digest(col("content")))
    # Spark's map-side partial aggregation performs the task-local step.
    return (
        normalized_df.groupBy("digest", "salt", "content")
        .agg(collect_list("member").alias("members"))
        .withColumn("salt_winner", array_max("members"))
    )


def find_exact_duplicates(
    df: DataFrame | Documents,
    normalize: TextFunction = lower_ascii,
    digest: TextFunction = sha256,
) -> DataFrame:
    """Return `key`, `doc_id`, `keep_id`, `group_size`, `kept` and the text `digest` per document.

    Documents are duplicates if their normalized texts are equal; null text is treated as empty.
    Exactly one row per group is kept, even among identical rows: the one with the largest `doc_id`,
    with null ids ranked lowest. Empty input produces no rows, and other columns are ignored.
    """
    # Both branches below reuse the same shuffle, so the texts are scanned once.
    salted_df = aggregate_by_salt(Documents.of(df), normalize, digest)
    groups_df = salted_df.groupBy("digest", "content").agg(
        collect_list("salt_winner").alias("salt_winners"),
        F.sum(size("members")).alias("group_size"),
    )
    canonical_df = groups_df.withColumn("winner", array_max("salt_winners")).select(
        explode("salt_winners.key").alias("salt_key"), "winner", "group_size", "digest"
    )
    members_df = salted_df.select(
        col("salt_winner.key").alias("salt_key"), inline("members")
    )
    return members_df.join(canonical_df, "salt_key").select(
        "key",
        "doc_id",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        (col("key") == col("winner.key")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    df: DataFrame, normalize: TextFunction = lower_ascii
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, unchanged and with all their columns."""
    documents = Documents.of(df)
    deduplicated_df = find_exact_duplicates(documents, normalize).where("kept")
    return documents.only(store(deduplicated_df.select("key")))
