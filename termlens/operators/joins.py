"""Join and partitioning helpers that handle data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc, first

from termlens.operators.materialize import (
    materialize_lookup_table,
    materialize_with_size,
)

HEAVY_KEYS = 10_000

_CORES_PER_FILE = 4


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores if it has far fewer files than there are cores.

    Small files are often unsplittable (a single row group, or whole-file compression), so each
    would otherwise be processed by a single core.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_splits = df.rdd.getNumPartitions()
    if (
        n_splits > n_cores
        or (len(df.inputFiles()) or n_splits) * _CORES_PER_FILE > n_cores
    ):
        return df
    return df.repartition(n_cores)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def join_summary(
    df: DataFrame, summary: DataFrame, join_keys: Sequence[str], weight: str
) -> DataFrame:
    """Inner-join `df` with a summary that has one row per join key, handling key skew.

    A small summary is broadcast. For a large one, only the hot keys (highest `weight`) are
    broadcast, so their rows avoid the shuffle. Each shuffled key accounts for at most
    1/`HEAVY_KEYS` of the total weight.
    """
    join_keys = list(join_keys)
    sized_summary = materialize_with_size(summary)
    if sized_summary.is_small:
        return df.join(sized_summary.lookup, join_keys)
    hot_summary = materialize_lookup_table(
        sized_summary.rows.orderBy(desc(weight), *join_keys).limit(HEAVY_KEYS)
    )
    non_skewed_df = df.join(hot_summary, join_keys, "left_anti")
    return df.join(hot_summary, join_keys).unionByName(
        non_skewed_df.join(sized_summary.rows, join_keys)
    )


def deduplicate_with_counts(df: DataFrame, key: str = "review_id") -> DataFrame:
    """Deduplicate by `key`, adding the row count as `copies`. Rows sharing a key must be equal.

    Duplicates are combined map-side. The result is partitioned by the key alone, so exploding it
    and grouping by the key again needs no additional shuffle.
    """
    first_values = [first(name).alias(name) for name in df.columns if name != key]
    return df.groupBy(key).agg(*first_values, count("*").alias("copies"))
