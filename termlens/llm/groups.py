"""Skew-safe group aggregates and prefix sums for DataFrames with a `key` column.

Large groups are salted, so no window partition or join key holds much more than the square root of
the table's row count, even if one group contains most of the rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
)

# Caps the size of the broadcast list of salted groups. Any group outside this many of the largest
# holds too small a share of the rows to need salting.
MAX_SALTED_GROUPS = 10_000
_MIN_SALTED_ROWS = 64


def _n_salts(size: str) -> Column:
    return when(col(size) < _MIN_SALTED_ROWS, 1).otherwise(floor(sqrt(size)))


def with_salt(
    df: DataFrame, summary: DataFrame, group_col: str, size: str
) -> DataFrame:
    """Add a `salt` that splits large groups. `summary` has one row per group, with its `size`."""
    # Sort by every column to prevent column pruning, so other consumers can reuse the same shuffle.
    largest_df = summary.where(_n_salts(size) > 1).orderBy(desc(size), *summary.columns)
    salt_counts_df = largest_df.limit(MAX_SALTED_GROUPS).select(
        group_col, _n_salts(size).alias("_n_salts")
    )
    salt = pmod(xxhash64("key"), coalesce("_n_salts", lit(1)))
    return df.join(broadcast(salt_counts_df), group_col, "left").select(
        *df.columns, salt.alias("salt")
    )


def explode_salts(summary: DataFrame, size: str) -> DataFrame:
    """Replicate each group's row for every `salt` that `with_salt` can assign to its members."""
    return summary.withColumn("salt", explode(sequence(lit(0), _n_salts(size) - 1)))


def join_salted(df: DataFrame, summary: DataFrame, group_col: str) -> DataFrame:
    """Run a salted inner join with `summary`, which has one row per group and an `n_members` count."""
    salted_df = with_salt(df, summary, group_col, "n_members")
    joined_df = salted_df.join(explode_salts(summary, "n_members"), [group_col, "salt"])
    return joined_df.drop("salt", "n_members")


def with_group_aggregates(
    df: DataFrame, group_col: str, *aggregates: Column, having: str = "true"
) -> DataFrame:
    """Add group-level aggregates to each row, keeping only the groups that satisfy `having`.

    `having` can refer to the aggregates and to `n_members`. Rows with a null group key are dropped.
    """
    grouped = df.where(col(group_col).isNotNull()).groupBy(group_col)
    summary = grouped.agg(count("*").alias("n_members"), *aggregates)
    return join_salted(df, summary.where(having), group_col)


def with_prefix_sum(
    df: DataFrame,
    group_col: str,
    id_cols: Sequence[str],
    weight: Column,
    name: str,
    n_rows: int,
    priority: Column | int = 0,
) -> DataFrame:
    """Add the exclusive prefix sum of `weight` within each group as the column `name`.

    Rows are ordered by `priority`, a small integer, and then in a deterministic pseudo-random order.
    """
    n_salts = math.isqrt(n_rows) // 4 + 1
    bucket = pmod(xxhash64(*id_cols), lit(n_salts)) + priority * n_salts
    salted_df = df.withColumns({"_tranche": bucket, "_weight": weight})

    def exclusive_sum(window: Window) -> Column:
        return F.sum("_weight").over(window) - col("_weight")

    bucket_offsets_df = (
        salted_df.groupBy(group_col, "_tranche")
        .agg(F.sum("_weight").alias("_weight"))
        .withColumn(
            "_shift", exclusive_sum(Window.partitionBy(group_col).orderBy("_tranche"))
        )
        .drop("_weight")
    )
    local_sum = exclusive_sum(
        Window.partitionBy(group_col, "_tranche").orderBy(*id_cols)
    )
    joined_df = salted_df.join(bucket_offsets_df, [group_col, "_tranche"])
    return joined_df.select(*df.columns, (local_sum + col("_shift")).alias(name))
