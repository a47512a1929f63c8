"""Top-k per group and global row numbering, without sorting a whole group or table in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from termlens.operators.materialize import (
    materialize_with_metrics,
    materialize_with_size,
)

Order = Sequence[Column | str]

_NUM_SALTS = 256
_ROW_OFFSET_BITS = 33


def _limit_per_group(
    df: DataFrame, group_cols: Order, order_by: Order, k: int, rank_col: str
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= k)


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top `k` rows of each group, ranked from 1.

    Spark's window group limit optimization keeps only `k` rows per group in each task before the
    shuffle. If `k` exceeds its threshold, groups are salted and limited in two stages instead.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = pmod(xxhash64(*df.columns), lit(_NUM_SALTS))
        df = _limit_per_group(df, [*group_cols, salt], order_by, k, rank_col).drop(
            rank_col
        )
    return _limit_per_group(df, group_cols, order_by, k, rank_col).withColumn(
        rank_col, col(rank_col).cast("long")
    )


def add_row_numbers(
    df: DataFrame, order_by: Order, output_col: str, first: int = 1
) -> DataFrame:
    """Materialize a DataFrame and add consecutive row numbers. `order_by` must have no ties.

    Each range partition is numbered separately, then offset by the sizes of the preceding ones.
    """
    # The id stores the partition index in its upper bits and the row offset in its lower bits.
    sorted_df, metrics = materialize_with_metrics(
        df.orderBy(*order_by).withColumn("_id", monotonically_increasing_id()),
        has_gaps=expr("max(_id) >= count(*)"),
    )
    if not metrics["has_gaps"]:
        return sorted_df.select(*df.columns, (col("_id") + first).alias(output_col))

    sorted_df = sorted_df.withColumn("_range", shiftright("_id", _ROW_OFFSET_BITS))
    # One row per shuffle partition, regardless of the input size.
    partition_stats = sorted_df.groupBy("_range").agg(
        count("*").alias("size"), F.max("_id").alias("last_id")
    )
    last_row_number = F.sum("size").over(Window.orderBy("_range")) + (first - 1)
    offsets = partition_stats.select(
        "_range", (last_row_number - col("last_id")).alias("_shift")
    )
    return sorted_df.join(broadcast(offsets), "_range").select(
        *df.columns, expr("_id + _shift").alias(output_col)
    )


def cross_join_labels(df: DataFrame, labels_df: DataFrame, label_col: str) -> DataFrame:
    """Cross join `df` with `labels_df`, which must be unique on `label_col`.

    Intended for results that are dense by definition, such as a weight for every dictionary term
    and category. Pass only rows of that result, never corpus-sized data.
    """
    indexed_labels = materialize_with_size(
        add_row_numbers(labels_df, [label_col], "_label_no")
    )
    label_indices = sequence(lit(1), lit(max(indexed_labels.n_rows, 1)))
    replicated_df = df.withColumn("_label_no", explode(label_indices))
    return replicated_df.join(indexed_labels.lookup, "_label_no").drop("_label_no")
