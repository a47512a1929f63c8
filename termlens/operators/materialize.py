"""Reliable checkpointing with metrics collection.

Results read by several steps are checkpointed to shared storage, so text is cleaned only once,
even if an executor is lost. Metrics are collected in the same pass, which lets downstream steps
choose an execution strategy based on the actual data size.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, octet_length
from pyspark.sql.types import AtomicType, StringType

from termlens.limits import BROADCAST_BYTES
from termlens.sources.storage import create_scratch_dir, get_checkpoint_dir

_BYTES_PER_FIELD = 16


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and collect aggregate metrics in the same pass.

    The aggregates run in the job's final stage, where Spark counts a retried task only once.
    """
    observed_df, observation = _attach_observation(df, metrics)
    return materialize(observed_df), observation.get


def materialize_split(
    df: DataFrame, condition: Column, **metrics: Column
) -> tuple[DataFrame, DataFrame, dict[str, Any]]:
    """Split on `condition` in one pass, returning matching rows, the rest and overall metrics.

    Each part is written to its own partition, so it can be read without scanning the other. Both
    are kept for the lifetime of the application.
    """
    spark, (observed_df, observation) = df.sparkSession, _attach_observation(
        df, metrics
    )
    path = f"{create_scratch_dir(spark, 'parts')}/rows"
    flagged_df = observed_df.withColumn("_meets", condition)
    flagged_df.write.partitionBy("_meets").parquet(path)
    stored_df = spark.read.schema(flagged_df.schema).parquet(path)
    matched_df, unmatched_df = (
        stored_df.where(predicate).drop("_meets")
        for predicate in ("_meets", "NOT _meets")
    )
    return matched_df, unmatched_df, observation.get


def _attach_observation(
    df: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return df.observe(observation, *metric_exprs), observation


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return an expression that estimates a row's size in bytes in a join hash table."""
    row_bytes = lit(_BYTES_PER_FIELD * len(df.columns))
    for field in df.schema:
        if isinstance(field.dataType, StringType) or not isinstance(
            field.dataType, AtomicType
        ):
            row_bytes += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return row_bytes


@dataclass(frozen=True)
class SizedFrame:
    """A materialized DataFrame with its row count and whether it is small enough to broadcast."""

    rows: DataFrame
    n_rows: int
    is_small: bool

    @property
    def lookup(self) -> DataFrame:
        """The DataFrame as the lookup side of a join, with a broadcast hint if it is small."""
        return broadcast(self.rows) if self.is_small else self.rows


def materialize_with_size(df: DataFrame) -> SizedFrame:
    """Materialize a DataFrame and check its estimated size against the broadcast threshold."""
    checkpointed_df, metrics = materialize_with_metrics(
        df, n=count("*"), size=F.sum(estimate_row_bytes(df))
    )
    is_small = (metrics["size"] or 0) <= BROADCAST_BYTES.of(df.sparkSession)
    return SizedFrame(checkpointed_df, metrics["n"], is_small)


def materialize_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame used only as a join lookup, adding a broadcast hint if small."""
    return materialize_with_size(df).lookup
