"""Export of stored tables to files, for rerunning a file-based job or backfilling a stream.

Rows are exported unchanged. Files are written only once, so an interrupted run can reuse them.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    percentile_approx,
    unix_micros,
)

from termlens.sources import storage

DEFAULT_DELIVERIES = 3


def export_lines(lines: DataFrame, path: str) -> str:
    """Write the `value` column as text files, unless `path` already exists, and return `path`."""
    if not storage.exists(lines.sparkSession, path):
        with storage.publishing(lines.sparkSession, path) as staging_path:
            lines.select("value").write.text(staging_path)
    return path


def assign_delivery_number(df: DataFrame, num_batches: int) -> Column:
    """Return a zero-based index that splits rows into similarly sized batches by `arrived_at`."""
    arrival_micros = unix_micros(col("arrived_at").cast("timestamp"))
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    cutoffs = df.agg(percentile_approx(arrival_micros, quantiles)).first()[0] or []
    return sum(
        ((arrival_micros > cutoff).cast("int") for cutoff in cutoffs[:-1]), lit(0)
    )


def replay_by_arrival(
    df: DataFrame,
    landing_dir: str,
    file_format: str,
    num_batches: int = DEFAULT_DELIVERIES,
) -> Iterator[str]:
    """Replay rows into `landing_dir`, one batch per iteration, yielding each batch's directory.

    Pending batches are staged in a sibling directory, from which a later call resumes. The
    `text` format writes only the `value` column.
    """
    spark = df.sparkSession
    pending_dir = f"{landing_dir}-waiting"
    if not storage.exists(spark, pending_dir):
        payload_cols = ["value"] if file_format == "text" else df.columns
        batch_id = format_string("%06d", assign_delivery_number(df, num_batches)).alias(
            "delivery"
        )
        with storage.publishing(spark, pending_dir) as staging_path:
            df.select(*payload_cols, batch_id).write.save(
                staging_path, file_format, partitionBy="delivery"
            )

    for name in storage.children(spark, pending_dir):
        if name.startswith("delivery="):
            batch_dir = f"{landing_dir}/{name.replace('=', '-')}"
            storage.move(spark, f"{pending_dir}/{name}", batch_dir)
            yield batch_dir
