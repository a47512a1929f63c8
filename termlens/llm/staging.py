"""Materialization of intermediate results as Parquet tables in the shared checkpoint directory.

A materialized table survives executor loss, is compressed, and supports column pruning. Its
shuffle files are released as soon as the write completes, so a job's peak disk usage is that of
its largest step rather than the sum of all steps.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from termlens.session import session_settings
from termlens.sources.storage import create_scratch_dir, working_folder

Stage = Callable[[DataFrame], DataFrame]

# Keep row groups small: rows can be large, and a reader holds a whole row group in memory.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "4",
}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _materialize_to_parquet(df: DataFrame, folder: str) -> DataFrame:
    spark = df.sparkSession
    path = f"{folder}/{uuid.uuid4().hex}"
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def store(df: DataFrame) -> DataFrame:
    """Eagerly materialize `df` to a table that persists for the lifetime of the application."""
    return _materialize_to_parquet(df, create_scratch_dir(df.sparkSession, "table"))


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like `store` whose tables are deleted when the context exits."""
    with working_folder(spark, "staging") as folder:
        yield lambda df: _materialize_to_parquet(df, folder)
