"""Helpers for running vectorized functions on size-bounded Arrow blocks in Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termlens.llm.arrays import iter_batch_slices

Columns = dict[str, np.ndarray | pa.Array | list]
PartitionFunction = Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]]

BLOCK_BYTES = 4 << 20

# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
_ROW_BYTES = 64
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _prepare_arrow(df: DataFrame, schema: str) -> pa.Schema:
    """Cap the Arrow batch size unless already configured, and convert a DDL schema to Arrow."""
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, str(BLOCK_BYTES))
    return to_arrow_schema(StructType.fromDDL(schema))


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
        for row_slice in iter_batch_slices(sizes, -(-block_bytes // 8)):
            buffer.append(batch[row_slice])
            buffered_bytes += sizes[row_slice].sum()
            if buffered_bytes >= block_bytes:
                block = pa.concat_batches(buffer)
                buffer = []
                buffered_bytes = 0
                yield block
    if buffer:
        yield pa.concat_batches(buffer)


def map_batches(df: DataFrame, func: PartitionFunction, schema: str) -> DataFrame:
    """Apply `func` to each partition, passed as an iterator of Arrow batches."""
    arrow_schema = _prepare_arrow(df, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_partitions(
    df: DataFrame, func: PartitionFunction, schema: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Apply `func` to each partition, as blocks of whole rows with about `block_bytes` of `text`."""
    return map_batches(
        df, lambda batches: func(_iter_blocks(batches, block_bytes)), schema
    )


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `func` to each block of whole rows with about `block_bytes` of `text`."""
    return map_partitions(df, lambda blocks: map(func, blocks), schema, block_bytes)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by `key` and apply `func` to each group. The caller must bound the group size."""
    arrow_schema = _prepare_arrow(df, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(func(group), schema=arrow_schema)

    return df.groupBy(key).applyInArrow(process_group, schema)
