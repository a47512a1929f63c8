"""Gram matrix (X^T X) of a tall sparse matrix, for co-occurrence counts and dot products."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate limits on task memory: non-zero entries per block, and products computed per chunk.
_BLOCK_ENTRIES = 2_000_000
_SLAB_PRODUCTS = 2_000_000


def gram_matrix(
    df: DataFrame, items: Column, weights: Column | None = None
) -> DataFrame:
    """Sum the product of weights over all rows for each pair of co-occurring items.

    `items` is an array of a row's distinct items and `weights` is a parallel array (all ones by
    default). The result has columns `item_a`, `item_b` and `product`, with `item_a` <= `item_b`.
    Each task multiplies its own rows in bounded memory and emits only non-zero cells, which avoids
    exploding every row into item pairs.
    """
    columns = [items.alias("items")]
    if weights is not None:
        columns.append(weights.cast("array<double>").alias("weights"))
    matrix = df.select(*columns)
    item_type = matrix.schema["items"].dataType.elementType.simpleString()
    partial_sums = matrix.mapInArrow(
        _multiply_batches, f"first {item_type}, second {item_type}, product DOUBLE"
    )
    return partial_sums.groupBy(
        least("first", "second").alias("item_a"),
        greatest("first", "second").alias("item_b"),
    ).agg(F.sum("product").alias("product"))


def _multiply_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block, n_entries = [], 0
    for batch in batches:
        block.append(batch)
        n_entries += len(batch) + len(batch["items"].flatten())
        if n_entries >= _BLOCK_ENTRIES:
            yield from _multiply_block(pa.concat_batches(block))
            block, n_entries = [], 0
    if block:
        yield from _multiply_block(pa.concat_batches(block))


def _multiply_block(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield the upper triangle of a block's Gram matrix in chunks of a few rows."""
    encoded = block["items"].flatten().dictionary_encode()
    if not len(encoded):
        return
    dictionary = encoded.dictionary
    codes = encoded.indices.to_numpy().astype(np.int64)
    is_weighted = "weights" in block.schema.names
    weights = (
        block["weights"].flatten().to_numpy() if is_weighted else np.ones(len(codes))
    )

    # Sort each row by code, so an entry pairs only with itself and later entries in its row.
    row_lengths = block["items"].value_lengths().fill_null(0).to_numpy()
    row_ends = np.repeat(np.cumsum(row_lengths), row_lengths)
    row_major_order = np.lexsort((codes, row_ends))
    codes = codes[row_major_order]
    weights = weights[row_major_order]
    pair_counts = row_ends - np.arange(len(codes))

    code_order = np.argsort(codes, kind="stable")
    chunk_ids = np.cumsum(pair_counts[code_order]) // _SLAB_PRODUCTS
    for entry_idx in np.split(code_order, np.flatnonzero(np.diff(chunk_ids)) + 1):
        counts = pair_counts[entry_idx]
        left_idx = np.repeat(entry_idx, counts)
        right_idx = (
            left_idx
            + np.arange(len(left_idx))
            - np.repeat(np.cumsum(counts) - counts, counts)
        )
        cell_ids, inverse_idx = np.unique(
            codes[left_idx] * len(dictionary) + codes[right_idx], return_inverse=True
        )
        yield pa.record_batch(
            {
                "first": dictionary.take(cell_ids // len(dictionary)),
                "second": dictionary.take(cell_ids % len(dictionary)),
                "product": np.bincount(
                    inverse_idx, weights[left_idx] * weights[right_idx]
                ),
            }
        )


def attach_diagonal(gram_df: DataFrame) -> DataFrame:
    """Return the off-diagonal cells of a materialized Gram matrix with `square_a` and `square_b`.

    These are the diagonal values (squared norms) of `item_a` and `item_b`.
    """
    diagonal = gram_df.where("item_a = item_b")
    return (
        gram_df.where("item_a < item_b")
        .join(diagonal.selectExpr("item_a", "product AS square_a"), "item_a")
        .join(diagonal.selectExpr("item_b", "product AS square_b"), "item_b")
    )
