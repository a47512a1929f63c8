"""Helpers for storing half-open spans in a list column and removing them from document bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from termlens.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    to_byte_buffer,
    to_list_array,
    sizes_to_row_indices,
)

SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"


def to_span_array(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Build a `SPANS_TYPE` column in which row `r` holds the spans `offsets[r]:offsets[r+1]`."""
    fields = [starts.astype(np.int64), ends.astype(np.int64)]
    return to_list_array(pa.StructArray.from_arrays(fields, ["start", "end"]), offsets)


def flatten_spans(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's row index, start and end from a `SPANS_TYPE` column, skipping nulls."""
    row_indices = sizes_to_row_indices(column.value_lengths().fill_null(0).to_numpy())
    spans = column.flatten()
    return row_indices, spans.field("start").to_numpy(), spans.field("end").to_numpy()


def remove_byte_spans(
    texts: pa.Array, row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove sorted, disjoint byte spans from the texts and return a binary array."""
    data, offsets = to_byte_buffer(texts)
    span_bounds = np.column_stack([starts, ends]) + offsets[row_indices, None]
    segment_lengths = np.diff(span_bounds.ravel(), prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    n_removed = np.bincount(row_indices, ends - starts, len(texts)).astype(np.int64)
    return to_binary_array(
        data[keep_mask], sizes_to_offsets(np.diff(offsets) - n_removed)
    )
