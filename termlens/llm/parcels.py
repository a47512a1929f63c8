"""Packing of small fixed-size records into one binary payload per shuffle destination.

A Spark row costs several times as much as one such record. Payloads are also transposed into byte
planes, so that shuffle compression can eliminate the bytes that rarely vary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from termlens.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    to_byte_buffer,
    find_run_starts,
)
from termlens.llm.tasks import Columns

PAYLOAD_SCHEMA = "destination INT, n_records BIGINT, parcel BINARY"

# Smaller payloads are not transposed, so that many tiny payloads cost no more than plain rows.
_MIN_BYTE_PLANE_RECORDS = 32


def _slice_large_payloads(
    record_bytes: np.ndarray, offsets: np.ndarray
) -> list[np.ndarray]:
    large_indices = np.flatnonzero(np.diff(offsets) >= _MIN_BYTE_PLANE_RECORDS)
    return [
        record_bytes[start:end]
        for start, end in zip(offsets[large_indices], offsets[large_indices + 1])
    ]


def pack_records(records: np.ndarray, destinations: np.ndarray) -> Columns:
    """Pack a structured array into `PAYLOAD_SCHEMA` rows, preserving record order per payload."""
    destinations = destinations.astype(np.min_scalar_type(destinations.max(initial=0)))
    order = np.argsort(destinations, kind="stable")
    destinations = destinations[order]
    record_bytes = records.take(order).view(np.uint8).reshape(-1, records.itemsize)
    offsets = np.append(find_run_starts(destinations), len(records))
    for payload in _slice_large_payloads(record_bytes, offsets):
        payload[:] = payload.T.reshape(payload.shape)
    return {
        "destination": destinations[offsets[:-1]],
        "n_records": np.diff(offsets),
        "parcel": to_binary_array(record_bytes.ravel(), offsets * records.itemsize),
    }


def unpack_records(payloads: pa.Table | pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    """Unpack `PAYLOAD_SCHEMA` rows into a structured array of `dtype`."""
    buffers = [
        to_byte_buffer(chunk)[0] for chunk in pa.table(payloads)["parcel"].chunks
    ]
    record_bytes = np.concatenate([np.zeros(0, np.uint8), *buffers]).reshape(
        -1, dtype.itemsize
    )
    for payload in _slice_large_payloads(
        record_bytes, sizes_to_offsets(payloads["n_records"].to_numpy())
    ):
        payload[:] = payload.reshape(dtype.itemsize, -1).T
    return record_bytes.ravel().view(dtype)
