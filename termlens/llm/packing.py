"""Packing of tokenized documents into training sequences with minimal padding.

Each document is split into full-window chunks and one tail. The packing plan is computed from the
histogram of chunk lengths (see `termlens.llm.packing_plan`) and specifies where the n-th chunk of
each length goes, so chunks only need to be ranked and joined with the plan.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_list, lit, sort_array, struct

from termlens.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    sizes_to_row_indices,
    concat_ranges,
)
from termlens.llm.bpe import map_encoded
from termlens.llm.documents import Documents
from termlens.llm.groups import with_prefix_sum
from termlens.llm.packing_plan import Pattern, compute_padding_ratio, plan_packing
from termlens.llm.staging import store
from termlens.llm.tasks import Columns
from termlens.llm.vocabulary import Vocabulary
from termlens.sources.local import local_table

_CHUNK_COLUMNS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens")
_PLACEMENT_SCHEMA = (
    "length BIGINT, times BIGINT, first_rank BIGINT, end_rank BIGINT,"
    " first_sequence BIGINT, first_offset BIGINT"
)


def _iter_placements(patterns: Sequence[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield `_PLACEMENT_SCHEMA` rows that assign a range of chunk ranks to each pattern run."""
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for runs, repeats in patterns:
        offset = 0
        for length, count in runs:
            yield length, count, next_rank[length], next_rank[
                length
            ] + count * repeats, sequence_id, offset
            next_rank[length] += count * repeats
            offset += length * count
        sequence_id += repeats


def _split_histogram_tails(histogram: np.ndarray, longest_tail: int) -> np.ndarray:
    """Return the histogram after splitting every tail into chunks of at most `longest_tail` tokens."""
    tail_lengths = np.arange(1, len(histogram) - 1)
    result = np.zeros_like(histogram)
    np.add.at(result, tail_lengths % longest_tail, histogram[tail_lengths])
    result[longest_tail] += (tail_lengths // longest_tail) @ histogram[tail_lengths]
    result[0], result[-1] = 0, histogram[-1]
    return result


def _chunk_documents(
    rows: pa.RecordBatch,
    encoded: pa.ListArray,
    window: int,
    longest_tail: int,
    end_id: int,
    with_ids: bool,
) -> Columns:
    """Split documents into full windows, followed by tail chunks of at most `longest_tail` tokens."""
    ids = np.insert(encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], end_id)
    doc_tokens = encoded.value_lengths().to_numpy().astype(np.int64) + 1
    n_full, tail_lengths = np.divmod(doc_tokens, window)
    n_chunks = n_full + -(-tail_lengths // longest_tail)
    doc_indices = sizes_to_row_indices(n_chunks)
    chunk_indices = concat_ranges(0, n_chunks)
    n_full_before = np.minimum(chunk_indices, n_full[doc_indices])
    starts = n_full_before * window + (chunk_indices - n_full_before) * longest_tail
    offsets = np.append(sizes_to_offsets(doc_tokens)[doc_indices] + starts, len(ids))
    ids_uint32 = ids.astype("<u4")
    chunks = {
        "key": rows["key"].take(doc_indices),
        "doc_id": rows["doc_id"].take(doc_indices),
        "start": starts,
        "length": np.diff(offsets),
        "ids_crc32": [
            zlib.crc32(ids_uint32[start:end])
            for start, end in pairwise(offsets.tolist())
        ],
        "doc_tokens": doc_tokens[doc_indices],
    }
    return chunks | {"ids": to_list_array(ids, offsets)} if with_ids else chunks


def _assign_sequences(chunks_df: DataFrame, patterns: Sequence[Pattern]) -> DataFrame:
    """Add the `sequence_id` and `offset` of each chunk."""
    n_chunks = sum(count * repeats for runs, repeats in patterns for _, count in runs)
    ranked_df = with_prefix_sum(
        chunks_df, "length", ["key", "start"], lit(1), "rank", n_chunks
    )
    # Safe to broadcast: a few rows per possible length, regardless of corpus size.
    placements_df = broadcast(
        local_table(
            chunks_df.sparkSession, _iter_placements(patterns), _PLACEMENT_SCHEMA
        )
    )
    return (
        ranked_df.join(placements_df, "length")
        .where("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            *chunks_df.columns,
            "first_sequence + (rank - first_rank) DIV times AS sequence_id",
            "first_offset + (rank - first_rank) % times * length AS offset",
        )
    )


@dataclass(frozen=True)
class Packer:
    """Packs documents, each followed by `end_id`, into sequences of at most `window` tokens.

    The least-squares solver combines up to `depth` chunks per sequence. If packing whole tails
    would exceed the `max_padding` ratio, they are split further at the cost of a second pass.

    A null or empty text produces one chunk containing only `end_id`. Every row is packed, even if
    its id is null or duplicated. Other columns are ignored, and empty input produces no rows.
    """

    vocabulary: Vocabulary
    window: int = 2048
    end_id: int = 1
    depth: int = 3
    max_padding: float = 0.02

    def __post_init__(self) -> None:
        if self.window < 1 or self.depth < 1:
            raise ValueError("window and depth must be at least 1")

    def layout(self, df: DataFrame) -> DataFrame:
        """Return the placement of each chunk, without its token ids.

        Each row has `doc_id`, the chunk's `start` and `length` within the document's `doc_tokens`,
        `ids_crc32` (the CRC-32 of its ids as little-endian uint32), `sequence_id` and `offset`.
        """
        assigned_df = _assign_sequences(*self._cut_and_plan(df, with_ids=False))
        return assigned_df.select(*_CHUNK_COLUMNS, "sequence_id", "offset")

    def sequences(self, df: DataFrame, pad_id: int = 0) -> DataFrame:
        """Return one row per sequence: `sequence_id`, `ids`, and its chunks' `doc_ids` and `lengths`.

        Each sequence is padded to the window size unless its length is already a power of two.
        """
        chunks_df, patterns = self._cut_and_plan(df, with_ids=True)
        assigned_df = _assign_sequences(chunks_df.drop("ids"), patterns)
        sorted_chunks = sort_array(
            collect_list(struct("offset", "doc_id", "length", "ids"))
        )
        n_padding = f"IF(bit_count(n_tokens) = 1, 0, int({self.window} - n_tokens))"
        return (
            assigned_df.join(chunks_df.select("key", "start", "ids"), ["key", "start"])
            .groupBy("sequence_id")
            .agg(sorted_chunks.alias("parts"), F.sum("length").alias("n_tokens"))
            .selectExpr(
                "sequence_id",
                f"concat(flatten(parts.ids), array_repeat({pad_id}, {n_padding})) AS ids",
                "parts.doc_id AS doc_ids",
                "parts.length AS lengths",
            )
        )

    def _cut_and_plan(
        self, df: DataFrame, with_ids: bool
    ) -> tuple[DataFrame, list[Pattern]]:
        texts_df = Documents.of(df).texts
        schema = ", ".join(f"{name} BIGINT" for name in ("key", *_CHUNK_COLUMNS))
        schema += ", ids ARRAY<INT>" if with_ids else ""
        chunker = partial(
            _chunk_documents, window=self.window, end_id=self.end_id, with_ids=with_ids
        )

        def build_chunks(longest_tail: int) -> DataFrame:
            chunk_fn = partial(chunker, longest_tail=longest_tail)
            return store(map_encoded(texts_df, self.vocabulary, chunk_fn, schema))

        chunks_df = build_chunks(self.window)
        histogram = np.zeros(self.window + 1, np.int64)
        for length, n_chunks in chunks_df.groupBy("length").count().collect():
            histogram[length] = n_chunks
        patterns, longest_tail = plan_packing(histogram, self.depth), self.window
        while (
            longest_tail > 1
            and compute_padding_ratio(patterns, self.window) > self.max_padding
        ):
            longest_tail //= 2
            patterns = plan_packing(
                _split_histogram_tails(histogram, longest_tail), self.depth
            )
        return (
            chunks_df if longest_tail == self.window else build_chunks(longest_tail)
        ), patterns
