"""Exact substring deduplication using sharded suffix arrays.

A suffix array of the whole corpus cannot be built in one task, and arbitrary sharding would miss
cross-shard matches. The data is therefore partitioned by content: all windows with the same anchor
go to the same shard, and equal windows have equal anchors (see `termlens.llm.anchors`).

- A run of windows with a unique anchor cannot match, so its text is not shuffled to a shard.
- For a run that occurs many times, two copies are enough for the suffix array to detect the match.
- A passage's anchors are routed by its first document, so that its runs merge back into one chunk.
- A skewed anchor with too many distinct runs for one shard is split by longer anchors, and finally
  by whole windows. This bounds shard size however common a passage is, without dropping any data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    expr,
    inline,
    lit,
    pmod,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from termlens.llm.anchors import split_into_segments
from termlens.llm.arrays import to_byte_buffer, merge_spans, concat_ranges
from termlens.llm.documents import Documents, shuffle_hash_join
from termlens.llm.groups import with_group_aggregates
from termlens.llm.spans import (
    SPANS_TYPE,
    remove_byte_spans,
    flatten_spans,
    to_span_array,
)
from termlens.llm.staging import Stage, staging, store
from termlens.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from termlens.llm.tasks import Columns, map_blocks, map_groups
from termlens.operators.joins import get_shuffle_partitions

# A chunk (one row of `stretches`) is a slice of a document starting at byte offset `origin`.
# A run is the set of windows whose start offsets in a document lie in [`start`, `end`).
_CHUNK_SCHEMA = "key BIGINT, origin BIGINT, route BIGINT, text BINARY"
_RUN_SCHEMA = "key BIGINT, start BIGINT, end BIGINT"
_SEGMENT_SCHEMA = (
    f"{_RUN_SCHEMA}, origin BIGINT, anchor BIGINT, recurs BOOLEAN, digest BINARY"
)
_RESULT_SCHEMA = (
    f"doc_id BIGINT, n_bytes BIGINT, n_removed BIGINT, spans {SPANS_TYPE}, kept BINARY"
)

_SEPARATOR = 256
_ANCHORING_BLOCK_BYTES = 256 << 10
_PASSAGE_BYTES = 4096


def _segment_chunks(stretches: pa.RecordBatch, window: int, anchor: int) -> Columns:
    data, offsets = to_byte_buffer(stretches["text"])
    segments = split_into_segments(data, offsets, window, anchor)
    buffer = memoryview(data)
    origins = stretches["origin"].to_numpy()[segments.texts]
    shifts = origins - offsets[segments.texts]
    byte_ranges = zip(segments.starts.tolist(), (segments.ends + window - 1).tolist())
    return {
        "key": stretches["key"].take(segments.texts),
        "start": segments.starts + shifts,
        "end": segments.ends + shifts,
        "origin": origins,
        "anchor": segments.anchors,
        "recurs": segments.recurs,
        "digest": [
            xxhash.xxh3_128_digest(buffer[start:end]) for start, end in byte_ranges
        ],
    }


def _extract_run_bytes(stretches: pa.RecordBatch, window: int) -> Columns:
    """Extract the bytes of each chunk's `runs`, merging adjacent runs with the same route."""
    rows, starts, ends = flatten_spans(stretches["runs"])
    routes = stretches["runs"].flatten().field("route")
    is_first = np.ones(len(rows), bool)
    is_first[1:] = (np.diff(rows) != 0) | (starts[1:] != ends[:-1])
    is_first[1:] |= np.diff(routes.fill_null(-1).to_numpy()) != 0
    rows = rows[is_first]
    starts = starts[is_first]
    ends = ends[np.roll(is_first, -1)]

    data, offsets = to_byte_buffer(stretches["text"])
    shifts = (offsets[:-1] - stretches["origin"].to_numpy())[rows]
    byte_ranges = zip((starts + shifts).tolist(), (ends + shifts + window - 1).tolist())
    return {
        "key": stretches["key"].take(rows),
        "origin": starts,
        "route": routes.filter(is_first),
        "text": [data[start:end].tobytes() for start, end in byte_ranges],
    }


def _find_repeated_runs(shard: pa.Table, window: int) -> Columns:
    """Find runs of repeated windows in a shard by comparing adjacent suffix array entries."""
    data, offsets = to_byte_buffer(shard["text"].combine_chunks())
    symbols = np.insert(data.astype(np.int16), offsets[1:], _SEPARATOR)
    offsets = offsets + np.arange(len(offsets))
    predecessors, lcp = compute_permuted_lcp(symbols, build_suffix_array(symbols))
    is_repeated = lcp >= window
    is_repeated[predecessors[is_repeated]] = True
    is_repeated[concat_ranges(offsets[1:] - window, np.full(len(shard), window))] = (
        False
    )

    starts, ends = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    rows = np.searchsorted(offsets, starts, side="right") - 1
    shifts = shard["origin"].to_numpy()[rows] - offsets[rows]
    return {
        "key": shard["key"].to_numpy()[rows],
        "start": starts + shifts,
        "end": ends + shifts,
    }


def _remove_runs(block: pa.RecordBatch, window: int) -> Columns:
    rows, starts, ends = flatten_spans(block["runs"])
    rows, starts, ends = merge_spans(rows, starts, ends + window - 1)
    return {
        "doc_id": block["doc_id"],
        "n_bytes": pc.binary_length(block["text"]),
        "n_removed": np.bincount(rows, ends - starts, len(block)).astype(np.int64),
        "spans": to_span_array(
            starts, ends, np.searchsorted(rows, np.arange(len(block) + 1))
        ),
        "kept": remove_byte_spans(block["text"], rows, starts, ends),
    }


@dataclass(frozen=True)
class _RepeatFinder:
    """Runs the Spark jobs that partition chunks into shards and find the repeated runs."""

    window: int
    shard_bytes: int
    stage: Stage

    def repeated_runs(
        self, stretches: DataFrame, anchor_lengths: Sequence[int]
    ) -> DataFrame:
        """Return all runs of repeated windows, trying the given anchor lengths in order."""
        segment_fn = partial(
            _segment_chunks, window=self.window, anchor=anchor_lengths[0]
        )
        segments = self.stage(
            map_blocks(stretches, segment_fn, _SEGMENT_SCHEMA, _ANCHORING_BLOCK_BYTES)
        )
        is_shared = expr("count(*) > 1 OR any(recurs) AS is_shared")
        candidates = self.stage(
            with_group_aggregates(segments, "anchor", is_shared, having="is_shared")
        )
        representatives = self.stage(
            self._route(candidates, may_defer=len(anchor_lengths) > 1)
        )
        runs = sort_array(collect_list(struct("start", "end", "route"))).alias("runs")
        join_keys = ["key", "origin"]
        chunks_with_runs = shuffle_hash_join(
            stretches, representatives.groupBy(join_keys).agg(runs), "inner", join_keys
        )
        run_chunks = self.stage(
            map_blocks(
                chunks_with_runs,
                partial(_extract_run_bytes, window=self.window),
                _CHUNK_SCHEMA,
            )
        )

        n_bytes, n_deferred = run_chunks.selectExpr(
            "sum(IF(route IS NULL, 0, length(text)))", "count_if(route IS NULL)"
        ).first()
        shard_id = pmod(xxhash64("route"), lit((n_bytes or 0) // self.shard_bytes + 1))
        shards = run_chunks.where("route IS NOT NULL").withColumn(
            "shard", shard_id.cast("int")
        )
        # Repeated text compresses so well that AQE would coalesce it into too few partitions.
        shards = shards.repartitionById(
            get_shuffle_partitions(shards.sparkSession), "shard"
        )
        matched = map_groups(
            shards,
            "shard",
            partial(_find_repeated_runs, window=self.window),
            _RUN_SCHEMA,
        )
        extra_copies = candidates.join(representatives, ["key", "start"], "left_anti")
        duplicate_runs = matched.union(extra_copies.select(matched.columns))
        if not n_deferred:
            return duplicate_runs
        deferred = run_chunks.where("route IS NULL").drop("route")
        return duplicate_runs.union(self.repeated_runs(deferred, anchor_lengths[1:]))

    def _route(self, candidates: DataFrame, may_defer: bool) -> DataFrame:
        """Keep up to two copies of each run and assign its anchor's `route` (partition key).

        The route is null if the anchor has too much data for one shard and `may_defer` is set.
        """
        fields = ("key", "start", "end", "origin")
        location = struct(*fields)
        copies = array_distinct(array(F.min(location), F.max(location))).alias("copies")
        distinct_runs = candidates.groupBy("anchor", "digest").agg(copies)
        representatives = with_group_aggregates(
            distinct_runs.select("anchor", inline("copies")),
            "anchor",
            expr(f"sum(end - start + {self.window - 1}) AS load"),
            expr(f"min(struct(key, start DIV {_PASSAGE_BYTES})) AS first_passage"),
        )
        anchor_bytes = col("load")
        must_route = lit(not may_defer)
        route = when(
            anchor_bytes <= self.shard_bytes // 32, xxhash64("first_passage")
        ).when(must_route | (anchor_bytes <= self.shard_bytes // 4), col("anchor"))
        return representatives.select(
            *fields, shiftrightunsigned(route, 1).alias("route")
        )


def find_repeated_bytes(
    df: DataFrame, window: int = 400, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Find and remove duplicate substrings of at least `window` bytes.

    Returns one row per document with `doc_id`, `n_bytes`, `n_removed`, the removed `spans` and the
    `kept` bytes.

    A byte of the UTF-8 text is removed if it lies in a `window`-byte substring that also occurs at
    another position, in the same document or a different one. All occurrences are removed, so a
    duplicate row loses its whole text if it is long enough. Matches never span document boundaries.
    Null text is treated as empty, and text shorter than the window is never changed. A span may
    split a multi-byte character, which is why `kept` is binary.

    `shard_bytes` is the target input size of one suffix array and does not affect the result.
    """
    if window < 1:
        raise ValueError("a window has at least one byte")
    documents = Documents.of(df)
    texts = documents.texts.withColumn("text", col("text").cast("binary"))
    initial_chunks = texts.select("key", lit(0).cast("long").alias("origin"), "text")
    anchor_lengths = sorted({-(-window * percent // 100) for percent in (25, 80, 100)})
    with staging(documents.spark) as stage:
        duplicate_runs = _RepeatFinder(window, shard_bytes, stage).repeated_runs(
            initial_chunks, anchor_lengths
        )
        runs = collect_list(struct("start", "end")).alias("runs")
        runs_by_key = store(duplicate_runs.groupBy("key").agg(runs))
    return map_blocks(
        shuffle_hash_join(texts, runs_by_key, "left"),
        partial(_remove_runs, window=window),
        _RESULT_SCHEMA,
    )
