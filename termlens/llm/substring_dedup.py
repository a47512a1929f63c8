"""Cross-document substring deduplication by level-wise doubling.

Two documents can only share a window if they share both its halves. Short windows are therefore
compared first, and only the duplicates are joined into windows of twice the length, until the
target length is reached or no candidates remain. A longer window's hash is derived from those of
its halves, as in Karp, Miller and Rosenberg (1972), so only the first level reads the text.

Each level shuffles twice: by hash, to find duplicates, and by document, to join the halves. For
each hash, a block sends only the windows of its first and last document for comparison, so even a
passage that occurs in a third of all documents does not become a hot key.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlens.llm.arrays import (
    GOLDEN_GAMMA,
    to_byte_buffer,
    merge_spans,
    mix64,
    concat_ranges,
    find_run_starts,
)
from termlens.llm.documents import Documents, shuffle_hash_join
from termlens.llm.parcels import PAYLOAD_SCHEMA, pack_records, unpack_records
from termlens.llm.spans import (
    SPANS_TYPE,
    remove_byte_spans,
    flatten_spans,
    to_span_array,
)
from termlens.llm.staging import staging, store
from termlens.llm.tasks import Columns, map_blocks, map_groups
from termlens.llm.words import Words, hash_windows

# Before the last level, the hash in `name` alone identifies a window, and a collision only adds a
# false candidate. The last level compares the hashes of both halves. `is_settled` marks a window
# already identified as a duplicate within its own block.
_WINDOW_DTYPE = np.dtype(
    [
        ("name", "u8"),
        ("second_name", "u8"),
        ("key", "i8"),
        ("start", "i4"),
        ("is_settled", "?"),
    ]
)
_BYTES_PER_WORD = 6
_RESULT_SCHEMA = f"key BIGINT, doc_id BIGINT, n_words BIGINT, n_removed BIGINT, spans {SPANS_TYPE}, text STRING"


@dataclass(frozen=True)
class _WindowLevel:
    """Processes the windows of one length, partitioned into `n_groups` groups."""

    length: int
    is_last: bool
    n_groups: int

    def seed(self, block: pa.RecordBatch) -> Columns:
        """Emit every window in a block of texts."""
        words = Words.of(block["text"])
        window_counts = np.maximum(words.counts - self.length + 1, 0)
        windows = np.zeros(window_counts.sum(), _WINDOW_DTYPE)
        hashes = hash_windows(words.hashes(), self.length)
        windows["name"] = hashes[concat_ranges(words.bounds[:-1], window_counts)]
        windows["key"] = np.repeat(block["key"].to_numpy(), window_counts)
        windows["start"] = concat_ranges(0, window_counts)
        return self._send(windows)

    def extend(self, survivors: pa.Table, half: int) -> Columns:
        """Emit every window whose first and last `half` words are both in `survivors`."""
        halves = unpack_records(survivors, _WINDOW_DTYPE)
        positions = pd.factorize(halves["key"])[0] << 32 | halves["start"]
        order = np.argsort(positions)
        positions = positions[order]
        second_positions = positions + (self.length - half)
        match_indices = np.minimum(
            np.searchsorted(positions, second_positions), len(positions) - 1
        )
        has_both = positions[match_indices] == second_positions

        windows = halves.take(order[has_both])
        second_hashes = halves["name"][order[match_indices[has_both]]]
        if self.is_last:
            windows["second_name"] = second_hashes
        else:
            windows["name"] = mix64(windows["name"] * GOLDEN_GAMMA + second_hashes)
        return self._send(windows)

    def judge(self, group: pa.Table) -> Columns:
        """Filter to duplicate windows and partition them by document key."""
        windows = unpack_records(group, _WINDOW_DTYPE)
        first_keys, last_keys = _first_and_last_keys(windows)
        is_duplicate = (
            windows["key"] > first_keys if self.is_last else last_keys > first_keys
        )
        survivors = windows.compress(is_duplicate | windows["is_settled"])
        if self.is_last:
            survivors["name"] = survivors["second_name"] = 0
        return pack_records(survivors, self._home(survivors))

    def _send(self, windows: np.ndarray) -> Columns:
        first_keys, last_keys = _first_and_last_keys(windows)
        windows["is_settled"] = (first_keys < windows["key"]) & (
            windows["key"] < last_keys
        )
        hash_groups = mix64(windows["name"] + windows["second_name"]) % np.uint64(
            self.n_groups
        )
        return pack_records(
            windows, np.where(windows["is_settled"], self._home(windows), hash_groups)
        )

    def _home(self, windows: np.ndarray) -> np.ndarray:
        return mix64(windows["key"].astype(np.uint64)) % np.uint64(self.n_groups)


def _first_and_last_keys(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window, return the min and max document key among windows with the same hash."""
    codes, uniques = pd.factorize(windows["name"])
    if windows["second_name"].any():
        codes, uniques = pd.factorize(
            codes << 32 | pd.factorize(windows["second_name"])[0]
        )
    keys = windows["key"].copy()
    limits = np.iinfo(np.int64)
    first_keys = np.full(len(uniques), limits.max)
    last_keys = np.full(len(uniques), limits.min)
    np.minimum.at(first_keys, codes, keys)
    np.maximum.at(last_keys, codes, keys)
    return first_keys[codes], last_keys[codes]


def _merge_covered_spans(survivors: pa.Table, length: int) -> Columns:
    windows = unpack_records(survivors, _WINDOW_DTYPE)
    keys, starts, ends = merge_spans(
        windows["key"], windows["start"], windows["start"] + length
    )
    run_starts = find_run_starts(keys)
    return {
        "key": keys[run_starts],
        "spans": to_span_array(starts, ends, np.append(run_starts, len(keys))),
    }


def _find_repeated_spans(
    documents: Documents, window: int, seed_length: int, group_windows: int
) -> DataFrame:
    """Return the word `spans` to remove for each `key` that has any."""
    if window < 1 or seed_length < 1:
        raise ValueError("a window has at least one word")
    n_windows = documents.count_bytes() // _BYTES_PER_WORD
    level = _WindowLevel(
        min(seed_length, window), False, n_windows // group_windows + 1
    )
    candidates_df = map_blocks(
        documents.texts.drop("doc_id"), level.seed, PAYLOAD_SCHEMA
    )
    with staging(documents.spark) as stage:
        while True:
            survivors_df = stage(
                map_groups(candidates_df, "destination", level.judge, PAYLOAD_SCHEMA)
            )
            n_windows = survivors_df.agg(F.sum("n_records")).first()[0]
            if level.is_last or not n_windows:
                break
            half, length = level.length, min(2 * level.length, window)
            level = _WindowLevel(
                length, length == window, n_windows // group_windows + 1
            )
            extend_fn = partial(level.extend, half=half)
            candidates_df = map_groups(
                survivors_df, "destination", extend_fn, PAYLOAD_SCHEMA
            )
        merge_fn = partial(_merge_covered_spans, length=window)
        return store(
            map_groups(
                survivors_df, "destination", merge_fn, f"key BIGINT, spans {SPANS_TYPE}"
            )
        )


def _remove_word_spans(block: pa.RecordBatch) -> Columns:
    """Remove each span from its first word up to the next retained word or the end of the text."""
    words, (row_indices, starts, ends) = Words.of(block["text"]), flatten_spans(
        block["spans"]
    )
    text_offsets = to_byte_buffer(block["text"])[1]
    word_starts = np.append(words.starts, len(words.data))
    byte_starts = word_starts[words.bounds[row_indices] + starts]
    byte_ends = np.minimum(
        word_starts[words.bounds[row_indices] + ends], text_offsets[row_indices + 1]
    )
    deduped_texts = remove_byte_spans(
        block["text"],
        row_indices,
        byte_starts - text_offsets[row_indices],
        byte_ends - text_offsets[row_indices],
    )
    return {
        "key": block["key"],
        "doc_id": block["doc_id"],
        "n_words": words.counts,
        "n_removed": np.bincount(row_indices, ends - starts, len(block)).astype(
            np.int64
        ),
        "spans": to_span_array(
            starts, ends, np.searchsorted(row_indices, np.arange(len(block) + 1))
        ),
        "text": deduped_texts.view(pa.string()),
    }


def find_repeated_passages(
    df: DataFrame, window: int = 13, seed_length: int = 4, group_windows: int = 600_000
) -> DataFrame:
    """Return each document's `doc_id`, `n_words`, `n_removed`, removed word `spans` and new `text`.

    A word is removed if it is part of `window` consecutive words that also occur in an earlier
    document. Windows are matched against the original input, so the first occurrence of a passage
    is retained, and repeats within one document are ignored. Whitespace in the remaining text is
    preserved. Null text is treated as empty, texts shorter than `window` words are never changed,
    and a duplicate row counts as a later occurrence.

    `seed_length` is the window length at the first level and `group_windows` is the number of
    windows a task holds at once. Neither affects the result. Windows are compared by 128-bit hash.
    """
    documents = Documents.of(df)
    spans_df = _find_repeated_spans(documents, window, seed_length, group_windows)
    return map_blocks(
        shuffle_hash_join(documents.texts, spans_df, "left"),
        _remove_word_spans,
        _RESULT_SCHEMA,
    ).drop("key")


def drop_repeated_passages(
    df: DataFrame, window: int = 13, seed_length: int = 4, group_windows: int = 600_000
) -> DataFrame:
    """Deduplicate `text` as in `find_repeated_passages`, preserving all rows, columns and nulls."""
    documents = Documents.of(df)
    spans_df = _find_repeated_spans(documents, window, seed_length, group_windows)
    updates_df = map_blocks(
        shuffle_hash_join(documents.texts, spans_df, "inner"),
        _remove_word_spans,
        _RESULT_SCHEMA,
    )
    return documents.rewritten(store(updates_df.select("key", "text")))
