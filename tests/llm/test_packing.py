"""Test that sequence packing places every token exactly once, with little padding."""

import os
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from termlens.llm import queries
from termlens.llm.bpe import DEFAULT_VOCABULARY, load_vocabulary
from termlens.llm.packing import Packer
from termlens.llm.packing_plan import plan_packing, solve_repeat_counts
from tests import brute_force
from tests.llm.corpora import edge_case_documents, make_documents_df


def token_ids(documents) -> list[tuple[int | None, list[int]]]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in documents
    ]


def check_packing_utilization(chunks, documents, window: int) -> float:
    """Assert that chunks cover documents and sequences with no gaps or overlaps; return utilization."""
    unmatched = Counter(
        (c.doc_id, c.doc_tokens, c.start, c.length, c.ids_crc32) for c in chunks
    )
    chunk_lengths = {(c.doc_tokens, c.start): c.length for c in chunks}
    for doc_id, ids in token_ids(documents):
        start = 0
        while start < len(ids):
            length = chunk_lengths[len(ids), start]
            crc = zlib.crc32(struct.pack(f"<{length}I", *ids[start : start + length]))
            unmatched[doc_id, len(ids), start, length, crc] -= 1
            start += length
    assert not any(unmatched.values())

    sequence_sizes = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_sizes[chunk.sequence_id]
        sequence_sizes[chunk.sequence_id] += chunk.length
    assert max(sequence_sizes.values()) <= window and sorted(sequence_sizes) == list(
        range(len(sequence_sizes))
    )
    return sum(sequence_sizes.values()) / len(sequence_sizes) / window


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 9) | st.integers(0, 10**11), min_size=1), st.integers(1, 4)
)
def test_plan_matches_length_histogram_exactly(counts, depth):
    histogram = np.array([0, *counts])
    planned = np.zeros_like(histogram)
    for pattern in plan_packing(histogram, depth):
        assert 0 < pattern.size <= len(counts) and pattern.repeats > 0
        for length, count in pattern.runs:
            planned[length] += count * pattern.repeats
    assert planned.tolist() == histogram.tolist()


def test_repeat_counts_satisfy_optimality_conditions():
    rng = np.random.default_rng(0)
    combinations = rng.integers(30, size=(50, 3))
    demand = rng.integers(100, size=30)
    counts = solve_repeat_counts(combinations, demand, np.ones(30))
    supply = np.bincount(combinations.ravel(), np.repeat(counts, 3), 30)
    gradient = (demand - supply)[combinations].sum(axis=1)
    assert (
        counts.min() >= 0
        and gradient.max() < 1e-6
        and np.allclose(gradient[counts > 0], 0)
    )


def test_least_squares_finds_packing_that_best_fit_misses():
    histogram = np.bincount([4, 3, 3] * 100, minlength=11)
    assert [(pattern.size, pattern.repeats) for pattern in plan_packing(histogram)] == [
        (10, 100)
    ]


def test_handles_edge_case_documents(spark):
    chunks = (
        Packer(load_vocabulary(spark))
        .layout(make_documents_df(spark, edge_case_documents()))
        .collect()
    )
    assert check_packing_utilization(chunks, edge_case_documents(), 2048) > 0.95


def test_sample_corpus_padding_is_under_one_percent(spark, sample_tables):
    documents = [
        (row.doc_id, row.text) for row in brute_force.table(sample_tables, "documents")
    ]
    assert (
        check_packing_utilization(
            queries.packing(spark, sample_tables).collect(), documents, 2048
        )
        > 0.99
    )


def test_splits_remainders_too_long_to_share_a_window(spark):
    documents = [(n, "a " * 165) for n in range(200)]
    chunks = (
        Packer(load_vocabulary(spark), window=301)
        .layout(make_documents_df(spark, documents))
        .collect()
    )
    assert check_packing_utilization(chunks, documents, 301) > 0.97


@pytest.mark.parametrize(("n_words", "padded"), [(5, 8), (6, 16)])
def test_sequences_are_padded_unless_length_is_power_of_two(spark, n_words, padded):
    documents = [(1, "a " * n_words), (2, "b")]
    packer = Packer(load_vocabulary(spark), window=16)
    ids = dict(token_ids(documents))
    (sequence,) = packer.sequences(
        make_documents_df(spark, documents), pad_id=7
    ).collect()
    assert sequence.ids == [*ids[1], *ids[2], *[7] * 16][:padded]
    assert (sequence.doc_ids, sequence.lengths) == ([1, 2], [n_words + 1, 2])
