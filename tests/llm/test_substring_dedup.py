"""Test substring deduplication against a brute-force reference that tracks all earlier windows."""

import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from termlens.llm.substring_dedup import drop_repeated_passages, find_repeated_passages
from termlens.llm.words import Words
from tests.helpers import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    edge_case_documents,
    random_text,
    make_documents_df,
)


def assert_matches_brute_force(spark, documents, window, **options):
    expected = []
    for (doc_id, text), mask in zip(
        documents, brute_force.repeated_words([text for _, text in documents], window)
    ):
        kept_words = [
            word
            for word, is_repeated in zip(brute_force.words(text), mask)
            if not is_repeated
        ]
        expected.append(
            (doc_id, len(mask), sum(mask), brute_force.spans(mask), kept_words)
        )
    actual = [
        (*row[:3], list(map(tuple, row.spans)), brute_force.words(row.text))
        for row in find_repeated_passages(
            make_documents_df(spark, documents), window, **options
        ).collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@given(st.lists(st.text(" \t\n\raAé\0\xa0", max_size=40), min_size=1), st.booleans())
def test_word_hashes_are_equal_iff_words_are_equal(texts, lower):
    words = Words.of(pa.array(["skipped", *texts])[1:], lower)
    expected = [
        brute_force.words(brute_force.lower(text) if lower else text) for text in texts
    ]
    assert words.counts.tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), words.hashes(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len(set(words.hashes()))


def test_edge_case_documents(spark):
    assert_matches_brute_force(spark, edge_case_documents(), 13)


@pytest.mark.parametrize(("window", "seed_length"), [(1, 4), (13, 1), (13, 4)])
def test_two_word_vocabulary_with_many_small_groups(spark, window, seed_length):
    rng = random.Random(1)
    documents = [
        (n, " ".join(rng.choices("ab", k=rng.randrange(60)))) for n in range(90)
    ]
    assert_matches_brute_force(
        spark, documents, window, seed_length=seed_length, group_windows=100
    )


def test_frequent_passage_is_kept_only_in_first_document(spark):
    frequent_passage = random_text(13, "hot")
    short_passage = random_text(12, "almost")
    documents = [
        (
            n,
            f"{random_text(5, n)} {short_passage if n % 3 else frequent_passage} end{n}",
        )
        for n in range(300)
    ]
    assert_matches_brute_force(spark, documents, 13, group_windows=500)


def test_search_terminates_when_no_candidates_remain(spark):
    assert_matches_brute_force(spark, [(n, random_text(30, n)) for n in range(5)], 13)


def test_dropping_passages_preserves_other_whitespace_columns_and_nulls(spark):
    docs_df = make_documents_df(
        spark, [(1, "a b c"), (2, " x\ta  b\nc y\n\nz a b c"), (3, None)]
    )
    deduped_df = drop_repeated_passages(docs_df, window=3)
    assert deduped_df.columns == docs_df.columns
    expected = [(1, "a b c"), (2, " x\ty\n\nz "), (3, None)]
    assert_rows(deduped_df, [(*row, *CLASHING_COLUMNS) for row in expected])
