"""Test near-duplicate detection against a brute-force pairwise comparison."""

import numpy as np
import pytest

from termlens.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from termlens.llm.superminhash import SIGNATURE_SIZE, LshBanding, compute_signatures
from tests.helpers import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    replace_random_words,
    edge_case_documents,
    random_text,
    make_documents_df,
)


def assert_matches_brute_force(spark, documents, percent=75, **options):
    representatives = brute_force.near_duplicate_representatives(
        [text for _, text in documents], percent
    )
    expected = [
        (
            doc_id,
            len(brute_force.shingles(text)),
            documents[representative][0],
            representative == index,
        )
        for index, ((doc_id, text), representative) in enumerate(
            zip(documents, representatives)
        )
    ]
    result_df = find_near_duplicates(
        make_documents_df(spark, documents), percent / 100, **options
    )
    assert_rows(result_df.drop("key"), expected)


@pytest.mark.parametrize("union", [4, 40, 400])
def test_signatures_are_unbiased_have_lower_variance_than_minhash_and_share_lsh_bucket(
    union,
):
    n_pairs, subset_size = 1500, union * 3 // 4
    elements = np.random.default_rng(0).integers(
        2**64, size=(n_pairs, union), dtype=np.uint64
    )
    full_signatures = compute_signatures(elements.ravel(), np.full(n_pairs, union))
    subset_signatures = compute_signatures(
        elements[:, :subset_size].ravel(), np.full(n_pairs, subset_size)
    )
    estimates = (full_signatures == subset_signatures).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.003)
    assert estimates.var() < 0.85 * 0.75 * 0.25 / SIGNATURE_SIZE
    banding = LshBanding.for_similarity(0.75, 1e-5)
    assert (
        (banding.buckets(full_signatures) == banding.buckets(subset_signatures))
        .any(axis=1)
        .all()
    )


def test_early_termination_does_not_change_signatures():
    elements = np.arange(300, dtype=np.uint64)
    element_signatures = compute_signatures(elements, np.ones(300, int))
    set_signatures = compute_signatures(elements, np.array([7, 0, 293]))
    assert (
        set_signatures[[0, 2]]
        == [element_signatures[:7].min(axis=0), element_signatures[7:].min(axis=0)]
    ).all()


def test_handles_edge_case_documents(spark):
    assert_matches_brute_force(spark, edge_case_documents())


def test_threshold_is_exact_and_matches_are_transitive(spark):
    at_threshold, below_threshold, chain = (
        random_text(400, seed).split() for seed in range(3)
    )
    texts = [
        at_threshold[:79],
        at_threshold[:104],
        below_threshold[:79],
        below_threshold[:105],
        *(chain[n:][:100] for n in range(0, 300, 9)),
    ]
    assert_matches_brute_force(
        spark, [(n, " ".join(words)) for n, words in enumerate(texts[::-1])]
    )


@pytest.mark.parametrize("percent", [60, 75])
def test_splitting_large_buckets_into_small_tiles_loses_no_matches(spark, percent):
    base = random_text(80, "base")
    boilerplate = random_text(60, "boilerplate")
    texts = [replace_random_words(base, 4 - n // 30, n) for n in range(120)]
    texts += [f"{boilerplate} {random_text(40 - n // 3, n)}" for n in range(120)]
    texts += [replace_random_words(text, 1, n) for n, text in enumerate(texts[::7])]
    assert_matches_brute_force(
        spark, list(enumerate(texts)), percent, tile_shingles=6000
    )


def test_drop_near_duplicates_preserves_retained_rows(spark):
    df = make_documents_df(spark, [(1, "A  b"), (2, "a B"), (3, None), (4, None)])
    expected = [(1, "A  b"), (3, None), (4, None)]
    assert_rows(
        drop_near_duplicates(df), [(*row, *CLASHING_COLUMNS) for row in expected]
    )
