"""Tests that rare phrases are pruned before the scoring shuffle without changing the selection."""

import random
from itertools import pairwise, product
from unittest import mock

import pytest

from termlens import Corpus
from termlens.analysis import measures
from termlens.limits import BROADCAST_BYTES, MAX_CANDIDATES
from termlens.operators import pruning
from termlens.session import session_settings
from termlens.sources.local import local_table
from tests import brute_force
from tests.helpers import (
    assert_rows,
    make_corpus,
    get_physical_plan,
    get_operator_metrics,
)

# All reviews in this module are synthetic.
WORDS = ["".join(letters) for letters in product("abcdefghijkl", repeat=3)]


def check_selection(spark, reviews, k):
    """Assert that the selected phrases match brute force and return the executed DataFrame."""
    docs = [
        (category, list(map(" ".join, pairwise(brute_force.tokens(text)))))
        for category, text in reviews
        if category and text
    ]
    selected_df = measures.select_phrases(make_corpus(spark, reviews), k)
    expected = [
        (category, rank, *scored_phrase)
        for category, ranking in brute_force.rankings(docs).items()
        for rank, scored_phrase in enumerate(ranking[:k], start=1)
    ]
    assert_rows(selected_df, expected)
    return selected_df


def test_long_tail_is_not_shuffled_for_scoring(spark):
    reviews = [
        (category, f"only {category * 2} {word}") for category in "AB" for word in WORDS
    ]
    selected_df = check_selection(spark, reviews, k=1)
    assert 0 < sum(get_operator_metrics(selected_df, "shuffleRecordsWritten")) < 10


def test_selects_negatively_associated_phrase_without_strong_positive_association(
    spark,
):
    reviews = (
        [("A", "own aa")] * 120 + [("A", "thinly spread")] + [("A", "plain")] * 879
    )
    for category in "BCDE":
        reviews += [(category, f"own {category * 2}")] * 19 + [
            (category, "thinly spread")
        ]
    selected_df = check_selection(spark, reviews, k=1)
    assert selected_df.where("category = 'A'").first().phrase == "thinly spread"


@pytest.mark.parametrize(
    "floors", [(0, 5, 5), (2, 3, 4), (9, 1, 12), (12, 12, 0.5), (8, 8, 8)]
)
def test_counts_below_min_counts_never_reach_score_threshold(floors):
    sizes = {"A": 40, "B": 12, "C": 5}
    floors = dict(zip("ABC", floors))
    min_counts = pruning._compute_min_counts(sizes, floors, 57)
    counts_below_min = [
        [0, *(a for a in range(1, n + 1) if a < min_counts[category])]
        for category, n in sizes.items()
    ]
    for counts in product(*counts_below_min):
        for category, a in zip(sizes, counts):
            assert (
                not a
                or brute_force.chi2(a, sum(counts), sizes[category], 57)
                < floors[category]
            )


def test_selects_rare_phrase_tied_with_score_threshold(spark):
    # Three of the nine reviews are in A. Phrases with 1 of 1 and 3 of 6 reviews in A both score 2.25.
    reviews = [
        ("A", "aa zz zz"),
        *[("A", "zz zz")] * 2,
        *[("B", "zz zz"), ("B", "yy")] * 3,
    ]
    selected_df = check_selection(spark, reviews, k=1)
    assert selected_df.where("category = 'A'").first().phrase == "aa zz"


@pytest.mark.parametrize(
    "reviews",
    [
        [],
        [(None, "aa bb"), ("", "aa bb"), ("A", None), ("A", "")],
        [("A", "zz zz"), ("A", "zz zz"), ("A", "aa bb")],
        [
            ("A", "aa bb"),
            ("A", "aa bb"),
            ("B", " "),
            ("C", "cc aa bb"),
            (None, "cc aa"),
        ],
    ],
    ids=["none", "incomplete", "one_category", "copies_and_no_phrases"],
)
def test_edge_case_reviews(spark, reviews):
    check_selection(spark, reviews, k=1)


def test_null_category_documents_count_towards_negative_association(spark):
    rows = (
        [("A", "own aa")] * 3
        + [("A", "not here")]
        + [("A", "plain")] * 16
        + [("A", None)]
    )
    docs_df = local_table(
        spark, rows + [(None, "not here")] * 20, "category STRING, text STRING"
    )
    expected = [("A", 1, "not here", brute_force.chi2(1, 21, 20, 40))]
    assert_rows(measures.select_phrases(Corpus(docs_df), k=1), expected)


def test_pruning_keeps_top_phrases_with_skewed_category_sizes(spark):
    rng, reviews = random.Random(1), []
    for offset, (category, size) in enumerate(
        {"A": 1501, "B": 400, "C": 53, "D": 3}.items()
    ):
        words = WORDS[offset : offset + 200]
        weights = [1 / rank for rank in range(1, 201)]
        reviews += [
            (category, " ".join(rng.choices(words, weights, k=9))) for _ in range(size)
        ]
    with mock.patch.object(
        measures, "select_terms", wraps=measures.select_terms
    ) as select_terms_spy:
        check_selection(spark, reviews, k=10)
    assert select_terms_spy.call_args.args[0].pairs.count() < 2000


@pytest.mark.parametrize("limit", [BROADCAST_BYTES, MAX_CANDIDATES])
def test_skips_pruning_and_broadcast_when_candidates_exceed_limit(spark, limit):
    counts = make_corpus(spark, [("A", "own")] * 9 + [("B", " ".join(WORDS))]).counts()
    with session_settings(spark, {limit.setting: "1000"}):
        pairs_df = pruning.prune_to_candidates(counts, k=1).pairs
    assert (
        "Broadcast" not in get_physical_plan(pairs_df)
        and pairs_df.count() == len(WORDS) + 1
    )
