"""Tests that approximate results stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from itertools import product
from unittest import mock

import pytest

from termlens.analysis.sketches import (
    CountMinSketch,
    estimate_frequent_terms,
    select_from_shortlist,
)
from termlens.operators.counting import TermCounts
from termlens.operators.records import parse_reviews, reject_malformed
from termlens.plans import sketches
from termlens.profiles import FREQUENCY
from termlens.sources.tables import Warehouse
from tests import brute_force
from tests.helpers import assert_rows, make_corpus


def test_approx_vocabulary_sizes_within_error_bound_at_every_grain(spark, tables):
    exact_vocabularies = defaultdict(set)
    for review in brute_force.reviews(tables):
        if review.reviewed_at and review.terms:
            category = review.category
            year = review.reviewed_at.year
            exact_vocabularies["category_year", category, year].update(review.terms)
            exact_vocabularies["category", category, None].update(review.terms)
            exact_vocabularies["year", None, year].update(review.terms)
            exact_vocabularies["total", None, None].update(review.terms)

    actual_rows = sketches.approx_vocabulary_sizes(spark, tables).collect()
    assert Counter(row[:3] for row in actual_rows) == Counter(exact_vocabularies.keys())
    for row in actual_rows:
        exact_size = len(exact_vocabularies[row[:3]])
        assert abs(row.vocabulary - exact_size) <= max(2, 0.05 * exact_size)


def assert_heavy_hitters(actual_rows, tables, share, error):
    exact_counts = defaultdict(Counter)
    for review in brute_force.reviews(tables, "frequency"):
        exact_counts[review.category].update(review.terms)
    estimates = {(row.category, row.term): row.tf_estimate for row in actual_rows}
    assert len(estimates) == len(actual_rows)
    for category, frequencies in exact_counts.items():
        threshold = share * frequencies.total()
        assert all(
            (category, term) in estimates
            for term, n in frequencies.items()
            if n >= threshold
        )
    for (category, term), estimate in estimates.items():
        total = exact_counts[category].total()
        assert exact_counts[category][term] >= (share - error) * total
        assert abs(estimate - exact_counts[category][term]) <= error / 2 * total


def test_approx_frequent_terms_within_error_bound(spark, tables):
    actual_rows = sketches.approx_frequent_terms(spark, tables).collect()
    assert_heavy_hitters(actual_rows, tables, share=0.005, error=0.001)


def test_frequent_terms_with_sketch_much_smaller_than_vocabulary(spark, sample_tables):
    corpus = Warehouse(spark, sample_tables).reviews(FREQUENCY)
    actual_rows = estimate_frequent_terms(corpus, share=0.015, error=0.01).collect()
    assert_heavy_hitters(actual_rows, sample_tables, share=0.015, error=0.01)


def test_approx_score_quantiles_within_rank_error_bound(spark, tables):
    rankings = brute_force.rankings(brute_force.labelled_documents(tables))
    actual_rows = sketches.approx_score_quantiles(spark, tables).collect()
    assert sorted(row[:2] for row in actual_rows) == sorted(
        product(rankings, (50, 90, 99))
    )
    for category, percentile, n_terms, score in actual_rows:
        scores = sorted(chi2 for _, chi2 in rankings[category])
        assert n_terms == len(scores)
        assert any(
            abs(position - n_terms * percentile / 100) <= 0.001 * n_terms + 1
            for position, chi2 in enumerate(scores, start=1)
            if math.isclose(chi2, score)
        )


def test_approx_term_counts_never_underestimate_and_rarely_exceed_error_bound(
    spark, tables
):
    exact_counts = Counter(
        term for review in brute_force.reviews(tables) for term in set(review.terms)
    )
    new_reviews = reject_malformed(
        parse_reviews(Warehouse(spark, tables).lines())
    ).collect()
    query_terms = {term for row in new_reviews for term in brute_force.tokens(row.text)}
    query_terms -= brute_force.stopwords(tables)

    actual_rows = sketches.approx_term_count_lookup(spark, tables).collect()
    assert sorted(row.term for row in actual_rows) == sorted(query_terms)
    errors = [row.n_estimate - exact_counts[row.term] for row in actual_rows]
    error_bound = math.ceil(exact_counts.total() / 100_000)
    assert min(errors) >= 0
    assert sum(error > error_bound for error in errors) <= 0.01 * len(errors)


def test_count_min_sketch_with_collisions_has_bounded_size_and_never_underestimates(
    shop,
):
    sketch = CountMinSketch(depth=2, width=3)
    summary_df = sketch.summarize(shop.postings())
    exact_counts = Counter(row.term for row in shop.postings().collect())
    assert summary_df.count() <= 6
    assert all(
        n >= exact_counts[term]
        for term, n in sketch.estimate(summary_df, shop.postings()).collect()
    )


def test_approx_top_terms_retain_most_of_exact_score_total(spark, tables):
    rankings = brute_force.rankings(brute_force.labelled_documents(tables))
    rows_by_category = defaultdict(list)
    for row in sorted(sketches.approx_top_terms(spark, tables).collect()):
        rows_by_category[row.category].append(row)
    assert rows_by_category.keys() == rankings.keys()
    for category, rows in rows_by_category.items():
        exact_scores, exact_top_k = dict(rankings[category]), rankings[category][:75]
        assert [row.rank for row in rows] == list(range(1, len(exact_top_k) + 1))
        assert len({row.term for row in rows}) == len(exact_top_k)
        assert rows == sorted(rows, key=lambda row: (-row.chi2, row.term))
        assert all(math.isclose(row.chi2, exact_scores[row.term]) for row in rows)
        assert sum(row.chi2 for row in rows) >= 0.95 * sum(
            chi2 for _, chi2 in exact_top_k
        )


@pytest.mark.parametrize("per_category", [5, 300])
def test_full_quality_matches_exact_scores_for_any_shortlist_size(
    spark, sample_tables, per_category
):
    corpus = Warehouse(spark, sample_tables).reviews()
    actual_df = select_from_shortlist(
        corpus, k=10, quality=1.0, per_category=per_category
    )
    assert_rows(
        actual_df.drop("term"), corpus.select_terms(k=10).drop("term").collect()
    )


def test_shortlist_prunes_long_tail_before_counting(spark):
    rare_terms = ["".join(letters) for letters in product("abcdefghijkl", repeat=3)]
    reviews = [
        ("AB"[n % 2], f"{('xx', 'yy')[n % 2]} {word}")
        for n, word in enumerate(rare_terms)
    ]
    with mock.patch.object(
        TermCounts, "of_tally", wraps=TermCounts.of_tally
    ) as of_tally_spy:
        actual_df = select_from_shortlist(
            make_corpus(spark, reviews), k=1, per_category=20
        )
    assert_rows(actual_df, [("A", 1, "xx", 1728.0), ("B", 1, "yy", 1728.0)])
    assert (
        of_tally_spy.call_count == 1
        and of_tally_spy.call_args.args[0].count() <= 2 * 21
    )
