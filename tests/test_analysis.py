"""Brute-force checks for analyses that SQL cannot express or whose pruning needs harder cases."""

import math
import random
from collections import Counter
from itertools import combinations, permutations, product

import numpy as np
import pytest

from termlens.analysis import contrasts, measures, permutation, structure
from termlens.plans import measures as measure_plans
from termlens.plans import structure as structure_plans
from termlens.sources.tables import Warehouse
from tests import brute_force
from tests.helpers import assert_rows, make_corpus


def make_skewed_reviews(seed, signal=True):
    """Generate reviews with a long-tail vocabulary, a dominant category and one without terms."""
    rng = random.Random(seed)
    words = ["".join(letters) for letters in product("bcdfgh", "aeiou", "klmnp")]
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    reviews = [("Termless", "42")]
    for category in rng.choices("ABCDE", [12, 5, 3, 2, 0.3], k=400):
        marker = [category * 3] if signal and rng.random() < 0.6 else []
        reviews.append((category, " ".join(marker + rng.choices(words, weights, k=6))))
    return reviews


def tokenized(reviews):
    return [(category, brute_force.tokens(text)) for category, text in reviews]


def rank_top_k(candidates, k):
    """Rank (chi2, term, ...) tuples by descending chi2, then term, and return the top k."""
    return enumerate(sorted(candidates, key=lambda c: (-c[0], c[1]))[:k], start=1)


@pytest.mark.parametrize("k", [1, 7])
def test_signed_selection_includes_terms_absent_from_category(spark, k):
    reviews = make_skewed_reviews(1)
    marginals = brute_force.marginals(tokenized(reviews))
    doc_freqs = {term: counts[1] for (_, term), counts in marginals.items()}
    expected = []
    for category, n_cat in Counter(category for category, _ in reviews).items():
        for direction, sign in [("over", 1), ("under", -1)]:
            cells = [
                (t, marginals.get((category, t), [0])[0], n)
                for t, n in doc_freqs.items()
            ]
            candidates = [
                (brute_force.chi2(a, n_term, n_cat, len(reviews)), term, a)
                for term, a, n_term in cells
                if sign * (a * len(reviews) - n_term * n_cat) > 0
            ]
            for rank, (chi2, term, a) in rank_top_k(candidates, k):
                expected.append((category, direction, rank, term, a, chi2))
    assert_rows(
        contrasts.select_signed_terms(make_corpus(spark, reviews).counts(), k), expected
    )


@pytest.mark.parametrize("k", [1, 5])
def test_pruned_pair_contrasts_match_brute_force(spark, k, either_size):
    reviews = make_skewed_reviews(2)
    expected = []
    for pair in permutations({category for category, _ in reviews}, 2):
        marginals = brute_force.marginals(
            [doc for doc in tokenized(reviews) if doc[0] in pair]
        )
        candidates = [
            (brute_force.chi2(a, n_term, n_cat, n_docs), term)
            for (category, term), (a, n_term, n_cat, n_docs) in marginals.items()
            if category == pair[0] and a * n_docs > n_term * n_cat
        ]
        expected += [
            (*pair, rank, term, chi2)
            for rank, (chi2, term) in rank_top_k(candidates, k)
        ]
    assert_rows(
        contrasts.select_pair_contrasts(make_corpus(spark, reviews).counts(), k),
        expected,
    )


def benjamini_hochberg(docs, fdr=0.05):
    tests = []
    for (category, term), (a, t, c, n) in brute_force.marginals(docs).items():
        if min(t, n - t) * min(c, n - c) >= 5 * n:
            chi2 = brute_force.chi2(a, t, c, n)
            tests.append((category, term, chi2, math.erfc(math.sqrt(chi2 / 2))))
    tests.sort(key=lambda test: test[3])
    passing = [
        i for i, test in enumerate(tests, start=1) if test[3] <= fdr * i / len(tests)
    ]
    return [
        (*test, i <= max(passing, default=0)) for i, test in enumerate(tests, start=1)
    ]


def test_significance_follows_benjamini_hochberg(spark, tables, either_size):
    expected = benjamini_hochberg(brute_force.labelled_documents(tables))
    assert {test[-1] for test in expected} == {True, False}
    assert_rows(measure_plans.significant_terms(spark, tables), expected)


def test_independent_terms_are_not_significant(spark):
    counts = make_corpus(spark, list(product("AB", ["aa", "bb"])) * 6).counts()
    expected = [
        (category, term, 0.0, 1.0, False)
        for category, term in product("AB", ["aa", "bb"])
    ]
    assert_rows(measures.compute_term_significance(counts), expected)


def merges(docs):
    def cosine_similarity(left, right):
        squared_norms = (
            sum(n * n for n in vectors[name].values()) for name in (left, right)
        )
        dot = sum(n * vectors[right][term] for term, n in vectors[left].items())
        return dot / math.sqrt(math.prod(squared_norms))

    vectors = {}
    for (category, term), (a, *_) in brute_force.marginals(docs).items():
        vectors.setdefault(category, Counter())[term] = a
    cluster_sizes = dict.fromkeys(vectors, 1)
    rows = []
    while len(vectors) > 1:
        a, b = min(
            combinations(sorted(vectors), 2),
            key=lambda pair: -round(cosine_similarity(*pair), 9),
        )
        cluster_sizes[a] += cluster_sizes[b]
        rows.append((len(rows) + 1, a, b, cosine_similarity(a, b), cluster_sizes[a]))
        vectors[a] += vectors.pop(b)
    return rows


def test_dendrogram_matches_brute_force_clustering(spark, tables):
    expected = merges(brute_force.labelled_documents(tables))
    assert_rows(structure_plans.category_merge_tree(spark, tables), expected)


def test_dendrogram_handles_ties_and_disjoint_categories(spark, either_size):
    texts = ["zz", "aa bb", "cc dd", "aa bb", "cc dd", "aa ee", "yy", "42"]
    reviews = list(zip("ABCDEFGH", texts))
    dendrogram = structure.build_category_dendrogram(
        make_corpus(spark, reviews).counts()
    )
    assert_rows(dendrogram, merges(tokenized(reviews)))


def test_random_permutations_are_bijective():
    perms = [
        perm.tolist()
        for perm in permutation.RandomPermutations(30, 20, 0).deal(np.arange(30))
    ]
    assert all(sorted(perm) == list(range(30)) for perm in perms)
    assert len(set(map(tuple, perms))) > 15


def test_permutations_of_a_trillion_reviews_do_not_overflow():
    perms = permutation.RandomPermutations(10**12, 20, 0)
    positions = [0, 123_456_789_012, 10**12 - 1]
    assert max(perms.maps)[0] > 10**11
    for (stride, offset), permuted in zip(perms.maps, perms.deal(np.array(positions))):
        assert permuted.tolist() == [
            (pos * stride + offset) % 10**12 for pos in positions
        ]


def test_permutation_thresholds_agree_with_independent_permutations(spark):
    reviews = make_skewed_reviews(3, signal=False)
    rng = random.Random(8)
    labels, texts = zip(*tokenized(reviews))
    runs = [
        brute_force.rankings(list(zip(rng.sample(labels, 401), texts)))
        for _ in range(299)
    ]
    result_df = permutation.compute_permutation_thresholds(
        make_corpus(spark, reviews), 299, level=0.2
    )
    for row in result_df.where("n_cat > 20").collect():
        null_maxima = np.array([run[row.category][0][1] for run in runs])
        assert row.mean_chance_chi2 == pytest.approx(null_maxima.mean(), rel=0.08)
        assert row.threshold_chi2 == pytest.approx(
            np.quantile(null_maxima, 0.8), rel=0.15
        )


@pytest.mark.parametrize(("segment_size", "labels_at_once"), [(7, 4), (10_000, 2000)])
def test_permutation_thresholds_match_brute_force_rescoring(
    spark, odd_tables, segment_size, labels_at_once
):
    corpus = Warehouse(spark, odd_tables).reviews()
    reviews = sorted(
        permutation.shuffle_reviews(corpus, 0).collect(), key=lambda r: r.position
    )
    categories, sizes = zip(
        *sorted(Counter(review.category for review in reviews).items())
    )
    null_maxima = {category: [] for category in categories}
    labels = [
        category for category, size in zip(categories, sizes) for _ in range(size)
    ]
    for perm in permutation.RandomPermutations(len(reviews), 19, 0).deal(
        np.arange(len(reviews))
    ):
        permuted_docs = [
            (labels[i], r.tokens)
            for i, r in zip(perm, reviews)
            for _ in range(r.copies)
        ]
        rankings = brute_force.rankings(permuted_docs)
        for category in categories:
            null_maxima[category].append(
                rankings[category][0][1] if category in rankings else 0.0
            )

    expected = []
    for category, ranking in brute_force.rankings(
        brute_force.labelled_documents(odd_tables)
    ).items():
        observed_max, threshold = ranking[0][1], sorted(null_maxima[category])[-2]
        p_value = (
            1 + sum(null_max >= observed_max for null_max in null_maxima[category])
        ) / 20
        n_above = sum(chi2 > threshold for _, chi2 in ranking)
        expected.append(
            (
                category,
                19,
                sum(null_maxima[category]) / 19,
                threshold,
                observed_max,
                p_value,
                n_above,
            )
        )
    result_df = permutation.compute_permutation_thresholds(
        corpus, 19, 0.1, 0, segment_size, labels_at_once
    )
    assert_rows(result_df.drop("n_cat"), expected)


def test_permutation_thresholds_distinguish_signal_from_noise(spark):
    def compute_p_values(signal):
        result_df = permutation.compute_permutation_thresholds(
            make_corpus(spark, make_skewed_reviews(3, signal))
        )
        return [row.p_value for row in result_df.where("n_cat > 20").collect()]

    assert compute_p_values(signal=True) == [0.01] * 4
    assert np.median(compute_p_values(signal=False)) > 0.1


def test_rejects_too_few_permutations(shop):
    with pytest.raises(ValueError, match="shuffles"):
        permutation.compute_permutation_thresholds(shop, shuffles=10)
