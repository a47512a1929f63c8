"""Check plans against row-by-row reference implementations in plain Python.

These share no code with the SQL reference queries, so a spec misreading there is not masked here.
"""

import json
import math
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import cache
from itertools import combinations, pairwise

import pytest

from termlens.plans import all_plans
from termlens.sources.local import local_table
from termlens.stores.counts import ARCHIVE, CountStore
from tests import brute_force
from tests.brute_force import labelled_documents, reviews
from tests.helpers import assert_rows, make_corpus

DEFINITIONS = {}


def definition(function):
    """Register a function that produces the expected rows for the plan of the same name."""
    DEFINITIONS[function.__name__] = function
    return function


def expected_top_terms(docs, k=75):
    """Return (label, rank, term, chi2) for each label's top k terms."""
    return [
        (label, rank, term, score)
        for label, ranking in brute_force.rankings(list(docs)).items()
        for rank, (term, score) in enumerate(ranking[:k], start=1)
    ]


def expected_ranks(review_rows):
    docs = [(review.category, review.terms) for review in review_rows]
    return {
        (category, term): rank for category, rank, term, _ in expected_top_terms(docs)
    }


@cache
def lists(tables):
    """Return each category's selected terms in rank order."""
    rankings = brute_force.rankings(labelled_documents(tables))
    return {
        category: [term for term, _ in ranking[:75]]
        for category, ranking in rankings.items()
    }


def reviews_in_category(tables, category):
    return [review for review in reviews(tables) if review.category == category]


def reviews_by_selected_term(tables):
    """Yield each category and selected term with the category's reviews containing that term."""
    for category, terms in lists(tables).items():
        category_reviews = reviews_in_category(tables, category)
        for term in terms:
            yield category, term, [
                review for review in category_reviews if term in review.terms
            ]


@definition
def dictionary_coverage_curve(tables):
    for category, terms in lists(tables).items():
        for k in range(1, len(terms) + 1):
            top_k = set(terms[:k])
            covered_labels = [
                r.category for r in reviews(tables) if not top_k.isdisjoint(r.terms)
            ]
            n_in_cat = covered_labels.count(category)
            yield category, k, n_in_cat, len(covered_labels) - n_in_cat, n_in_cat / len(
                reviews_in_category(tables, category)
            )


@definition
def term_example_reviews(tables):
    for category, term, term_reviews in reviews_by_selected_term(tables):
        distinct = {(r.review_id, r.helpful_votes, r.summary) for r in term_reviews}
        ordered = sorted(distinct, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
        for rank, review in enumerate(ordered[:3], start=1):
            yield category, term, rank, *review


@definition
def selected_term_concentration(tables):
    for category, term, term_reviews in reviews_by_selected_term(tables):
        products = Counter(r.product_id for r in term_reviews if r.product_id)
        reviewers = {r.reviewer_id for r in term_reviews if r.reviewer_id}
        top_product = max(sorted(products), key=products.get, default=None)
        share = products[top_product] / len(term_reviews) if products else None
        yield category, term, len(products), len(reviewers), top_product, share


@definition
def selected_term_cooccurrence(tables):
    for category, terms in lists(tables).items():
        term_sets = [
            set(review.terms) for review in reviews_in_category(tables, category)
        ]
        for pair in combinations(sorted(terms), 2):
            overlaps = Counter(
                len(term_set.intersection(pair)) for term_set in term_sets
            )
            if overlaps[2]:
                yield category, *pair, overlaps[2], overlaps[2] / (
                    overlaps[1] + overlaps[2]
                )


@definition
def greedy_covering_terms(tables):
    for category, terms in lists(tables).items():
        uncovered = category_reviews = reviews_in_category(tables, category)
        for step in range(1, 11):
            gains = Counter(term for review in uncovered for term in set(review.terms))
            best_term = max(terms, key=gains.__getitem__)
            uncovered = [
                review for review in uncovered if best_term not in review.terms
            ]
            if gains[best_term]:
                yield category, step, best_term, gains[best_term], len(
                    category_reviews
                ) - len(uncovered)


@definition
def top_terms_by_department(tables):
    mapping = brute_force.table(tables, "category_departments")
    departments = {row.category: row.department for row in mapping if row.department}
    return expected_top_terms(
        (departments[c], terms)
        for c, terms in labelled_documents(tables)
        if c in departments
    )


@definition
def yearly_top_term_drift(tables):
    by_year = defaultdict(list)
    for review in reviews(tables):
        if review.reviewed_at:
            by_year[review.reviewed_at.year].append(review)
    for year, year_reviews in by_year.items():
        previous_ranks = expected_ranks(by_year.get(year - 1, []))
        for category, rank, term, score in expected_top_terms(
            (r.category, r.terms) for r in year_reviews
        ):
            yield year, category, rank, term, score, previous_ranks.get(
                (category, term)
            )


@definition
def rolling_top_terms(tables):
    dated = [r for r in reviews(tables) if r.reviewed_at]
    months = [12 * r.reviewed_at.year + r.reviewed_at.month - 1 for r in dated]
    for end in set(months):
        docs = [
            (r.category, r.terms)
            for r, month in zip(dated, months)
            if end - 12 < month <= end
        ]
        for row in expected_top_terms(docs):
            yield date(end // 12, end % 12 + 1, 1), *row


@definition
def selection_stability(tables):
    fold_ranks = [
        expected_ranks(r for r in reviews(tables) if r.review_id % 5 != fold)
        for fold in range(5)
    ]
    for pair in expected_ranks(reviews(tables)):
        pair_ranks = [ranks[pair] for ranks in fold_ranks if pair in ranks]
        yield *pair, len(pair_ranks), max(pair_ranks, default=None)


@definition
def category_sizes(tables):
    for category in {review.category for review in reviews(tables)}:
        docs = [review.terms for review in reviews_in_category(tables, category)]
        yield category, len(docs), docs.count([]), len(set().union(*docs)), len(
            reviews(tables)
        )


@definition
def most_frequent_terms(tables):
    counts = defaultdict(Counter)
    for review in reviews(tables, "frequency"):
        counts[review.category].update(review.terms)
    overall = sum(counts.values(), Counter())
    for category, term_counts in counts.items():
        ordered = sorted(term_counts.items(), key=lambda item: (-item[1], item[0]))
        for rank, (term, tf) in enumerate(ordered[:75], start=1):
            yield category, rank, term, tf, tf / term_counts.total(), overall[
                term
            ] / overall.total()


@definition
def stopword_usage(tables):
    entries = [
        row.raw_line.strip().lower()
        for row in brute_force.table(tables, "stopword_lines")
    ]
    token_counts = [
        Counter(brute_force.tokens(review.review_text)) for review in reviews(tables)
    ]
    for word in set(entries) - {""}:
        occurrences = [counts[word] for counts in token_counts if word in counts]
        yield word, entries.count(word), sum(occurrences), len(occurrences)


@definition
def stopword_candidates(tables):
    scores = defaultdict(list)
    for (_, term), (a, n_term, n_cat, n_docs) in brute_force.marginals(
        labelled_documents(tables)
    ).items():
        if 20 * n_term >= n_docs:
            scores[term, n_term].append(brute_force.chi2(a, n_term, n_cat, n_docs))
    for rank, key in enumerate(
        sorted(scores, key=lambda key: (max(scores[key]), key)), start=1
    ):
        yield rank, *key, len(scores[key]), max(scores[key])


@definition
def top_terms_with_stopwords_kept(tables):
    for row in expected_top_terms(
        (r.category, brute_force.tokens(r.review_text)) for r in reviews(tables)
    ):
        yield *row, row[2] in brute_force.stopwords(tables)


@definition
def cleaning_profile_comparison(tables):
    standard = expected_ranks(reviews(tables))
    report = expected_ranks(reviews(tables, "report"))
    return [(*pair, standard.get(pair), report.get(pair)) for pair in standard | report]


@definition
def corpus_wide_term_selection(tables):
    docs, scored = labelled_documents(tables), []
    sizes = Counter(category for category, _ in docs)
    for term in {term for _, terms in docs for term in terms}:
        observed = Counter((category, term in terms) for category, terms in docs)
        presence_counts = Counter(term in terms for _, terms in docs)
        expected = {
            (c, p): sizes[c] * presence_counts[p] / len(docs)
            for c in sizes
            for p in presence_counts
        }
        score = sum((observed[cell] - e) ** 2 / e for cell, e in expected.items())
        scored.append((-round(score, 6), term, presence_counts[True], score))
    return [(rank, *row[1:]) for rank, row in enumerate(sorted(scored)[:2000], start=1)]


@definition
def top_phrases(tables):
    return expected_top_terms(
        (c, list(map(" ".join, pairwise(terms))))
        for c, terms in labelled_documents(tables)
    )


@definition
def category_similarity(tables):
    selected = lists(tables)
    vectors = defaultdict(Counter)
    for category, terms in labelled_documents(tables):
        vectors[category].update(set(terms))
    for left, right in combinations(sorted(selected), 2):
        dot = sum(n * vectors[right][term] for term, n in vectors[left].items())
        norm_product = math.hypot(*vectors[left].values()) * math.hypot(
            *vectors[right].values()
        )
        yield left, right, dot / norm_product, len(
            set(selected[left]) & set(selected[right])
        )


@definition
def term_groups(tables):
    dictionary = set().union(*lists(tables).values())
    postings = {
        t: {n for n, r in enumerate(reviews(tables)) if t in r.terms}
        for t in dictionary
    }
    clusters = {term: {term} for term in dictionary}
    for left, right in combinations(dictionary, 2):
        n_shared = len(postings[left] & postings[right])
        if n_shared >= 3 and 5 * n_shared >= len(postings[left] | postings[right]):
            merged = clusters[left] | clusters[right]
            clusters |= dict.fromkeys(merged, merged)
    return [(term, min(cluster), len(cluster)) for term, cluster in clusters.items()]


@definition
def category_confusion(tables):
    training = [(r.category, r.terms) for r in reviews(tables) if r.review_id % 5]
    _, predict = brute_force.naive_bayes(training, 75)
    outcomes = [
        (r.category, predict(r.terms)) for r in reviews(tables) if not r.review_id % 5
    ]
    actual_counts, predicted_counts = map(Counter, zip(*outcomes))
    for (category, predicted), n in Counter(outcomes).items():
        yield category, predicted, n, n / actual_counts[category], n / predicted_counts[
            predicted
        ]


@pytest.fixture(scope="module")
def checks(spark, odd_tables):
    """Yield a future for each plan's check, run concurrently since small jobs leave cores idle."""

    def check_plan(name):
        expected = list(DEFINITIONS[name](odd_tables))
        assert expected
        assert_rows(all_plans()[name](spark, odd_tables), expected)

    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {name: pool.submit(check_plan, name) for name in DEFINITIONS}


@pytest.mark.parametrize("name", DEFINITIONS)
def test_plan_matches_reference_implementation(checks, name):
    checks[name].result()


def test_selection_shift_reports_added_removed_and_reranked_terms(spark, tmp_path):
    archive = [("a", "aa bb"), ("a", "aa"), ("b", "xx"), ("b", "xx")]
    store = CountStore(spark, str(tmp_path))
    store.start_from(make_corpus(spark, archive))
    lines = [("new", json.dumps({"category": "a", "reviewText": "cc"}))] * 3
    store.merge_files(local_table(spark, lines, "file_name STRING, value STRING"))
    expected = [("a", "cc", None, 1), ("a", "aa", 1, 2), ("a", "bb", 2, None)]
    assert_rows(store.selection_shift(ARCHIVE, k=2), expected)
