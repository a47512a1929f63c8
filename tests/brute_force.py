"""Slow, pure-Python reference implementations of the operators."""

from __future__ import annotations

import math
import string
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable
from fractions import Fraction
from functools import cache
from itertools import groupby
from types import SimpleNamespace

import pyarrow.parquet as pq

_SYMBOLS = set(string.punctuation + "§€") - set("<>^|")


def _is_separator(character: str, profile: str) -> bool:
    if profile == "standard":
        return (
            character in _SYMBOLS or character in string.digits or character.isspace()
        )
    if character == "\\":
        return profile == "frequency"
    return character in _SYMBOLS or character in " \t" or character.isdecimal()


def tokens(text: str, profile: str = "standard") -> list[str]:
    """Tokenize a text character by character, preserving token order."""
    is_standard = profile == "standard"
    runs = groupby(
        text if is_standard else text.lower(), lambda c: _is_separator(c, profile)
    )
    raw_tokens = ["".join(run) for is_separator, run in runs if not is_separator]
    return (
        [token.lower() for token in raw_tokens if len(token) >= 2]
        if is_standard
        else raw_tokens
    )


def table(tables: str, name: str) -> list[SimpleNamespace]:
    """Read all rows of a warehouse table."""
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{tables}/{name}.parquet").to_pylist()
    ]


@cache
def stopwords(tables: str) -> set[str]:
    """Load the stopwords of a warehouse."""
    return {row.raw_line.strip().lower() for row in table(tables, "stopword_lines")}


@cache
def reviews(tables: str, profile: str = "standard") -> list[SimpleNamespace]:
    """Return the reviews that have a category and text, each with its ordered `terms`."""
    missing = (None, "") if profile == "standard" else (None,)
    rows = table(tables, "reviews")
    valid_rows = [
        row
        for row in rows
        if row.category not in missing and row.review_text not in missing
    ]
    for row in valid_rows:
        row.terms = [
            t for t in tokens(row.review_text, profile) if t not in stopwords(tables)
        ]
    return valid_rows


@cache
def chi2(a: int, n_term: int, n_cat: int, n_docs: int) -> float:
    """Compute chi-squared as the sum of (observed - expected)² / expected, using exact fractions."""
    observed = [a, n_term - a, n_cat - a, n_docs - n_term - n_cat + a]
    expected = [
        Fraction(row_total * column_total, n_docs)
        for row_total in (n_term, n_docs - n_term)
        for column_total in (n_cat, n_docs - n_cat)
    ]
    if 0 in expected:
        return 0.0
    return float(sum((o - e) ** 2 / e for o, e in zip(observed, expected)))


def marginals(docs: Collection[tuple[object, Iterable[str]]]) -> dict[tuple, tuple]:
    """Map each (label, term) pair in the documents to its counts (a, n_term, n_cat, n_docs)."""
    pair_counts = Counter((label, term) for label, terms in docs for term in set(terms))
    term_counts = Counter(term for _, terms in docs for term in set(terms))
    label_counts = Counter(label for label, _ in docs)
    return {
        (label, term): (a, term_counts[term], label_counts[label], len(docs))
        for (label, term), a in pair_counts.items()
    }


def rankings(
    docs: Collection[tuple[object, Iterable[str]]],
) -> dict[object, list[tuple]]:
    """Return the (term, chi2) pairs for each label, sorted by descending score."""
    scored = defaultdict(list)
    for (label, term), counts in marginals(docs).items():
        scored[label].append((term, chi2(*counts)))
    return {
        label: sorted(terms, key=lambda t: (-t[1], t[0]))
        for label, terms in scored.items()
    }


def naive_bayes(
    docs: Collection[tuple[str, Iterable[str]]], k: int
) -> tuple[set[str], Callable]:
    """Train naive Bayes on each label's top `k` terms; return the vocabulary and a predictor."""
    vocabulary = {
        term for ranking in rankings(docs).values() for term, _ in ranking[:k]
    }
    label_counts = Counter(label for label, _ in docs)
    term_counts = defaultdict(Counter)
    for label, terms in docs:
        term_counts[label].update(vocabulary.intersection(terms))

    def predict(terms: Iterable[str]) -> str:
        def unnormalized_posterior(label: str) -> Fraction:
            counts = term_counts[label]
            total = term_counts[label].total() + len(vocabulary)
            likelihoods = (
                Fraction(counts[term] + 1, total)
                for term in vocabulary.intersection(terms)
            )
            return math.prod(likelihoods, start=label_counts[label])

        return max(sorted(label_counts), key=unnormalized_posterior)

    return vocabulary, predict


def labelled_documents(tables: str) -> list[tuple[str, list[str]]]:
    """Return the valid reviews as (category, terms) pairs."""
    return [(review.category, review.terms) for review in reviews(tables)]
