"""Test the language model's counts, normalization and held-out likelihood."""

import math
import random
import zlib
from collections import Counter
from unittest import mock

import numpy as np
import pytest

from termlens.llm import lm_scoring, queries
from termlens.llm.lm_scoring import score_documents, train_language_model
from termlens.llm.maxent import FEATURES, N_SLOTS, SlotModel
from tests.brute_force import table as read_table
from tests.helpers import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import edge_case_documents, make_documents_df


def expected_unigram_rows(training_docs, documents) -> tuple[int, list[tuple]]:
    def tokenize(text):
        return [*brute_force.words(brute_force.lower(text)), None]

    counts = Counter(token for _, text in training_docs for token in tokenize(text))
    smoothed_total = counts.total() + len(counts) + 1
    rows = []
    for doc_id, text in documents:
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(math.log10((count + 1) / smoothed_total) for count in token_counts)
        rows.append((doc_id, len(token_counts), sum(map(bool, token_counts)), score))
    return counts.total(), rows


@pytest.mark.parametrize("frequent_words", [10, lm_scoring.MAX_FREQUENT_WORDS])
def test_edge_case_base_scores_are_exact_regardless_of_frequent_word_limit(
    spark, frequent_words
):
    training_docs = edge_case_documents()[:9] + edge_case_documents()[11:]
    with mock.patch.object(lm_scoring, "MAX_FREQUENT_WORDS", frequent_words):
        model = train_language_model(make_documents_df(spark, training_docs))
    scored_df = score_documents(make_documents_df(spark, edge_case_documents()), model)
    n_tokens, expected = expected_unigram_rows(training_docs, edge_case_documents())
    assert model.n_tokens == n_tokens
    assert_rows(scored_df.drop("score"), expected)
    assert all(-math.inf < row.score < 0 for row in scored_df.collect())
    assert model.lexicon.masses.sum() == n_tokens + model.n_distinct + N_SLOTS - len(
        model.lexicon.own_slots
    )


def test_scores_documents_with_empty_training_set(spark):
    model = train_language_model(make_documents_df(spark, []))
    (row,) = score_documents(make_documents_df(spark, [(1, "a b")]), model).collect()
    assert tuple(row) == pytest.approx((1, 3, 0, 0.0, -3 * math.log10(N_SLOTS)))


def test_trained_probabilities_sum_to_one_and_stay_finite():
    rng = np.random.default_rng(0)
    model = SlotModel.untrained(rng.integers(1, 10**12, N_SLOTS), hash_bits=8)
    contexts = np.tile(
        rng.integers(3, size=200_000, dtype=np.int32) * 50, (len(FEATURES), 1)
    )
    model.learn(contexts, contexts[0], np.zeros(len(model.weights), np.int64))
    log_probs = model.log10_probabilities(
        np.full((len(FEATURES), N_SLOTS), 50), np.arange(N_SLOTS)
    )
    assert (10**log_probs).sum() == pytest.approx(1, rel=1e-5)
    assert np.isfinite(log_probs).all() and 10 ** log_probs[50] > 0.95


def test_skip_gram_features_capture_dependency_across_random_word(spark):
    rng = random.Random(6)

    def make_text(shift: int) -> str:
        first_word_ids = rng.choices(range(8), k=60)
        return " ".join(
            f"a{n} x{rng.randrange(40)} b{(n + shift) % 8}" for n in first_word_ids
        )

    model = train_language_model(
        make_documents_df(spark, [(n, make_text(0)) for n in range(400)])
    )
    scored_df = score_documents(
        make_documents_df(spark, [(0, make_text(0)), (1, make_text(1))]), model
    )
    regular, shifted = sorted(scored_df.collect())
    assert (
        regular.score > 0.7 * regular.base_score and regular.score > shifted.score + 40
    )


def test_held_out_likelihood_beats_unigram_baseline(spark, sample_tables):
    documents = [
        (row.doc_id, row.text) for row in read_table(sample_tables, "documents")
    ]
    training_docs = [row for row in documents if zlib.crc32(b"%d" % row[0]) % 7 != 2]
    n_tokens, expected = expected_unigram_rows(training_docs, documents)
    scored_df = queries.lm_scoring(spark, sample_tables)
    assert_rows(
        scored_df.select("doc_id", "n_tokens", "n_known", "base_score"), expected
    )
    held_out = scored_df.where("held_out").toPandas()
    assert len(held_out) == len(documents) - len(training_docs)
    assert set(held_out.train_tokens) == {n_tokens}
    assert held_out.score.sum() > 0.95 * held_out.base_score.sum()
