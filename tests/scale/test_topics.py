"""Tests that each topic model iteration collects one model-sized result, whatever the task count."""

import pickle
import random
from dataclasses import replace
from itertools import product
from unittest import mock

import pytest
from pyspark import RDD

from termlens.models import topics
from tests.helpers import make_corpus

WORDS = ["".join(letters) for letters in product("abcdefghij", repeat=3)]


@pytest.fixture
def corpus(spark):
    rng = random.Random(2)
    category_vocabs = [("A", WORDS[:500]), ("B", WORDS[500:])] * 40
    base_corpus = make_corpus(
        spark,
        [
            (category, " ".join(rng.sample(vocab, 100)))
            for category, vocab in category_vocabs
        ],
    )
    return replace(base_corpus, docs=base_corpus.docs.repartition(4))


def test_driver_collects_one_aggregate_per_iteration(corpus):
    original_collect, result_sizes = RDD.collect, []

    def collect_and_record_size(rdd):
        rows = original_collect(rdd)
        result_sizes.append(len(pickle.dumps(rows)))
        return rows

    with mock.patch.object(RDD, "collect", collect_and_record_size):
        topics.compute_topic_mixture(corpus, topics=2)
    assert result_sizes and max(result_sizes) <= 1.1 * len(WORDS) * 2 * 8


def test_topic_shares_are_independent_of_slice_count(corpus):
    def compute_shares():
        rows = topics.compute_topic_mixture(corpus, topics=2).collect()
        return {(row.category, row.topic_no): row.share for row in rows}

    with mock.patch.object(topics, "_SLICE", 700):
        sliced_shares = compute_shares()
    assert sliced_shares == pytest.approx(compute_shares())
