"""Tests that dictionary size tuning does not materialize a sum per review, size and category."""

import random
from itertools import product
from unittest import mock

from termlens import limits
from termlens.models import weight_tiles
from termlens.models.evaluation import tune_dictionary_size
from termlens.session import session_settings
from tests.helpers import (
    assert_rows,
    make_corpus,
    get_physical_plan,
    get_operator_metrics,
)


def test_tuning_avoids_hash_aggregate_on_review_id(spark):
    corpus = make_corpus(spark, [("Audio", "bass loud"), ("Garden", "hose seed")] * 10)
    result_df = tune_dictionary_size(corpus, [1, 2])
    assert "HashAggregate(keys=[review_id" not in get_physical_plan(result_df)
    assert_rows(result_df, [(1, 2, 4, 4, 1.0), (2, 4, 4, 4, 1.0)])


def test_models_too_large_to_broadcast_are_tuned_in_bounded_blocks(spark):
    rng = random.Random(5)
    words = ["".join(letters) for letters in product("abcdefgh", repeat=2)]
    reviews = [
        (category, " ".join([category, *rng.sample(words, 3)]))
        for category in words * 30
    ]
    corpus = make_corpus(spark, reviews)
    expected = tune_dictionary_size(corpus, [1, 9]).collect()
    settings = {limits.BROADCAST_BYTES.setting: "0", limits.TASK_ROWS.setting: "1000"}
    with (
        session_settings(spark, settings),
        mock.patch.object(weight_tiles, "_pack", wraps=weight_tiles._pack) as pack_spy,
    ):
        result_df = tune_dictionary_size(corpus, [1, 9])
        assert_rows(result_df, expected)
    block_sizes_df = (
        pack_spy.call_args.args[0].where("weight IS NOT NULL").groupBy("_block").count()
    )
    assert max(n for _, n in block_sizes_df.collect()) <= 1200
    assert (
        max(get_operator_metrics(result_df, "numOutputRows"))
        < expected[0].n_test * len(words) / 4
    )
