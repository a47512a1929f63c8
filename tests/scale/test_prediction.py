"""Tests that prediction never explodes a review into one row per term and category."""

import math
import random
from itertools import product

import pytest
from pyspark.sql.functions import col

from termlens import limits
from termlens.models.linear import LinearModel
from termlens.models.naive_bayes import fit_naive_bayes
from termlens.session import session_settings
from termlens.sources.local import local_table
from tests.helpers import ZERO_LIMITS_CONF, assert_rows, make_corpus, get_physical_plan


@pytest.fixture(scope="module")
def predict(spark):
    """Fit a model for each of three periods and return a callable that scores later periods."""
    rng = random.Random(3)
    words = ["".join(letters) for letters in product("abcde", repeat=3)]
    reviews = [
        (rng.choice("ABCDEFGHabcÖ"), " ".join(rng.sample(words, 40)))
        for _ in range(900)
    ]
    corpus = make_corpus(spark, [*reviews, ("A", "42")]).keyed_by(
        "period", col("review_id") % 3
    )
    counts = corpus.keyed_by("trained", col("period")).counts(within=["trained"])
    model = fit_naive_bayes(counts, ks=[2, 75])
    return lambda: model.predict(corpus, ["period"], "trained < period")


def test_uses_single_shuffle_when_weight_rows_exceed_broadcast_limit(spark, predict):
    settings = {
        limits.BROADCAST_BYTES.setting: "100000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        plan = get_physical_plan(predict())
    assert (
        plan.count("Exchange hashpartitioning") == 1
        and "hashpartitioning(term" not in plan
    )


def test_matrix_and_join_predictions_match(spark, predict):
    with session_settings(spark, ZERO_LIMITS_CONF):
        join_result_df = predict()
        assert "MapInArrow" not in get_physical_plan(join_result_df)
        expected = join_result_df.collect()
    matrix_result_df = predict()
    assert (
        "MapInArrow" in get_physical_plan(matrix_result_df)
        and matrix_result_df.dtypes == join_result_df.dtypes
    )
    assert_rows(matrix_result_df, expected)


def test_tie_breaking_and_matched_term_counts_span_all_blocks(spark):
    intercepts = {"A": -1.2e-9, "B": -5.0, "C": -0.8e-9, "D": 0.0, "E": -0.5e-9}
    rows = [(category, "", weight, -1.0) for category, weight in intercepts.items()]
    rows += [("A", "aa", 2.0, 0.0), ("B", "bb", 9.0, 0.0), ("B", "cc", 1.0, 0.0)]
    schema = "category STRING, term STRING, weight DOUBLE, per_term DOUBLE"
    weights_df = local_table(spark, rows, schema)
    model = LinearModel(weights_df, weights_df.select("term").where("term != ''"), ())
    corpus = make_corpus(spark, zip("???", ["unknown", "aa", "aa bb"]))
    expected = [
        (1, 0, "C", 1 / (4 + math.exp(-5))),
        (2, 1, "A", math.exp(2) / (3 + math.exp(2) + math.exp(-5))),
        (3, 2, "B", math.exp(4) / (3 + math.exp(2) + math.exp(4))),
    ]
    with session_settings(spark, {**ZERO_LIMITS_CONF, limits.TASK_ROWS.setting: "1"}):
        assert_rows(model.predict(corpus).drop("category", "copies"), expected)
