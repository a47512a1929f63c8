"""Tests that mislabel detection shuffles each review once, regardless of fold or category count."""

from itertools import product

from termlens import limits
from termlens.models.evaluation import find_mislabelled_reviews
from termlens.session import session_settings
from tests.helpers import (
    assert_rows,
    make_corpus,
    get_physical_plan,
    get_operator_metrics,
)


def test_finds_mislabelled_reviews_without_joining_terms_to_weights(spark):
    audio_text = "bass loud echo tone"
    garden_text = "hose seed root leaf"
    reviews = [("Audio", audio_text), ("Garden", garden_text)] * 20 + [
        ("Garden", audio_text)
    ]
    mislabelled_df = find_mislabelled_reviews(make_corpus(spark, reviews))
    plan = get_physical_plan(mislabelled_df)
    assert "Join [term" not in plan and plan.count("Exchange hashpartitioning") == 1
    assert "HashAggregate(keys=[review_id" not in plan
    assert_rows(mislabelled_df.drop("probability"), [(41, "Garden", "Audio", 4)])


def test_model_too_large_to_broadcast_avoids_shuffling_sums_per_review_and_category(
    spark,
):
    categories = ["".join(letters) for letters in product("abcdefgh", repeat=2)]
    reviews = [
        (name, f"{name}x {name}y {name}z") for name in categories for _ in range(50)
    ]
    corpus = make_corpus(spark, [*reviews, ("aa", "hhx hhy hhz")])
    settings = {
        limits.BROADCAST_BYTES.setting: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        mislabelled_df = find_mislabelled_reviews(corpus).drop("probability")
        assert_rows(mislabelled_df, [(len(reviews) + 1, "aa", "hh", 3)])
    assert (
        0
        < sum(get_operator_metrics(mislabelled_df, "shuffleRecordsWritten"))
        < 5 * len(reviews)
    )
