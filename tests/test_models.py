"""Tests for trained models, using held-out metrics and corpora with a known structure."""

import math
import random
from collections import defaultdict
from datetime import date
from itertools import combinations, product

import numpy as np
import pytest

from termlens import Corpus
from termlens.analysis.dictionary import merged_dictionary
from termlens.models import evaluation
from termlens.models.clusters import cluster_reviews
from termlens.models.linear import LinearModel
from termlens.models.logistic import fit_logistic
from termlens.models.naive_bayes import fit_naive_bayes
from termlens.models.topics import compute_topic_mixture
from termlens.plans import models, selection
from termlens.sources.local import local_table
from termlens.sources.tables import Warehouse
from tests import brute_force
from tests.helpers import assert_rows, make_corpus
from tests.samples import SHOP_STOPWORDS


def test_reloaded_model_gives_same_predictions(spark, shop, tmp_path):
    model = fit_logistic(shop, penalty=0.1)
    model.save(f"{tmp_path}/model")
    reloaded = LinearModel.load(spark, f"{tmp_path}/model")
    predictions = model.predict(shop).collect()
    assert_rows(reloaded.predict(shop), predictions)
    assert_rows(reloaded.stopwords, zip(SHOP_STOPWORDS))
    assert all(row.predicted == row.category for row in predictions)


def test_predict_is_stable_on_long_texts_and_breaks_ties_alphabetically(
    spark, either_size
):
    words = ["".join(letters) for letters in product("abcdefghijklm", repeat=3)]
    texts = [" ".join(words[:1000]), " ".join(words[1000:2000])]
    model = fit_naive_bayes(make_corpus(spark, zip("BA", texts)).counts(), ks=[1000])
    predictions = model.predict(
        make_corpus(spark, zip("???", [texts[0], " ".join(texts), "unknown"]))
    )
    expected = [(1000, "B", 1.0), (2000, "A", 0.5), (0, "A", 0.5)]
    assert_rows(predictions.select("n_matched", "predicted", "probability"), expected)


def test_held_out_reviews_do_not_leak_into_selection_or_training(spark, tmp_path):
    corpus = make_corpus(spark, [("A", "aa")] * 3 + [("B", "bb"), ("Hidden", "hh")])
    predictions, accuracy = evaluation.evaluate_classifier(corpus, f"{tmp_path}/model")
    assert_rows(predictions, [(5, "Hidden", "A")])
    assert accuracy == 0
    assert_rows(
        LinearModel.load(spark, f"{tmp_path}/model").dictionary, [("aa",), ("bb",)]
    )


@pytest.mark.parametrize(
    "training", [[("A", "aa")] * 4, [("A", "1")] * 3 + [("B", "2")]]
)
def test_classifier_handles_single_category_or_empty_vocabulary(
    spark, tmp_path, training
):
    corpus = make_corpus(spark, [*training, ("B", "aa")])
    result = evaluation.evaluate_classifier(corpus, f"{tmp_path}/model")
    assert_rows(result.predictions, [(5, "B", "A")])


def test_classifier_accuracy_is_comparable_to_naive_bayes(
    spark, sample_tables, tmp_path
):
    corpus = Warehouse(spark, sample_tables).reviews()
    predictions, accuracy = evaluation.evaluate_classifier(corpus, f"{tmp_path}/model")
    is_correct = [row.predicted == row.category for row in predictions.collect()]
    assert accuracy == pytest.approx(np.mean(is_correct))
    assert_rows(
        spark.read.parquet(f"{tmp_path}/model/quality"), [("accuracy", accuracy)]
    )
    assert (
        accuracy >= 0.9 * evaluation.tune_dictionary_size(corpus, [75]).first().accuracy
    )


def test_model_type_is_unchanged_with_hundreds_of_categories(
    spark, tmp_path, beyond_limits
):
    names = ["".join(letters) for letters in product("abcdefg", repeat=3)]
    corpus = make_corpus(
        spark, [(name, f"{name} shared") for name in names for _ in range(5)]
    )
    assert evaluation.evaluate_classifier(corpus, f"{tmp_path}/model", k=2).quality == 1
    weights = LinearModel.load(spark, f"{tmp_path}/model").weights
    assert weights.count() == weights.where("per_term = 0").count() == 3 * len(names)


def test_empty_training_set_still_returns_held_out_rows(spark, tmp_path):
    reviews = local_table(
        spark,
        [(5, "A", 5, "aa"), (5, "A", 5, "aa"), (10, "B", 1, "bb")],
        "review_id BIGINT, category STRING, rating INT, review_text STRING",
    )
    polarity = evaluation.evaluate_polarity(reviews, (), f"{tmp_path}/polarity")
    assert_rows(polarity.predictions, [(5, True, 0.5), (10, False, 0.5)])
    corpus = Corpus.from_table(reviews, text="review_text")
    classified = evaluation.evaluate_classifier(corpus, f"{tmp_path}/categories")
    assert_rows(classified.predictions, [(5, "A", None), (10, "B", None)])


def test_detects_deliberately_mislabelled_reviews(spark):
    rng = random.Random(9)
    words = ["".join(letters) for letters in product("abcdefghij", repeat=3)]
    reviews = []
    mislabelled_ids = set(rng.sample(range(1, 801), 40))
    for review_id in range(1, 801):
        true_label = rng.randrange(20)
        text = " ".join(
            rng.sample(words[true_label * 25 :][:25], 6) + rng.sample(words, 8)
        )
        reviews.append(
            (
                str(
                    (true_label + rng.randrange(1, 20) * (review_id in mislabelled_ids))
                    % 20
                ),
                text,
            )
        )
    flagged = evaluation.find_mislabelled_reviews(make_corpus(spark, reviews)).collect()
    true_positives = sum(row.review_id in mislabelled_ids for row in flagged)
    assert true_positives >= 0.9 * len(
        mislabelled_ids
    ) and true_positives >= 0.95 * len(flagged)


def test_backtest_matches_refitting_each_quarter(spark, odd_tables):
    by_quarter = defaultdict(list)
    for review in brute_force.reviews(odd_tables):
        quarter = date(
            review.arrived_at.year, (review.arrived_at.month - 1) // 3 * 3 + 1, 1
        )
        by_quarter[quarter].append((review.category, set(review.terms)))

    expected = []
    for train_end, test_quarter in combinations(sorted(by_quarter), 2):
        training = [
            doc
            for quarter in by_quarter
            if quarter <= train_end
            for doc in by_quarter[quarter]
        ]
        (dictionary, predict), docs = (
            brute_force.naive_bayes(training, k=3),
            by_quarter[test_quarter],
        )
        n_covered = sum(bool(terms & dictionary) for _, terms in docs)
        n_correct = sum(predict(terms) == category for category, terms in docs)
        counts = len(dictionary), len(docs), n_covered, n_correct
        expected.append((train_end, test_quarter, *counts, n_correct / len(docs)))
    assert_rows(
        evaluation.backtest_model_decay(Warehouse(spark, odd_tables).reviews(), k=3),
        expected,
    )


def test_classifier_returns_one_prediction_per_held_out_review(spark, odd_tables):
    reviews = brute_force.reviews(odd_tables)
    predictions = models.classify_held_out_reviews(spark, odd_tables)
    held_out = {(r.review_id, r.category) for r in reviews if r.review_id % 5 == 0}
    assert_rows(predictions.select("review_id", "category"), held_out)
    train_categories = {r.category for r in reviews if r.review_id % 5}
    assert {row.predicted for row in predictions.collect()} <= train_categories


def test_polarity_ranks_favourable_reviews_above_others(spark, sample_tables, tmp_path):
    warehouse = Warehouse(spark, sample_tables)
    predictions, auc = evaluation.evaluate_polarity(
        warehouse.table("reviews"), warehouse.stopwords(), f"{tmp_path}/model"
    )
    rows = predictions.collect()
    pos_scores, neg_scores = (
        [r.probability for r in rows if r.favourable is label]
        for label in (True, False)
    )
    assert auc == pytest.approx(
        np.mean(np.sign(np.subtract.outer(pos_scores, neg_scores)) + 1) / 2
    )
    assert auc >= 0.75


def test_polarity_scores_every_non_neutral_held_out_review(spark, odd_tables):
    predictions = models.predict_review_polarity(spark, odd_tables)
    expected = {
        (r.review_id, r.rating >= 4, True)
        for r in brute_force.table(odd_tables, "reviews")
        if r.review_id % 5 == 0 and r.rating in (1, 2, 4, 5) and r.review_text
    }
    range_check_df = predictions.selectExpr(
        "review_id", "favourable", "probability BETWEEN 0 AND 1"
    )
    assert_rows(range_check_df, expected)


def test_clusters_converge_and_are_named_by_top_terms(spark, tables):
    result_pdf = (
        models.cluster_and_name_reviews(spark, tables).toPandas().set_index("review_id")
    )
    tfidf_pdf = selection.dictionary_vectors(spark, tables).toPandas()
    vectors = tfidf_pdf.pivot(
        index="review_id", columns="term_index", values="weight"
    ).fillna(0)
    assert sorted(result_pdf.index) == list(vectors.index)
    assert (
        result_pdf.cluster_no.between(0, 19).all()
        and result_pdf.cluster_no.nunique() >= 15
    )

    assignments = result_pdf.cluster_no[vectors.index]
    centroids = vectors.groupby(assignments).mean()
    distances = (centroids**2).sum(
        axis=1
    ).to_numpy() - 2 * vectors.to_numpy() @ centroids.to_numpy().T
    assigned_distances = distances[
        np.arange(len(assignments)), centroids.index.get_indexer(assignments)
    ]
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.95

    terms = {review.review_id: review.terms for review in brute_force.reviews(tables)}
    rankings = brute_force.rankings(
        [(cluster_no, terms[i]) for i, cluster_no in assignments.items()]
    )
    for cluster_no, name in result_pdf.itertuples(index=False):
        assert name == " ".join(term for term, _ in rankings[cluster_no][:5])


def test_identical_vectors_form_single_cluster(spark):
    corpus = make_corpus(spark, [("A", "aa bb"), ("A", "bb aa"), ("A", "42")])
    clusters_df = cluster_reviews(corpus, merged_dictionary(corpus.counts()))
    assert_rows(clusters_df, [(1, 0, "aa bb"), (2, 0, "aa bb")])


def test_clustering_keeps_all_reviews_when_dictionary_exceeds_dimensions(spark):
    corpus = make_corpus(
        spark, [("A", "aa bb"), ("A", "aa bb"), ("B", "cc"), ("B", "dd ee ff")]
    )
    clusters_df = cluster_reviews(
        corpus, merged_dictionary(corpus.counts()), dimensions=3
    )
    expected = [(1, "aa bb"), (2, "aa bb"), (3, "cc"), (4, "dd ee ff")]
    assert_rows(clusters_df.drop("cluster_no"), expected)


def test_topic_mixture_includes_small_category_with_rare_terms(spark):
    words = ["".join(letters) for letters in product("abcdefghijklmnopqrst", repeat=3)]
    large_category = [
        ("Large", " ".join(words[start : start + 40])) for start in range(0, 8000, 20)
    ]
    corpus = make_corpus(
        spark, [*large_category, ("Small", "zither"), ("Small", "zyzzyva")]
    )
    shares = [
        row.share
        for row in compute_topic_mixture(corpus, topics=3)
        .where("category = 'Small'")
        .collect()
    ]
    assert len(shares) == 3 and math.isclose(sum(shares), 1)


def test_topic_model_recovers_topics_shared_across_categories(spark):
    rng = random.Random(5)
    audio_terms = ["bass", "loud", "echo", "tone"]
    garden_terms = ["hose", "seed", "root", "leaf"]
    doc_topics = [
        ("Audio", audio_terms),
        ("Garden", garden_terms),
        ("Mixed", audio_terms),
        ("Mixed", garden_terms),
    ] * 40
    reviews = [
        (category, " ".join(rng.choices(words, k=12))) for category, words in doc_topics
    ]
    corpus = make_corpus(spark, [*reviews, ("Termless", "42")])
    shares = {
        (row.category, frozenset(row.topic_terms)): row.share
        for row in compute_topic_mixture(corpus, topics=2, described_by=4).collect()
    }
    assert len(shares) == 6
    assert (
        shares["Audio", frozenset(audio_terms)] > 0.9
        and shares["Garden", frozenset(garden_terms)] > 0.9
    )
    assert shares["Mixed", frozenset(audio_terms)] == pytest.approx(0.5, abs=0.05)


def test_topic_shares_sum_to_one_per_category(spark, odd_tables):
    totals = defaultdict(float)
    for row in models.review_topics(spark, odd_tables).collect():
        totals[row.category] += row.share
    assert totals.keys() == {
        r.category for r in brute_force.reviews(odd_tables) if r.terms
    }
    assert all(math.isclose(total, 1) for total in totals.values())
