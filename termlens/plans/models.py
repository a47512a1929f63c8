"""Plans that train and evaluate models on the review archive's selected terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termlens.analysis.dictionary import merged_dictionary
from termlens.corpus import Corpus
from termlens.models import evaluation
from termlens.models.clusters import cluster_reviews
from termlens.models.linear import LinearModel
from termlens.models.naive_bayes import describe_weights, fit_naive_bayes
from termlens.models.topics import compute_topic_mixture
from termlens.operators.joins import repartition_small_scan
from termlens.sources.storage import resolve_store_dir
from termlens.sources.tables import Warehouse


def _resolve_model_path(spark: SparkSession, store: str | None) -> str:
    return f"{resolve_store_dir(spark, store)}/model"


def _save_and_load_naive_bayes(warehouse: Warehouse, store: str | None) -> LinearModel:
    corpus = warehouse.reviews()
    model_path = _resolve_model_path(warehouse.spark, store)
    fit_naive_bayes(corpus.counts(), corpus.stopwords).save(model_path)
    return LinearModel.load(warehouse.spark, model_path)


def naive_bayes_weights(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Train and save a naive Bayes category model, then return its priors and weights."""
    return describe_weights(
        _save_and_load_naive_bayes(Warehouse(spark, tables), store)
    ).drop("k")


def fill_missing_categories(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Predict a category for each review that has text but no category."""
    warehouse = Warehouse(spark, tables)
    reviews = repartition_small_scan(warehouse.table("reviews")).withColumnRenamed(
        "review_text", "text"
    )
    unlabelled = Corpus(
        reviews.where("(category IS NULL OR category = '') AND text != ''")
    )
    predictions = _save_and_load_naive_bayes(warehouse, store).predict(unlabelled)
    return predictions.select("review_id", "n_matched", "predicted", "probability")


def dictionary_size_tuning(spark: SparkSession, tables: str) -> DataFrame:
    """Compute held-out naive Bayes accuracy with 10, 25, 75 and 200 terms per category."""
    return evaluation.tune_dictionary_size(Warehouse(spark, tables).reviews())


def dictionary_ageing_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """Backtest a dictionary and its category model to measure their decay by quarter."""
    return evaluation.backtest_model_decay(Warehouse(spark, tables).reviews())


def category_confusion(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the category confusion matrix on held-out reviews."""
    return evaluation.compute_confusion_matrix(Warehouse(spark, tables).reviews())


def misfiled_reviews(spark: SparkSession, tables: str) -> DataFrame:
    """Find reviews with a high-confidence predicted category that differs from their label."""
    return evaluation.find_mislabelled_reviews(Warehouse(spark, tables).reviews())


def classify_held_out_reviews(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Predict categories for held-out reviews with a saved logistic regression model."""
    corpus = Warehouse(spark, tables).reviews()
    return evaluation.evaluate_classifier(
        corpus, _resolve_model_path(spark, store)
    ).predictions


def predict_review_polarity(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Predict from its text the probability that each held-out review is positive."""
    warehouse = Warehouse(spark, tables)
    reviews = repartition_small_scan(warehouse.table("reviews"))
    model_path = _resolve_model_path(spark, store)
    return evaluation.evaluate_polarity(
        reviews, warehouse.stopwords(), model_path
    ).predictions


def cluster_and_name_reviews(spark: SparkSession, tables: str) -> DataFrame:
    """Group reviews into 20 clusters and label each with its five most discriminative terms."""
    corpus = Warehouse(spark, tables).reviews()
    return cluster_reviews(corpus, merged_dictionary(corpus.counts()))


def review_topics(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a topic model to the reviews and return each category's topic mixture."""
    return compute_topic_mixture(Warehouse(spark, tables).reviews())
