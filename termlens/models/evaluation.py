"""Evaluation of model predictions against review labels."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sort_array,
    trunc,
    try_divide,
)

from termlens.corpus import Corpus
from termlens.models.linear import LinearModel
from termlens.models.logistic import fit_logistic
from termlens.models.naive_bayes import fit_naive_bayes
from termlens.operators.materialize import materialize_with_metrics
from termlens.operators.scoring import DEFAULT_K
from termlens.operators.wordlists import WordList
from termlens.sources.files import write_table
from termlens.sources.local import local_table

log = logging.getLogger(__name__)


class Evaluation(NamedTuple):
    """Holdout predictions and their quality metric, which is None when undefined."""

    predictions: DataFrame
    quality: float | None


def split_holdout(corpus: Corpus, modulus: int = 5) -> tuple[Corpus, Corpus]:
    """Split into training and holdout sets by `review_id`, keeping duplicates in the same set."""
    is_holdout = col("review_id") % modulus == 0
    return corpus.where(~is_holdout), corpus.where(is_holdout)


def tune_dictionary_size(
    corpus: Corpus, k_values: Sequence[int] = (10, 25, 75, 200)
) -> DataFrame:
    """Compute the holdout accuracy of naive Bayes for each number `k` of terms per category.

    The training and holdout sets are each preprocessed once, however many sizes are tried.
    """
    training, holdout = split_holdout(corpus)
    counts = training.counts()
    if not counts.n_docs:
        return holdout.docs.agg(count("*").alias("n_test")).select(
            explode(lit(list(k_values))).alias("k"),
            expr("0L AS dictionary_size"),
            "n_test",
            expr("0L AS n_correct"),
            expr("try_divide(0, n_test) AS accuracy"),
        )

    model = fit_naive_bayes(counts, corpus.stopwords, k_values)
    metrics = (
        model.predict(holdout)
        .groupBy("k")
        .agg(
            F.sum("copies").alias("n_test"),
            expr("sum(IF(predicted = category, copies, 0))").alias("n_correct"),
        )
    )
    return (
        model.dictionary_sizes()
        .join(metrics, "k", "left")
        .fillna(0)
        .withColumn("accuracy", try_divide("n_correct", "n_test"))
    )


def compute_confusion_matrix(corpus: Corpus, k: int = DEFAULT_K) -> DataFrame:
    """Count holdout reviews by actual `category` and the category `predicted` by naive Bayes.

    On the diagonal, `share_of_category` is the recall and `share_of_predicted` is the precision.
    The other rows show which categories the selected terms fail to distinguish.
    """
    training, holdout = split_holdout(corpus)
    model = fit_naive_bayes(training.counts(), corpus.stopwords, [k])
    cells = (
        model.predict(holdout)
        .groupBy("category", "predicted")
        .agg(F.sum("copies").alias("n"))
    )
    return cells.withColumns(
        {
            f"share_of_{col_name}": col("n")
            / F.sum("n").over(Window.partitionBy(col_name))
            for col_name in ("category", "predicted")
        }
    )


def find_mislabelled_reviews(
    corpus: Corpus, confidence: float = 0.99, k: int = DEFAULT_K, folds: int = 5
) -> DataFrame:
    """Find distinct reviews that naive Bayes assigns to another category with >= `confidence`.

    A review's fold is its id modulo `folds`. Each review is scored with the dictionary and model
    trained on the other folds, so a wrong label cannot leak into its own prediction.
    """
    corpus_by_fold = corpus.keyed_by("fold", pmod("review_id", lit(folds)))

    def replicate_to_other_folds(df: DataFrame) -> DataFrame:
        fold_id = explode(sequence(lit(0), lit(folds - 1)))
        return df.withColumn("left_out", fold_id).where("left_out != fold")

    counts = corpus_by_fold.counts(within=["fold"]).regroup(
        replicate_to_other_folds, within=["left_out"]
    )
    model = fit_naive_bayes(counts, corpus.stopwords, [k])
    return (
        model.predict(corpus_by_fold, ["fold"], "left_out = fold")
        .where(
            (col("predicted") != col("category")) & (col("probability") >= confidence)
        )
        .select("review_id", "category", "predicted", "probability", "n_matched")
    )


def backtest_model_decay(corpus: Corpus, k: int = DEFAULT_K) -> DataFrame:
    """Evaluate each dictionary and its naive Bayes model on every quarter after its training cutoff.

    Each model is trained on all reviews that arrived up to and including quarter `trained_through`.
    All models are built from one aggregation by quarter and applied in one more pass over the text.
    """
    corpus_by_quarter = corpus.keyed_by(
        "test_quarter", trunc(col("arrived_at").cast("date"), "quarter")
    )
    quarterly_counts = corpus_by_quarter.counts(within=["test_quarter"])
    quarters = quarterly_counts.sizes.agg(
        sort_array(collect_set("test_quarter"))
    ).first()[0]

    def replicate_to_training_windows(df: DataFrame) -> DataFrame:
        cutoff = explode(lit(quarters[:-1]).cast("array<date>"))
        return df.withColumn("trained_through", cutoff).where(
            "test_quarter <= trained_through"
        )

    cumulative_counts = quarterly_counts.regroup(
        replicate_to_training_windows, within=["trained_through"]
    )
    model = fit_naive_bayes(cumulative_counts, corpus.stopwords, [k])
    metrics = (
        model.predict(
            corpus_by_quarter, ["test_quarter"], "trained_through < test_quarter"
        )
        .groupBy("trained_through", "test_quarter")
        .agg(
            expr("sum(copies) AS n_test"),
            expr("sum(IF(n_matched > 0, copies, 0)) AS n_covered"),
            expr("sum(IF(predicted = category, copies, 0)) AS n_correct"),
        )
    )
    return metrics.join(model.dictionary_sizes(), "trained_through").selectExpr(
        "trained_through",
        "test_quarter",
        "dictionary_size",
        "n_test",
        "n_covered",
        "n_correct",
        "n_correct / n_test AS accuracy",
    )


def _predict_holdout(corpus: Corpus, model_dir: str, k: int) -> DataFrame:
    """Fit, save and reload a model, then score the holdout set.

    Predictions are null if there are no training reviews.
    """
    training, holdout = split_holdout(corpus)
    fit_logistic(training, k).save(model_dir)
    model = LinearModel.load(corpus.docs.sparkSession, model_dir)
    if not model.weights.isEmpty():
        return model.predict(holdout)
    null_columns = ["string(NULL) AS predicted", "double(NULL) AS probability"]
    return holdout.docs.selectExpr("review_id", "category", *null_columns).distinct()


def _record_metric(
    spark: SparkSession, model_dir: str, name: str, value: float | None
) -> None:
    """Log a holdout metric and write it to the `quality` table in the model directory."""
    log.info("held-out %s: %s", name, value)
    metric_df = local_table(spark, [(name, value)], "measure STRING, value DOUBLE")
    write_table(metric_df, f"{model_dir}/quality")


def evaluate_classifier(
    corpus: Corpus, model_dir: str, k: int = DEFAULT_K
) -> Evaluation:
    """Train and save a category classifier. The quality metric is its holdout accuracy."""
    predictions, metrics = materialize_with_metrics(
        _predict_holdout(corpus, model_dir, k).select(
            "review_id", "category", "predicted"
        ),
        accuracy=expr("avg(IF(predicted = category, 1, 0))"),
    )
    _record_metric(predictions.sparkSession, model_dir, "accuracy", metrics["accuracy"])
    return Evaluation(predictions, metrics["accuracy"])


def evaluate_polarity(
    reviews: DataFrame, stopwords: WordList, model_dir: str, k: int = DEFAULT_K
) -> Evaluation:
    """Train and save a sentiment classifier (4-5 stars vs. 1-2 stars) on the review text alone.

    Each holdout review gets the `probability` that it is `favourable`, which is 0.5 if there are no
    training reviews. The quality metric is the area under the ROC curve.
    """
    labelled = reviews.where("rating IN (1, 2, 4, 5)").withColumn(
        "favourable", expr("rating >= 4")
    )
    corpus = Corpus.from_table(labelled, "favourable", "review_text", stopwords)
    predictions, metrics = materialize_with_metrics(
        _predict_holdout(corpus, model_dir, k).selectExpr(
            "review_id",
            "boolean(category) AS favourable",
            "coalesce(IF(boolean(predicted), probability, 1 - probability), 0.5D) AS probability",
        ),
        has_both=expr("bool_or(favourable) AND bool_or(NOT favourable)"),
    )
    auc = None
    if metrics["has_both"]:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
        auc = evaluator.evaluate(
            predictions.withColumn("label", expr("double(favourable)"))
        )
    _record_metric(reviews.sparkSession, model_dir, "area under the ROC curve", auc)
    return Evaluation(predictions, auc)
