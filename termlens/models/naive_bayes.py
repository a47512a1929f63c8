"""Naive Bayes over the merged dictionary, fitted from term counts without reading the text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from termlens.models.linear import INTERCEPT, LinearModel
from termlens.operators.counting import TermCounts
from termlens.operators.materialize import materialize, materialize_with_size
from termlens.operators.scoring import DEFAULT_K, label_totals, select_terms
from termlens.operators.wordlists import WordList


def fit_naive_bayes(
    counts: TermCounts, stopwords: WordList = (), ks: Sequence[int] = (DEFAULT_K,)
) -> LinearModel:
    """Fit a Laplace-smoothed model for each corpus in `counts` and each term list length in `ks`.

    A shorter list is a prefix of a longer one, so terms are selected only once. A term's
    log-likelihood is ln(a + 1) minus the log of the category's smoothed total. The first part is 0
    for unobserved term-category pairs, so only observed pairs are stored.
    """
    term_keys = [*counts.within, "term"]
    variants = [*counts.within, "k"]
    dictionary = materialize_with_size(
        select_terms(counts, max(ks))
        .groupBy(term_keys)
        .agg(F.min("rank").alias("best_rank"))
    )

    def explode_by_k(df: DataFrame) -> DataFrame:
        return df.withColumn("k", explode(lit(list(ks))))

    observed = materialize(
        explode_by_k(counts.pairs.join(dictionary.lookup, term_keys)).where(
            "best_rank <= k"
        )
    )
    dictionary_sizes = (
        explode_by_k(dictionary.rows).where("best_rank <= k").groupBy(variants).count()
    )
    category_totals = observed.groupBy(*variants, "category").agg(
        F.sum("a").alias("mass")
    )
    priors = (
        explode_by_k(label_totals(counts))
        .join(dictionary_sizes, variants, "left")
        .join(category_totals, [*variants, "category"], "left")
        .select(
            *variants,
            "category",
            lit(INTERCEPT).alias("term"),
            expr("ln(n_cat / n_docs) AS weight"),
            expr("-ln(coalesce(mass, 0) + coalesce(count, 1)) AS per_term"),
        )
    )
    likelihoods = observed.selectExpr(*variants, "category", "term", "ln(a + 1)", "0D")
    terms = dictionary.rows.select("term")
    weights = materialize(priors).union(likelihoods)
    return LinearModel(weights, terms.distinct() if counts.within else terms, stopwords)


def describe_weights(model: LinearModel) -> DataFrame:
    """Return `log_prior` and `log_weight` for every variant, category and dictionary term.

    This dense table is for inspection only. Prediction does not need it.
    """
    variants = model.variants
    is_prior = col("term") == INTERCEPT
    priors = model.weights.where(is_prior).selectExpr(
        *variants, "category", "weight AS log_prior", "per_term"
    )
    observed = model.weights.where(~is_prior).drop("per_term")
    return (
        observed.select(*variants, "term")
        .distinct()
        .join(materialize_with_size(priors).lookup, variants)
        .join(observed, [*variants, "category", "term"], "left")
        .selectExpr(
            *variants,
            "category",
            "term",
            "log_prior",
            "nvl(weight, 0) + per_term AS log_weight",
        )
    )
