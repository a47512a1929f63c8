"""Term rankings and significance tests beyond plain one-vs-rest chi-square."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, row_number

from termlens.corpus import Corpus
from termlens.functions.statistics import (
    chi2_p_value,
    excess_over_expected,
    information_gain,
    round_to_significant_digits,
)
from termlens.functions.text import build_bigrams
from termlens.operators.counting import TermCounts, count_documents
from termlens.operators.materialize import materialize_with_metrics
from termlens.operators.pruning import prune_to_candidates
from termlens.operators.ranking import add_row_numbers, top_k
from termlens.operators.scoring import (
    DEFAULT_K,
    attach_marginals,
    score_terms,
    select_terms,
)


def compute_term_significance(
    counts: TermCounts, false_discovery_rate: float = 0.05, min_expected: float = 5
) -> DataFrame:
    """Return scores with their `p_value` and a Benjamini-Hochberg `significant` flag.

    Only contingency tables whose expected cell counts are all at least `min_expected` are tested,
    because the chi-square approximation is unreliable otherwise.
    """
    smallest_expected = expr(
        "double(least(n_term, n_docs - n_term)) * least(n_cat, n_docs - n_cat) / n_docs"
    )
    tests, metrics = materialize_with_metrics(
        score_terms(counts)
        .where(smallest_expected >= min_expected)
        .select(
            *counts.keys, "term", "chi2", chi2_p_value(col("chi2")).alias("p_value")
        ),
        n_tests=count("*"),
    )
    # A p-value above the false discovery rate fails at any rank, so only the rest need ranking.
    p_value = col("p_value")
    candidates = tests.where(p_value <= false_discovery_rate)
    ranked = add_row_numbers(candidates, ["p_value", "term", *counts.keys], "position")
    critical_value = false_discovery_rate * col("position") / metrics["n_tests"]
    cutoff = ranked.where(p_value <= critical_value).agg(F.max(p_value)).first()[0]
    return tests.withColumn(
        "significant", lit(False) if cutoff is None else p_value <= cutoff
    )


def select_by_information_gain(counts: TermCounts, k: int = DEFAULT_K) -> DataFrame:
    """Select each label's top `k` terms by information gain, which is less biased to rare terms.

    Gains are compared at nine significant digits so that floating-point noise cannot break ties.
    """
    gains = attach_marginals(counts).select(
        *counts.keys, "term", information_gain().alias("gain")
    )
    order_by = [round_to_significant_digits(col("gain"), 9).desc(), "term"]
    return top_k(gains, counts.keys, order_by, k).select(
        *counts.keys, "rank", "term", "gain"
    )


def select_corpus_wide(counts: TermCounts, size: int = 2000) -> DataFrame:
    """Select the top `size` terms in the corpus by chi-square across all labels.

    Labels that lack a term contribute through their combined size, so they need no rows. Scores are
    compared at six decimals so that summation order cannot break ties.
    """
    term_totals = (
        attach_marginals(counts)
        .groupBy("term", "n_term", "n_docs")
        .agg(
            F.sum(excess_over_expected() * excess_over_expected() / col("n_cat")).alias(
                "observed_part"
            ),
            F.sum("n_cat").alias("observed_docs"),
        )
    )
    chi2_expr = """coalesce(try_divide(
        observed_part + double(n_term) * n_term * (n_docs - observed_docs),
        double(n_term) * (n_docs - n_term)), 0D)"""
    order_by = [F.round("chi2", 6).desc(), "term"]
    best_terms = (
        term_totals.select("term", "n_term", expr(chi2_expr).alias("chi2"))
        .orderBy(*order_by)
        .limit(size)
    )
    rank = row_number().over(Window.orderBy(*order_by)).cast("long")
    return best_terms.select(rank.alias("rank"), "term", "n_term", "chi2")


def select_phrases(corpus: Corpus, k: int = DEFAULT_K) -> DataFrame:
    """Select each category's top `k` bigrams, formed after stopword removal."""
    phrases = corpus.term_sequences().withColumn("tokens", build_bigrams(col("tokens")))
    counts = TermCounts.of_tally(count_documents(phrases))
    return select_terms(prune_to_candidates(counts, k), k).withColumnRenamed(
        "term", "phrase"
    )
