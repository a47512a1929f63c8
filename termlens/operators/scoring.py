"""Chi-square scoring and top-k term selection per label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, lit

from termlens.functions.statistics import pearson_chi2
from termlens.operators.counting import TermCounts, corpus_size, term_counts
from termlens.operators.joins import join_summary
from termlens.operators.materialize import materialize
from termlens.operators.ranking import top_k

DEFAULT_K = 75
SELECTION_SCHEMA = "category STRING, rank BIGINT, term STRING, chi2 DOUBLE"


def label_totals(counts: TermCounts) -> DataFrame:
    """Return each label with its size `n_cat` and its corpus size `n_docs`."""
    sizes, within = counts.sizes, counts.within
    if not within:
        return sizes.withColumn("n_docs", lit(counts.n_docs).cast("long"))
    if counts.has_few_labels:
        return sizes.withColumn(
            "n_docs", F.sum("n_cat").over(Window.partitionBy(*within))
        )
    return join_summary(sizes, corpus_size(sizes, within), within, "n_docs")


def attach_label_totals(df: DataFrame, counts: TermCounts) -> DataFrame:
    """Add `n_cat` and `n_docs` to `df` by joining on the key columns of `counts`."""
    if counts.has_few_labels:
        return df.join(broadcast(label_totals(counts)), counts.keys)
    return join_summary(materialize(df), label_totals(counts), counts.keys, "n_cat")


def attach_marginals(counts: TermCounts) -> DataFrame:
    """Return each observed label-term pair with `a`, `n_term`, `n_cat` and `n_docs`.

    With few labels, each term has few rows and a window computes its total in a single shuffle.
    With many labels, such as products, common terms become hot keys, so totals are aggregated and
    joined back.
    """
    pairs = counts.pairs
    term_keys = [*counts.within, "term"]
    if counts.has_few_labels:
        term_window = Window.partitionBy(*reversed(term_keys))
        pairs = pairs.withColumn("n_term", F.sum("a").over(term_window))
    else:
        pairs = join_summary(
            pairs, term_counts(pairs, counts.within), term_keys, "n_term"
        )
    return attach_label_totals(pairs, counts)


def add_contingency_cells(marginals: DataFrame) -> DataFrame:
    """Add the contingency table cells `b` (term only), `c` (label only) and `d` (neither)."""
    return marginals.selectExpr(
        "*", "n_term - a AS b", "n_cat - a AS c", "n_docs - n_term - n_cat + a AS d"
    )


def add_chi_square(marginals: DataFrame) -> DataFrame:
    """Add the one-vs-rest `chi2`. It is unsigned, so negatively associated terms score high too."""
    return marginals.withColumn("chi2", pearson_chi2())


def score_terms(counts: TermCounts) -> DataFrame:
    """Return each observed label-term pair with its marginals and `chi2`."""
    return add_chi_square(attach_marginals(counts))


def top_terms(
    scores: DataFrame, k: int = DEFAULT_K, group_cols: Sequence[str] = ("category",)
) -> DataFrame:
    """Return each group's `k` highest-scoring terms with their `rank`, breaking ties by term."""
    return top_k(scores, group_cols, [desc("chi2"), "term"], k)


def select_terms(counts: TermCounts, k: int = DEFAULT_K) -> DataFrame:
    """Select each label's `k` most discriminative terms, with its keys, `rank` and `chi2`."""
    return top_terms(score_terms(counts), k, counts.keys).select(
        *counts.keys, "rank", "term", "chi2"
    )
