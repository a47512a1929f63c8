"""Term selections that also account for a term's absence from a category.

Both are defined over the full cross join of categories and terms, but neither computes it. Score
bounds prune the combinations that cannot reach the top k, so the results are still exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    length,
    lit,
    sequence,
    when,
)

from termlens.functions.statistics import excess_over_expected
from termlens.operators.counting import TermCounts, term_counts
from termlens.operators.joins import join_summary, get_shuffle_partitions
from termlens.operators.materialize import (
    materialize_lookup_table,
    materialize,
    materialize_with_metrics,
    materialize_with_size,
)
from termlens.operators.ranking import cross_join_labels, add_row_numbers, top_k
from termlens.operators.scoring import (
    DEFAULT_K,
    attach_label_totals,
    add_chi_square,
    top_terms,
)

# Number of a category's most frequent terms to score per rank when deriving pruning thresholds.
_TRIAL_TERMS_PER_RANK = 4


def select_signed_terms(counts: TermCounts, k: int = DEFAULT_K) -> DataFrame:
    """Select each category's top `k` overrepresented (`over`) and underrepresented (`under`) terms.

    Underrepresented terms include those absent from the category, for which `a` is 0.
    """
    ranked = add_row_numbers(
        term_counts(counts.pairs), [desc("n_term"), "term"], "position"
    )
    # Band b holds the 2^(b-1) terms whose frequency rank has bit length b.
    terms = ranked.select("term", "n_term", length(F.bin("position")).alias("band"))
    observed, metrics = materialize_with_metrics(
        join_summary(counts.pairs, terms, ["term"], "n_term"), bands=F.max("band")
    )
    bands = materialize_lookup_table(
        _get_candidate_bands(counts.sizes, observed, metrics["bands"] or 1, k)
    )
    present_terms = observed.join(bands, ["category", "band"], "left_semi")
    absent_terms = terms.join(bands, "band").join(
        present_terms, ["category", "term"], "left_anti"
    )

    candidates = observed.unionByName(absent_terms.withColumn("a", lit(0)))
    scores = add_chi_square(attach_label_totals(candidates, counts)).where(
        excess_over_expected() != 0
    )
    signed = scores.withColumn(
        "direction", when(excess_over_expected() > 0, "over").otherwise("under")
    )
    return top_terms(signed, k, ["category", "direction"]).select(
        "category", "direction", "rank", "term", "a", "chi2"
    )


def _get_candidate_bands(
    sizes: DataFrame, observed: DataFrame, n_bands: int, k: int
) -> DataFrame:
    """Return the bands that contain the `k` most frequent terms absent from each category.

    No other absent term can be selected, since an absent term's score rises with its frequency.
    """
    bands = sizes.select(
        "category", explode(sequence(lit(1), lit(n_bands))).alias("band")
    )
    present_counts = observed.groupBy("category", "band").agg(count("*").alias("used"))
    cumulative_window = Window.partitionBy("category").orderBy("band")
    return (
        bands.join(present_counts, ["category", "band"], "left")
        .withColumn("unused", expr("shiftleft(1L, band - 1) - coalesce(used, 0)"))
        .withColumn(
            "unused_before", F.sum("unused").over(cumulative_window) - col("unused")
        )
        .where((col("unused") > 0) & (col("unused_before") < k))
        .select("category", "band")
    )


def select_pair_contrasts(counts: TermCounts, k: int = DEFAULT_K) -> DataFrame:
    """For each category pair, select the `k` terms that best distinguish the first from the second.

    An initial pass over the first category's most frequent terms gives a lower bound on the k-th
    best score. A term scores highest when absent from the other category, so this bound implies a
    minimum document count, and the long tail below it is pruned before the pairwise join.
    """
    other_sizes = counts.sizes.selectExpr(
        "category AS other_category", "n_cat AS n_other"
    )
    contrasts = materialize(
        cross_join_labels(counts.sizes, other_sizes, "other_category")
        .where("category != other_category")
        .withColumn("n_docs", expr("n_cat + n_other"))
    )
    frequent_terms = top_k(
        counts.pairs, ["category"], [desc("a"), "term"], _TRIAL_TERMS_PER_RANK * k
    )
    initial_ranking = _rank_contrast_terms(
        frequent_terms.drop("rank"), contrasts.withColumn("min_a", lit(0)), counts, k
    )

    thresholds = initial_ranking.where(col("rank") == k).selectExpr(
        "category", "other_category", "chi2 AS bar"
    )
    with_thresholds = contrasts.join(
        thresholds, ["category", "other_category"], "left"
    ).fillna(0)
    # Solve the chi-square formula for `a` with `n_term` = `a`, less a margin for rounding error.
    min_a = expr(
        "(1 - 1e-9) * bar * n_cat * n_docs / (double(n_docs) * n_other + bar * n_cat)"
    )
    return _rank_contrast_terms(
        counts.pairs, with_thresholds.withColumn("min_a", min_a), counts, k
    )


def _rank_contrast_terms(
    pairs: DataFrame, contrasts: DataFrame, counts: TermCounts, k: int
) -> DataFrame:
    """For each contrast, rank its category's terms in `pairs` that have `a` >= `min_a`."""
    materialized = materialize_with_size(contrasts)
    min_counts = materialize_lookup_table(
        materialized.rows.groupBy("category").agg(F.min("min_a").alias("lowest_a"))
    )
    candidates = materialize(pairs.join(min_counts, "category").where("a >= lowest_a"))
    other_counts = counts.pairs.join(
        materialize_lookup_table(candidates.select("term")), "term", "left_semi"
    )
    # The candidates are few but fan out in the join, so their partitions must not be coalesced.
    contingency_tables = (
        candidates.repartition(get_shuffle_partitions(pairs.sparkSession), "term")
        .join(materialized.lookup, "category")
        .where("a >= min_a")
        .join(
            other_counts.selectExpr("category AS other_category", "term", "a AS b"),
            ["other_category", "term"],
            "left",
        )
        .withColumn("n_term", expr("a + coalesce(b, 0)"))
    )
    group_keys = ["category", "other_category"]
    ranked = top_terms(
        add_chi_square(contingency_tables.where(excess_over_expected() > 0)),
        k,
        group_keys,
    )
    return ranked.select(*group_keys, "rank", "term", "chi2")
