"""Candidate pruning before the shuffle, without changing the top-k selection.

Scoring needs each term's total across labels, which requires shuffling the counts by term. However,
the per-label counts already give an upper bound on the score. Scoring the frequent terms first
gives a lower bound on each label's k-th best score, and terms whose counts are too low to reach
any of these bounds can be pruned.
"""

from __future__ import annotations

from collections.abc import Hashable, Mapping
from dataclasses import replace

from pyspark.sql.functions import broadcast, col

from termlens.limits import MAX_CANDIDATES
from termlens.operators.counting import TermCounts
from termlens.operators.materialize import materialize_with_size
from termlens.operators.scoring import select_terms
from termlens.sources.local import local_table

PerLabel = Mapping[Hashable, float]

# Any subset of terms gives valid lower bounds. Requiring a fixed fraction of a label's documents
# keeps the subset small however large the label grows.
_COMMON_TERM_SHARE = 0.001
# Prevents floating-point error from pruning a term whose score equals a lower bound.
_SAFETY_FACTOR = 1 - 1e-9


def prune_to_candidates(counts: TermCounts, k: int) -> TermCounts:
    """Prune the counts while preserving the top `k` terms and scores from `select_terms`.

    This is most effective when most terms are rare, as with phrases. Pruning is skipped if too many
    candidates remain to broadcast, or if there are many labels or multiple corpora.
    """
    if counts.within or not counts.has_few_labels:
        return counts
    sizes_df = counts.sizes.select(counts.label, "n_cat")
    spark = sizes_df.sparkSession
    label_sizes = dict(sizes_df.collect())
    counts = replace(
        counts, sizes=local_table(spark, label_sizes.items(), sizes_df.schema.toDDL())
    )

    common_counts = _filter_by_min_counts(
        counts,
        {label: max(2.0, _COMMON_TERM_SHARE * n) for label, n in label_sizes.items()},
    )
    if common_counts is None:
        return counts
    kth_best = select_terms(common_counts, k).where(col("rank") == k)
    min_scores = dict(kth_best.select(counts.label, "chi2").collect())
    min_counts = _compute_min_counts(label_sizes, min_scores, counts.n_docs)
    if all(min_count <= 1 for min_count in min_counts.values()):
        return counts
    return _filter_by_min_counts(counts, min_counts) or counts


def _filter_by_min_counts(
    counts: TermCounts, min_counts: PerLabel
) -> TermCounts | None:
    """Keep all counts of terms that meet any label's minimum, or return None if too many do."""
    pairs = counts.pairs
    label_type = dict(counts.pairs.dtypes)[counts.label]
    min_counts_df = local_table(
        pairs.sparkSession, min_counts.items(), f"_label {label_type}, _a DOUBLE"
    )
    meets_minimum = col(counts.label).eqNullSafe(col("_label")) & (
        col("a") >= col("_a")
    )
    candidates = materialize_with_size(
        pairs.join(broadcast(min_counts_df), meets_minimum, "left_semi").select("term")
    )
    if not candidates.is_small or candidates.n_rows > MAX_CANDIDATES.of(
        pairs.sparkSession
    ):
        return None
    return replace(counts, pairs=pairs.join(candidates.lookup, "term", "left_semi"))


def _compute_min_counts(
    label_sizes: PerLabel, min_scores: PerLabel, n_docs: int
) -> PerLabel:
    """Compute per-label minimum counts; a term below all of them reaches none of `min_scores`."""
    min_positive_counts = dict.fromkeys(label_sizes, 0.0)
    min_negative_total = float(n_docs)
    for label, min_score in min_scores.items():
        n_cat, n_rest = label_sizes[label], n_docs - label_sizes[label]
        # A positively associated term scores highest when it occurs in no other label, and even
        # then needs at least this count.
        if min_score > 0:
            min_positive_counts[label] = (
                min_score * n_docs * n_cat / (n_docs * n_rest + min_score * n_cat)
            )
        # A negatively associated term scores highest when it is absent from the label, and even
        # then needs at least this total. Labels with a minimum of one document or less keep all
        # their terms anyway.
        if min_positive_counts[label] > 1:
            min_negative_total = min(
                min_negative_total,
                min_score * n_docs * n_rest / (n_docs * n_cat + min_score * n_rest),
            )
    # Split that total across labels: one each, and the remainder in proportion to label size. Any
    # term that reaches the total must reach at least one label's share.
    remainder = min_negative_total - len(label_sizes)
    return {
        label: _SAFETY_FACTOR
        * min(min_positive_counts[label], 1 + remainder * n_cat / n_docs)
        for label, n_cat in label_sizes.items()
    }
