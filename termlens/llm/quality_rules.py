"""Quality filtering with a learned decision list, using only built-in DataFrame functions.

The rules are thresholds on text statistics, such as `symbols_per_word > 0.31`. They compile to one
CASE expression, so evaluating a corpus is a single scan without a shuffle, and every rejected row
records its rejection reason.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, struct, when, xxhash64

from termlens.llm.decision_list import DecisionList, learn_decision_list
from termlens.llm.documents import repartition_if_small
from termlens.llm.text_statistics import (
    FEATURES,
    get_required_counts,
    feature,
    compute_text_statistics,
)

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

_BASE_FAILED = (
    f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
)


def learn_quality_rules(
    df: DataFrame, labels_df: DataFrame, max_examples: int = 20_000
) -> DecisionList:
    """Learn rules that reject documents similar to those with `quality` 0 in `labels_df`.

    Training uses at most `max_examples` labelled documents, sampled by id hash, and only those
    that pass the base checks. Labels with a null id or quality are ignored, and a document with
    several labels takes the lowest. Duplicate rows count once. If there are no low-quality
    examples, the decision list is empty and rejects nothing.
    """
    sampled_labels_df = (
        labels_df.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("is_poor"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled_df = (
        repartition_if_small(df)
        .select("doc_id", "text")
        .join(broadcast(sampled_labels_df), "doc_id")
    )
    examples = (
        compute_text_statistics(
            labelled_df, ["doc_id", "is_poor"], get_required_counts(FEATURES)
        )
        .where(~expr(_BASE_FAILED))
        .select("doc_id", "is_poor", *[feature(name).alias(name) for name in FEATURES])
        .distinct()
        .orderBy(xxhash64("doc_id"), *FEATURES)
        .take(max_examples)
    )
    features = {name: np.array([row[name] for row in examples]) for name in FEATURES}
    return learn_decision_list(
        features, np.array([row.is_poor for row in examples], dtype=bool)
    )


def _apply_rules(
    df: DataFrame, passthrough_cols: Sequence[str], rules: DecisionList
) -> DataFrame:
    stats_df = compute_text_statistics(
        df, passthrough_cols, [*BASE_COUNTS, *get_required_counts(rules.features)]
    )
    reason = when(expr(_BASE_FAILED), "base checks").otherwise(
        rules.first_match(feature)
    )
    return stats_df.select(
        *passthrough_cols,
        *BASE_COUNTS,
        expr(_BASE_FAILED).alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("rejected_by"),
    )


def evaluate_quality(df: DataFrame, rules: DecisionList) -> DataFrame:
    """Return `doc_id`, the base counts, `base_failed`, `kept` and `rejected_by` for each row.

    A text fails the base checks if it has fewer than 10 words (including null or empty text), or
    if over 20% of its words are in repeated five-word windows. Each row is evaluated independently
    on its full text, even if its id is null or duplicated. Other columns are ignored.
    """
    return _apply_rules(repartition_if_small(df), ["doc_id"], rules)


def drop_low_quality_documents(df: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, unchanged and with all their columns."""
    wrapped_df = repartition_if_small(df).select("text", struct("*").alias("row"))
    return _apply_rules(wrapped_df, ["row"], rules).where("kept").select("row.*")
