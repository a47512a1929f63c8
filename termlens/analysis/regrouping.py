"""Term selection over counts re-aggregated by department, time period or fold.

Counts are additive, so each analysis scans the text at most once, however many groups it scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
)

from termlens.corpus import Corpus
from termlens.operators.counting import TermCounts
from termlens.operators.materialize import materialize_lookup_table
from termlens.operators.scoring import DEFAULT_K, select_terms

_NO_FOLD = -1


def select_by_department(
    counts: TermCounts, departments: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Select each department's top `k` terms, given one `department` per `category`.

    Categories without a department are excluded from the corpus.
    """
    mapping = materialize_lookup_table(
        departments.select("category", "department").where("department != ''")
    )
    department_counts = counts.regroup(
        lambda df: df.join(mapping, "category"), "department"
    )
    return select_terms(department_counts, k)


def compute_yearly_drift(corpus: Corpus, k: int = DEFAULT_K) -> DataFrame:
    """Select terms per calendar year, with each term's prior-year rank as `previous_rank`."""
    selected = select_terms(corpus.by_year().counts(within=["review_year"]), k)
    previous_year_window = (
        Window.partitionBy("category", "term")
        .orderBy("review_year")
        .rangeBetween(-1, -1)
    )
    return selected.withColumn(
        "previous_rank", F.min("rank").over(previous_year_window)
    )


def select_rolling(corpus: Corpus, months: int = 12, k: int = DEFAULT_K) -> DataFrame:
    """Select terms over a trailing window of `months` for each `end_month` that has reviews."""
    monthly_counts = corpus.by_month().counts(within=["review_month"])
    review_months = monthly_counts.sizes.select("review_month").distinct()
    windows = materialize_lookup_table(
        review_months.withColumn("ahead", explode(sequence(lit(0), lit(months - 1))))
        .select("review_month", add_months("review_month", "ahead").alias("end_month"))
        .join(review_months.toDF("end_month"), "end_month", "left_semi")
    )
    rolling_counts = monthly_counts.regroup(
        lambda df: df.join(windows, "review_month"), within=["end_month"]
    )
    return select_terms(rolling_counts, k)


def compute_selection_stability(
    corpus: Corpus, n_folds: int = 5, k: int = DEFAULT_K
) -> DataFrame:
    """Measure each selected term's stability across leave-one-fold-out runs.

    A review's fold is its `review_id` modulo `n_folds`. `times_selected` counts the runs that
    select the term, and `worst_rank` is its worst rank in those runs.
    """
    fold_counts = corpus.keyed_by("fold", pmod("review_id", lit(n_folds))).counts(
        within=["fold"]
    )

    def explode_runs(df: DataFrame) -> DataFrame:
        held_out_folds = sequence(lit(_NO_FOLD), lit(n_folds - 1))
        return df.withColumn("left_out", explode(held_out_folds)).where(
            "left_out != fold"
        )

    is_holdout_run = col("left_out") != _NO_FOLD
    return (
        select_terms(fold_counts.regroup(explode_runs, within=["left_out"]), k)
        .groupBy("category", "term")
        .agg(
            bool_or(~is_holdout_run).alias("is_selected"),
            count_if(is_holdout_run).alias("times_selected"),
            F.max(when(is_holdout_run, col("rank"))).alias("worst_rank"),
        )
        .where("is_selected")
        .drop("is_selected")
    )
