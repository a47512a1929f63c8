"""Streaming jobs that aggregate parsed reviews by review month, including late-arriving data."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, expr, lit

from termlens.corpus import Corpus
from termlens.functions.statistics import excess_over_expected
from termlens.operators.joins import repartition_small_scan
from termlens.operators.materialize import (
    materialize_lookup_table,
    materialize_with_metrics,
)
from termlens.operators.scoring import add_chi_square
from termlens.operators.wordlists import WordList
from termlens.profiles import FREQUENCY
from termlens.sources.local import local_table
from termlens.sources.versions import DatePartitionedTable, IncrementalTable
from termlens.streaming.job import REVIEW_SCHEMA, StreamJob

# Chi-square critical value for p = 0.01 with one degree of freedom.
ONE_PERCENT_CHI2 = 6.635


def _sum_frequencies(rows: DataFrame) -> DataFrame:
    return rows.groupBy("review_month", "category", "term").agg(
        F.sum("tf").alias("tf"), F.sum("late_tf").alias("late_tf")
    )


class MonthlyFrequencyStream(StreamJob):
    """Maintains term frequencies (`tf`) by review month, category and term.

    `late_tf` is the part of `tf` that arrived after the review month.
    """

    input_schema = REVIEW_SCHEMA

    def __init__(
        self, spark: SparkSession, folder: str, stopwords: WordList = ()
    ) -> None:
        super().__init__(spark, folder)
        self.stopwords = stopwords
        schema = (
            "review_month DATE, category STRING, term STRING, tf BIGINT, late_tf BIGINT"
        )
        self.frequencies = IncrementalTable(
            spark, f"{folder}/frequencies", schema, _sum_frequencies
        )

    def update(self, batch: DataFrame, version: int) -> None:
        reviews = repartition_small_scan(batch)
        corpus = Corpus.from_table(
            reviews, "category", "review_text", self.stopwords, FREQUENCY
        )
        is_late = expr("IF(trunc(date(arrived_at), 'month') > review_month, 1, 0)")
        occurrences = corpus.by_month().keyed_by("late_tf", is_late).occurrences()
        self.frequencies.append(
            version, _sum_frequencies(occurrences.withColumn("tf", lit(1)))
        )

    def result(self) -> DataFrame:
        return self.frequencies.read()


def _sum_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("review_month", "term").agg(F.sum("n").alias("n"))


def detect_term_bursts(
    monthly_counts: DataFrame, min_reviews: int = 5, min_chi2: float = ONE_PERCENT_CHI2
) -> DataFrame:
    """Return terms whose share of a month's reviews is significantly above the previous month's.

    `monthly_counts` holds stored counts by `review_month`, which need not be fully aggregated.
    """
    month_sizes = _sum_counts(monthly_counts.where("term IS NULL"))
    previous_sizes = month_sizes.selectExpr(
        "add_months(review_month, 1) AS review_month", "n AS before"
    )
    month_totals = materialize_lookup_table(
        month_sizes.join(previous_sizes, "review_month").selectExpr(
            "review_month", "n AS n_cat", "n + before AS n_docs"
        )
    )
    month_index = expr("year(review_month) * 12 + month(review_month)")
    previous_month_window = (
        Window.partitionBy("term").orderBy(month_index).rangeBetween(-1, -1)
    )
    contingency_tables = (
        _sum_counts(monthly_counts.where("term IS NOT NULL").repartition("term"))
        .withColumn(
            "n_previous", coalesce(F.sum("n").over(previous_month_window), lit(0))
        )
        .where(col("n") >= min_reviews)
        .join(month_totals, "review_month")
        .selectExpr("*", "n AS a", "n + n_previous AS n_term")
    )
    return (
        add_chi_square(contingency_tables)
        .where((excess_over_expected() > 0) & (col("chi2") >= min_chi2))
        .select("review_month", "term", "n", "n_previous", "chi2")
    )


class BurstStream(StreamJob):
    """Keeps the term bursts up to date. Late-arriving reviews can update or retract a burst.

    Each micro-batch recounts only the months of its reviews, then rescores those months and the
    month following each.
    """

    input_schema = REVIEW_SCHEMA

    def __init__(
        self, spark: SparkSession, folder: str, stopwords: WordList = ()
    ) -> None:
        super().__init__(spark, folder)
        self.stopwords = stopwords
        schema = "term STRING, n BIGINT"
        self.counts = DatePartitionedTable(
            spark, f"{folder}/counts", schema, "review_month"
        )
        self.bursts = DatePartitionedTable(
            spark,
            f"{folder}/bursts",
            f"{schema}, n_previous BIGINT, chi2 DOUBLE",
            "review_month",
        )

    def update(self, batch: DataFrame, version: int) -> None:
        if version in self.bursts:
            return
        if version not in self.counts:
            corpus = Corpus.from_table(
                repartition_small_scan(batch), "category", "review_text", self.stopwords
            )
            delta, metrics = materialize_with_metrics(
                corpus.by_month().tally(["review_month"]),
                months=collect_set("review_month"),
            )
            existing_counts = self.counts.current(metrics["months"])
            self.counts.replace(
                version, _sum_counts(existing_counts.unionByName(delta))
            )

        affected_months = _with_adjacent_months(self.counts.dates_in(version), 1)
        bursts = detect_term_bursts(
            self.counts.current(_with_adjacent_months(affected_months, -1))
        )
        # A marker row with a null term ensures each month is overwritten even if no bursts remain.
        markers = local_table(self.spark, zip(affected_months), "review_month DATE")
        updated_bursts = bursts.where(col("review_month").isin(affected_months))
        self.bursts.replace(
            version, updated_bursts.unionByName(markers, allowMissingColumns=True)
        )

    def result(self) -> DataFrame:
        bursts = self.bursts.current().where("term IS NOT NULL")
        return bursts.select("review_month", "term", "n", "n_previous", "chi2")


def _with_adjacent_months(months: Collection[date], offset: int) -> set[date]:
    """Return `months` plus the next (1) or previous (-1) month of each, as first-of-month dates."""
    return {
        *months,
        *((month + timedelta(15 + 30 * offset)).replace(day=1) for month in months),
    }
