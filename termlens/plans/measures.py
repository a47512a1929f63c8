"""Plans for alternative term rankings and significance tests on the review archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termlens.analysis import contrasts, measures, permutation
from termlens.sources.tables import Warehouse


def signed_top_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Select the top 75 over-represented and top 75 under-represented terms per category."""
    return contrasts.select_signed_terms(Warehouse(spark, tables).reviews().counts())


def category_pair_contrasts(spark: SparkSession, tables: str) -> DataFrame:
    """Select the top 75 terms that distinguish each category from each other category."""
    return contrasts.select_pair_contrasts(Warehouse(spark, tables).reviews().counts())


def significant_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Compute chi-square p-values and flag significant terms at a 5% false discovery rate."""
    return measures.compute_term_significance(
        Warehouse(spark, tables).reviews().counts()
    )


def top_terms_by_information_gain(spark: SparkSession, tables: str) -> DataFrame:
    """Select the top 75 terms per category by information gain."""
    return measures.select_by_information_gain(
        Warehouse(spark, tables).reviews().counts()
    )


def corpus_wide_term_selection(spark: SparkSession, tables: str) -> DataFrame:
    """Select the top 2,000 terms by chi-square computed jointly over all categories."""
    return measures.select_corpus_wide(Warehouse(spark, tables).reviews().counts())


def top_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """Select the top 75 bigrams per category by chi-square."""
    return measures.select_phrases(Warehouse(spark, tables).reviews())


def permutation_score_thresholds(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each category's top score under permuted labels and count the terms above it."""
    return permutation.compute_permutation_thresholds(
        Warehouse(spark, tables).reviews()
    )
