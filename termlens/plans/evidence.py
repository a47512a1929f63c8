"""Plans that analyze the archived reviews containing the selected terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termlens.analysis import evidence
from termlens.operators.scoring import select_terms
from termlens.sources.tables import Warehouse


def dictionary_coverage_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Count the reviews covered by a category's top k terms, inside and outside it, for each k."""
    corpus = Warehouse(spark, tables).reviews()
    counts = corpus.counts()
    return evidence.compute_coverage_curve(corpus, select_terms(counts), counts.sizes)


def term_example_reviews(spark: SparkSession, tables: str) -> DataFrame:
    """Return the three most helpful reviews containing each selected term."""
    corpus = Warehouse(spark, tables).reviews()
    return evidence.select_example_reviews(corpus, corpus.select_terms())


def selected_term_concentration(spark: SparkSession, tables: str) -> DataFrame:
    """Identify selected terms whose score is driven by one product or a few reviewers."""
    corpus = Warehouse(spark, tables).reviews()
    return evidence.compute_term_concentration(corpus, corpus.select_terms())


def selected_term_cooccurrence(spark: SparkSession, tables: str) -> DataFrame:
    """Count how often pairs of a category's selected terms co-occur, to find redundant terms."""
    corpus = Warehouse(spark, tables).reviews()
    return evidence.compute_term_cooccurrence(corpus, corpus.select_terms())


def greedy_covering_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Greedily pick up to ten selected terms per category to maximize coverage of its reviews."""
    corpus = Warehouse(spark, tables).reviews()
    return evidence.select_greedy_cover(corpus, corpus.select_terms())
