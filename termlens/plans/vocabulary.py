"""Queries on the review archive's vocabulary and the effects of stopwords and text cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sort_array

from termlens.analysis import vocabulary
from termlens.corpus import Corpus
from termlens.operators.cleaning import parse_stopwords
from termlens.profiles import FREQUENCY, REPORT, STANDARD
from termlens.sources.files import scan_stopword_lines
from termlens.sources.storage import resolve_store_dir
from termlens.sources.tables import Warehouse
from termlens.stores.index import write_index


def _get_sorted_terms(corpus: Corpus) -> DataFrame:
    term_sets = corpus.without_copies().term_sets()
    return term_sets.select(
        "review_id", "category", sort_array("tokens").alias("terms")
    )


def review_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Return each review's sorted, distinct terms using the standard profile."""
    return _get_sorted_terms(Warehouse(spark, tables).reviews())


def review_terms_report_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Return each review's sorted, distinct terms using the report profile."""
    return _get_sorted_terms(Warehouse(spark, tables).reviews(REPORT))


def review_tokens_frequency_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Return each review's tokens in order, including duplicates, using the frequency profile."""
    corpus = Warehouse(spark, tables).reviews(FREQUENCY)
    return (
        corpus.without_copies()
        .term_sequences()
        .select("review_id", "category", "tokens")
    )


def term_postings(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Write and return the inverted index mapping each term to the reviews that contain it."""
    corpus = Warehouse(spark, tables).reviews()
    return write_index(corpus, f"{resolve_store_dir(spark, store)}/postings")


def category_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Return review count and vocabulary size per category, and the corpus size used to score."""
    return vocabulary.compute_category_sizes(Warehouse(spark, tables).reviews())


def most_frequent_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 75 most frequent terms per category, with their category and corpus shares."""
    return vocabulary.select_most_frequent_terms(
        Warehouse(spark, tables).reviews(FREQUENCY)
    )


def stopword_usage(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Count the tokens that each entry in the stopword file removes from the archive."""
    warehouse = Warehouse(spark, tables)
    path = warehouse.export("stopword_lines", resolve_store_dir(spark, store))
    stopwords_df = parse_stopwords(scan_stopword_lines(spark, path))
    return vocabulary.compute_stopword_usage(warehouse.reviews(), stopwords_df)


def stopword_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """Return frequent terms that are stopword candidates, ranked least discriminative first."""
    return vocabulary.find_stopword_candidates(
        Warehouse(spark, tables).reviews().counts()
    )


def top_terms_with_stopwords_kept(spark: SparkSession, tables: str) -> DataFrame:
    """Select top terms without stopword removal, to reveal discriminative stopwords."""
    return vocabulary.select_with_stopwords_kept(Warehouse(spark, tables).reviews())


def cleaning_profile_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the ranks of the selected terms between the standard and report profiles."""
    report_corpus = Warehouse(spark, tables).reviews(REPORT)
    return vocabulary.compare_profiles(
        report_corpus.docs, report_corpus.stopwords, [STANDARD, REPORT]
    )
