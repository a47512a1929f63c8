"""Plans for chi-square scoring and term selection by category or other labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termlens.analysis import dictionary
from termlens.corpus import Corpus
from termlens.operators.joins import repartition_small_scan
from termlens.operators.scoring import (
    attach_marginals,
    add_contingency_cells,
    score_terms,
    select_terms,
)
from termlens.sources.files import write_table
from termlens.sources.storage import resolve_store_dir
from termlens.sources.tables import DOCUMENT_STOPWORDS, Warehouse


def contingency_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the 2x2 contingency table of review counts for each observed category-term pair."""
    cells = add_contingency_cells(
        attach_marginals(Warehouse(spark, tables).reviews().counts())
    )
    return cells.select(
        "category", "term", "a", "b", "c", "d", "n_term", "n_cat", "n_docs"
    )


def chi_square_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the chi-square score for each observed category-term pair."""
    scores = score_terms(Warehouse(spark, tables).reviews().counts())
    return scores.select("category", "term", "chi2")


def top_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Select the top 75 terms per review category by chi-square."""
    return Warehouse(spark, tables).reviews().select_terms()


def top_terms_by_product(spark: SparkSession, tables: str) -> DataFrame:
    """Select the top 75 terms per product by chi-square."""
    corpus = Warehouse(spark, tables).reviews(label="product_id")
    return corpus.select_terms().withColumnRenamed("category", "product_id")


def top_terms_by_rating_within_category(spark: SparkSession, tables: str) -> DataFrame:
    """Select the top 75 terms per star rating, treating each category as a separate corpus."""
    corpus = Warehouse(spark, tables).reviews().where("rating IS NOT NULL")
    return select_terms(corpus.counts("rating", within=["category"]))


def top_terms_by_language(spark: SparkSession, tables: str) -> DataFrame:
    """Select the top 75 terms per language in the `documents` table."""
    documents = repartition_small_scan(Warehouse(spark, tables).table("documents"))
    return Corpus.from_table(
        documents, "lang", "text", DOCUMENT_STOPWORDS
    ).select_terms()


def top_terms_by_joined_label(spark: SparkSession, tables: str) -> DataFrame:
    """Select the top 75 terms for each value of a label joined from another table."""
    warehouse = Warehouse(spark, tables)
    labelled = repartition_small_scan(warehouse.table("documents")).join(
        warehouse.table("labels"), "doc_id"
    )
    return Corpus.from_table(
        labelled, "toxic", "text", DOCUMENT_STOPWORDS
    ).select_terms()


def merged_dictionary(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Write and return the indexed dictionary of terms selected for any category."""
    dictionary_df = dictionary.merged_dictionary(
        Warehouse(spark, tables).reviews().counts()
    )
    return write_table(
        dictionary_df, f"{resolve_store_dir(spark, store)}/dictionary"
    ).drop("idf")


def dictionary_vectors(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Write the dictionary and a sparse TF-IDF vector per review, and return the vectors."""
    corpus = Warehouse(spark, tables).reviews()
    store = resolve_store_dir(spark, store)
    dictionary_df = write_table(
        dictionary.merged_dictionary(corpus.counts()), f"{store}/dictionary"
    )
    return write_table(
        dictionary.build_tfidf_vectors(corpus, dictionary_df), f"{store}/vectors"
    )
