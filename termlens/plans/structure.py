"""Plans for similarity and clustering of the review archive's categories and selected terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termlens.analysis import structure
from termlens.sources.tables import Warehouse


def category_similarity(spark: SparkSession, tables: str) -> DataFrame:
    """Compute pairwise category similarity by vocabulary and by selected terms."""
    return structure.compute_category_similarity(
        Warehouse(spark, tables).reviews().counts()
    )


def category_merge_tree(spark: SparkSession, tables: str) -> DataFrame:
    """Build a dendrogram of the categories based on vocabulary similarity."""
    return structure.build_category_dendrogram(
        Warehouse(spark, tables).reviews().counts()
    )


def term_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster dictionary terms into connected components of frequently co-occurring terms."""
    corpus = Warehouse(spark, tables).reviews()
    return structure.cluster_terms(corpus, corpus.select_terms())
