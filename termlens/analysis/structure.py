"""Category similarity and clustering by vocabulary, and term clustering by co-occurrence."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    greatest,
    least,
    lit,
    rint,
    struct,
    when,
)

from termlens.corpus import Corpus
from termlens.limits import MATRIX_CATEGORIES
from termlens.operators.counting import TermCounts
from termlens.operators.graph import connected_components
from termlens.operators.joins import join_summary
from termlens.operators.materialize import materialize, materialize_with_metrics
from termlens.operators.matrix import gram_matrix, attach_diagonal
from termlens.operators.ranking import cross_join_labels
from termlens.operators.scoring import DEFAULT_K, select_terms
from termlens.operators.wordlists import to_word_list
from termlens.sources.local import local_table

MERGE_SCHEMA = "merge_no BIGINT, group_a STRING, group_b STRING, cosine DOUBLE, n_categories BIGINT"

_COSINE = "product / sqrt(square_a * square_b)"
# Cosine similarities that are equal when rounded to this many decimals count as ties.
_COSINE_DECIMALS = 9

Merge = tuple[str, str, float]


def _compute_gram_matrix(pair_counts: DataFrame) -> DataFrame:
    """Compute the Gram matrix of the category vectors, which hold the count `a` for each term."""
    by_term = pair_counts.groupBy("term").agg(
        collect_list(struct("category", "a")).alias("entries")
    )
    return gram_matrix(by_term, col("entries.category"), col("entries.a"))


def compute_category_similarity(counts: TermCounts, k: int = DEFAULT_K) -> DataFrame:
    """Compare every pair of categories that have terms.

    `cosine` is the cosine similarity of their count vectors, and `shared_selected` is the number
    of top `k` terms they have in common.
    """
    dot_products = materialize(_compute_gram_matrix(counts.pairs))
    cosines = attach_diagonal(dot_products).selectExpr(
        "item_a", "item_b", f"{_COSINE} AS cosine"
    )
    shared_counts = _compute_gram_matrix(
        select_terms(counts, k).withColumn("a", lit(1))
    )
    diagonal = dot_products.where("item_a = item_b")
    return (
        cross_join_labels(
            diagonal.select("item_a"), diagonal.select("item_b"), "item_b"
        )
        .where("item_a < item_b")
        .join(cosines, ["item_a", "item_b"], "left")
        .join(shared_counts, ["item_a", "item_b"], "left")
        .selectExpr(
            "item_a AS category_a",
            "item_b AS category_b",
            "coalesce(cosine, 0) AS cosine",
            "coalesce(bigint(product), 0) AS shared_selected",
        )
    )


def build_category_dendrogram(counts: TermCounts) -> DataFrame:
    """Cluster categories agglomeratively by cosine similarity and return one row per merge.

    Each cluster is named after its first category in sort order. Merging sums two vectors, and
    therefore their dot products, so the vocabulary is scanned once and every merge operates on
    the category Gram matrix.
    """
    spark = counts.pairs.sparkSession
    dot_products, metrics = materialize_with_metrics(
        _compute_gram_matrix(counts.pairs), categories=expr("count_if(item_a = item_b)")
    )
    fits_in_memory = metrics["categories"] <= MATRIX_CATEGORIES.of(spark)
    merges = (
        _merge_in_memory(dot_products)
        if fits_in_memory
        else _merge_distributed(dot_products)
    )

    group_sizes: dict[str, int] = defaultdict(lambda: 1)
    rows = []
    for merge_no, (group_a, group_b, cosine) in enumerate(merges, start=1):
        group_sizes[group_a] += group_sizes[group_b]
        rows.append((merge_no, group_a, group_b, cosine, group_sizes[group_a]))
    return local_table(spark, rows, MERGE_SCHEMA)


def _merge_in_memory(dot_products: DataFrame) -> Iterator[Merge]:
    entries = dot_products.collect()
    names = sorted({entry.item_a for entry in entries})
    index = {name: i for i, name in enumerate(names)}
    gram = np.zeros((len(names), len(names)))
    for item_a, item_b, product in entries:
        gram[index[item_a], index[item_b]] = gram[index[item_b], index[item_a]] = (
            product
        )

    while len(names) > 1:
        rows, columns = np.triu_indices(len(names), k=1)
        cosines = gram[rows, columns] / np.sqrt(
            gram[rows, rows] * gram[columns, columns]
        )
        best_idx = np.argmax(np.rint(cosines * 10**_COSINE_DECIMALS))
        a, b = rows[best_idx], columns[best_idx]
        yield names[a], names.pop(b), float(cosines[best_idx])
        gram[a, :] += gram[b, :]
        gram[:, a] += gram[:, b]
        gram = np.delete(np.delete(gram, b, axis=0), b, axis=1)


def _merge_distributed(dot_products: DataFrame) -> Iterator[Merge]:
    while True:
        first_two = dot_products.where("item_a = item_b").orderBy("item_a").take(2)
        if len(first_two) < 2:
            return
        cosines = attach_diagonal(dot_products).selectExpr(
            "item_a", "item_b", f"{_COSINE} AS cosine"
        )
        rounded = rint(col("cosine") * 10**_COSINE_DECIMALS)
        # Groups with no common term have no matrix entry. If all tie at 0, merge the first two.
        first, second = (row.item_a for row in first_two)
        is_first_pair = (col("item_a") == first) & (col("item_b") == second)
        candidates = cosines.where((rounded > 0) | is_first_pair).orderBy(
            -rounded, "item_a", "item_b"
        )
        group_a, group_b, cosine = candidates.first() or (first, second, 0.0)
        yield group_a, group_b, cosine

        # Only the upper triangle is stored, so the merged pair's cross term must be doubled.
        is_cross_term = (col("item_a") == group_a) & (col("item_b") == group_b)
        dot_products = materialize(
            dot_products.withColumn(
                "product", col("product") * when(is_cross_term, 2).otherwise(1)
            )
            .replace(group_b, group_a, ["item_a", "item_b"])
            .groupBy(
                least("item_a", "item_b").alias("item_a"),
                greatest("item_a", "item_b").alias("item_b"),
            )
            .agg(F.sum("product").alias("product"))
        )


def cluster_terms(
    corpus: Corpus,
    selected: DataFrame,
    min_cooccurrences: int = 3,
    min_jaccard: float = 0.2,
) -> DataFrame:
    """Cluster the selected terms by co-occurrence, naming each cluster after its first term.

    Two terms share an edge if they co-occur in at least `min_cooccurrences` documents and their
    document sets have a Jaccard similarity of at least `min_jaccard`. The clusters are the
    connected components of that graph.
    """
    dictionary = materialize(selected.select("term").distinct())
    doc_terms = corpus.carrying().matches(to_word_list(dictionary))
    edges = attach_diagonal(materialize(gram_matrix(doc_terms, col("tokens")))).where(
        (col("product") >= min_cooccurrences)
        & (expr("product / (square_a + square_b - product)") >= min_jaccard)
    )
    components = connected_components(edges.select("item_a", "item_b")).toDF(
        "term", "component"
    )
    assignments = dictionary.join(components, "term", "left").selectExpr(
        "term", "coalesce(component, term) AS group_term"
    )
    sizes = assignments.groupBy("group_term").agg(count("*").alias("group_size"))
    with_sizes = join_summary(assignments, sizes, ["group_term"], "group_size")
    return with_sizes.select("term", "group_term", "group_size")
