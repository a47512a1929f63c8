"""K-means clustering of review TF-IDF vectors, with each cluster named by its top terms."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from termlens.analysis.dictionary import build_tfidf_vectors
from termlens.corpus import Corpus
from termlens.operators.counting import TermCounts, count_documents
from termlens.operators.joins import deduplicate_with_counts
from termlens.operators.materialize import materialize_lookup_table, materialize
from termlens.operators.scoring import select_terms
from termlens.sources.local import local_table

CLUSTER_SCHEMA = "review_id BIGINT, cluster_no INT, cluster_name STRING"

_UNLIMITED = 2**31 - 1


def cluster_reviews(
    corpus: Corpus,
    dictionary: DataFrame,
    n_clusters: int = 20,
    n_name_terms: int = 5,
    tolerance: float = 0.005,
    dimensions: int = 2**18,
    seed: int = 0,
) -> DataFrame:
    """Assign each distinct review that contains a dictionary term to one of `n_clusters` clusters.

    Features are unit-length TF-IDF vectors over a merged dictionary. Term indices are taken modulo
    `dimensions`, which bounds the size of the centroids on each executor without dropping terms.
    Fitting converges when no centroid moves by `tolerance`. Each cluster is named by its top
    `n_name_terms` terms by chi-square, selected from the full vocabulary.
    """
    dimensions = min(dimensions, dictionary.count())
    if not dimensions:
        return local_table(corpus.docs.sparkSession, [], CLUSTER_SCHEMA)

    vectors = materialize(
        build_tfidf_vectors(corpus, dictionary)
        .groupBy("review_id", (col("term_index") % dimensions).alias("index"))
        .agg(F.sum("weight").alias("value"))
        .groupBy("review_id")
        .agg(sort_array(collect_list(struct("index", "value"))).alias("entries"))
        .select(
            "review_id", _to_sparse_vector(col("entries"), dimensions).alias("features")
        )
    )
    # The row solver suits sparse vectors and handles having fewer distinct vectors than clusters.
    kmeans = KMeans(
        k=n_clusters, tol=tolerance, maxIter=_UNLIMITED, seed=seed, solver="row"
    )
    model = kmeans.setPredictionCol("cluster_no").fit(vectors)
    assignments = materialize(model.transform(vectors).drop("features"))

    terms = deduplicate_with_counts(corpus.term_sets().select("review_id", "tokens"))
    doc_counts = count_documents(terms.join(assignments, "review_id"), ["cluster_no"])
    ranked_terms = sort_array(collect_list(struct("rank", "term")))["term"]
    cluster_names = (
        select_terms(TermCounts.of_tally(doc_counts, "cluster_no"), n_name_terms)
        .groupBy("cluster_no")
        .agg(array_join(ranked_terms, " ").alias("cluster_name"))
    )
    return assignments.join(
        materialize_lookup_table(cluster_names), "cluster_no"
    ).select("review_id", "cluster_no", "cluster_name")


def _to_sparse_vector(entries: Column, size: int) -> Column:
    """Build a sparse MLlib vector from sorted entries. A JSON round trip is the only built-in way."""
    fields = {
        "type": 0,
        "size": size,
        "indices": entries["index"],
        "values": entries["value"],
    }
    vector = struct(*[lit(value).alias(name) for name, value in fields.items()])
    vector_json = to_json(struct(vector.alias("vector")))
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
