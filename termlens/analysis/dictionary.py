"""Build a merged dictionary of all categories' selected terms, and TF-IDF vectors over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, sort_array, sqrt

from termlens.corpus import Corpus
from termlens.operators.cleaning import postings
from termlens.operators.counting import TermCounts
from termlens.operators.joins import deduplicate_with_counts
from termlens.operators.materialize import materialize, materialize_with_size
from termlens.operators.ranking import add_row_numbers
from termlens.operators.scoring import DEFAULT_K, score_terms, top_terms
from termlens.operators.wordlists import keep_words, to_word_list


def merged_dictionary(counts: TermCounts, k: int = DEFAULT_K) -> DataFrame:
    """Return one row per term selected for at least one category.

    `term_index` is the term's zero-based index in code-point order, `categories` lists the
    categories it was selected for, `best_chi2` is its highest score among them, and `idf` is its
    smoothed inverse document frequency.
    """
    terms = (
        top_terms(score_terms(counts), k)
        .groupBy("term")
        .agg(
            sort_array(collect_list("category")).alias("categories"),
            F.max("chi2").alias("best_chi2"),
            expr("max(1 + ln((n_docs + 1) / (n_term + 1)))").alias("idf"),
        )
    )
    indexed_terms = add_row_numbers(materialize(terms), ["term"], "term_index", first=0)
    return indexed_terms.select("term", "term_index", "categories", "best_chi2", "idf")


def build_tfidf_vectors(corpus: Corpus, dictionary: DataFrame) -> DataFrame:
    """Return L2-normalized TF-IDF vectors, one row per distinct review and matching term."""
    entries = materialize_with_size(dictionary.select("term", "term_index", "idf"))
    # Only dictionary terms are shuffled, and only once: all later steps operate per review.
    matches = keep_words(
        corpus.tokenized().select("review_id", "tokens"), to_word_list(entries.rows)
    )
    raw_weights = (
        postings(deduplicate_with_counts(matches))
        .groupBy("review_id", "term")
        .agg(count("*").alias("occurrences"))
        .join(entries.lookup, "term")
        .withColumn("weight", expr("occurrences * idf"))
    )
    l2_norm = sqrt(F.sum(expr("weight * weight")).over(Window.partitionBy("review_id")))
    return raw_weights.select(
        "review_id", "term_index", "term", (col("weight") / l2_norm).alias("weight")
    )
