"""Vocabulary statistics, and the effect of stopwords and cleaning profiles on a corpus."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    size,
    struct,
    when,
)

from termlens.corpus import Corpus
from termlens.functions.text import tokenize_text
from termlens.operators.cleaning import is_complete
from termlens.operators.counting import TermCounts, count_documents
from termlens.operators.materialize import materialize, materialize_with_metrics
from termlens.operators.ranking import add_row_numbers, top_k
from termlens.operators.scoring import (
    DEFAULT_K,
    attach_marginals,
    score_terms,
    select_terms,
)
from termlens.operators.wordlists import WordList, flag_words, keep_words, to_word_list
from termlens.profiles import Profile


def compute_category_sizes(corpus: Corpus) -> DataFrame:
    """Count documents, documents with no terms and distinct terms per category.

    Each row also includes the total corpus size as `n_docs`.
    """
    docs = corpus.term_sets().withColumn("is_termless", size("tokens") == 0)
    sizes, metrics = materialize_with_metrics(
        count_documents(docs, ["category", "is_termless"])
        .groupBy("category")
        .agg(
            expr("sum(IF(term IS NULL, n, 0))").alias("n_cat"),
            expr("sum(IF(is_termless, n, 0))").alias("termless"),
            count("term").alias("vocabulary"),
        ),
        n_docs=F.sum("n_cat"),
    )
    return sizes.withColumn("n_docs", lit(metrics["n_docs"]).cast("long"))


def select_most_frequent_terms(corpus: Corpus, k: int = DEFAULT_K) -> DataFrame:
    """Return each category's `k` most frequent terms with their category and corpus shares."""
    marginals = attach_marginals(TermCounts.of_frequencies(corpus.frequencies()))
    return top_k(marginals, ["category"], [desc("a"), "term"], k).selectExpr(
        "category",
        "rank",
        "term",
        "a AS tf",
        "a / n_cat AS share",
        "n_term / n_docs AS corpus_share",
    )


def compute_stopword_usage(corpus: Corpus, stopword_entries: DataFrame) -> DataFrame:
    """Count the occurrences and reviews matched by each distinct stopword (`term`), 0 if none."""
    entry_counts = materialize(
        stopword_entries.groupBy("term").agg(count("*").alias("list_lines"))
    )
    matches = keep_words(corpus.tokenized(), to_word_list(entry_counts))
    # Emit each document's matches twice: with repeats (once_each = 0), then deduplicated (1).
    usage = (
        matches.selectExpr(
            "posexplode(array(tokens, array_distinct(tokens))) AS (once_each, hits)"
        )
        .select("once_each", explode("hits").alias("term"))
        .groupBy("term")
        .agg(
            expr("count_if(once_each = 0)").alias("occurrences"),
            expr("count_if(once_each = 1)").alias("n_reviews"),
        )
    )
    return (
        entry_counts.join(usage, "term", "left")
        .fillna(0)
        .withColumnRenamed("term", "stopword")
    )


def find_stopword_candidates(counts: TermCounts, min_share: float = 0.05) -> DataFrame:
    """Rank the terms found in at least `min_share` of documents, least discriminative first."""
    frequent_terms = score_terms(counts).where(expr("n_term / n_docs") >= min_share)
    summary = frequent_terms.groupBy("term", "n_term").agg(
        count("*").alias("n_categories"), F.max("chi2").alias("max_chi2")
    )
    return add_row_numbers(summary, ["max_chi2", "term"], "rank").select(
        "rank", *summary.columns
    )


def select_with_stopwords_kept(corpus: Corpus, k: int = DEFAULT_K) -> DataFrame:
    """Select the top terms without removing stopwords, and flag those with `is_stopword`."""
    selected = replace(corpus, stopwords=()).select_terms(k)
    return flag_words(selected, corpus.stopwords, "is_stopword")


def compare_profiles(
    docs: DataFrame,
    stopwords: WordList,
    profiles: Sequence[Profile],
    k: int = DEFAULT_K,
) -> DataFrame:
    """Return each category's terms selected by any profile, with a `<profile>_rank` per profile.

    The documents are scanned once. Each profile applies its own completeness filter.
    """
    profile_tokens = [
        struct(
            lit(profile.name).alias("profile"),
            when(is_complete(profile), tokenize_text(col("text"), profile)).alias(
                "tokens"
            ),
        )
        for profile in profiles
    ]
    tokenized = docs.select("category", inline(array(*profile_tokens))).where(
        "tokens IS NOT NULL"
    )
    doc_counts = count_documents(tokenized, ["profile", "category"], stopwords)
    selected = select_terms(TermCounts.of_tally(doc_counts, within=["profile"]), k)
    rank_columns = [
        F.min(when(col("profile") == profile.name, col("rank"))).alias(
            f"{profile.name}_rank"
        )
        for profile in profiles
    ]
    return selected.groupBy("category", "term").agg(*rank_columns)
