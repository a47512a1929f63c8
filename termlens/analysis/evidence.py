"""Review-level evidence for selected terms: coverage, examples, concentration and co-occurrence.

Each function takes a corpus and a selection (`category`, `rank`, `term`), and scans the text once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_last,
    explode,
    expr,
    map_from_entries,
    monotonically_increasing_id,
    struct,
)

from termlens.corpus import Corpus
from termlens.operators.cleaning import postings
from termlens.operators.joins import deduplicate_with_counts
from termlens.operators.materialize import (
    materialize_lookup_table,
    materialize,
    materialize_with_size,
)
from termlens.operators.matrix import gram_matrix, attach_diagonal
from termlens.operators.ranking import top_k
from termlens.operators.wordlists import to_word_list


def _match_category_terms(
    corpus: Corpus, selected: DataFrame, value_col: str
) -> DataFrame:
    """Match each document against the terms selected for its `category`.

    `matches` holds the matched terms' sorted `value_col` values. `selected` must be materialized.
    """
    term_map = map_from_entries(collect_list(struct("term", value_col)))
    category_terms = materialize_lookup_table(
        selected.groupBy("category").agg(term_map.alias("by_term"))
    )
    values_expr = (
        "transform(array_intersect(map_keys(by_term), tokens), term -> by_term[term])"
    )
    return (
        corpus.carrying()
        .matches(to_word_list(selected))
        .join(category_terms, "category")
        .selectExpr("category", f"sort_array({values_expr}) AS matches")
    )


def compute_coverage_curve(
    corpus: Corpus, selected: DataFrame, sizes: DataFrame
) -> DataFrame:
    """For each `k`, count the reviews inside and outside a category that match its top `k` terms.

    `sizes` provides each category's `n_cat`. A review is attributed to its best-ranked matching
    term, so the curve is a cumulative sum.
    """
    terms = materialize_with_size(selected.select("category", "rank", "term"))
    reviews = deduplicate_with_counts(
        corpus.carrying("review_id").matches(to_word_list(terms.rows))
    )
    gains = (
        postings(reviews.withColumnRenamed("category", "filed_under"))
        .join(terms.lookup, "term")
        .groupBy(
            "review_id",
            "copies",
            "category",
            expr("category = filed_under").alias("own"),
        )
        .agg(F.min("rank").alias("rank"))
        .groupBy("category", "rank")
        .agg(
            expr("sum(IF(own, copies, 0))").alias("own_gain"),
            expr("sum(IF(own, 0, copies))").alias("other_gain"),
        )
    )
    cumulative_window = Window.partitionBy("category").orderBy("rank")
    return (
        terms.rows.join(gains, ["category", "rank"], "left")
        .fillna(0)
        .join(sizes, "category")
        .select(
            "category",
            col("rank").alias("k"),
            F.sum("own_gain").over(cumulative_window).alias("own_reviews"),
            F.sum("other_gain").over(cumulative_window).alias("other_reviews"),
            (F.sum("own_gain").over(cumulative_window) / col("n_cat")).alias(
                "coverage"
            ),
        )
    )


def select_example_reviews(
    corpus: Corpus, selected: DataFrame, n_examples: int = 3
) -> DataFrame:
    """Return each selected term's top distinct reviews in its category, by `helpful_votes`."""
    terms = materialize_with_size(selected.select("category", "term"))
    reviews = corpus.carrying("review_id", "helpful_votes", "summary")
    distinct_reviews = deduplicate_with_counts(
        reviews.matches(to_word_list(terms.rows))
    )
    matched_postings = postings(distinct_reviews).join(
        terms.lookup, ["category", "term"], "left_semi"
    )
    order_by = [desc_nulls_last("helpful_votes"), "review_id"]
    return top_k(
        matched_postings, ["category", "term"], order_by, n_examples, "example_no"
    ).select("category", "term", "example_no", "review_id", "helpful_votes", "summary")


def compute_term_concentration(corpus: Corpus, selected: DataFrame) -> DataFrame:
    """Count distinct products and reviewers per selected term, and find its top product."""
    keys = ["category", "term"]
    terms = materialize_with_size(selected.select(*keys))
    matched_postings = postings(corpus.matches(to_word_list(terms.rows))).join(
        terms.lookup, keys, "left_semi"
    )
    # Unpivot each posting into a product row and a reviewer row, so one shuffle counts both.
    unpivot_expr = (
        "stack(2, true, nullif(product_id, ''), false, nullif(reviewer_id, ''))"
    )
    top_product_expr = "min(IF(is_product AND source IS NOT NULL, struct(-n AS negated, source), NULL))"
    return (
        matched_postings.selectExpr(*keys, f"{unpivot_expr} AS (is_product, source)")
        .groupBy(*keys, "is_product", "source")
        .agg(count("*").alias("n"))
        .groupBy(*keys)
        .agg(
            expr("count(source) FILTER (WHERE is_product)").alias("n_products"),
            expr("count(source) FILTER (WHERE NOT is_product)").alias("n_reviewers"),
            expr("sum(n) FILTER (WHERE is_product)").alias("n_reviews"),
            expr(top_product_expr).alias("leader"),
        )
        .selectExpr(
            *keys,
            "n_products",
            "n_reviewers",
            "leader.source AS top_product",
            "-leader.negated / n_reviews AS top_share",
        )
    )


def compute_term_cooccurrence(corpus: Corpus, selected: DataFrame) -> DataFrame:
    """Compute per-category co-occurrence counts and Jaccard similarity of selected term pairs."""
    # Checkpoint the generated IDs so they are stable before anything references them.
    terms_with_ids = materialize(
        selected.select("category", "term", monotonically_increasing_id().alias("item"))
    )
    matched_docs = _match_category_terms(corpus, terms_with_ids, "item")
    return (
        attach_diagonal(materialize(gram_matrix(matched_docs, col("matches"))))
        .join(
            terms_with_ids.selectExpr("item AS item_a", "category", "term AS one"),
            "item_a",
        )
        .join(terms_with_ids.selectExpr("item AS item_b", "term AS other"), "item_b")
        .selectExpr(
            "category",
            "least(one, other) AS term_a",
            "greatest(one, other) AS term_b",
            "bigint(product) AS together",
            "product / (square_a + square_b - product) AS jaccard",
        )
    )


def select_greedy_cover(
    corpus: Corpus, selected: DataFrame, max_terms: int = 10
) -> DataFrame:
    """Greedily select up to `max_terms` terms per category, each covering the most new reviews.

    Reviews are first grouped by their set of matching terms. Each iteration then scans those sets
    once for all categories. Ties are broken by rank.
    """
    selected = materialize(selected.select("category", "rank", "term"))
    term_set_counts = materialize(
        _match_category_terms(corpus, selected, "rank")
        .groupBy("category", "matches")
        .agg(count("*").alias("reviews"))
    )
    # Track the ranks picked so far for each category that still has uncovered reviews.
    empty_ranks = array().cast("array<bigint>").alias("picked")
    state = materialize_with_size(
        selected.where("rank = 1").select("category", empty_ranks)
    )
    round_results = []
    for _ in range(max_terms):
        gains = (
            term_set_counts.join(state.lookup, "category")
            .where("NOT arrays_overlap(matches, picked)")
            .select("category", "picked", "reviews", explode("matches").alias("rank"))
            .groupBy("category", "picked", "rank")
            .agg(F.sum("reviews").alias("newly_covered"))
        )
        best_terms = top_k(
            gains, ["category"], [desc("newly_covered"), "rank"], 1, "place"
        )
        state = materialize_with_size(
            best_terms.selectExpr(
                "category", "array_append(picked, rank) AS picked", "newly_covered"
            )
        )
        round_results.append(state.rows)
        if not state.n_rows:
            break

    cumulative_window = Window.partitionBy("category").orderBy("round_no")
    return (
        reduce(DataFrame.unionByName, round_results)
        .selectExpr(
            "*", "bigint(size(picked)) AS round_no", "element_at(picked, -1) AS rank"
        )
        .join(selected, ["category", "rank"])
        .withColumn("covered", F.sum("newly_covered").over(cumulative_window))
        .select("category", "round_no", "term", "newly_covered", "covered")
    )
