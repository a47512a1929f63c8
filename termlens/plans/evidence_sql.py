"""DuckDB reference queries for `termlens.plans.evidence`."""

from termlens.plans import sql_parts as parts

_SELECTED_TERM_POSTINGS = f"""{parts.SCORED_REVIEWS},
    uses AS MATERIALIZED (SELECT * FROM postings JOIN selected USING (category, term))"""

DICTIONARY_COVERAGE_CURVE = f"""
    WITH {parts.SCORED_REVIEWS},
    reached AS (
        SELECT selected.category, doc, postings.category = selected.category AS is_own,
            min(rank) AS first_rank
        FROM postings JOIN selected USING (term) GROUP BY ALL
    )
    SELECT category, rank AS k, count(*) FILTER (is_own) AS own_reviews,
        count(*) FILTER (NOT is_own) AS other_reviews, own_reviews / n_cat AS coverage
    FROM selected JOIN sizes USING (category) JOIN reached USING (category)
    WHERE first_rank <= rank GROUP BY category, rank, n_cat"""

TERM_EXAMPLE_REVIEWS = f"""
    WITH {_SELECTED_TERM_POSTINGS}
    SELECT category, term, row_number() OVER (
            PARTITION BY category, term ORDER BY helpful_votes DESC NULLS LAST, review_id
        ) AS example_no, review_id, helpful_votes, summary
    FROM (SELECT DISTINCT category, term, review_id, helpful_votes, summary FROM uses)
    QUALIFY example_no <= 3"""

SELECTED_TERM_CONCENTRATION = f"""
    WITH {_SELECTED_TERM_POSTINGS},
    totals AS (
        SELECT category, term, count(*) AS n_reviews,
            count(DISTINCT nullif(product_id, '')) AS n_products,
            count(DISTINCT nullif(reviewer_id, '')) AS n_reviewers
        FROM uses GROUP BY ALL
    ),
    leaders AS (
        SELECT category, term, product_id, count(*) AS n
        FROM uses WHERE product_id != '' GROUP BY category, term, product_id
        QUALIFY row_number() OVER (PARTITION BY category, term ORDER BY n DESC, product_id) = 1
    )
    SELECT category, term, n_products, n_reviewers, product_id AS top_product,
        n / n_reviews AS top_share
    FROM totals LEFT JOIN leaders USING (category, term)"""

SELECTED_TERM_COOCCURRENCE = f"""
    WITH {_SELECTED_TERM_POSTINGS},
    counted AS (SELECT doc, category, term, a FROM uses JOIN pairs USING (category, term))
    SELECT one.category, one.term AS term_a, other.term AS term_b, count(*) AS together,
        together / (one.a + other.a - together) AS jaccard
    FROM counted AS one JOIN counted AS other ON one.doc = other.doc AND one.term < other.term
    GROUP BY one.category, one.term, other.term, one.a, other.a"""

GREEDY_COVERING_TERMS = f"""
    WITH RECURSIVE {_SELECTED_TERM_POSTINGS},
    term_lists AS (SELECT doc, category, list(term) AS terms FROM uses GROUP BY ALL),
    picks AS (
        SELECT category, []::VARCHAR[] AS picked, 0::BIGINT AS newly_covered, 0::BIGINT AS covered
        FROM sizes
        UNION ALL
        SELECT category, list_append(picked, term), count(*), covered + count(*)
        FROM picks JOIN term_lists USING (category) JOIN uses USING (category, doc)
        WHERE len(picked) < 10 AND NOT list_has_any(terms, picked)
        GROUP BY category, picked, covered, term, rank
        QUALIFY row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, rank) = 1
    )
    SELECT category, len(picked) AS round_no, picked[-1] AS term, newly_covered, covered
    FROM picks WHERE len(picked) > 0"""
