"""DuckDB reference queries for `termlens.plans.measures`."""

from termlens.plans import sql_parts as parts

SIGNED_TOP_TERMS = f"""
    WITH {parts.SCORED_REVIEWS},
    grid AS (
        SELECT category, term, coalesce(a, 0) AS a, terms.n_term, n_cat, n_docs
        FROM sizes CROSS JOIN (SELECT DISTINCT term, n_term FROM pairs) AS terms
        LEFT JOIN pairs USING (category, term)
    ),
    signed AS (
        SELECT *, {parts.CHI2} AS chi2,
            IF(a * n_docs > n_term * n_cat, 'over', 'under') AS direction
        FROM grid WHERE a * n_docs != n_term * n_cat
    )
    SELECT category, direction,
        row_number() OVER (PARTITION BY category, direction ORDER BY chi2 DESC, term) AS rank,
        term, a, chi2
    FROM signed QUALIFY rank <= 75"""

CATEGORY_PAIR_CONTRASTS = f"""
    WITH {parts.SCORED_REVIEWS},
    two_by_two AS (
        SELECT own.category, other.category AS other_category, own.term, own.a, own.n_cat,
            own.a + coalesce(rival.a, 0) AS n_term, own.n_cat + other.n_cat AS n_docs
        FROM scores AS own JOIN sizes AS other ON own.category != other.category
        LEFT JOIN pairs AS rival ON rival.category = other.category AND rival.term = own.term
    ),
    favoured AS (SELECT *, {parts.CHI2} AS chi2 FROM two_by_two WHERE a * n_docs > n_term * n_cat)
    SELECT category, other_category,
        row_number() OVER (PARTITION BY category, other_category ORDER BY chi2 DESC, term) AS rank,
        term, chi2
    FROM favoured QUALIFY rank <= 75"""

TOP_TERMS_BY_INFORMATION_GAIN = f"""
    WITH {parts.SCORED_REVIEWS},
    cells AS (
        SELECT category, term, n_docs,
            unnest([a, n_term - a, n_cat - a, n_docs - n_term - n_cat + a]) AS observed,
            unnest([n_term * n_cat, n_term * (n_docs - n_cat), (n_docs - n_term) * n_cat,
                (n_docs - n_term) * (n_docs - n_cat)]) / n_docs AS expected
        FROM scores
    ),
    gains AS (
        SELECT category, term,
            greatest(sum(observed / n_docs * log2(observed / expected)), 0) AS gain
        FROM cells WHERE observed > 0 GROUP BY ALL
    )
    SELECT category, row_number() OVER (
            PARTITION BY category ORDER BY printf('%.8e', gain)::DOUBLE DESC, term) AS rank,
        term, gain
    FROM gains QUALIFY rank <= 75"""

CORPUS_WIDE_TERM_SELECTION = f"""
    WITH {parts.SCORED_REVIEWS},
    grid AS (
        SELECT term, terms.n_term, n_cat, coalesce(a, 0) AS observed,
            terms.n_term * n_cat / n_docs AS expected
        FROM sizes CROSS JOIN (SELECT DISTINCT term, n_term FROM pairs) AS terms
        LEFT JOIN pairs USING (category, term)
    ),
    totals AS (
        SELECT term, n_term, coalesce(sum(
            (observed - expected) ** 2 * (1 / expected + 1 / nullif(n_cat - expected, 0))
        ), 0) AS chi2
        FROM grid GROUP BY ALL
    )
    SELECT row_number() OVER (ORDER BY round(chi2, 6) DESC, term) AS rank, term, n_term, chi2
    FROM totals QUALIFY rank <= 2000"""

TOP_PHRASES = f"""
    WITH {parts.cleaning_ctes()},
    neighbours AS (
        SELECT doc, category,
            term || ' ' || lead(term) OVER (PARTITION BY doc ORDER BY position) AS term
        FROM occurrences
    ),
    phrases AS (SELECT DISTINCT * FROM neighbours WHERE term IS NOT NULL),
    {parts.scoring_ctes(postings="phrases")}
    SELECT category, rank, term AS phrase, chi2 FROM selected"""
