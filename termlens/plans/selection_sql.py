"""DuckDB reference queries for `termlens.plans.selection`."""

from termlens.plans import sql_parts as parts

CONTINGENCY_CELLS = f"""
    WITH {parts.SCORED_REVIEWS}
    SELECT category, term, a, n_term - a AS b, n_cat - a AS c, n_docs - a - b - c AS d,
        n_term, n_cat, n_docs
    FROM scores"""

CHI_SQUARE_SCORES = (
    f"WITH {parts.SCORED_REVIEWS} SELECT category, term, chi2 FROM scores"
)

TOP_TERMS = parts.selection(parts.cleaning_ctes())

TOP_TERMS_BY_PRODUCT = parts.selection(
    parts.cleaning_ctes(
        "SELECT product_id, review_text AS text FROM reviews WHERE product_id != '' AND text != ''"
    ),
    label="product_id",
)

TOP_TERMS_BY_RATING_WITHIN_CATEGORY = parts.selection(
    parts.cleaning_ctes(f"{parts.REVIEWS} AND rating IS NOT NULL"),
    label="rating",
    within=["category"],
)

TOP_TERMS_BY_LANGUAGE = parts.selection(
    parts.cleaning_ctes(
        "SELECT lang AS category, text FROM documents WHERE lang != '' AND text != ''",
        stopwords=parts.ENGLISH_STOPWORDS,
    )
)

TOP_TERMS_BY_JOINED_LABEL = parts.selection(
    parts.cleaning_ctes(
        """SELECT toxic::VARCHAR AS category, text FROM documents JOIN labels USING (doc_id)
        WHERE toxic IS NOT NULL AND text != ''""",
        stopwords=parts.ENGLISH_STOPWORDS,
    )
)

MERGED_DICTIONARY = f"""
    WITH {parts.SCORED_REVIEWS}
    SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index,
        list(category ORDER BY category) AS categories, max(chi2) AS best_chi2
    FROM selected GROUP BY term"""

DICTIONARY_VECTORS = f"""
    WITH {parts.SCORED_REVIEWS},
    dictionary AS (
        SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index,
            1 + ln((n_docs + 1) / (n_term + 1)) AS idf
        FROM ranked WHERE rank <= 75 GROUP BY term, n_term, n_docs
    ),
    unscaled AS (
        SELECT review_id, term_index, term, count(DISTINCT position) * idf AS weight
        FROM occurrences JOIN dictionary USING (term) GROUP BY review_id, term_index, term, idf
    )
    SELECT review_id, term_index, term,
        weight / sqrt(sum(weight * weight) OVER (PARTITION BY review_id)) AS weight
    FROM unscaled"""
