"""DuckDB SQL equivalents of the queries in `termlens.plans.vocabulary`."""

from termlens.plans import sql_parts as parts


def _term_lists_sql(source_sql: str, profile: str, agg_expr: str, alias: str) -> str:
    return f"""
    WITH {parts.cleaning_ctes(f"SELECT DISTINCT review_id, category, text FROM ({source_sql})", profile)},
    lists AS (SELECT doc, {agg_expr} AS terms FROM occurrences GROUP BY doc)
    SELECT review_id, category, coalesce(terms, []) AS {alias}
    FROM docs LEFT JOIN lists USING (doc)"""


_TERM_SET = "list(DISTINCT term ORDER BY term)"

REVIEW_TERMS = _term_lists_sql(parts.REVIEWS, "standard", _TERM_SET, "terms")

REVIEW_TERMS_REPORT_PROFILE = _term_lists_sql(
    parts.REVIEWS_WITH_EMPTY, "report", _TERM_SET, "terms"
)

REVIEW_TOKENS_FREQUENCY_PROFILE = _term_lists_sql(
    parts.REVIEWS_WITH_EMPTY, "frequency", "list(term ORDER BY position)", "tokens"
)

TERM_POSTINGS = f"""
    WITH {parts.cleaning_ctes(f"SELECT DISTINCT * FROM ({parts.REVIEWS})")}
    SELECT term, review_id, category, count(*) AS occurrences FROM occurrences GROUP BY ALL"""

CATEGORY_SIZES = f"""
    WITH {parts.cleaning_ctes()}
    SELECT category, count(DISTINCT doc) AS n_cat, count(*) FILTER (term IS NULL) AS termless,
        count(DISTINCT term) AS vocabulary, (SELECT count(*) FROM docs) AS n_docs
    FROM docs LEFT JOIN pieces USING (doc) GROUP BY category"""

MOST_FREQUENT_TERMS = f"""
    WITH {parts.cleaning_ctes(parts.REVIEWS_WITH_EMPTY, "frequency")},
    frequencies AS (SELECT category, term, count(*) AS tf FROM occurrences GROUP BY ALL)
    SELECT category, row_number() OVER (PARTITION BY category ORDER BY tf DESC, term) AS rank,
        term, tf, tf / sum(tf) OVER (PARTITION BY category) AS share,
        sum(tf) OVER (PARTITION BY term) / sum(tf) OVER () AS corpus_share
    FROM frequencies QUALIFY rank <= 75"""

STOPWORD_USAGE = f"""
    WITH {parts.cleaning_ctes(stopwords=parts.NO_STOPWORDS)},
    listed AS (
        SELECT term, count(*) AS list_lines FROM ({parts.LISTED_STOPWORDS})
        WHERE term != '' GROUP BY term
    )
    SELECT term AS stopword, list_lines, count(doc) AS occurrences, count(DISTINCT doc) AS n_reviews
    FROM listed LEFT JOIN pieces USING (term) GROUP BY ALL"""

STOPWORD_CANDIDATES = f"""
    WITH {parts.SCORED_REVIEWS}
    SELECT row_number() OVER (ORDER BY max(chi2), term) AS rank, term, n_term,
        count(*) AS n_categories, max(chi2) AS max_chi2
    FROM scores WHERE n_term * 20 >= n_docs GROUP BY term, n_term"""

TOP_TERMS_WITH_STOPWORDS_KEPT = f"""
    SELECT *, term IN ({parts.LISTED_STOPWORDS}) AS is_stopword
    FROM ({parts.selection(parts.cleaning_ctes(stopwords=parts.NO_STOPWORDS))})"""

CLEANING_PROFILE_COMPARISON = f"""
    SELECT category, term, standard.rank AS standard_rank, report.rank AS report_rank
    FROM ({parts.selection(parts.cleaning_ctes())}) AS standard
    FULL JOIN ({parts.selection(parts.cleaning_ctes(parts.REVIEWS_WITH_EMPTY, "report"))}) AS report
    USING (category, term)"""
