"""Shared SQL fragments for the DuckDB reference queries that tests compare the plans against.

The fragments are subqueries and lists of common table expressions (CTEs). They are written for
clarity rather than scale, and share no code with the Spark operators.
"""

from __future__ import annotations

from collections.abc import Sequence

# Regex character class contents for punctuation delimiters and Unicode whitespace.
_PUNCTUATION = r"""!"#$%&''()*+,\-./:;=?@\[\]_`{}~§€"""
_WHITE_SPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"

_TOKENIZER_SQL = {
    "standard": rf"""[lower(piece) FOR piece IN
        regexp_split_to_array(text, '[{_PUNCTUATION}\\0-9{_WHITE_SPACE}]+')
        IF length(piece) > 1]""",
    "report": rf"""[piece FOR piece IN
        regexp_split_to_array(lower(text), '[{_PUNCTUATION}\p{{Nd}} \t]+') IF piece != '']""",
    "frequency": rf"""[piece FOR piece IN
        regexp_split_to_array(lower(text), '[{_PUNCTUATION}\\\p{{Nd}} \t]+') IF piece != '']""",
}

LISTED_STOPWORDS = f"""
    SELECT lower(regexp_replace(raw_line, '^[{_WHITE_SPACE}]+|[{_WHITE_SPACE}]+$', '', 'g')) AS term
    FROM stopword_lines"""
ENGLISH_STOPWORDS = (
    "SELECT unnest(split('the and of is on it by for with as this are', ' '))"
)
NO_STOPWORDS = "SELECT ''"

REVIEWS = "SELECT *, review_text AS text FROM reviews WHERE category != '' AND review_text != ''"
REVIEWS_WITH_EMPTY = """
    SELECT *, review_text AS text FROM reviews
    WHERE category IS NOT NULL AND review_text IS NOT NULL"""
DATED_REVIEWS = f"""
    SELECT *, date_trunc('month', reviewed_at)::DATE AS review_month,
        year(reviewed_at)::INT AS review_year
    FROM ({REVIEWS}) WHERE reviewed_at IS NOT NULL"""

CHI2 = """coalesce(
    n_docs::DOUBLE * (a * n_docs - n_term * n_cat) * (a * n_docs - n_term * n_cat)
    / nullif(n_term::DOUBLE * n_cat * (n_docs - n_cat) * (n_docs - n_term), 0), 0)"""


def parsed_lines_sql(label: str = "category", text: str = "reviewText") -> str:
    """Build a query that parses the review lines into `status`, `category` and `text`."""
    return f"""
    WITH objects AS (
        SELECT *, CASE WHEN json_valid(raw_line)
            THEN CASE WHEN json_type(raw_line) = 'OBJECT' THEN raw_line END END AS object
        FROM review_lines
    ), members AS (
        SELECT *, list_zip(json_keys(object), json_extract(object, '$.*')) AS members FROM objects
    ), fields AS (
        SELECT *, [m[2] FOR m IN members IF m[1] = '{label}'][-1] AS label_value,
            [m[2] FOR m IN members IF m[1] = '{text}'][-1] AS text_value
        FROM members
    )
    SELECT line_id, file_name, arrived_at,
        CASE WHEN object IS NULL THEN 'malformed'
            WHEN coalesce(json_type(label_value), 'NULL') = 'NULL' THEN 'missing'
            WHEN coalesce(json_type(text_value), 'NULL') = 'NULL' THEN 'missing'
            WHEN json_type(text_value) != 'VARCHAR' THEN 'malformed'
            WHEN (label_value ->> '$') = '' OR (text_value ->> '$') = '' THEN 'empty'
            ELSE 'ok' END AS status,
        CASE WHEN status IN ('ok', 'empty') THEN label_value ->> '$' END AS category,
        CASE WHEN status IN ('ok', 'empty') THEN text_value ->> '$' END AS text
    FROM fields"""


OK_LINES = f"SELECT * FROM ({parsed_lines_sql()}) WHERE status = 'ok'"
OK_AND_EMPTY_LINES = (
    f"SELECT * FROM ({parsed_lines_sql()}) WHERE status IN ('ok', 'empty')"
)


def cleaning_ctes(
    source_sql: str = REVIEWS,
    profile: str = "standard",
    stopwords: str = LISTED_STOPWORDS,
) -> str:
    """Build the `docs`, `occurrences` and `postings` CTEs from a query with a `text` column."""
    return f"""
    texts AS MATERIALIZED (SELECT row_number() OVER () AS doc, * FROM ({source_sql})),
    docs AS (SELECT COLUMNS(lambda c: c NOT IN ('text', 'review_text')) FROM texts),
    pieces AS MATERIALIZED (
        SELECT * FROM (
            SELECT doc, unnest(tokens) AS term, generate_subscripts(tokens, 1) AS position
            FROM (SELECT doc, {_TOKENIZER_SQL[profile]} AS tokens FROM texts))
        WHERE term NOT IN ({stopwords})
    ),
    occurrences AS (SELECT * FROM pieces JOIN docs USING (doc)),
    postings AS (SELECT * FROM (SELECT DISTINCT doc, term FROM pieces) JOIN docs USING (doc))"""


def scoring_ctes(
    label: str = "category",
    within: Sequence[str] = (),
    docs: str = "docs",
    postings: str = "postings",
) -> str:
    """Build the `sizes`, `pairs`, `scores`, `ranked` and `selected` CTEs from docs and postings."""
    group_keys = ", ".join([*within, label])
    partition_clause = f"PARTITION BY {', '.join(within)}" if within else ""
    return f"""
    sizes AS (
        SELECT {group_keys}, count(*) AS n_cat, (sum(count(*)) OVER ({partition_clause}))::BIGINT AS n_docs
        FROM {docs} GROUP BY {group_keys}
    ),
    pairs AS (
        SELECT {group_keys}, term, count(*) AS a,
            (sum(count(*)) OVER (PARTITION BY {", ".join([*within, "term"])}))::BIGINT AS n_term
        FROM {postings} GROUP BY {group_keys}, term
    ),
    scores AS (SELECT *, {CHI2} AS chi2 FROM pairs JOIN sizes USING ({group_keys})),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY {group_keys} ORDER BY chi2 DESC, term) AS rank
        FROM scores
    ),
    selected AS (SELECT {group_keys}, rank, term, chi2 FROM ranked WHERE rank <= 75)"""


SCORED_REVIEWS = f"{cleaning_ctes()}, {scoring_ctes()}"


def selection(
    cleaning_sql: str, label: str = "category", within: Sequence[str] = ()
) -> str:
    """Build a query that selects the top 75 terms per label by chi-square."""
    return f"WITH {cleaning_sql}, {scoring_ctes(label, within)} SELECT * FROM selected"


def report(cleaning_sql: str) -> str:
    """Build a query that returns the rows of the text report."""
    return f"""
    WITH {cleaning_sql}, {scoring_ctes()}, lines AS (
        SELECT 0 AS section, category, category || ' ' || string_agg(
            term || ':' || chi2::VARCHAR::DECIMAL(38, 6), ' ' ORDER BY rank) AS line
        FROM selected GROUP BY category
        UNION ALL
        SELECT 1, NULL, coalesce(string_agg(term, ' ' ORDER BY term), '') FROM selected
    )
    SELECT row_number() OVER (ORDER BY section, category) AS line_no, * FROM lines"""


def counts(source_sql: str) -> str:
    """Build a query that returns the document count table for `source_sql`."""
    return f"""
    WITH {cleaning_ctes(source_sql)}
    SELECT 'term_category' AS kind, term, category, count(*) AS n FROM postings GROUP BY ALL
    UNION ALL SELECT 'term', term, NULL, count(*) FROM postings GROUP BY term
    UNION ALL SELECT 'category', NULL, category, count(*) FROM docs GROUP BY category
    UNION ALL SELECT 'total', NULL, NULL, count(*) FROM docs HAVING count(*) > 0"""
