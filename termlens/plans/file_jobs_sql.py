"""DuckDB reference queries for `termlens.plans.file_jobs`."""

from termlens.plans import sql_parts as parts

CHI_SQUARE_REPORT = parts.report(parts.cleaning_ctes(parts.OK_LINES))

REPORT_PROFILE_REPORT = parts.report(
    parts.cleaning_ctes(parts.OK_AND_EMPTY_LINES, "report")
)

DOCUMENT_COUNTS = parts.counts(parts.OK_LINES)

TERM_FREQUENCIES = f"""
    WITH {parts.cleaning_ctes(parts.OK_AND_EMPTY_LINES, "frequency")}
    SELECT category, term, count(*) AS tf FROM occurrences GROUP BY ALL"""

TOP_TERMS_OF_LINES = parts.selection(parts.cleaning_ctes(parts.OK_LINES))

TOP_HEADLINE_TERMS_BY_RATING = parts.selection(
    parts.cleaning_ctes(
        f"SELECT * FROM ({parts.parsed_lines_sql('rating', 'summary')}) WHERE status = 'ok'"
    )
)

REPORT_BY_SOURCE = parts.report(
    parts.cleaning_ctes(
        "SELECT source AS category, text FROM documents WHERE source != '' AND text != ''",
        stopwords=parts.ENGLISH_STOPWORDS,
    )
)
