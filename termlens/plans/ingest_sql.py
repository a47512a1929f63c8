"""DuckDB reference queries for `termlens.plans.ingest`."""

from termlens.plans.sql_parts import parsed_lines_sql

LINE_STATUSES = (
    f"SELECT line_id, status, category, text AS review_text FROM ({parsed_lines_sql()})"
)

BAD_RECORD_COUNTS = f"""
    WITH totals AS (
        SELECT count(*) FILTER (status = 'ok') AS ok,
            count(*) FILTER (status = 'empty') AS empty,
            count(*) FILTER (status = 'missing') AS missing,
            count(*) FILTER (status = 'malformed') AS malformed
        FROM ({parsed_lines_sql()})
    )
    SELECT 'standard' AS profile, ok AS accepted, empty + missing AS skipped,
        malformed AS bad_records, false AS job_fails FROM totals
    UNION ALL SELECT 'report', ok + empty, 0, missing + malformed, false FROM totals
    UNION ALL SELECT 'frequency', ok + empty, 0, missing + malformed, missing + malformed > 0
    FROM totals"""

STRICT_FILE_CHECK = f"""
    WITH numbered AS (
        SELECT *, status IN ('missing', 'malformed') AS is_bad,
            row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS position
        FROM ({parsed_lines_sql()})
    )
    SELECT file_name, count(*) AS n_lines, count(*) FILTER (is_bad) AS bad_lines,
        NOT bool_or(is_bad) AS passes, min(position) FILTER (is_bad) AS first_bad_line,
        arg_min(status, position) FILTER (is_bad) AS first_bad_status
    FROM numbered GROUP BY file_name"""
