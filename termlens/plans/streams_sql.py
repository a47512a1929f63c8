"""DuckDB reference queries for `termlens.plans.streams`.

The streaming count table and report match the output of the corresponding file-based jobs.
"""

from termlens.plans import sql_parts as parts
from termlens.plans.upkeep_sql import COMPLETE_EDITED_REVIEWS

DAILY_LINE_STATUSES = f"""
    SELECT arrived_at::DATE AS arrival_day,
        count(*) FILTER (status = 'ok') AS n_ok,
        count(*) FILTER (status = 'empty') AS n_empty,
        count(*) FILTER (status = 'missing') AS n_missing,
        count(*) FILTER (status = 'malformed') AS n_malformed,
        n_malformed / count(*) AS bad_share
    FROM ({parts.parsed_lines_sql()}) GROUP BY arrival_day"""

NEW_TERMS = f"""
    WITH known AS (WITH {parts.cleaning_ctes()} SELECT DISTINCT term FROM pieces),
    {parts.cleaning_ctes(parts.OK_LINES)}
    SELECT term, first(line_id ORDER BY arrived_at, line_id) AS first_line_id,
        first(category ORDER BY arrived_at, line_id) AS first_category, count(*) AS n_lines
    FROM postings ANTI JOIN known USING (term) GROUP BY term"""

TAGGED_REVIEWS = f"""
    WITH archive_terms AS ({parts.selection(parts.cleaning_ctes())}),
    {parts.cleaning_ctes(parts.OK_LINES)},
    matches AS (
        SELECT line_id, archive_terms.category AS candidate, count(*) AS n
        FROM postings JOIN archive_terms USING (term) GROUP BY ALL
    )
    SELECT line_id, category, coalesce(max(n) FILTER (candidate = category), 0) AS own_matches,
        first(candidate ORDER BY n DESC, candidate) AS best_category,
        coalesce(max(n), 0) AS best_matches
    FROM docs LEFT JOIN matches USING (line_id) GROUP BY line_id, category"""

MONTHLY_TERM_FREQUENCIES = f"""
    WITH {parts.cleaning_ctes(f"{parts.REVIEWS_WITH_EMPTY} AND reviewed_at IS NOT NULL", "frequency")}
    SELECT date_trunc('month', reviewed_at)::DATE AS review_month, category, term, count(*) AS tf,
        count(*) FILTER (date_diff('month', reviewed_at, arrived_at) > 0) AS late_tf
    FROM occurrences GROUP BY ALL"""

TERM_BURSTS = f"""
    WITH {parts.cleaning_ctes(parts.DATED_REVIEWS)},
    months AS (SELECT review_month, count(*) AS size FROM docs GROUP BY ALL),
    uses AS (SELECT review_month, term, count(*) AS n FROM postings GROUP BY ALL),
    two_by_two AS (
        SELECT now.review_month, now.term, now.n AS a, coalesce(earlier.n, 0) AS n_previous,
            a + n_previous AS n_term, month.size AS n_cat, month.size + month_before.size AS n_docs
        FROM uses AS now JOIN months AS month USING (review_month)
        JOIN months AS month_before
            ON month_before.review_month = now.review_month - INTERVAL 1 MONTH
        LEFT JOIN uses AS earlier
            ON earlier.review_month = month_before.review_month AND earlier.term = now.term
    )
    SELECT review_month, term, a AS n, n_previous, {parts.CHI2} AS chi2
    FROM two_by_two WHERE a >= 5 AND a * n_docs > n_term * n_cat AND chi2 >= 6.635"""

TOP_TERMS_UNDER_EDITS = parts.selection(parts.cleaning_ctes(COMPLETE_EDITED_REVIEWS))
