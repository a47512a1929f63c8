"""DuckDB SQL equivalents of the queries in `termlens.plans.upkeep`."""

from termlens.plans import sql_parts as parts


def _count_comparison_sql(before_sql: str, after_sql: str, after_alias: str) -> str:
    return f"""
    SELECT kind, term, category, sum(n_before)::BIGINT AS n_before, sum(n)::BIGINT AS {after_alias}
    FROM (
        SELECT kind, term, category, n AS n_before, 0 AS n FROM ({parts.counts(before_sql)})
        UNION ALL SELECT kind, term, category, 0, n FROM ({parts.counts(after_sql)})
    ) GROUP BY ALL"""


_ARCHIVED_AND_NEW_REVIEWS = f"""
    SELECT category, text FROM ({parts.REVIEWS})
    UNION ALL SELECT category, text FROM ({parts.OK_LINES})"""

MERGED_COUNTS = _count_comparison_sql(parts.REVIEWS, _ARCHIVED_AND_NEW_REVIEWS, "n")

SELECTION_SHIFT = f"""
    SELECT category, term, earlier.rank AS rank_before, now.rank
    FROM ({parts.selection(parts.cleaning_ctes())}) AS earlier
    FULL JOIN ({parts.selection(parts.cleaning_ctes(_ARCHIVED_AND_NEW_REVIEWS))}) AS now USING (category, term)
    WHERE now.rank IS DISTINCT FROM earlier.rank"""

EDITED_REVIEWS = """
    WITH winners AS (
        SELECT * FROM review_edits WHERE edit_kind IN ('upsert', 'delete')
        QUALIFY row_number() OVER (
            PARTITION BY review_id ORDER BY edited_at DESC NULLS LAST, edit_id DESC) = 1
    )
    SELECT DISTINCT review_id, category, review_text, 'kept' AS origin
    FROM reviews ANTI JOIN winners USING (review_id)
    UNION ALL
    SELECT review_id, category, review_text,
        IF(review_id IN (SELECT review_id FROM reviews), 'updated', 'inserted')
    FROM winners WHERE edit_kind = 'upsert'"""

COMPLETE_EDITED_REVIEWS = f"""
    SELECT category, review_text AS text FROM ({EDITED_REVIEWS})
    WHERE category != '' AND text != ''"""

_DISTINCT_REVIEWS = f"SELECT DISTINCT * FROM ({parts.REVIEWS})"

COUNTS_CHANGED_BY_EDITS = f"""
    SELECT * FROM ({_count_comparison_sql(_DISTINCT_REVIEWS, COMPLETE_EDITED_REVIEWS, "n_after")})
    WHERE n_before != n_after"""

REFRESHED_MONTHLY_COUNTS = f"""
    WITH {parts.cleaning_ctes(parts.DATED_REVIEWS)},
    arrivals AS (
        SELECT doc, review_month FROM docs
        WHERE arrived_at >= (SELECT date_trunc('month', max(arrived_at)) FROM reviews)
    )
    SELECT review_month, category, term, count(*) AS n,
        count(*) FILTER (doc IN (SELECT doc FROM arrivals)) AS n_new
    FROM postings WHERE review_month IN (SELECT review_month FROM arrivals) GROUP BY ALL"""

_ALL_REVIEW_VERSIONS = f"""
    SELECT review_id, NULL AS edit_id, NULL::DATE AS arrived_on, category, text
    FROM ({_DISTINCT_REVIEWS})
    UNION ALL
    SELECT DISTINCT review_id, edit_id, NULL, category, review_text FROM review_edits
    WHERE edit_kind = 'upsert' AND category != '' AND review_text != ''
    UNION ALL
    SELECT NULL, NULL, arrived_at::DATE, category, text FROM ({parts.OK_LINES})"""

DAILY_SELECTIONS = f"""
    WITH {parts.cleaning_ctes(_ALL_REVIEW_VERSIONS)},
    days AS (
        SELECT arrived_at::DATE AS as_of FROM review_lines
        UNION SELECT arrived_at::DATE FROM review_edits
    ),
    winners AS (
        SELECT as_of, review_id, edit_id AS winner
        FROM days JOIN review_edits ON arrived_at::DATE <= as_of
        WHERE edit_kind IN ('upsert', 'delete')
        QUALIFY row_number() OVER (
            PARTITION BY as_of, review_id ORDER BY edited_at DESC NULLS LAST, edit_id DESC) = 1
    ),
    members AS (
        SELECT as_of, doc, category
        FROM days JOIN docs ON coalesce(arrived_on <= as_of, true)
        LEFT JOIN winners USING (as_of, review_id)
        WHERE edit_id IS NOT DISTINCT FROM winner
    ),
    member_postings AS (SELECT members.*, term FROM members JOIN postings USING (doc)),
    {parts.scoring_ctes(within=["as_of"], docs="members", postings="member_postings")}
    SELECT as_of, category, rank, term, chi2, n_docs FROM ranked WHERE rank <= 75"""
