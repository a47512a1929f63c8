"""DuckDB reference queries for `termlens.plans.regrouping`."""

from termlens.plans import sql_parts as parts

TOP_TERMS_BY_DEPARTMENT = parts.selection(
    parts.cleaning_ctes(f"""SELECT department, text FROM ({parts.REVIEWS})
        JOIN category_departments USING (category) WHERE department != ''"""),
    label="department",
)

YEARLY_TOP_TERM_DRIFT = f"""
    WITH {parts.cleaning_ctes(parts.DATED_REVIEWS)}, {parts.scoring_ctes(within=["review_year"])}
    SELECT now.*, earlier.rank AS previous_rank
    FROM selected AS now LEFT JOIN selected AS earlier
    ON earlier.review_year = now.review_year - 1
        AND earlier.category = now.category AND earlier.term = now.term"""

ROLLING_TOP_TERMS = f"""
    WITH {parts.cleaning_ctes(parts.DATED_REVIEWS)},
    members AS (
        SELECT end_month, doc, category
        FROM (SELECT DISTINCT review_month AS end_month FROM docs)
        JOIN docs ON date_diff('month', review_month, end_month) BETWEEN 0 AND 11
    ),
    member_postings AS (SELECT members.*, term FROM members JOIN postings USING (doc)),
    {parts.scoring_ctes(within=["end_month"], docs="members", postings="member_postings")}
    SELECT * FROM selected"""

SELECTION_STABILITY = f"""
    WITH {parts.cleaning_ctes()},
    members AS (
        SELECT left_out, doc, category
        FROM docs JOIN range(5) AS folds(left_out) ON (review_id % 5 + 5) % 5 != left_out
    ),
    member_postings AS (SELECT members.*, term FROM members JOIN postings USING (doc)),
    {parts.scoring_ctes(within=["left_out"], docs="members", postings="member_postings")}
    SELECT category, term, count(left_out) AS times_selected, max(selected.rank) AS worst_rank
    FROM ({parts.selection(parts.cleaning_ctes())}) LEFT JOIN selected USING (category, term)
    GROUP BY ALL"""
