"""DuckDB SQL equivalents of the queries in `termlens.plans.structure`."""

from termlens.plans import sql_parts as parts

CATEGORY_SIMILARITY = f"""
    WITH {parts.SCORED_REVIEWS},
    lengths AS (SELECT category, sqrt(sum(a * a)) AS length FROM pairs GROUP BY category),
    common AS (
        SELECT one.category AS category_a, other.category AS category_b,
            sum(one.a * other.a) AS product,
            count(*) FILTER (one.rank <= 75 AND other.rank <= 75) AS shared
        FROM ranked AS one JOIN ranked AS other USING (term) GROUP BY ALL
    )
    SELECT one.category AS category_a, other.category AS category_b,
        coalesce(product, 0) / (one.length * other.length) AS cosine,
        coalesce(shared, 0) AS shared_selected
    FROM lengths AS one JOIN lengths AS other ON one.category < other.category
    LEFT JOIN common ON category_a = one.category AND category_b = other.category"""

TERM_GROUPS = f"""
    WITH RECURSIVE {parts.SCORED_REVIEWS},
    dictionary AS (SELECT DISTINCT term, n_term FROM ranked WHERE rank <= 75),
    uses AS (SELECT doc, term, n_term FROM postings JOIN dictionary USING (term)),
    links AS MATERIALIZED (
        SELECT one.term, other.term AS neighbour
        FROM uses AS one JOIN uses AS other USING (doc)
        GROUP BY one.term, other.term, one.n_term, other.n_term
        HAVING count(*) >= 3 AND 5 * count(*) >= one.n_term + other.n_term - count(*)
    ),
    reachable AS (
        SELECT term AS origin, term FROM dictionary
        UNION
        SELECT origin, neighbour FROM reachable JOIN links USING (term)
    )
    SELECT origin AS term, min(term) AS group_term, count(*) AS group_size
    FROM reachable GROUP BY origin"""
