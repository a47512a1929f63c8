"""DuckDB reference queries for the naive Bayes plans in `termlens.plans.models`."""

from termlens.plans import sql_parts as parts


def _naive_bayes_ctes(training_sql: str, k_values_sql: str) -> str:
    """Build the `priors`, `dictionary` and `weights` CTEs for each k in a SQL list literal."""
    return f"""{parts.cleaning_ctes(training_sql)}, {parts.scoring_ctes()},
    ks AS (SELECT unnest({k_values_sql}) AS k),
    priors AS (SELECT k, category, ln(n_cat / n_docs) AS log_prior FROM sizes, ks),
    dictionary AS (SELECT DISTINCT k, term FROM ranked JOIN ks ON rank <= k),
    weights AS (
        SELECT k, category, term, log_prior, ln((coalesce(a, 0) + 1)
            / sum(coalesce(a, 0) + 1) OVER (PARTITION BY k, category)) AS log_weight
        FROM priors JOIN dictionary USING (k) LEFT JOIN pairs USING (category, term)
    )"""


def _prediction_ctes(reviews_sql: str) -> str:
    """Build the naive Bayes `predictions` CTE for the distinct reviews in `reviews_sql`."""
    return f"""
    review_terms AS (WITH {parts.cleaning_ctes(reviews_sql)} SELECT DISTINCT review_id, term FROM postings),
    evidence AS (
        SELECT review_id, k, category, count(*) AS n, sum(log_weight) AS total
        FROM review_terms JOIN weights USING (term) GROUP BY ALL
    ),
    candidates AS (
        SELECT review_id, k, category, coalesce(n, 0) AS n_matched,
            log_prior + coalesce(total, 0) AS score,
            score - max(score) OVER (PARTITION BY review_id, k) AS gap
        FROM (SELECT DISTINCT review_id FROM ({reviews_sql})) CROSS JOIN priors
        LEFT JOIN evidence USING (review_id, k, category)
    ),
    predictions AS (
        SELECT review_id, k, n_matched, min(category) FILTER (gap >= -1e-9) AS predicted,
            1 / sum(exp(gap)) AS probability
        FROM candidates GROUP BY ALL
    )"""


_UNLABELLED_REVIEWS = """
    SELECT review_id, review_text AS text FROM reviews
    WHERE coalesce(category, '') = '' AND text != ''"""
_TRAINING_REVIEWS = f"{parts.REVIEWS} AND review_id % 5 != 0"
_HELD_OUT_REVIEWS = f"{parts.REVIEWS} AND review_id % 5 = 0"

NAIVE_BAYES_WEIGHTS = f"""
    WITH {_naive_bayes_ctes(parts.REVIEWS, "[75]")}
    SELECT category, term, log_prior, log_weight FROM weights"""

PROPOSED_CATEGORIES = f"""
    WITH {_naive_bayes_ctes(parts.REVIEWS, "[75]")}, {_prediction_ctes(_UNLABELLED_REVIEWS)}
    SELECT review_id, n_matched, predicted, probability FROM predictions"""

ACCURACY_BY_DICTIONARY_SIZE = f"""
    WITH {_naive_bayes_ctes(_TRAINING_REVIEWS, "[10, 25, 75, 200]")}, {_prediction_ctes(_HELD_OUT_REVIEWS)},
    held_out AS ({_HELD_OUT_REVIEWS}),
    outcomes AS (
        SELECT k, (SELECT count(*) FROM dictionary WHERE dictionary.k = ks.k) AS dictionary_size,
            (SELECT count(*) FROM held_out) AS n_test,
            (SELECT count(*) FROM held_out JOIN predictions USING (review_id)
             WHERE predictions.k = ks.k AND predicted = category) AS n_correct
        FROM ks
    )
    SELECT *, n_correct / nullif(n_test, 0) AS accuracy FROM outcomes"""

CATEGORY_CONFUSION = f"""
    WITH {_naive_bayes_ctes(_TRAINING_REVIEWS, "[75]")}, {_prediction_ctes(_HELD_OUT_REVIEWS)}
    SELECT category, predicted, count(*) AS n,
        n / sum(n) OVER (PARTITION BY category) AS share_of_category,
        n / sum(n) OVER (PARTITION BY predicted) AS share_of_predicted
    FROM ({_HELD_OUT_REVIEWS}) JOIN predictions USING (review_id) GROUP BY category, predicted"""


def _misclassified_in_fold_sql(fold: int) -> str:
    held_out_sql, training_sql = (
        f"{parts.REVIEWS} AND (review_id % 5 + 5) % 5 {op} {fold}" for op in ("=", "!=")
    )
    return f"""(
    WITH {_naive_bayes_ctes(training_sql, "[75]")}, {_prediction_ctes(held_out_sql)}
    SELECT DISTINCT review_id, category, predicted, probability, n_matched
    FROM reviews JOIN predictions USING (review_id)
    WHERE predicted != category AND probability >= 0.99)"""


MISFILED_REVIEWS = " UNION ALL ".join(map(_misclassified_in_fold_sql, range(5)))
