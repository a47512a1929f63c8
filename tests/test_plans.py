"""Compare every plan that can be expressed in SQL with its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from termlens.plans import (
    all_plans,
    evidence,
    evidence_sql,
    file_jobs,
    file_jobs_sql,
    ingest,
    ingest_sql,
    measures,
    measures_sql,
    models,
    models_sql,
    regrouping,
    regrouping_sql,
    selection,
    selection_sql,
    streams,
    streams_sql,
    structure,
    structure_sql,
    upkeep,
    upkeep_sql,
    vocabulary,
    vocabulary_sql,
)
from termlens.session import session_settings
from tests.helpers import ZERO_LIMITS_CONF, assert_matches_sql

SQL_BY_JOB = {
    file_jobs.chi_square_report_job: file_jobs_sql.CHI_SQUARE_REPORT,
    file_jobs.report_profile_job: file_jobs_sql.REPORT_PROFILE_REPORT,
    file_jobs.document_count_job: file_jobs_sql.DOCUMENT_COUNTS,
    file_jobs.term_frequency_job: file_jobs_sql.TERM_FREQUENCIES,
    file_jobs.resume_scoring_from_counts: file_jobs_sql.TOP_TERMS_OF_LINES,
    file_jobs.top_terms_from_chosen_fields: file_jobs_sql.TOP_HEADLINE_TERMS_BY_RATING,
    file_jobs.labelled_table_report: file_jobs_sql.REPORT_BY_SOURCE,
    ingest.load_review_lines: ingest_sql.LINE_STATUSES,
    ingest.bad_record_counts: ingest_sql.BAD_RECORD_COUNTS,
    ingest.strict_file_check: ingest_sql.STRICT_FILE_CHECK,
    vocabulary.review_terms: vocabulary_sql.REVIEW_TERMS,
    vocabulary.review_terms_report_profile: vocabulary_sql.REVIEW_TERMS_REPORT_PROFILE,
    vocabulary.review_tokens_frequency_profile: vocabulary_sql.REVIEW_TOKENS_FREQUENCY_PROFILE,
    vocabulary.term_postings: vocabulary_sql.TERM_POSTINGS,
    vocabulary.category_sizes: vocabulary_sql.CATEGORY_SIZES,
    vocabulary.most_frequent_terms: vocabulary_sql.MOST_FREQUENT_TERMS,
    vocabulary.stopword_usage: vocabulary_sql.STOPWORD_USAGE,
    vocabulary.stopword_candidates: vocabulary_sql.STOPWORD_CANDIDATES,
    vocabulary.top_terms_with_stopwords_kept: vocabulary_sql.TOP_TERMS_WITH_STOPWORDS_KEPT,
    vocabulary.cleaning_profile_comparison: vocabulary_sql.CLEANING_PROFILE_COMPARISON,
    selection.contingency_cells: selection_sql.CONTINGENCY_CELLS,
    selection.chi_square_scores: selection_sql.CHI_SQUARE_SCORES,
    selection.top_terms: selection_sql.TOP_TERMS,
    selection.top_terms_by_product: selection_sql.TOP_TERMS_BY_PRODUCT,
    selection.top_terms_by_rating_within_category: (
        selection_sql.TOP_TERMS_BY_RATING_WITHIN_CATEGORY
    ),
    selection.top_terms_by_language: selection_sql.TOP_TERMS_BY_LANGUAGE,
    selection.top_terms_by_joined_label: selection_sql.TOP_TERMS_BY_JOINED_LABEL,
    selection.merged_dictionary: selection_sql.MERGED_DICTIONARY,
    selection.dictionary_vectors: selection_sql.DICTIONARY_VECTORS,
    measures.signed_top_terms: measures_sql.SIGNED_TOP_TERMS,
    measures.category_pair_contrasts: measures_sql.CATEGORY_PAIR_CONTRASTS,
    measures.top_terms_by_information_gain: measures_sql.TOP_TERMS_BY_INFORMATION_GAIN,
    measures.corpus_wide_term_selection: measures_sql.CORPUS_WIDE_TERM_SELECTION,
    measures.top_phrases: measures_sql.TOP_PHRASES,
    regrouping.top_terms_by_department: regrouping_sql.TOP_TERMS_BY_DEPARTMENT,
    regrouping.yearly_top_term_drift: regrouping_sql.YEARLY_TOP_TERM_DRIFT,
    regrouping.rolling_top_terms: regrouping_sql.ROLLING_TOP_TERMS,
    regrouping.selection_stability: regrouping_sql.SELECTION_STABILITY,
    evidence.dictionary_coverage_curve: evidence_sql.DICTIONARY_COVERAGE_CURVE,
    evidence.term_example_reviews: evidence_sql.TERM_EXAMPLE_REVIEWS,
    evidence.selected_term_concentration: evidence_sql.SELECTED_TERM_CONCENTRATION,
    evidence.selected_term_cooccurrence: evidence_sql.SELECTED_TERM_COOCCURRENCE,
    evidence.greedy_covering_terms: evidence_sql.GREEDY_COVERING_TERMS,
    structure.category_similarity: structure_sql.CATEGORY_SIMILARITY,
    structure.term_groups: structure_sql.TERM_GROUPS,
    upkeep.merge_new_lines_into_counts: upkeep_sql.MERGED_COUNTS,
    upkeep.selection_shift_from_new_lines: upkeep_sql.SELECTION_SHIFT,
    upkeep.apply_review_edits: upkeep_sql.EDITED_REVIEWS,
    upkeep.update_counts_from_edits: upkeep_sql.COUNTS_CHANGED_BY_EDITS,
    upkeep.refresh_monthly_counts: upkeep_sql.REFRESHED_MONTHLY_COUNTS,
    upkeep.daily_report_history: upkeep_sql.DAILY_SELECTIONS,
    streams.stream_document_counts: file_jobs_sql.DOCUMENT_COUNTS,
    streams.stream_report_refresh: file_jobs_sql.CHI_SQUARE_REPORT,
    streams.stream_bad_record_monitor: streams_sql.DAILY_LINE_STATUSES,
    streams.stream_new_terms: streams_sql.NEW_TERMS,
    streams.stream_tag_reviews: streams_sql.TAGGED_REVIEWS,
    streams.stream_monthly_term_frequencies: streams_sql.MONTHLY_TERM_FREQUENCIES,
    streams.stream_term_bursts: streams_sql.TERM_BURSTS,
    streams.stream_top_terms_under_edits: streams_sql.TOP_TERMS_UNDER_EDITS,
    models.naive_bayes_weights: models_sql.NAIVE_BAYES_WEIGHTS,
    models.fill_missing_categories: models_sql.PROPOSED_CATEGORIES,
    models.dictionary_size_tuning: models_sql.ACCURACY_BY_DICTIONARY_SIZE,
    models.category_confusion: models_sql.CATEGORY_CONFUSION,
    models.misfiled_reviews: models_sql.MISFILED_REVIEWS,
}

# Every plan runs under each scenario: (name of the tables fixture, session config).
SCENARIOS = {
    "sample": ("sample_tables", {}),
    "dirty_sample": ("dirty_sample_tables", {}),
    "odd": ("odd_tables", {}),
    "odd_beyond_limits": ("odd_tables", ZERO_LIMITS_CONF),
    "empty": ("empty_tables", {}),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def checks(request, spark):
    """Yield a future per selected plan. Checks run concurrently because small jobs leave cores idle."""
    fixture_name, conf = SCENARIOS[request.param]
    tables = request.getfixturevalue(fixture_name)
    cases = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    selected_plans = [
        case["plan"] for case in cases if case.get("checks") == request.param
    ]

    def check_plan(plan):
        assert_matches_sql(plan(spark, tables), SQL_BY_JOB[plan], tables)

    with session_settings(spark, conf), ThreadPoolExecutor(max_workers=6) as pool:
        yield {plan: pool.submit(check_plan, plan) for plan in selected_plans}


@pytest.mark.parametrize("plan", SQL_BY_JOB)
def test_plan_matches_reference_sql(checks, plan):
    checks[plan].result()


@pytest.mark.parametrize(
    "plan", [p for p in all_plans().values() if p not in SQL_BY_JOB]
)
def test_plan_without_reference_sql_returns_no_rows_for_empty_input(
    spark, empty_tables, plan
):
    assert plan(spark, empty_tables).collect() == []
