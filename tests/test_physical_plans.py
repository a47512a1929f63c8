"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from termlens.analysis.dictionary import build_tfidf_vectors, merged_dictionary
from termlens.models.naive_bayes import fit_naive_bayes
from termlens.operators.line_counting import tally_lines
from termlens.operators.records import parse_reviews, reject_malformed
from termlens.operators.scoring import attach_marginals
from termlens.plans import evidence
from termlens.session import session_settings
from termlens.sources.tables import Warehouse
from tests.helpers import get_physical_plan


def count_shuffles(plan):
    return plan.count("Exchange hashpartitioning")


def count_tokenization_steps(plan):
    return sum("regexp_extract_all" in line for line in plan.splitlines())


def test_counting_reads_two_columns_tokenizes_once_and_shuffles_once(
    spark, sample_tables
):
    plan = get_physical_plan(Warehouse(spark, sample_tables).reviews().tally())
    assert "ReadSchema: struct<category:string,review_text:string>" in plan
    assert "PushedFilters: [IsNotNull(category), IsNotNull(review_text)" in plan
    assert (count_tokenization_steps(plan), count_shuffles(plan)) == (1, 1)
    assert "partial_count" in plan and "INSET" in plan
    assert "Python" not in plan and "lambdafunction" not in plan


def test_filter_pushdown_does_not_duplicate_json_parsing(spark, odd_tables):
    lines_df = Warehouse(spark, odd_tables).lines()
    for df in (tally_lines(lines_df), reject_malformed(parse_reviews(lines_df))):
        plan = get_physical_plan(df)
        assert plan.count("from_json(StructField(values") == 1
        assert plan.count("from_json(StructField(reviewText") == 1


def test_selection_applies_partial_top_k_without_retokenizing(shop):
    plan = get_physical_plan(shop.select_terms())
    assert "75, Partial" in plan and "SinglePartition" not in plan
    assert (count_tokenization_steps(plan), count_shuffles(plan)) == (0, 2)


def test_selection_scans_pair_counts_once_and_label_sizes_separately(spark, shop):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        scan_filters = re.findall(
            r"PartitionFilters: \[(.*?)\]", get_physical_plan(shop.select_terms())
        )
    assert sorted("NOT _meets" in filters for filters in scan_filters) == [
        False,
        True,
    ] and all(scan_filters)


def test_deduplication_avoids_sort(shop):
    assert "Sort" not in get_physical_plan(shop.without_copies().docs)


def test_marginals_avoid_window_and_broadcast_with_many_labels(shop, beyond_limits):
    plan = get_physical_plan(attach_marginals(shop.counts()))
    assert "Window" not in plan and "Broadcast" not in plan


def test_vectorization_and_prediction_shuffle_once(shop):
    counts = shop.counts()
    for df in (
        build_tfidf_vectors(shop, merged_dictionary(counts)),
        fit_naive_bayes(counts).predict(shop),
    ):
        plan = get_physical_plan(df)
        assert count_shuffles(plan) == 1 and count_tokenization_steps(plan) <= 1


@pytest.mark.parametrize(
    "analysis",
    [
        evidence.dictionary_coverage_curve,
        evidence.term_example_reviews,
        evidence.selected_term_concentration,
    ],
)
def test_evidence_plans_add_one_tokenization_pass(spark, odd_tables, analysis):
    plan = get_physical_plan(analysis(spark, odd_tables))
    assert count_tokenization_steps(plan) == 1
    assert "NestedLoop" not in plan and "Cartesian" not in plan
