"""Tests for term counting, scoring, selection and report generation."""

import math
from dataclasses import replace

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql.functions import col

from termlens import FREQUENCY
from termlens.functions.statistics import (
    chi2_p_value,
    excess_over_expected,
    information_gain,
)
from termlens.functions.text import format_six_decimals
from termlens.jobs.reports import build_chi_square_report
from termlens.operators.counting import (
    TermCounts,
    corpus_size,
    count_table,
    from_count_table,
)
from termlens.operators.scoring import (
    add_chi_square,
    add_contingency_cells,
    score_terms,
    select_terms,
    top_terms,
)
from termlens.sources.local import local_table
from tests import brute_force
from tests.helpers import assert_rows, make_corpus
from tests.samples import SHOP_TOP_4_REPORT

MARGINALS_SCHEMA = "a BIGINT, n_term BIGINT, n_cat BIGINT, n_docs BIGINT"
REVIEW_STRATEGY = st.tuples(
    st.sampled_from(["A", "a", "*"]), st.text("abB .", min_size=1)
)

# Category, rank, term, the four contingency cells, and the chi-square score as an exact fraction.
EXPECTED_SHOP_SCORES = [
    ("Audio", 1, "bass", 2, 0, 1, 5, 40 / 9),
    ("Audio", 2, "cables", 1, 0, 2, 5, 40 / 21),
    ("Audio", 3, "great", 2, 1, 1, 4, 392 / 225),
    ("Audio", 4, "loud", 2, 1, 1, 4, 392 / 225),
    ("Books", 1, "plot", 3, 0, 0, 5, 8 / 1),
    ("Books", 2, "ending", 1, 0, 2, 5, 40 / 21),
    ("Books", 3, "twist", 1, 0, 2, 5, 40 / 21),
    ("Books", 4, "slow", 1, 1, 2, 4, 8 / 45),
    ("Books", 5, "great", 1, 2, 2, 3, 8 / 225),
    ("Garden", 1, "hose", 1, 0, 1, 6, 24 / 7),
    ("Garden", 2, "slow", 1, 1, 1, 5, 8 / 9),
    ("Garden", 3, "loud", 1, 2, 1, 4, 8 / 45),
]


def collect_report_lines(report_df):
    return [row.line for row in sorted(report_df.collect())]


def test_computes_contingency_cells_scores_and_ranks(shop, either_size):
    ranked_df = top_terms(add_contingency_cells(score_terms(shop.counts())))
    assert_rows(
        ranked_df.select("category", "rank", "term", *"abcd", "chi2"),
        EXPECTED_SHOP_SCORES,
    )


def test_ties_at_top_k_cutoff_are_broken_alphabetically(shop):
    audio_df = shop.select_terms(k=3).where("category = 'Audio'")
    assert_rows(audio_df.select("term"), zip(["bass", "cables", "great"]))


def test_count_table_has_four_row_kinds_and_reproduces_scores(shop):
    counts_df = count_table(shop.tally())
    assert_rows(
        counts_df,
        {
            ("term_category", term, category, a)
            for category, _, term, a, *_ in EXPECTED_SHOP_SCORES
        }
        | {("term", term, None, a + b) for _, _, term, a, b, *_ in EXPECTED_SHOP_SCORES}
        | {
            ("category", None, name, n)
            for name, n in [("Audio", 3), ("Books", 3), ("Garden", 2)]
        }
        | {("total", None, None, 8)},
    )
    restored_counts = TermCounts.of_tally(from_count_table(counts_df))
    assert_rows(corpus_size(restored_counts.sizes), [(8,)])
    assert_rows(
        select_terms(restored_counts),
        [(*row[:3], row[-1]) for row in EXPECTED_SHOP_SCORES],
    )


def test_term_frequencies_include_repeats_and_single_letters(shop):
    audio_df = (
        replace(shop, profile=FREQUENCY).frequencies().where("category = 'Audio'")
    )
    expected = {"bass": 2, "cables": 1, "great": 2, "loud": 3, "x": 1}
    assert_rows(audio_df.select("term", "tf"), expected.items())


def test_report_deduplicates_dictionary_terms_only_when_distinct_is_set(shop):
    assert collect_report_lines(build_chi_square_report(shop, k=4)) == SHOP_TOP_4_REPORT
    distinct_lines = collect_report_lines(
        build_chi_square_report(shop, k=4, distinct=True)
    )
    assert distinct_lines[-1] == "bass cables ending great hose loud plot slow twist"


def test_empty_corpus_produces_only_an_empty_dictionary_line(spark):
    assert_rows(build_chi_square_report(make_corpus(spark, [])), [(1, 1, None, "")])


def test_single_category_scores_zero_and_ranks_by_term(spark):
    corpus = make_corpus(spark, [("*", "bb aa"), ("*", "bb")])
    assert_rows(corpus.select_terms(), [("*", 1, "aa", 0.0), ("*", 2, "bb", 0.0)])


def test_category_without_terms_is_counted_but_omitted_from_report(spark):
    corpus = make_corpus(spark, [("A", "aa"), ("B", " "), ("B", "42")])
    assert collect_report_lines(build_chi_square_report(corpus)) == [
        "A aa:3.000000",
        "aa",
    ]


def test_doubling_the_corpus_doubles_every_score(shop):
    doubled_corpus = replace(shop, docs=shop.docs.union(shop.docs).repartition(5))
    assert_rows(
        doubled_corpus.select_terms(),
        [(*row[:3], 2 * row[-1]) for row in EXPECTED_SHOP_SCORES],
    )


def test_task_retries_do_not_change_scores(shop):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("this attempt is lost")

    docs_df = shop.docs.mapInArrow(fail_first_attempt, shop.docs.schema)
    tally_df = replace(shop, docs=docs_df).tally()
    counts = TermCounts.of_tally(
        tally_df.mapInArrow(fail_first_attempt, tally_df.schema)
    )
    assert_rows(
        select_terms(counts), [(*row[:3], row[-1]) for row in EXPECTED_SHOP_SCORES]
    )


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(REVIEW_STRATEGY, min_size=9))
def test_selection_matches_brute_force_on_generated_corpora(spark, reviews):
    rankings = brute_force.rankings(
        [(label, brute_force.tokens(text)) for label, text in reviews]
    )
    expected = [
        (label, rank, term, chi2)
        for label, ranking in rankings.items()
        for rank, (term, chi2) in enumerate(ranking[:3], start=1)
    ]
    assert_rows(make_corpus(spark, reviews).select_terms(k=3), expected)


def test_scores_keep_precision_for_hundreds_of_billions_of_documents(spark):
    n = 400_000_000_000
    marginals = [
        (n // 2, n // 2, n // 2, n),
        (n // 8 + 1, n // 2, n // 4, n),
        (n // 8, n // 2, n // 4, n),
        (1, 1, 3, n),
        (n // 4, n, n // 4, n),
    ]
    scored_df = add_chi_square(
        local_table(spark, marginals, MARGINALS_SCHEMA)
    ).withColumn("excess", excess_over_expected())
    for a, n_term, n_cat, n_docs, chi2, excess in scored_df.collect():
        assert math.isclose(
            chi2, brute_force.chi2(a, n_term, n_cat, n_docs), rel_tol=1e-14
        )
        assert 0 <= chi2 <= n_docs
        assert excess == float(a * n_docs - n_term * n_cat)


def test_information_gain_ranges_from_zero_to_one_bit(spark):
    marginals_df = local_table(
        spark, [(5, 5, 5, 10), (2, 4, 5, 10), (5, 10, 5, 10)], MARGINALS_SCHEMA
    )
    assert_rows(
        marginals_df.select("n_term", information_gain()),
        [(5, 1.0), (4, 0.0), (10, 0.0)],
    )


def test_p_values_match_erfc(spark):
    scores = [
        0.0,
        1e-12,
        *(1.25**power for power in range(-20, 33)),
        7.999,
        8.0,
        1390.0,
        1e12,
    ]
    scores_df = local_table(spark, zip(scores), "chi2 DOUBLE")
    for chi2, p_value in scores_df.select("chi2", chi2_p_value(col("chi2"))).collect():
        expected = math.erfc(math.sqrt(chi2 / 2))
        assert math.isclose(
            p_value, expected if expected >= 1e-300 else 0.0, rel_tol=1e-12
        )


def test_scores_are_formatted_as_fixed_point_and_rounded_half_up(spark):
    cases = {
        0.0: "0.000000",
        1e-7: "0.000000",
        0.0078125: "0.007813",
        2.5e11: "250000000000.000000",
    }
    scores_df = local_table(spark, zip(cases), "chi2 DOUBLE")
    assert_rows(scores_df.select(format_six_decimals(col("chi2"))), zip(cases.values()))
