"""Test text statistics against reference counts, and the held-out accuracy of learned rules."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from termlens.llm.decision_list import Condition, DecisionList, learn_decision_list
from termlens.llm.quality_rules import (
    drop_low_quality_documents,
    evaluate_quality,
    learn_quality_rules,
)
from termlens.sources.local import local_table
from termlens.sources.tables import Warehouse
from tests.helpers import assert_rows, get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    edge_case_documents,
    random_text,
    make_documents_df,
)

HIGH_CAPITAL_SHARE = Condition("capital_share", True, 0.5)
RULES = DecisionList(
    ((HIGH_CAPITAL_SHARE, Condition("n_words", False, 20)), (HIGH_CAPITAL_SHARE,))
)


def test_base_counts_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(4)
    fragments = ["a", "a", "b#", " ", " ", " ", "\n", "\r\n"]
    repetitive_docs = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(150)))) for n in range(200)
    ]
    documents = [*edge_case_documents(), (0, "x " * 5), (0, "x " * 6), *repetitive_docs]
    expected = []
    for doc_id, text in documents:
        counts = brute_force.base_counts(text)
        failed = counts[0] < 10 or 100 * counts[-1] > 20 * counts[0]
        expected.append(
            (doc_id, *counts, failed, not failed, "base checks" if failed else None)
        )
    assert_rows(
        evaluate_quality(make_documents_df(spark, documents), DecisionList()), expected
    )


def test_rejected_by_reports_first_matching_rule(spark):
    documents = [
        (1, random_text(15, 1).upper()),
        (2, random_text(25, 1).upper()),
        (3, random_text(15, 1)),
    ]
    assert_rows(
        evaluate_quality(make_documents_df(spark, documents), RULES).select(
            "doc_id", "rejected_by"
        ),
        [
            (1, "capital_share > 0.5 and n_words <= 20"),
            (2, "capital_share > 0.5"),
            (3, None),
        ],
    )


def test_filter_tokenizes_once_and_avoids_python_udfs(spark):
    documents = [(1, random_text(15, 1).upper()), (None, random_text(15, 1)), (3, None)]
    filtered_df = drop_low_quality_documents(make_documents_df(spark, documents), RULES)
    plan = get_physical_plan(filtered_df)
    assert (
        plan.count("array_remove") == 1 and "Python" not in plan and "Arrow" not in plan
    )
    assert_rows(filtered_df, [(None, random_text(15, 1), *CLASHING_COLUMNS)])


def test_recovers_ground_truth_rules_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = dict(zip("abcd", rng.random((4, 6000))))
    true_labels = (features["a"] > 0.9) | (features["b"] > 0.6) & (features["c"] <= 0.3)
    noisy_labels = true_labels ^ (rng.random(6000) < 0.03)
    model = learn_decision_list(
        {n: values[:4000] for n, values in features.items()}, noisy_labels[:4000]
    )
    rule_matches = [
        np.all([c.holds(features[c.feature]) for c in rule], axis=0)
        for rule in model.rules
    ]
    assert (np.any(rule_matches, axis=0) == true_labels)[4000:].mean() > 0.99
    assert sum(map(len, model.rules)) <= 8


def test_learns_no_rules_from_random_labels():
    rng = np.random.default_rng(0)
    features = dict(zip("abcd", rng.random((4, 3000))))
    assert learn_decision_list(features, rng.random(3000) < 0.1).rules == ()


@pytest.mark.parametrize("max_examples", [150, 20_000])
def test_learned_rules_agree_with_held_out_labels(spark, sample_tables, max_examples):
    documents_df, labels_df = map(
        Warehouse(spark, sample_tables).table, ("documents", "labels")
    )
    rules = learn_quality_rules(
        documents_df, labels_df.where("doc_id % 2 = 0"), max_examples
    )
    evaluated_df = evaluate_quality(documents_df, rules).join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    )
    pass_rates_df = (
        evaluated_df.where("NOT base_failed")
        .groupBy("quality")
        .agg(expr("avg(int(kept))"))
    )
    pass_rate_by_label = dict(pass_rates_df.collect())
    assert pass_rate_by_label[0] <= 0.1 and pass_rate_by_label[1] >= 0.99


def test_handles_null_duplicate_and_conflicting_labels(spark):
    documents = [
        (n, random_text(30, n).upper() if n < 10 else random_text(30, n))
        for n in range(40)
    ]
    labels = (
        [(n, 1) for n in range(50)]
        + [(n, 0) for n in range(10)]
        + [(None, 0), (20, None)]
    )
    df = make_documents_df(spark, [*documents, *documents[:3], (None, "x"), (41, None)])
    rules = learn_quality_rules(
        df, local_table(spark, labels, "doc_id BIGINT, quality INT")
    )
    assert rules == DecisionList(((HIGH_CAPITAL_SHARE,),))


def test_duplicates_do_not_bias_training_sample(spark):
    documents = [
        (n, random_text(30, n).upper() if n < 10 else random_text(30, n))
        for n in range(40)
    ]
    labels_df = local_table(
        spark, [(n, int(n >= 10)) for n in range(40)], "doc_id BIGINT, quality INT"
    )
    rules = learn_quality_rules(
        make_documents_df(spark, documents * 40), labels_df, max_examples=40
    )
    assert rules == DecisionList(((HIGH_CAPITAL_SHARE,),))
