"""Test exact deduplication against a pure-Python group-by."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from termlens.llm.documents import Documents
from termlens.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    aggregate_by_salt,
    sha256,
)
from termlens.session import session_settings
from tests.helpers import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import CLASHING_COLUMNS, edge_case_documents, make_documents_df


@pytest.mark.parametrize(
    "digest", [sha256, lambda text: length(text) % 2], ids=["sha", "clash"]
)
def test_keeps_one_row_per_group_despite_hash_collisions(spark, digest):
    ids_by_text = defaultdict(list)
    for doc_id, text in edge_case_documents():
        ids_by_text[brute_force.lower(text)].append(doc_id)
    expected = []
    for ids in ids_by_text.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        expected += [
            (doc_id, ids[0], len(ids), not rank) for rank, doc_id in enumerate(ids)
        ]
    result_df = find_exact_duplicates(
        make_documents_df(spark, edge_case_documents()), digest=digest
    )
    assert_rows(result_df.drop("key", "digest"), expected)


def test_digest_lowercases_ascii_only(spark):
    result_df = find_exact_duplicates(make_documents_df(spark, [(1, "ÉCOLE İI")]))
    assert result_df.first().digest == hashlib.sha256("École İi".encode()).hexdigest()


def test_skewed_input_reuses_exchange_and_avoids_python_udfs(spark):
    df = spark.range(3000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'hot', string(id)) text"
    )
    result_df = find_exact_duplicates(df)
    assert {
        (row.keep_id, row.group_size)
        for row in result_df.collect()
        if row.doc_id % 3 == 0
    } == {(2997, 1000)}
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan and "Python" not in plan and "Arrow" not in plan


def test_duplicates_aggregate_to_one_row_per_task_unless_over_salt_limit(spark):
    documents = Documents.of(
        spark.range(3000).selectExpr("id AS doc_id", "'hot' AS text")
    )
    assert aggregate_by_salt(documents).count() == spark.sparkContext.defaultParallelism
    sizes = [
        len(row.members)
        for row in aggregate_by_salt(documents, rows_per_salt=100).collect()
    ]
    assert sum(sizes) == 3000 and max(sizes) < 150


def test_result_is_correct_without_exchange_reuse(spark):
    df = spark.range(900).selectExpr("id AS doc_id", "string(id % 3) AS text")
    with session_settings(spark, {"spark.sql.exchange.reuse": "false"}):
        result_df = find_exact_duplicates(df).select("doc_id", "keep_id", "group_size")
        assert_rows(result_df, [(n, 897 + n % 3, 300) for n in range(900)])


def test_drop_exact_duplicates_preserves_retained_rows(spark):
    df = make_documents_df(spark, [(1, "Aa"), (2, "aA"), (2, "aA"), (3, ""), (4, None)])
    deduplicated_df = drop_exact_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert_rows(
        deduplicated_df, [(2, "aA", *CLASHING_COLUMNS), (4, None, *CLASHING_COLUMNS)]
    )
