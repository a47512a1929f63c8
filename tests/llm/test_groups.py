"""Test group aggregates on skewed data, where one group holds a third of the rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from termlens.llm import groups
from tests.helpers import assert_rows

GROUPS = [
    -1 if key % 3 == 0 else key // 150 if key < 2900 else key for key in range(3000)
]


@pytest.fixture
def rows(spark):
    return spark.range(3000).selectExpr(
        "id AS key",
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id < 2900 THEN id DIV 150 ELSE id END AS g",
    )


@pytest.mark.parametrize("salted_groups", [2, 100])
def test_group_aggregates_are_correct_regardless_of_salted_group_limit(
    rows, monkeypatch, beyond_limits, salted_groups
):
    monkeypatch.setattr(groups, "MAX_SALTED_GROUPS", salted_groups)
    result_df = groups.with_group_aggregates(
        rows, "g", F.min("key").alias("first"), having="n_members > 1"
    )
    sizes = Counter(GROUPS)
    assert_rows(
        result_df,
        [(g, key, GROUPS.index(g)) for key, g in enumerate(GROUPS) if sizes[g] > 1],
    )
    assert "ReusedExchange" in result_df._jdf.queryExecution().executedPlan().toString()


def test_salting_eliminates_hot_keys(rows):
    salted_df = groups.with_salt(rows, rows.groupBy("g").count(), "g", "count")
    assert max(Counter((row.g, row.salt) for row in salted_df.collect()).values()) < 64


def test_prefix_sum_numbers_each_group_without_gaps(rows):
    numbered_df = groups.with_prefix_sum(
        rows, "g", ["key"], lit(1), "place", len(GROUPS)
    )
    expected = [
        (g, position) for g, size in Counter(GROUPS).items() for position in range(size)
    ]
    assert_rows(numbered_df.drop("key"), expected)
