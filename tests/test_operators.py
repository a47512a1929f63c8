"""Tests for the generic operators: ranking, joins, Gram matrices, connected components and checkpoints."""

import random
from collections import Counter
from itertools import combinations_with_replacement, pairwise
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, desc

from termlens.operators import joins, matrix
from termlens.operators.graph import connected_components
from termlens.operators.materialize import materialize_with_size
from termlens.operators.ranking import cross_join_labels, add_row_numbers, top_k
from termlens.session import session_settings
from termlens.sources.local import local_table
from termlens.sources.storage import (
    get_checkpoint_root,
    create_scratch_dir,
    working_folder,
)
from tests.helpers import assert_rows, get_physical_plan


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_handles_skewed_groups(spark, k):
    df = spark.range(4000).selectExpr("IF(id < 2, 'cold', 'hot') AS key", "id")
    expected = [
        ("cold", 1, 1),
        ("cold", 0, 2),
        *(("hot", 4000 - r, r) for r in range(1, k + 1)),
    ]
    assert_rows(top_k(df, ["key"], [desc("id")], k), expected)


def test_top_k_requires_positive_k(spark):
    with pytest.raises(ValueError):
        top_k(spark.range(3), ["id"], ["id"], 0)


def test_row_numbers_are_consecutive_across_partitions(spark, either_size):
    values = random.Random(1).sample(range(10_000), 500)
    df = local_table(spark, zip(values), "value BIGINT")
    sorted_values = sorted(values, reverse=True)
    assert_rows(
        add_row_numbers(df, [desc("value")], "number", first=0),
        zip(sorted_values, range(500)),
    )


def test_cross_join_labels_avoids_nested_loop_join(spark):
    joined_df = cross_join_labels(
        spark.range(2), local_table(spark, ["a", "b"], "label STRING"), "label"
    )
    assert "NestedLoop" not in get_physical_plan(
        joined_df
    ) and "Cartesian" not in get_physical_plan(joined_df)
    assert_rows(joined_df, [(0, "a"), (0, "b"), (1, "a"), (1, "b")])


def test_large_summary_join_broadcasts_only_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "HEAVY_KEYS", 2)
    df = spark.range(300).selectExpr("IF(id < 100, 0, id) AS key")
    summary_df = df.where("key != 299").groupBy("key").count()
    conf = {
        "spark.termlens.broadcastBytes": "100",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, conf):
        joined_df = joins.join_summary(df, summary_df, ["key"], "count")
        plan = get_physical_plan(joined_df)
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" in plan
        assert_rows(joined_df, [(0, 100)] * 100 + [(key, 1) for key in range(100, 299)])


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    with session_settings(spark, {"spark.termlens.broadcastBytes": "1000"}):
        assert materialize_with_size(spark.range(2).selectExpr("'x' AS term")).is_small
        assert not materialize_with_size(
            spark.range(2).selectExpr("repeat('x', 600) AS term")
        ).is_small


def test_only_small_scans_are_repartitioned(spark):
    cores = spark.sparkContext.defaultParallelism
    assert (
        joins.repartition_small_scan(
            spark.range(9, numPartitions=1)
        ).rdd.getNumPartitions()
        == cores
    )
    assert "Exchange" not in get_physical_plan(
        joins.repartition_small_scan(spark.range(9, numPartitions=cores + 1))
    )


def test_gram_matrix_is_correct_with_small_block_and_batch_sizes(spark, monkeypatch):
    monkeypatch.setattr(matrix, "_BLOCK_ENTRIES", 50)
    monkeypatch.setattr(matrix, "_SLAB_PRODUCTS", 20)
    rng = random.Random(2)
    vectors = [
        {
            item: float(rng.randint(1, 9))
            for item in rng.sample("abcdeé😀ｚ", rng.randint(0, 8))
        }
        for _ in range(200)
    ]
    expected = Counter()
    for vector in vectors:
        for left, right in combinations_with_replacement(sorted(vector), 2):
            expected[left, right] += vector[left] * vector[right]

    rows = [(list(vector), list(vector.values())) for vector in vectors]
    vectors_df = local_table(spark, rows, "items ARRAY<STRING>, weights ARRAY<DOUBLE>")
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        gram_df = matrix.gram_matrix(vectors_df, col("items"), col("weights"))
        assert_rows(gram_df, [(*pair, product) for pair, product in expected.items()])


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(4).sample(range(300), 300)
    star = [(599, leaf) for leaf in range(500, 599)]
    cycle = [(701, 702), (702, 703), (703, 701), (702, 701), (703, 703)]
    edges_df = local_table(
        spark, [*pairwise(chain), *star, *cycle], "one INT, other INT"
    )
    components = [range(300), range(500, 600), range(701, 704)]
    assert_rows(
        connected_components(edges_df),
        [(node, min(nodes)) for nodes in components for node in nodes],
    )


def test_scratch_dir_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in create_scratch_dir(spark, "test")


def test_checkpoint_root_falls_back_to_warehouse_dir(spark, tmp_path):
    conf = {"spark.sql.warehouse.dir": str(tmp_path)}
    with mock.patch.object(spark.conf, "get", conf.get):
        assert Path(get_checkpoint_root(spark)).parent == tmp_path


def test_working_folder_is_removed_on_context_exit(spark):
    with working_folder(spark, "test") as working_dir:
        spark.range(3).write.parquet(f"{working_dir}/rows")
        assert Path(urlparse(working_dir).path).exists()
    assert not Path(urlparse(working_dir).path).exists()
