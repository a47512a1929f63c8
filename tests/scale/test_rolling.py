"""Tests that rolling selection over a longer time span adds tasks without increasing task size."""

from itertools import product
from unittest import mock

from pyspark.sql.functions import expr, spark_partition_id

from termlens.analysis import regrouping
from termlens.session import session_settings
from tests.helpers import assert_rows, make_corpus


def test_rolling_count_partitions_stay_near_task_row_limit(spark):
    text = " ".join("".join(letters) for letters in product("abcdefgh", repeat=3))
    corpus = make_corpus(spark, [("A", text), ("B", text), *[("A", "fresh")] * 10])
    dated_corpus = corpus.keyed_by(
        "reviewed_at", expr("make_date(2024, int(review_id), 1)")
    )
    with (
        session_settings(spark, {"spark.termlens.taskRows": "1000"}),
        mock.patch.object(
            regrouping, "select_terms", wraps=regrouping.select_terms
        ) as select_terms_spy,
    ):
        selected_rows = regrouping.select_rolling(dated_corpus, k=2).collect()
    pairs_df = select_terms_spy.call_args.args[0].pairs
    partition_sizes = [
        n for _, n in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == (12 + 11) * 512 + 10 and max(partition_sizes) <= 2000
    assert_rows(regrouping.select_rolling(dated_corpus, k=2), selected_rows)
