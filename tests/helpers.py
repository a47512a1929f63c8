"""Assertion helpers and utilities for building test inputs."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from termlens import Corpus, limits
from termlens.sources.local import local_table
from termlens.sources.versions import VersionedTable
from tests.samples import SCHEMAS

# Under these settings, every table is too large to broadcast, inline or hold in one partition.
ZERO_LIMITS_CONF = {
    limits.BROADCAST_BYTES.setting: "0",
    limits.INLINE_WORDS.setting: "0",
    limits.WINDOW_LABELS.setting: "0",
    limits.MATRIX_CATEGORIES.setting: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-14)
    return actual == expected


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that `df` has exactly the expected rows in any order, comparing floats to nine digits."""
    actual_rows = sorted(map(tuple, df.collect()), key=_non_float_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_non_float_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        is_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert is_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, query: str, warehouse_path: str) -> None:
    """Assert that `df` has the same columns and rows as a DuckDB query over the same warehouse."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{warehouse_path}/{name}.parquet").create_view(
                name
            )
        cursor = connection.execute(query)
        assert df.columns == [column[0] for column in cursor.description]
        assert_rows(df, cursor.fetchall())


def make_corpus(
    spark: SparkSession, reviews: Iterable[tuple[str, str]], **cleaning_options
) -> Corpus:
    """Build a corpus from (category, text) pairs, with review ids starting at 1."""
    rows = [(review_id, *review) for review_id, review in enumerate(reviews, start=1)]
    reviews_df = local_table(
        spark, rows, "review_id BIGINT, category STRING, text STRING"
    )
    return Corpus.from_table(reviews_df, **cleaning_options)


def make_review_line(category: object, text: object, **extra_fields: object) -> str:
    """Serialize a review as one line of JSON."""
    return json.dumps({"category": category, "reviewText": text, **extra_fields})


def write_lines(path: Path, lines: Iterable[str]) -> str:
    """Write a text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan that Spark would start executing, as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_operator_metrics(df: DataFrame, metric_name: str) -> list[int]:
    """Return a metric's value from each plan node that reports it. Collect `df` first."""
    values = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += [node.children().apply(i) for i in range(node.children().size())]
            if node.metrics().contains(metric_name):
                values.append(node.metrics().apply(metric_name).value())
    return values


class SimulatedInterrupt(Exception):
    """Raised to simulate a job being killed externally."""


@contextmanager
def stopping_before_completing(table: VersionedTable) -> Iterator[None]:
    """Abort the next write to `table`, leaving its data files without a `_SUCCESS` marker."""

    def write_uncommitted(version: int, df: DataFrame, *_: object) -> None:
        attempt_path = f"{table.folder}/v{version:08d}-0"
        df.write.parquet(attempt_path)
        Path(attempt_path, "_SUCCESS").unlink()
        raise SimulatedInterrupt("the run was stopped")

    with (
        mock.patch.object(table, "write", write_uncommitted),
        pytest.raises(
            (SimulatedInterrupt, StreamingQueryException), match="the run was stopped"
        ),
    ):
        yield
