"""Shared fixtures for the Spark session and test warehouses."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from termlens import Corpus, build_session
from termlens.session import session_settings
from termlens.sources.local import local_table
from tests import samples
from tests.helpers import ZERO_LIMITS_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Start a local Spark session with four cores and one retry per failed task."""
    session = build_session(
        "local[4,2]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(params=["small", "large"])
def either_size(request: pytest.FixtureRequest, spark: SparkSession) -> None:
    """Run a test twice: with the default size limits and with the large-data fallback plans."""
    if request.param == "large":
        request.getfixturevalue("beyond_limits")


@pytest.fixture
def beyond_limits(spark: SparkSession) -> Iterator[None]:
    """Set the size limits to zero to force the large-data fallback plans."""
    with session_settings(spark, ZERO_LIMITS_CONF):
        yield


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the path to a generated warehouse with a few thousand reviews."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def dirty_sample_tables() -> str:
    """Return the path to the generated warehouse with nulls and duplicates, or skip if missing."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(path):
        pytest.skip(f"there is no {path}")
    return path


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small warehouse of mostly edge cases and return its path."""
    return samples.write_warehouse(
        tmp_path_factory.mktemp("odd"), samples.edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a warehouse of empty tables and return its path."""
    return samples.write_warehouse(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_tables", "odd_tables"])
def tables(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case warehouses."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def shop(spark: SparkSession) -> Corpus:
    """Build a corpus of eight reviews whose expected scores were computed by hand."""
    reviews_df = local_table(
        spark, samples.SHOP_REVIEWS, "review_id BIGINT, category STRING, text STRING"
    )
    return Corpus.from_table(reviews_df, stopwords=samples.SHOP_STOPWORDS)
