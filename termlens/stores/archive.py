"""The review archive, laid out so that lookup cost scales with the reviews requested.

It is range-partitioned by `review_id`, so a lookup scans only the matching partitions. It is
also bucketed by `review_id`, so a join shuffles only the other side, never the archive's text.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    percentile_approx,
    pmod,
)

from termlens.operators.joins import deduplicate_with_counts
from termlens.sources import storage
from termlens.sources.local import local_table
from termlens.sources.versions import VersionedTable

REVIEW_SCHEMA = "review_id BIGINT, category STRING, review_text STRING"

_LAYOUT_SCHEMA = "subfolder STRING, first_id DOUBLE, range_width DOUBLE, n_ranges INT"


class Archive:
    """A write-once table with one row per review, and as many buckets as range partitions."""

    def __init__(
        self, spark: SparkSession, archive_dir: str, reviews_per_file: int = 500_000
    ) -> None:
        self.spark = spark
        self.folder = storage.qualify_path(spark, archive_dir)
        self.reviews_per_file = reviews_per_file
        self._layouts = VersionedTable(spark, f"{archive_dir}/layout", _LAYOUT_SCHEMA)

    def start_from(self, reviews: DataFrame) -> None:
        """Deduplicate and write the reviews, unless the archive is already initialized."""
        if self._layouts.versions():
            return
        # Use percentile bounds so outlier IDs go to the first or last range and don't widen all.
        id_percentiles = percentile_approx(
            col("review_id").cast("double"), [0.001, 0.999]
        )
        n_reviews, bounds = reviews.agg(count("*"), id_percentiles).first()
        first_id, last_id = bounds or (0.0, 0.0)
        n_ranges = math.isqrt(n_reviews // self.reviews_per_file) + 1
        self._layout = Row(
            subfolder=uuid.uuid4().hex,
            first_id=first_id,
            range_width=(last_id - first_id + 1) / n_ranges,
            n_ranges=n_ranges,
        )
        (
            deduplicate_with_counts(
                reviews.select("review_id", "category", "review_text")
            )
            .selectExpr("bigint(review_id) AS review_id", "category", "review_text")
            .withColumn("id_range", self.id_range())
            .repartition("id_range", pmod(F.hash("review_id"), lit(n_ranges)))
            .write.partitionBy("id_range")
            .bucketBy(n_ranges, "review_id")
            .saveAsTable(self._table_name, "parquet", path=self._location)
        )
        # Commit the layout last, so files from an interrupted attempt are never read.
        self._layouts.write(0, local_table(self.spark, [self._layout], _LAYOUT_SCHEMA))

    def id_range(self) -> Column:
        """Return the range partition index for `review_id`, clamped to the existing ranges."""
        range_index = (
            col("review_id") - self._layout.first_id
        ) / self._layout.range_width
        return greatest(
            lit(0), least(range_index, lit(self._layout.n_ranges - 1))
        ).cast("int")

    def read(self, id_ranges: list[int] | None = None) -> DataFrame:
        """Read the reviews in the given range partitions (default: all)."""
        if not self.spark.catalog.tableExists(self._table_name):
            self._register()
        reviews = self.spark.table(self._table_name)
        if id_ranges is not None:
            reviews = reviews.where(col("id_range").isin(id_ranges))
        return reviews.drop("id_range")

    def join(
        self, ids_df: DataFrame, how: str, id_ranges: list[int] | None = None
    ) -> DataFrame:
        """Filter reviews with a `left_semi` or `left_anti` join against distinct review IDs."""
        bucketed_ids = ids_df.select("review_id").repartition(
            self._layout.n_ranges, "review_id"
        )
        return self.read(id_ranges).join(
            bucketed_ids.hint("shuffle_hash"), "review_id", how
        )

    @cached_property
    def _layout(self) -> Row:
        layout = self._layouts.read_latest().first()
        if layout is None:
            raise FileNotFoundError(f"no archive has been stored in {self.folder}")
        return layout

    @property
    def _location(self) -> str:
        return f"{self.folder}/{self._layout.subfolder}"

    @property
    def _table_name(self) -> str:
        return f"termlens_archive_{hashlib.sha256(self._location.encode()).hexdigest()[:24]}"

    def _register(self) -> None:
        """Register the table in the session catalog, since the files lack bucketing metadata."""
        escaped_location = self._location.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"""CREATE TABLE {self._table_name} ({REVIEW_SCHEMA}, id_range INT) USING parquet
            PARTITIONED BY (id_range) CLUSTERED BY (review_id) INTO {self._layout.n_ranges} BUCKETS
            LOCATION '{escaped_location}'"""
        )
        self.spark.catalog.recoverPartitions(self._table_name)
