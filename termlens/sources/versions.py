"""Versioned Parquet tables with idempotent writes that tolerate interrupted runs.

Each write attempt uses its own directory, and a version is committed and readable only once it
has Spark's `_SUCCESS` marker. Nothing is renamed, overwritten or deleted, which also suits object
stores. Concurrent writers are not supported.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from termlens.sources import storage
from termlens.sources.local import local_table

_VERSION_DIR_PATTERN = re.compile(r"v(\d+)-[0-9a-f]+")
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class VersionedTable:
    """A table stored as numbered, immutable versions under one directory."""

    def __init__(self, spark: SparkSession, table_dir: str, schema: str) -> None:
        self.spark = spark
        self.folder = table_dir
        self.schema = schema
        self._complete: dict[int, str] = {}

    def versions(self) -> dict[int, str]:
        """Return a mapping of committed versions to their directories, in ascending order."""
        for name in storage.children(self.spark, self.folder):
            match = _VERSION_DIR_PATTERN.fullmatch(name)
            is_new_version = match is not None and int(match[1]) not in self._complete
            if is_new_version and storage.exists(
                self.spark, f"{self.folder}/{name}/_SUCCESS"
            ):
                self._complete[int(match[1])] = f"{self.folder}/{name}"
        return dict(sorted(self._complete.items()))

    def __contains__(self, version: int) -> bool:
        return version in self.versions()

    def latest(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return max(self.versions(), default=None)

    def write(
        self, version: int, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a version, unless it is already committed."""
        if version not in self:
            attempt_dir = f"{self.folder}/v{version:08d}-{uuid.uuid4().hex}"
            df.write.option(_SUCCESS_MARKER_SETTING, True).partitionBy(
                *partition_by
            ).parquet(attempt_dir)

    def read(self, versions: Iterable[int]) -> DataFrame:
        """Read the union of the given committed versions, or an empty DataFrame if given none."""
        committed = self.versions()
        version_dirs = [committed[version] for version in versions]
        if not version_dirs:
            return local_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*version_dirs)

    def read_latest(self) -> DataFrame:
        """Read the latest committed version, or an empty DataFrame if there is none."""
        return self.read(list(self.versions())[-1:])


class IncrementalTable:
    """A merge-on-read table whose update cost scales with the increment, not the table size.

    `combine` merges the rows of several increments into the table state, and must give the same
    result when reapplied to its own output plus later increments. A full snapshot is written
    every `snapshot_every` increments, which bounds how many increments a reader has to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        snapshot_every: int = 16,
    ) -> None:
        self.increments = VersionedTable(spark, f"{table_dir}/increments", schema)
        self.snapshots = VersionedTable(spark, f"{table_dir}/snapshots", schema)
        self.combine = combine
        self.snapshot_every = snapshot_every

    def append(self, version: int, df: DataFrame) -> None:
        """Append an increment. Versions must increase; repeating a version is idempotent."""
        latest = self.increments.latest()
        if latest is not None and version < latest and version not in self.increments:
            raise ValueError(f"increment {version} comes after increment {latest}")
        self.increments.write(version, df)
        _, pending_versions = self._parts(version)
        if len(pending_versions) >= self.snapshot_every:
            self.snapshots.write(version, self.read(version))

    def uncombined(self, as_of: int | None = None) -> DataFrame:
        """Return the unmerged snapshot and increment rows, so callers can filter them first."""
        snapshot_versions, pending_versions = self._parts(as_of)
        increments_df = self.increments.read(pending_versions)
        return (
            self.snapshots.read(snapshot_versions).unionByName(increments_df)
            if snapshot_versions
            else increments_df
        )

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the merged table as of the given version, defaulting to the latest."""
        return self.combine(self.uncombined(as_of))

    def _parts(self, as_of: int | None) -> tuple[list[int], list[int]]:
        """Return the versions of the last snapshot, if any, and later increments, up to `as_of`."""
        max_version = float("inf") if as_of is None else as_of
        snapshot_versions = [
            version for version in self.snapshots.versions() if version <= max_version
        ][-1:]
        base_version = max(snapshot_versions, default=-1)
        return snapshot_versions, [
            v for v in self.increments.versions() if base_version < v <= max_version
        ]


class DatePartitionedTable(VersionedTable):
    """A date-partitioned table in which each version replaces only the partitions it contains."""

    def __init__(
        self, spark: SparkSession, table_dir: str, schema: str, date_column: str
    ) -> None:
        super().__init__(spark, table_dir, f"{schema}, {date_column} DATE")
        self.date_column = date_column

    def replace(
        self, version: int, df: DataFrame, split_by: Sequence[str] = ()
    ) -> None:
        """Write a version partitioned by date and then `split_by`, unless already committed."""
        # Rebalance so small partitions produce one file and large ones are split across tasks.
        self.write(
            version,
            df.hint("rebalance", self.date_column),
            [self.date_column, *split_by],
        )

    def dates_in(self, version: int) -> list[date]:
        """Return the partition dates that a version replaced."""
        return self._dates_below(self.versions()[version])

    def current(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the latest rows for the given dates (default: all), pruning other partitions."""
        latest_dir_by_date = {
            day: version_dir
            for version_dir in self.versions().values()
            for day in self._dates_below(version_dir)
        }
        dates_by_dir = defaultdict(list)
        for day, version_dir in latest_dir_by_date.items():
            if dates is None or day in dates:
                dates_by_dir[version_dir].append(day)
        reader = self.spark.read.schema(self.schema)
        date_col = col(self.date_column)
        dfs = [
            reader.parquet(version_dir).where(date_col.isin(days))
            for version_dir, days in dates_by_dir.items()
        ]
        return reduce(DataFrame.unionByName, dfs) if dfs else self.read([])

    def _dates_below(self, version_dir: str) -> list[date]:
        partition_specs = (
            name.partition("=") for name in storage.children(self.spark, version_dir)
        )
        return [
            date.fromisoformat(day)
            for column, _, day in partition_specs
            if column == self.date_column
        ]
