"""Counts partitioned by review month and updated for late-arriving reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit

from termlens.corpus import Corpus
from termlens.operators.materialize import materialize_with_metrics
from termlens.sources.versions import DatePartitionedTable

_SCHEMA = "category STRING, term STRING, n BIGINT, n_new BIGINT"
_ARRIVAL_MONTH = "year(arrived_at) * 100 + month(arrived_at)"
# Versions are encoded as load_id * _REVISION_MULTIPLIER + revision.
_REVISION_MULTIPLIER = 10**13


class MonthlyCounts:
    """Stores counts by `review_month` and category. A load overwrites only the affected months.

    `n_new` is the amount that a month's most recent load added to `n`.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = DatePartitionedTable(spark, folder, _SCHEMA, "review_month")

    def load(self, load_id: int, new_reviews: Corpus, revision: int = 0) -> None:
        """Add newly arrived reviews. Load IDs must increase; repeating a load is a no-op.

        The latest load can be resubmitted with additional reviews under a higher `revision`.
        """
        version = load_id * _REVISION_MULTIPLIER + revision
        latest_version = self.table.latest()
        if version in self.table:
            return
        if version < (latest_version or 0):
            raise ValueError(
                f"load {load_id, revision} comes after {divmod(latest_version, _REVISION_MULTIPLIER)}"
            )
        monthly_counts = new_reviews.by_month().tally(["review_month", "category"])
        monthly_counts = monthly_counts.withColumn("n_new", col("n"))
        if latest_version is not None:
            superseded_versions = (
                [latest_version]
                if latest_version // _REVISION_MULTIPLIER == load_id
                else []
            )
            monthly_counts = self._on_top_of_stored(
                monthly_counts, self.table.read(superseded_versions)
            )
        self.table.replace(version, monthly_counts)

    def catch_up(self, corpus: Corpus, arrivals: DataFrame) -> int:
        """Load the reviews in `corpus` that are not stored yet, and return the latest load ID.

        `arrivals` holds the `arrived_at` of every row received. The load ID is the arrival month
        and the revision is its row count, so a partially loaded month is completed on a later run.
        """
        rows_per_month = dict(arrivals.groupBy(expr(_ARRIVAL_MONTH)).count().collect())
        month_col = expr(_ARRIVAL_MONTH)
        latest_month = max(rows_per_month, default=0)
        last_loaded_month = (self.table.latest() or 0) // _REVISION_MULTIPLIER
        if last_loaded_month in rows_per_month:
            self.load(
                last_loaded_month,
                corpus.where(month_col == last_loaded_month),
                rows_per_month[last_loaded_month],
            )
        if any(
            last_loaded_month < arrival_month < latest_month
            for arrival_month in rows_per_month
        ):
            backlog = corpus.where(
                month_col.between(last_loaded_month + 1, latest_month - 1)
            )
            self.load(
                latest_month - 1, backlog, rows_per_month.get(latest_month - 1, 0)
            )
        self.load(
            latest_month,
            corpus.where(month_col == latest_month),
            rows_per_month.get(latest_month, 0),
        )
        return latest_month

    def read(self) -> DataFrame:
        """Return the current counts for all months."""
        return self.table.current()

    def written_by(self, load_id: int) -> DataFrame:
        """Return the term counts for the months that a load wrote, as of its latest revision."""
        load_versions = [
            version
            for version in self.table.versions()
            if version // _REVISION_MULTIPLIER == load_id
        ]
        return (
            self.table.read(load_versions[-1:])
            .where("term IS NOT NULL")
            .select("review_month", "category", "term", "n", "n_new")
        )

    def _on_top_of_stored(
        self, new_counts: DataFrame, superseded_counts: DataFrame
    ) -> DataFrame:
        delta, metrics = materialize_with_metrics(
            new_counts, months=collect_set("review_month")
        )
        existing_counts = self.table.current(metrics["months"])
        return (
            existing_counts.unionByName(
                superseded_counts.withColumn("n", -col("n_new"))
            )
            .withColumn("n_new", lit(0))
            .unionByName(delta)
            .groupBy("review_month", "category", "term")
            .agg(F.sum("n").alias("n"), F.sum("n_new").alias("n_new"))
        )
