"""Incremental updates of stored tables from new files, edits and late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termlens.operators.joins import repartition_small_scan
from termlens.sources.storage import resolve_store_dir
from termlens.sources.tables import Warehouse
from termlens.stores.counts import ARCHIVE, CountStore
from termlens.stores.history import ReportHistory
from termlens.stores.monthly import MonthlyCounts
from termlens.stores.reviews import CountedReviewStore, ReviewStore


def _build_updated_count_store(
    spark: SparkSession, tables: str, store: str | None
) -> CountStore:
    warehouse = Warehouse(spark, tables)
    archive = warehouse.reviews()
    count_store = CountStore(spark, resolve_store_dir(spark, store))
    count_store.start_from(archive)
    count_store.merge_backlog(
        repartition_small_scan(warehouse.lines()), archive.stopwords
    )
    return count_store


def merge_new_lines_into_counts(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Merge new files into the archive's count table and return the counts before and after."""
    return _build_updated_count_store(spark, tables, store).compare_with(ARCHIVE)


def selection_shift_from_new_lines(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Return the top terms added, dropped or re-ranked per category after merging new files."""
    return _build_updated_count_store(spark, tables, store).selection_shift(ARCHIVE)


def apply_review_edits(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Apply review upserts and deletes to the stored archive and return the result."""
    warehouse = Warehouse(spark, tables)
    review_store = ReviewStore(spark, resolve_store_dir(spark, store))
    review_store.start_from(warehouse.table("reviews"))
    review_store.merge(warehouse.table("review_edits"))
    return review_store.read()


def update_counts_from_edits(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Update stored counts by tokenizing only the edited reviews, and return the changed rows."""
    warehouse = Warehouse(spark, tables)
    review_store = CountedReviewStore(
        spark, resolve_store_dir(spark, store), warehouse.stopwords()
    )
    review_store.start_from(warehouse.table("reviews"))
    review_store.merge(warehouse.table("review_edits"))
    changed_df = review_store.counts.compare_with(ARCHIVE).where("n != n_before")
    return changed_df.withColumnRenamed("n", "n_after")


def refresh_monthly_counts(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Return the monthly counts rewritten by the latest month's arrivals, including late data."""
    warehouse = Warehouse(spark, tables)
    monthly_counts = MonthlyCounts(spark, resolve_store_dir(spark, store))
    return monthly_counts.written_by(
        monthly_counts.catch_up(warehouse.reviews(), warehouse.table("reviews"))
    )


def daily_report_history(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Return daily top terms for the archive plus the lines and edits received as of each day."""
    warehouse = Warehouse(spark, tables)
    history = ReportHistory(
        spark, resolve_store_dir(spark, store), warehouse.stopwords()
    )
    history.start_from(warehouse.table("reviews"))
    history.catch_up(warehouse.lines(), warehouse.table("review_edits"))
    return history.read()
