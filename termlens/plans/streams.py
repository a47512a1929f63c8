"""Plans that backfill the streaming jobs by replaying warehouse rows in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termlens.sources.storage import resolve_store_dir
from termlens.sources.tables import Warehouse
from termlens.streaming.counts import DocumentCountStream, ReportStream
from termlens.streaming.edits import EditStream
from termlens.streaming.lines import BadRecordMonitor, NewTermStream, TaggingStream
from termlens.streaming.trends import BurstStream, MonthlyFrequencyStream


def stream_document_counts(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Update the document count table incrementally as review files arrive."""
    warehouse = Warehouse(spark, tables)
    job = DocumentCountStream(
        spark, resolve_store_dir(spark, store), warehouse.stopwords()
    )
    return job.backfill(warehouse.lines())


def stream_report_refresh(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Refresh the text report whenever review files arrive."""
    warehouse = Warehouse(spark, tables)
    job = ReportStream(spark, resolve_store_dir(spark, store), warehouse.stopwords())
    return job.backfill(warehouse.lines())


def stream_bad_record_monitor(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Count incoming lines by arrival day and status, with the fraction that are malformed."""
    job = BadRecordMonitor(spark, resolve_store_dir(spark, store))
    return job.backfill(Warehouse(spark, tables).table("review_lines"))


def stream_new_terms(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Detect incoming terms that are absent from the archive and record where each first occurs."""
    warehouse = Warehouse(spark, tables)
    job = NewTermStream(spark, resolve_store_dir(spark, store), warehouse.stopwords())
    job.start_from(warehouse.table("reviews"))
    return job.backfill(warehouse.table("review_lines"))


def stream_tag_reviews(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Tag each incoming review with the category that has the most matching selected terms."""
    warehouse = Warehouse(spark, tables)
    job = TaggingStream(spark, resolve_store_dir(spark, store), warehouse.stopwords())
    job.start_from(warehouse.table("reviews"))
    return job.backfill(warehouse.table("review_lines"))


def stream_monthly_term_frequencies(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Count term occurrences per category and event-time month, including all late data."""
    warehouse = Warehouse(spark, tables)
    job = MonthlyFrequencyStream(
        spark, resolve_store_dir(spark, store), warehouse.stopwords()
    )
    return job.backfill(warehouse.table("reviews"))


def stream_term_bursts(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Detect terms with a significant month-over-month increase in document frequency."""
    warehouse = Warehouse(spark, tables)
    job = BurstStream(spark, resolve_store_dir(spark, store), warehouse.stopwords())
    return job.backfill(warehouse.table("reviews"))


def stream_top_terms_under_edits(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Update the selected terms as review edits and deletes arrive out of order."""
    warehouse = Warehouse(spark, tables)
    job = EditStream(spark, resolve_store_dir(spark, store), warehouse.stopwords())
    job.start_from(warehouse.table("reviews"))
    return job.backfill(warehouse.table("review_edits"))
