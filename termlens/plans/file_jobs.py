"""Plans that run the file-based jobs on a warehouse by exporting its raw lines to text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termlens.jobs.counts import count_documents, count_occurrences, count_then_select
from termlens.jobs.loading import quarantine_bad_lines
from termlens.jobs.reports import (
    write_report_from_files,
    write_report_from_table,
    write_selection_from_files,
)
from termlens.operators.joins import repartition_small_scan
from termlens.operators.records import Fields
from termlens.profiles import REPORT
from termlens.sources.storage import resolve_store_dir
from termlens.sources.tables import DOCUMENT_STOPWORDS, Warehouse


def _export_inputs(spark: SparkSession, tables: str, store: str) -> tuple[str, str]:
    """Export the review lines and stopword list as text files and return their paths."""
    warehouse = Warehouse(spark, tables)
    return warehouse.export("review_lines", store), warehouse.export(
        "stopword_lines", store
    )


def chi_square_report_job(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Write the text report: the top 75 terms per category, then a line of all selected terms."""
    store = resolve_store_dir(spark, store)
    input_path, stopwords_path = _export_inputs(spark, tables, store)
    return write_report_from_files(
        spark, input_path, stopwords_path, f"{store}/report.txt"
    ).rows


def report_profile_job(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Write the report with the `REPORT` profile, which keeps empty reviews and single letters."""
    store = resolve_store_dir(spark, store)
    input_path, stopwords_path = _export_inputs(spark, tables, store)
    return write_report_from_files(
        spark, input_path, stopwords_path, f"{store}/report.txt", profile=REPORT
    ).rows


def document_count_job(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Write and return the document count table for the review lines."""
    store = resolve_store_dir(spark, store)
    input_path, stopwords_path = _export_inputs(spark, tables, store)
    return count_documents(spark, input_path, stopwords_path, f"{store}/counts").rows


def term_frequency_job(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Quarantine bad lines, then count occurrences per category and term in strict mode."""
    warehouse = Warehouse(spark, tables)
    store = resolve_store_dir(spark, store)
    clean_path = quarantine_bad_lines(warehouse.lines(), f"{store}/lines")
    stopwords_path = warehouse.export("stopword_lines", store)
    return count_occurrences(spark, clean_path, stopwords_path, f"{store}/frequencies")


def resume_scoring_from_counts(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Select terms from the review lines in two stages, persisting the intermediate counts."""
    store = resolve_store_dir(spark, store)
    input_path, stopwords_path = _export_inputs(spark, tables, store)
    return count_then_select(
        spark, input_path, stopwords_path, store, f"{store}/selection"
    )


def top_terms_from_chosen_fields(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Select the top terms per star rating from the `summary` field of the review lines."""
    store = resolve_store_dir(spark, store)
    input_path, stopwords_path = _export_inputs(spark, tables, store)
    fields = Fields(label="rating", text="summary")
    return write_selection_from_files(
        spark, input_path, stopwords_path, f"{store}/selection", fields=fields
    ).rows


def labelled_table_report(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Write the text report for the `documents` table, using `source` as the label."""
    documents = repartition_small_scan(Warehouse(spark, tables).table("documents"))
    output_path = f"{resolve_store_dir(spark, store)}/report.txt"
    return write_report_from_table(
        documents, "source", "text", DOCUMENT_STOPWORDS, output_path
    )
