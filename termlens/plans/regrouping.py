"""Plans for term selection by department, over time and across cross-validation folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termlens.analysis import regrouping
from termlens.operators.counting import TermCounts
from termlens.sources.files import write_table
from termlens.sources.storage import resolve_store_dir
from termlens.sources.tables import Warehouse


def top_terms_by_department(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Select the top 75 terms per department by rolling up the stored category counts."""
    warehouse = Warehouse(spark, tables)
    stored_counts = write_table(
        warehouse.reviews().tally(), f"{resolve_store_dir(spark, store)}/counts"
    )
    departments = warehouse.table("category_departments")
    return regrouping.select_by_department(
        TermCounts.of_stored(stored_counts), departments
    )


def yearly_top_term_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Select the top terms per year, with each term's rank in the previous year."""
    return regrouping.compute_yearly_drift(Warehouse(spark, tables).reviews())


def rolling_top_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Select the top terms for each month over a rolling 12-month window."""
    return regrouping.select_rolling(Warehouse(spark, tables).reviews())


def selection_stability(spark: SparkSession, tables: str) -> DataFrame:
    """Count how often each selected term is reselected when one of five folds is held out."""
    return regrouping.compute_selection_stability(Warehouse(spark, tables).reviews())
