"""Plans that parse and validate raw review lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termlens.jobs.loading import load_lines
from termlens.operators.records import count_bad_records, check_files, parse_reviews
from termlens.profiles import PROFILES
from termlens.sources.storage import resolve_store_dir
from termlens.sources.tables import Warehouse


def load_review_lines(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Write the parsed reviews and rejected lines, then read both back with each line's status."""
    output_dir = f"{resolve_store_dir(spark, store)}/loaded"
    reviews, rejects = load_lines(Warehouse(spark, tables).lines(), output_dir)
    return reviews.unionByName(rejects, allowMissingColumns=True).select(
        "line_id", "status", "category", "review_text"
    )


def bad_record_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count the lines that each profile accepts, silently skips and rejects as bad records."""
    parsed = parse_reviews(Warehouse(spark, tables).lines())
    return count_bad_records(parsed, list(PROFILES.values()))


def strict_file_check(spark: SparkSession, tables: str) -> DataFrame:
    """Report whether each input file passes strict validation, and its first bad line if not."""
    return check_files(Warehouse(spark, tables).lines())
