"""Readers for review files and stopword lists, and writers for tables and reports.

Output is written to a hidden staging directory and then moved into place, so a failed run
publishes nothing. An existing output path raises an error and is never overwritten.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from termlens.functions.text import escape_line_breaks
from termlens.operators.cleaning import parse_stopwords
from termlens.operators.counting import COUNT_TABLE_SCHEMA
from termlens.operators.joins import repartition_small_scan
from termlens.operators.wordlists import WordList, to_word_list
from termlens.sources import storage

log = logging.getLogger(__name__)

Paths = str | Sequence[str]

TABLE_FORMATS = ("parquet", "json")


def scan_reviews(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read JSON Lines files as unparsed lines in `value`, with the source path in `file_name`.

    Paths may be files, directories or glob patterns, and files may be compressed.
    """
    lines = spark.read.text(paths if isinstance(paths, str) else list(paths))
    return repartition_small_scan(
        lines.select("value", col("_metadata.file_path").alias("file_name"))
    )


def scan_stopword_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a stopword file into `value`, using only LF as the line separator."""
    return spark.read.text(path, lineSep="\n")


def read_stopwords(spark: SparkSession, path: str | None) -> WordList:
    """Read one stopword per line, trimmed and lowercased. The result is empty without a path."""
    if not path:
        log.warning("no stopword file was given, so no words are removed")
        return ()
    return to_word_list(parse_stopwords(scan_stopword_lines(spark, path)))


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the paths, sizes and modification times of files without reading their contents."""
    files_df = spark.read.format("binaryFile").load(list(paths))
    file_hash = xxhash64("path", "length", "modificationTime").cast("decimal(38)")
    return str(files_df.agg(F.sum(file_hash)).first()[0])


def write_table(
    df: DataFrame,
    path: str,
    table_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write `df` as Parquet or JSON Lines files, and return the table read back from `path`."""
    if table_format not in TABLE_FORMATS:
        raise ValueError(f"format must be one of {TABLE_FORMATS}, not {table_format!r}")
    spark = df.sparkSession
    with storage.publishing(spark, path) as staging_path:
        df.write.save(staging_path, table_format, partitionBy=list(partition_by))
    return spark.read.load(path, table_format, df.schema).select(*df.columns)


def write_counts(
    counts: DataFrame, path: str, table_format: str = "parquet"
) -> DataFrame:
    """Write a count table, and return it read back from `path`."""
    return write_table(
        counts.select("kind", "term", "category", "n"), path, table_format
    )


def read_counts(
    spark: SparkSession, path: str, table_format: str = "parquet"
) -> DataFrame:
    """Read a count table written by `write_counts`."""
    return spark.read.load(path, table_format, COUNT_TABLE_SCHEMA)


def write_report(report: DataFrame, path: str) -> None:
    """Write a report as a single text file, escaping line breaks and backslashes in terms."""
    spark = report.sparkSession
    sorted_df = report.repartition(1).sortWithinPartitions("line_no")
    writer = sorted_df.select(escape_line_breaks(col("line"))).write
    with storage.publishing(spark, path) as staging_path:
        parts_dir = f"{staging_path}-parts"
        writer.option("maxRecordsPerFile", 0).text(parts_dir, compression="none")
        (part_file,) = (
            name
            for name in storage.children(spark, parts_dir)
            if name.startswith("part-")
        )
        storage.move(spark, f"{parts_dir}/{part_file}", staging_path)
