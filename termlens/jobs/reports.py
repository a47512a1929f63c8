"""Jobs that publish the most discriminative terms for each category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termlens.corpus import Corpus
from termlens.jobs.inputs import JobResult, tally_files
from termlens.operators.counting import TermCounts
from termlens.operators.records import REVIEW_FIELDS, Fields
from termlens.operators.report import render_report
from termlens.operators.scoring import DEFAULT_K, select_terms
from termlens.operators.wordlists import WordList
from termlens.profiles import STANDARD, Profile
from termlens.sources.files import Paths, write_report, write_table
from termlens.sources.storage import require_absent


def build_chi_square_report(
    corpus: Corpus, k: int = DEFAULT_K, distinct: bool = False
) -> DataFrame:
    """Build the report for a corpus, with columns `line_no`, `section`, `category` and `line`."""
    return render_report(corpus.select_terms(k), distinct)


def write_report_from_files(
    spark: SparkSession,
    inputs: Paths,
    stopword_path: str | None,
    output_path: str,
    k: int = DEFAULT_K,
    profile: Profile = STANDARD,
    fields: Fields = REVIEW_FIELDS,
) -> JobResult:
    """Read JSON Lines files and write the report as a single text file.

    The report lists the top `k` terms per category, followed by all selected terms.
    """
    require_absent(spark, output_path)
    doc_counts, bad_records = tally_files(spark, inputs, stopword_path, profile, fields)
    report = render_report(select_terms(TermCounts.of_stored(doc_counts), k))
    write_report(report, output_path)
    return JobResult(report, bad_records)


def write_report_from_table(
    table: DataFrame,
    label_col: str,
    text_col: str,
    stopwords: WordList,
    output_path: str,
    k: int = DEFAULT_K,
    profile: Profile = STANDARD,
) -> DataFrame:
    """Write the text report for any table, given its label and text columns."""
    require_absent(table.sparkSession, output_path)
    report = build_chi_square_report(
        Corpus.from_table(table, label_col, text_col, stopwords, profile), k
    )
    write_report(report, output_path)
    return report


def write_selection_from_files(
    spark: SparkSession,
    inputs: Paths,
    stopword_path: str | None,
    output_folder: str,
    k: int = DEFAULT_K,
    profile: Profile = STANDARD,
    fields: Fields = REVIEW_FIELDS,
) -> JobResult:
    """Write the top `k` terms per label as a table, which scales to any number of labels."""
    require_absent(spark, output_folder)
    doc_counts, bad_records = tally_files(spark, inputs, stopword_path, profile, fields)
    selected = select_terms(TermCounts.of_stored(doc_counts), k)
    return JobResult(write_table(selected, output_folder), bad_records)
