"""Jobs that write count tables and select top terms from stored counts."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession

from termlens.corpus import Corpus
from termlens.jobs.inputs import JobResult, tally_files
from termlens.operators.counting import (
    COUNT_TABLE_SCHEMA,
    TermCounts,
    count_table,
    from_count_table,
)
from termlens.operators.records import (
    REVIEW_FIELDS,
    Fields,
    parse_reviews,
    reject_malformed,
)
from termlens.operators.scoring import DEFAULT_K, select_terms
from termlens.profiles import FREQUENCY, STANDARD, Profile
from termlens.sources.files import (
    Paths,
    fingerprint_files,
    read_stopwords,
    scan_reviews,
    write_counts,
    write_table,
)
from termlens.sources.storage import require_absent
from termlens.sources.versions import VersionedTable

log = logging.getLogger(__name__)


def count_documents(
    spark: SparkSession,
    inputs: Paths,
    stopword_path: str | None,
    output_folder: str,
    table_format: str = "parquet",
    profile: Profile = STANDARD,
    fields: Fields = REVIEW_FIELDS,
) -> JobResult:
    """Write review counts per (term, category), per term, per category and overall."""
    require_absent(spark, output_folder)
    doc_counts, bad_records = tally_files(spark, inputs, stopword_path, profile, fields)
    return JobResult(
        write_counts(count_table(doc_counts), output_folder, table_format), bad_records
    )


def count_occurrences(
    spark: SparkSession,
    inputs: Paths,
    stopword_path: str | None,
    output_folder: str,
    table_format: str = "parquet",
    profile: Profile = FREQUENCY,
    fields: Fields = REVIEW_FIELDS,
) -> DataFrame:
    """Write term frequencies per category, including repeats within a review.

    The default profile is strict: any bad line fails the job, and nothing is published.
    """
    docs = reject_malformed(parse_reviews(scan_reviews(spark, inputs), fields), profile)
    corpus = Corpus(docs, read_stopwords(spark, stopword_path), profile)
    return write_table(corpus.frequencies(), output_folder, table_format)


def select_from_counts(
    counts: DataFrame, output_folder: str, k: int = DEFAULT_K
) -> DataFrame:
    """Write the top `k` terms per category, using only a count table."""
    require_absent(counts.sparkSession, output_folder)
    selected = select_terms(TermCounts.of_stored(from_count_table(counts)), k)
    return write_table(selected, output_folder)


def count_then_select(
    spark: SparkSession,
    inputs: Paths,
    stopword_path: str | None,
    work_folder: str,
    output_folder: str,
    k: int = DEFAULT_K,
    profile: Profile = STANDARD,
    fields: Fields = REVIEW_FIELDS,
) -> DataFrame:
    """Count and select terms in two stages, checkpointing the count table in `work_folder`.

    A rerun with the same files and cleaning settings reuses a complete count table without reading
    any reviews. Counts are recomputed if the table is incomplete, or if a file has been added,
    removed or modified.
    """
    require_absent(spark, output_folder)
    paths = [inputs] if isinstance(inputs, str) else sorted(inputs)
    fingerprint = fingerprint_files(
        spark, [*paths, stopword_path] if stopword_path else paths
    )
    cache_key = hashlib.sha256(
        repr((paths, stopword_path, fingerprint, profile, fields)).encode()
    )
    counts_folder = f"{work_folder}/counts-{cache_key.hexdigest()[:16]}"
    stored_counts = VersionedTable(spark, counts_folder, COUNT_TABLE_SCHEMA)
    if stored_counts.latest() is None:
        doc_counts, _ = tally_files(spark, inputs, stopword_path, profile, fields)
        stored_counts.write(0, count_table(doc_counts))
    else:
        log.info("resuming from the count table in %s", counts_folder)
    return select_from_counts(stored_counts.read_latest(), output_folder, k)
