"""Input scanning and the result type shared by file-based jobs."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from termlens.operators.line_counting import (
    bad_line_count,
    filter_review_counts,
    tally_lines,
)
from termlens.operators.materialize import materialize_with_metrics
from termlens.operators.records import Fields
from termlens.profiles import Profile
from termlens.sources.files import Paths, read_stopwords, scan_reviews

log = logging.getLogger(__name__)


class JobResult(NamedTuple):
    """A job's output rows and the number of bad input lines it skipped."""

    rows: DataFrame
    bad_records: int


def tally_files(
    spark: SparkSession,
    inputs: Paths,
    stopword_path: str | None,
    profile: Profile,
    fields: Fields,
) -> JobResult:
    """Scan review files once and return document counts per (category, term) and per category."""
    stopwords = read_stopwords(spark, stopword_path)
    line_counts, metrics = materialize_with_metrics(
        tally_lines(scan_reviews(spark, inputs), stopwords, profile, fields),
        bad=bad_line_count(),
    )
    bad_records = metrics["bad"]
    if bad_records:
        log.warning(
            "skipped %d bad lines under the %s profile", bad_records, profile.name
        )
    return JobResult(filter_review_counts(line_counts), bad_records)
