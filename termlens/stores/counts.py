"""Persistent count table that is updated incrementally."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from termlens.corpus import Corpus
from termlens.operators.counting import TermCounts, count_table, term_category_counts
from termlens.operators.line_counting import (
    bad_line_count,
    filter_review_counts,
    tally_lines,
)
from termlens.operators.materialize import materialize, materialize_with_size
from termlens.operators.scoring import DEFAULT_K, select_terms
from termlens.operators.wordlists import WordList
from termlens.profiles import STANDARD, Profile
from termlens.sources.replay import assign_delivery_number
from termlens.sources.versions import IncrementalTable, VersionedTable

log = logging.getLogger(__name__)

# Version reserved for the initial archive load. Later increments are numbered from 1.
ARCHIVE = 0


def _sum_counts(tallies: DataFrame) -> DataFrame:
    return (
        tallies.groupBy("category", "term").agg(F.sum("n").alias("n")).where("n != 0")
    )


def _merge_counts(counts: TermCounts, delta: DataFrame) -> TermCounts:
    """Add a delta to existing counts.

    Category sizes are aggregated separately, so reading them does not scan the term rows.
    """
    pairs = counts.pairs.withColumnRenamed("a", "n").unionByName(
        delta.where("term IS NOT NULL")
    )
    sizes = delta.where("term IS NULL").unionByName(
        counts.sizes.withColumnRenamed("n_cat", "n"), allowMissingColumns=True
    )
    materialized_pairs = materialize(term_category_counts(_sum_counts(pairs)))
    return replace(TermCounts.of_tally(_sum_counts(sizes)), pairs=materialized_pairs)


class CountStore:
    """Stores corpus counts as a log of deltas. Counts that sum to 0 are dropped."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.ledger = IncrementalTable(
            spark, folder, "category STRING, term STRING, n BIGINT", _sum_counts
        )
        self._files = VersionedTable(spark, f"{folder}/files", "file_name STRING")
        self._running: TermCounts | None = None
        self._running_versions: set[int] = set()

    def start_from(self, archive: Corpus) -> None:
        """Initialize the counts from the archive. No-op if already initialized."""
        if ARCHIVE not in self.ledger.increments:
            self.ledger.append(ARCHIVE, archive.tally())

    def merge_files(
        self, lines: DataFrame, stopwords: WordList = (), profile: Profile = STANDARD
    ) -> None:
        """Count the lines (`file_name`, `value`) of files that have not been merged yet.

        File names are written first, but are only treated as merged once the increment with the
        same version is committed. An interrupted merge therefore has no effect and can be retried.
        """
        file_versions = self._files.versions()
        count_versions = self.ledger.increments.versions()
        merged_files = self._files.read(
            version for version in file_versions if version in count_versions
        )
        new_files = materialize_with_size(
            lines.select("file_name")
            .distinct()
            .join(merged_files, "file_name", "left_anti")
        )
        if not new_files.n_rows:
            log.info("all files have been merged before")
            return
        version = max([ARCHIVE, *file_versions, *count_versions]) + 1
        self._files.write(version, new_files.rows)
        new_lines = lines.join(new_files.lookup, "file_name", "left_semi")
        self.ledger.append(version, tally_lines(new_lines, stopwords, profile))

    def merge_backlog(
        self, lines: DataFrame, stopwords: WordList = (), num_batches: int = 2
    ) -> None:
        """Merge a backlog of files in batches by `arrived_at`, so a failure loses only one batch."""
        files = materialize_with_size(
            lines.groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at"))
        )
        batch_id_col = assign_delivery_number(files.rows, num_batches)
        for batch_id in range(num_batches):
            batch_files = files.lookup.where(batch_id_col == batch_id)
            self.merge_files(
                lines.join(batch_files, "file_name", "left_semi"), stopwords
            )

    def count_table(self) -> DataFrame:
        """Return the current count table, covering all four kinds of count."""
        return count_table(filter_review_counts(self.ledger.uncombined())).where(
            "n != 0"
        )

    def compare_with(self, version: int) -> DataFrame:
        """Return the counts that are nonzero now (`n`) or as of `version` (`n_before`)."""
        previous = self.ledger.uncombined(version).selectExpr("*", "n AS n_before")
        current = self.ledger.uncombined().selectExpr("*", "0L AS n_before")
        combined = filter_review_counts(
            previous.withColumn("n", lit(0)).unionByName(current)
        )
        return count_table(combined, ["n_before", "n"]).where("n_before != 0 OR n != 0")

    def term_counts(self, as_of: int | None = None) -> TermCounts:
        """Return the counts for scoring as of a version, by default the latest."""
        return TermCounts.of_tally(filter_review_counts(self.ledger.read(as_of)))

    def running_counts(self) -> TermCounts:
        """Return the current counts, cached for jobs that score them repeatedly.

        Only the first call reads the whole table. Later calls apply just the new increments.
        """
        versions = set(self.ledger.increments.versions())
        if self._running is None:
            self._running = self.term_counts(max(versions, default=ARCHIVE - 1))
        elif new_versions := sorted(versions - self._running_versions):
            delta = filter_review_counts(self.ledger.increments.read(new_versions))
            self._running = _merge_counts(self._running, delta)
        self._running_versions = versions
        return self._running

    def selection_shift(self, version: int, k: int = DEFAULT_K) -> DataFrame:
        """Return the terms whose rank in a category's top `k` has changed since `version`.

        `rank_before` is null for terms that entered the top `k`, and `rank` for those that left.
        """
        previous, current = (
            select_terms(self.term_counts(as_of), k) for as_of in (version, None)
        )
        return (
            previous.selectExpr("category", "term", "rank AS rank_before")
            .join(current.drop("chi2"), ["category", "term"], "full")
            .where("rank IS DISTINCT FROM rank_before")
        )

    def bad_lines(self) -> int:
        """Return the total number of bad lines across all merged files."""
        return self.ledger.uncombined().agg(bad_line_count()).first()[0]
