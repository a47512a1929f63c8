"""Daily snapshots of the term selection and report over the archive, ingested lines and edits.

The archive is counted once. Each day stores only its count deltas, so updating the history does not
reprocess unaffected reviews. The deltas for all pending days are computed in a single pass. Days
are then scored in batches, each starting from the cumulative counts of the previous batch.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from itertools import batched, dropwhile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    lit,
)

from termlens.operators.counting import TermCounts
from termlens.operators.joins import repartition_small_scan
from termlens.operators.line_counting import (
    bad_line_count,
    filter_review_counts,
    tally_lines,
)
from termlens.operators.materialize import (
    materialize_lookup_table,
    materialize,
    materialize_with_metrics,
)
from termlens.operators.report import format_category_lines, format_dictionary_line
from termlens.operators.scoring import (
    DEFAULT_K,
    SELECTION_SCHEMA,
    score_terms,
    top_terms,
)
from termlens.operators.wordlists import WordList
from termlens.sources.local import local_table
from termlens.sources.versions import DatePartitionedTable
from termlens.stores.reviews import CountedReviewStore, normalize_edits, latest_edits

log = logging.getLogger(__name__)

_AS_OF_EXPR = "date(arrived_at) AS as_of"
_SELECTION_COLUMNS = ("as_of", "category", "rank", "term", "chi2", "n_docs")


class ReportHistory:
    """Stores the term selection and text report as of each day on which a line or edit arrived."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stopwords: WordList = (),
        k: int = DEFAULT_K,
    ) -> None:
        self.k = k
        self.base = CountedReviewStore(spark, f"{folder}/base", stopwords)

        def make_table(name: str, schema: str) -> DatePartitionedTable:
            return DatePartitionedTable(spark, f"{folder}/{name}", schema, "as_of")

        # `is_bad` splits the bad-line counts into separate files. It is null in versions that
        # were written without this split.
        self.changes = make_table(
            "changes", "category STRING, term STRING, n BIGINT, is_bad BOOLEAN"
        )
        self.reports = make_table(
            "reports", "section INT, category STRING, line STRING"
        )
        # A day is complete once it appears in this table, where a marker row holds its arrival count.
        self.selections = make_table(
            "selections", f"{SELECTION_SCHEMA}, n_docs LONG, n_arrivals LONG"
        )

    def start_from(self, reviews: DataFrame) -> None:
        """Store and count the archive. No-op if already initialized."""
        self.base.start_from(reviews)

    def catch_up(
        self, lines: DataFrame, edits: DataFrame, days_at_once: int = 31
    ) -> None:
        """Process every day from the earliest one with new arrivals onward.

        `lines` (with a `value` column) and `edits` must contain all records received so far.
        """
        arrival_dates = lines.selectExpr(_AS_OF_EXPR).union(
            edits.selectExpr(_AS_OF_EXPR)
        )
        arrival_counts = dict(arrival_dates.groupBy("as_of").count().collect())
        markers = self.selections.current().where("n_arrivals IS NOT NULL")
        processed_counts = dict(markers.select("as_of", "n_arrivals").collect())
        pending_days = list(
            dropwhile(
                lambda day: processed_counts.get(day) == arrival_counts[day],
                sorted(arrival_counts),
            )
        )
        if not pending_days:
            return
        self._store_changes(lines, edits, pending_days)
        if n_bad := self.bad_lines(pending_days):
            log.warning(
                "skipped %d bad lines from %s to %s",
                n_bad,
                pending_days[0],
                pending_days[-1],
            )

        cumulative_counts = self.base.counts.ledger.uncombined()
        pending_deltas = self.changes.current().where("is_bad IS NOT TRUE")
        for days in batched(pending_days, days_at_once):
            within_cutoff = col("as_of") <= days[-1]
            batch_arrivals = {day: arrival_counts[day] for day in days}
            cumulative_counts = self._publish(
                cumulative_counts, pending_deltas.where(within_cutoff), batch_arrivals
            )
            pending_deltas = pending_deltas.where(~within_cutoff)

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Return the selections for `days` (default: all), each with its corpus size `n_docs`."""
        return (
            self.selections.current(days)
            .where("term IS NOT NULL")
            .select(*_SELECTION_COLUMNS)
        )

    def report(self, day: date) -> DataFrame:
        """Return the lines of a day's text report, in order."""
        return self.reports.current([day]).orderBy("section", "category").select("line")

    def bad_lines(self, days: Sequence[date] | None = None) -> int:
        """Return the number of bad lines that arrived on `days` (default: all)."""
        bad_counts = self.changes.current(days).where("is_bad IS NOT FALSE")
        return bad_counts.agg(bad_line_count()).first()[0]

    def _store_changes(
        self, lines: DataFrame, edits: DataFrame, days: Sequence[date]
    ) -> None:
        """Write the daily count deltas from the lines and edits that arrived on `days`."""
        new_lines = repartition_small_scan(
            lines.selectExpr("value", _AS_OF_EXPR).where(col("as_of").isin(*days))
        )
        line_deltas = tally_lines(new_lines, self.base.stopwords, within=["as_of"])
        # A zero bad-line count ensures each day is overwritten even if its deltas now cancel out.
        placeholders = local_table(
            lines.sparkSession, [(day, 0) for day in days], "as_of DATE, n LONG"
        )
        deltas = (
            line_deltas.unionByName(self._corrections(edits, days))
            .unionByName(placeholders, allowMissingColumns=True)
            .withColumn("is_bad", col("category").isNull())
        )
        self.changes.replace(
            (self.changes.latest() or 0) + 1, deltas, split_by=["is_bad"]
        )

    def _corrections(self, edits: DataFrame, days: Sequence[date]) -> DataFrame:
        """Return the daily count deltas from the edits that arrived on `days`."""
        edits = normalize_edits(edits, _AS_OF_EXPR).where(col("as_of") <= days[-1])
        archive = self.base.reviews.archive
        is_pending = col("as_of") >= days[0]
        edited_ids, metrics = materialize_with_metrics(
            edits.where(is_pending).select("review_id").distinct(),
            ranges=collect_set(archive.id_range()),
        )
        archived = archive.join(edited_ids, "left_semi", metrics["ranges"]).selectExpr(
            "review_id", "struct(category, review_text) AS archived"
        )
        edit_struct = expr(
            "struct(edited_at, edit_id, struct(category, review_text) AS content)"
        )
        review_window = Window.partitionBy("review_id").orderBy("as_of")
        prior_days_window = review_window.rowsBetween(Window.unboundedPreceding, -1)
        effective_edits = (
            latest_edits(
                edits.join(
                    materialize_lookup_table(edited_ids), "review_id", "left_semi"
                ),
                "as_of",
            )
            .withColumn("earlier", F.max(edit_struct).over(prior_days_window))
            .where(
                is_pending & (col("earlier").isNull() | (edit_struct > col("earlier")))
            )
            .join(archived, "review_id", "left")
            .withColumn("replaced", coalesce("earlier.content", "archived"))
        )
        return self.base.correction(materialize(effective_edits), ["as_of"])

    def _publish(
        self,
        base_counts: DataFrame,
        deltas: DataFrame,
        arrival_counts: Mapping[date, int],
    ) -> DataFrame:
        """Write the reports and selections for a batch of days, from base counts and later deltas.

        Returns partial counts that sum to the cumulative counts as of the last day.
        """
        days = lit(list(arrival_counts))
        counts = (
            filter_review_counts(
                base_counts.unionByName(deltas, allowMissingColumns=True)
            )
            .groupBy(greatest("as_of", days[0]).alias("since"), "category", "term")
            .agg(F.sum("n").alias("n"))
        )
        increments = TermCounts.of_tally(counts, within=["since"])
        daily_counts = increments.regroup(
            lambda df: df.withColumn("as_of", explode(days)).where("as_of >= since"),
            within=["as_of"],
        )
        scores = score_terms(
            replace(daily_counts, pairs=daily_counts.pairs.where("a != 0"))
        )
        selected = materialize(
            top_terms(scores, self.k, daily_counts.keys).select(*_SELECTION_COLUMNS)
        )

        markers = local_table(
            counts.sparkSession, arrival_counts.items(), "as_of DATE, n_arrivals LONG"
        )
        selected_with_markers = selected.unionByName(markers, allowMissingColumns=True)
        category_lines = format_category_lines(selected, ["as_of"]).withColumn(
            "section", lit(0)
        )
        dictionary_lines = format_dictionary_line(
            selected_with_markers, within=["as_of"]
        ).withColumn("section", lit(1))
        version = (self.reports.latest() or 0) + 1
        self.reports.replace(
            version,
            category_lines.unionByName(dictionary_lines, allowMissingColumns=True),
        )
        self.selections.replace(version, selected_with_markers)

        last_day_sizes = daily_counts.sizes.where(col("as_of") == max(arrival_counts))
        return increments.pairs.selectExpr("category", "term", "a AS n").unionByName(
            last_day_sizes.selectExpr("category", "n_cat AS n"),
            allowMissingColumns=True,
        )
