"""Merge-on-read review store with upserts, deletes and incrementally maintained counts.

The archive is written once. Each applied edit is appended to a change log with the values it
replaces, and readers apply the log on top of the archive. A merge therefore rewrites no data, and
counts are updated by reprocessing only the texts in the log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    desc_nulls_last,
    lit,
    struct,
)

from termlens.corpus import Corpus
from termlens.operators.joins import repartition_small_scan
from termlens.operators.materialize import (
    materialize_lookup_table,
    materialize_with_metrics,
)
from termlens.operators.ranking import top_k
from termlens.operators.wordlists import WordList
from termlens.profiles import STANDARD, Profile
from termlens.sources.versions import IncrementalTable
from termlens.stores.archive import REVIEW_SCHEMA, Archive
from termlens.stores.counts import ARCHIVE, CountStore

_CHANGE_SCHEMA = f"""{REVIEW_SCHEMA}, edited_at TIMESTAMP_NTZ, edit_id BIGINT, is_deleted BOOLEAN,
    id_range INT, is_archived BOOLEAN, replaced STRUCT<category: STRING, review_text: STRING>"""
# Each change retracts the replaced review from the counts (-1) and adds the new one (+1).
_RETRACT_AND_ADD_EXPR = """stack(2, replaced.category, replaced.review_text, -1, category, review_text, 1)
    AS (category, review_text, sign)"""


def normalize_edits(edits: DataFrame, *extra_exprs: str) -> DataFrame:
    """Return the upserts and deletes with their resulting values, which are null for deletes."""
    return edits.where("edit_kind IN ('upsert', 'delete')").selectExpr(
        "bigint(review_id) AS review_id",
        "IF(edit_kind = 'upsert', category, NULL) AS category",
        "IF(edit_kind = 'upsert', review_text, NULL) AS review_text",
        "CAST(edited_at AS TIMESTAMP_NTZ) AS edited_at",
        "edit_id",
        "edit_kind = 'delete' AS is_deleted",
        *extra_exprs,
    )


def latest_edits(edits: DataFrame, *within: str) -> DataFrame:
    """Return the latest edit for each review. A null `edited_at` is treated as the oldest."""
    order = [desc_nulls_last("edited_at"), desc("edit_id")]
    return top_k(edits, ["review_id", *within], order, 1).drop("rank")


class ReviewStore:
    """Maintains one row per review by applying each review's latest edit to the archive."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.archive = Archive(spark, f"{folder}/archive")
        self.changes = IncrementalTable(
            spark, f"{folder}/changes", _CHANGE_SCHEMA, latest_edits
        )

    def start_from(self, reviews: DataFrame) -> None:
        """Deduplicate and store the archive. No-op if already initialized."""
        self.archive.start_from(reviews)

    def merge(self, edits: DataFrame) -> dict[int, DataFrame]:
        """Apply the edits whose `edit_kind` is `upsert` or `delete`.

        An edit is applied only if it is newer than the review's last one, by `edited_at` and then
        `edit_id`, so merging is idempotent and independent of arrival order. Returns the logged
        changes, if any, keyed by version.
        """
        incoming_edits, edit_metrics = materialize_with_metrics(
            latest_edits(normalize_edits(edits)).withColumn(
                "id_range", self.archive.id_range()
            ),
            ranges=collect_set("id_range"),
        )
        # Filter both stored tables down to the edited reviews before any shuffle.
        content = struct("category", "review_text")
        sequence_key = struct("edited_at", "edit_id")
        archived = self.archive.join(
            incoming_edits, "left_semi", edit_metrics["ranges"]
        )
        archived_content = archived.select("review_id", content.alias("archived"))
        changes_in_range = self.changes.uncombined().where(
            col("id_range").isin(edit_metrics["ranges"])
        )
        edited_ids = materialize_lookup_table(incoming_edits.select("review_id"))
        logged_edits = latest_edits(
            changes_in_range.join(edited_ids, "review_id", "left_semi")
        )
        last_change = logged_edits.select(
            "review_id", content.alias("logged"), sequence_key.alias("last_stamp")
        )
        changes, change_metrics = materialize_with_metrics(
            incoming_edits.join(archived_content, "review_id", "left")
            .join(last_change, "review_id", "left")
            .where(col("last_stamp").isNull() | (sequence_key > col("last_stamp")))
            .selectExpr(
                *incoming_edits.columns,
                "archived IS NOT NULL AS is_archived",
                "coalesce(logged, archived) AS replaced",
            ),
            n=count("*"),
        )
        if not change_metrics["n"]:
            return {}
        version = (self.changes.increments.latest() or ARCHIVE) + 1
        self.changes.append(version, changes)
        return {version: changes}

    def read(self) -> DataFrame:
        """Return the current reviews with their `origin`: `kept`, `updated` or `inserted`."""
        edited_ids = self.changes.uncombined().select("review_id").distinct()
        unchanged = self.archive.join(edited_ids, "left_anti")
        upserted = (
            self.changes.read()
            .where("NOT is_deleted")
            .selectExpr(
                *unchanged.columns, "IF(is_archived, 'updated', 'inserted') AS origin"
            )
        )
        return unchanged.withColumn("origin", lit("kept")).unionByName(upserted)


class CountedReviewStore:
    """Keeps a review store and its count table in sync. Each review is counted once."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stopwords: WordList,
        profile: Profile = STANDARD,
    ) -> None:
        self.reviews = ReviewStore(spark, f"{folder}/reviews")
        self.counts = CountStore(spark, f"{folder}/counts")
        self.stopwords = stopwords
        self.profile = profile

    def start_from(self, reviews: DataFrame) -> None:
        """Store and count the archive. No-op if already initialized."""
        self.reviews.start_from(reviews)
        self.counts.start_from(self._corpus(self.reviews.archive.read()))

    def merge(self, edits: DataFrame) -> None:
        """Apply edits, then update the counts for every logged change not yet counted.

        This also recovers from an earlier merge that was interrupted between the two steps.
        """
        new_changes = self.reviews.merge(edits)
        change_log = self.reviews.changes.increments
        count_versions = self.counts.ledger.increments.versions()
        for version in change_log.versions():
            if version not in count_versions:
                changes = (
                    new_changes[version]
                    if version in new_changes
                    else change_log.read([version])
                )
                self.counts.ledger.append(version, self.correction(changes))

    def correction(self, changes: DataFrame, within: Sequence[str] = ()) -> DataFrame:
        """Return the count deltas for `changes`, whose `replaced` column holds the prior review."""
        signed_reviews = changes.selectExpr(*within, _RETRACT_AND_ADD_EXPR)
        return (
            self._corpus(signed_reviews)
            .tally([*within, "category"], weight="sign")
            .where("n != 0")
        )

    def _corpus(self, reviews: DataFrame) -> Corpus:
        return Corpus.from_table(
            repartition_small_scan(reviews),
            "category",
            "review_text",
            self.stopwords,
            self.profile,
        )
