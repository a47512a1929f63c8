"""Streaming job that updates the term selection from review upserts and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termlens.operators.scoring import DEFAULT_K, SELECTION_SCHEMA, select_terms
from termlens.operators.wordlists import WordList
from termlens.sources.versions import VersionedTable
from termlens.stores.reviews import CountedReviewStore
from termlens.streaming.job import EDIT_SCHEMA, StreamJob


class EditStream(StreamJob):
    """Applies each micro-batch of edits to the stored counts and republishes the term selection.

    Edits may arrive out of order: an older edit never overrides a newer upsert or delete.
    """

    input_schema = EDIT_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stopwords: WordList = (),
        k: int = DEFAULT_K,
    ) -> None:
        super().__init__(spark, folder)
        self.k = k
        self.store = CountedReviewStore(spark, folder, stopwords)
        self.selections = VersionedTable(
            spark, f"{folder}/selections", SELECTION_SCHEMA
        )

    def start_from(self, reviews: DataFrame) -> None:
        """Store and count the archive that the edits apply to. No-op if already initialized."""
        self.store.start_from(reviews)

    def update(self, batch: DataFrame, version: int) -> None:
        if version not in self.selections:
            self.store.merge(batch)
            self.selections.write(version, self._select())

    def result(self) -> DataFrame:
        return (
            self.selections.read_latest()
            if self.selections.versions()
            else self._select()
        )

    def _select(self) -> DataFrame:
        return select_terms(self.store.counts.running_counts(), self.k)
