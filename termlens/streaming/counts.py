"""Streaming jobs that update the count table and the report from JSON Lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termlens.operators.joins import repartition_small_scan
from termlens.operators.line_counting import tally_lines
from termlens.operators.report import REPORT_SCHEMA, render_report
from termlens.operators.scoring import DEFAULT_K, select_terms
from termlens.operators.wordlists import WordList
from termlens.sources import storage
from termlens.sources.files import write_report
from termlens.sources.versions import VersionedTable
from termlens.stores.counts import CountStore
from termlens.streaming.job import StreamJob


class DocumentCountStream(StreamJob):
    """Keeps the count table up to date. `counts.bad_lines()` is the running total of bad lines."""

    input_format = "text"
    input_schema = "value STRING"

    def __init__(
        self, spark: SparkSession, folder: str, stopwords: WordList = ()
    ) -> None:
        super().__init__(spark, folder)
        self.stopwords = stopwords
        self.counts = CountStore(spark, f"{folder}/counts")

    def update(self, batch: DataFrame, version: int) -> None:
        self.counts.ledger.append(
            version, tally_lines(repartition_small_scan(batch), self.stopwords)
        )

    def result(self) -> DataFrame:
        return self.counts.count_table()


class ReportStream(DocumentCountStream):
    """Publishes a cumulative report from the stored counts after each micro-batch.

    Each report is written atomically to `reports/report-<batch>.txt`. The file with the highest
    batch number is the current report.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stopwords: WordList = (),
        k: int = DEFAULT_K,
    ) -> None:
        super().__init__(spark, folder, stopwords)
        self.k = k
        self.report_rows = VersionedTable(spark, f"{folder}/report_rows", REPORT_SCHEMA)

    def update(self, batch: DataFrame, version: int) -> None:
        super().update(batch, version)
        if version not in self.report_rows:
            self.report_rows.write(version, self._render())
        path = f"{self.folder}/reports/report-{version:08d}.txt"
        if not storage.exists(self.spark, path):
            write_report(self.report_rows.read([version]), path)

    def result(self) -> DataFrame:
        return (
            self.report_rows.read_latest()
            if self.report_rows.versions()
            else self._render()
        )

    def _render(self) -> DataFrame:
        return render_report(select_terms(self.counts.term_counts(), self.k))
