"""Streaming jobs over raw lines: data quality monitoring, new-term detection and category tagging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode_outer, expr

from termlens.corpus import Corpus
from termlens.operators.joins import repartition_small_scan
from termlens.operators.materialize import (
    materialize_lookup_table,
    materialize,
    materialize_with_size,
)
from termlens.operators.records import parse_reviews, reject_malformed
from termlens.operators.scoring import DEFAULT_K, SELECTION_SCHEMA
from termlens.operators.wordlists import WordList, to_word_list
from termlens.profiles import STATUSES
from termlens.sources.versions import IncrementalTable, VersionedTable
from termlens.stores.counts import ARCHIVE
from termlens.streaming.job import LINE_SCHEMA, StreamJob


def _parse_lines(lines: DataFrame) -> DataFrame:
    return parse_reviews(lines.withColumnRenamed("raw_line", "value"))


class BadRecordMonitor(StreamJob):
    """Counts each day's lines by status. One row per day is small enough for the state store.

    Spark keeps one state store per shuffle partition, so use few partitions on the first run.
    """

    input_schema = LINE_SCHEMA
    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        count_fields = ", ".join(f"n_{status} BIGINT" for status in STATUSES)
        schema = f"arrival_day DATE, {count_fields}, bad_share DOUBLE"
        self.days = VersionedTable(spark, f"{folder}/days", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        status_counts = [
            count_if(col("status") == status).alias(f"n_{status}")
            for status in STATUSES
        ]
        return (
            _parse_lines(stream)
            .groupBy(col("arrived_at").cast("date").alias("arrival_day"))
            .agg(*status_counts, count("*").alias("n_lines"))
            .withColumn("bad_share", expr("n_malformed / n_lines"))
            .drop("n_lines")
        )

    def update(self, batch: DataFrame, version: int) -> None:
        # The state store commits only if the batch is consumed, so materialize it even on replay.
        self.days.write(version, materialize(batch).coalesce(1))

    def result(self) -> DataFrame:
        return self.days.read_latest()


def _aggregate_first_seen(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("term").agg(
        F.min("first_seen").alias("first_seen"), F.sum("n_lines").alias("n_lines")
    )


class NewTermStream(StreamJob):
    """Tracks terms that are not in the archive, with the earliest line containing each."""

    input_schema = LINE_SCHEMA

    def __init__(
        self, spark: SparkSession, folder: str, stopwords: WordList = ()
    ) -> None:
        super().__init__(spark, folder)
        self.stopwords = stopwords
        self.known = VersionedTable(spark, f"{folder}/known_terms", "term STRING")
        first_seen_type = (
            "STRUCT<arrived_at: TIMESTAMP_NTZ, line_id: BIGINT, category: STRING>"
        )
        schema = f"term STRING, first_seen {first_seen_type}, n_lines BIGINT"
        self.new_terms = IncrementalTable(
            spark, f"{folder}/new_terms", schema, _aggregate_first_seen
        )

    def start_from(self, reviews: DataFrame) -> None:
        """Store the archive's vocabulary. No-op if already initialized."""
        archive = Corpus.from_table(
            repartition_small_scan(reviews),
            text="review_text",
            stopwords=self.stopwords,
        )
        self.known.write(ARCHIVE, archive.occurrences().select("term").distinct())

    def update(self, batch: DataFrame, version: int) -> None:
        postings = Corpus(
            reject_malformed(_parse_lines(repartition_small_scan(batch))),
            self.stopwords,
        ).postings()
        first_seen_expr = "struct(arrived_at, line_id, category) AS first_seen"
        occurrences = postings.selectExpr("term", first_seen_expr, "1 AS n_lines")
        term_stats = materialize(_aggregate_first_seen(occurrences))
        # Filter the archive's vocabulary down to the batch's terms to avoid shuffling all of it.
        batch_terms = materialize_lookup_table(term_stats.select("term"))
        known_terms = self.known.read_latest().join(batch_terms, "term", "left_semi")
        self.new_terms.append(
            version, term_stats.join(known_terms, "term", "left_anti")
        )

    def result(self) -> DataFrame:
        return self.new_terms.read().selectExpr(
            "term",
            "first_seen.line_id AS first_line_id",
            "first_seen.category AS first_category",
            "n_lines",
        )


def tag_reviews(corpus: Corpus, selected_terms: DataFrame) -> DataFrame:
    """Tag each `line_id` with the category whose selected terms it matches most.

    Also returns the match counts for that category and for the review's own category.
    """
    terms = materialize_with_size(
        selected_terms.selectExpr("term", "category AS candidate")
    )
    match_counts = (
        corpus.carrying("line_id")
        .matches(to_word_list(terms.rows))
        .repartition("line_id")
        .withColumn("term", explode_outer("tokens"))
        .join(terms.lookup, "term", "left")
        .groupBy("line_id", "category", "candidate")
        .agg(count("candidate").alias("n"))
    )
    return (
        match_counts.groupBy("line_id", "category")
        .agg(
            expr("sum(IF(candidate = category, n, 0))").alias("own_matches"),
            expr("min(struct(-n AS negated, candidate))").alias("best"),
        )
        .selectExpr(
            "line_id",
            "category",
            "own_matches",
            "best.candidate AS best_category",
            "-best.negated AS best_matches",
        )
    )


class TaggingStream(StreamJob):
    """Tags each incoming review using a static, precomputed term selection."""

    input_schema = LINE_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stopwords: WordList = (),
        k: int = DEFAULT_K,
    ) -> None:
        super().__init__(spark, folder)
        self.stopwords = stopwords
        self.k = k
        self.selection = VersionedTable(spark, f"{folder}/selection", SELECTION_SCHEMA)
        schema = """line_id BIGINT, category STRING, own_matches BIGINT, best_category STRING,
            best_matches BIGINT"""
        self.tagged = VersionedTable(spark, f"{folder}/tagged", schema)

    def start_from(self, reviews: DataFrame) -> None:
        """Select terms from the archive and store them. No-op if already initialized."""
        if ARCHIVE not in self.selection:
            archive = Corpus.from_table(
                repartition_small_scan(reviews),
                "category",
                "review_text",
                self.stopwords,
            )
            self.selection.write(ARCHIVE, archive.select_terms(self.k))

    def update(self, batch: DataFrame, version: int) -> None:
        corpus = Corpus(
            reject_malformed(_parse_lines(repartition_small_scan(batch))),
            self.stopwords,
        )
        self.tagged.write(version, tag_reviews(corpus, self.selection.read_latest()))

    def result(self) -> DataFrame:
        return self.tagged.read(self.tagged.versions())
