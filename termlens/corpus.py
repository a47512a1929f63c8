"""A DataFrame of labelled documents and its text cleaning configuration."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, trunc, year

from termlens.operators.cleaning import (
    deduplicate_tokens,
    drop_incomplete,
    postings,
    tokenize,
)
from termlens.operators.counting import TermCounts, count_documents, term_frequencies
from termlens.operators.scoring import DEFAULT_K, select_terms
from termlens.operators.wordlists import (
    WordList,
    drop_words,
    keep_words,
    remove_stopwords,
)
from termlens.profiles import STANDARD, Profile


@dataclass(frozen=True)
class Corpus:
    """Labelled documents and tokenization settings, used as the input to every analysis.

    Attributes:
        docs: Documents to analyse, with `category`, `text` and any other columns. Duplicate rows
            are counted separately. Analyses that return individual reviews also require
            `review_id`, and treat rows with the same ID as duplicates.
        stopwords: Lowercase words to exclude from the terms.
        profile: Cleaning and tokenization rules.
    """

    docs: DataFrame
    stopwords: WordList = ()
    profile: Profile = STANDARD

    @classmethod
    def from_table(
        cls,
        table: DataFrame,
        label: str = "category",
        text: str = "text",
        stopwords: WordList = (),
        profile: Profile = STANDARD,
    ) -> Corpus:
        """Build a corpus from a table's label and text columns, dropping incomplete rows."""
        docs = table.withColumns(
            {"category": col(label).cast("string"), "text": col(text)}
        )
        return cls(drop_incomplete(docs, profile), stopwords, profile)

    def where(self, condition: Column | str) -> Corpus:
        """Filter the documents by a condition."""
        return replace(self, docs=self.docs.where(condition))

    def keyed_by(self, name: str, key: Column) -> Corpus:
        """Add a grouping key column and drop documents where it is null."""
        return replace(
            self, docs=self.docs.withColumn(name, key).where(col(name).isNotNull())
        )

    def by_month(self) -> Corpus:
        """Add `review_month` (`reviewed_at` truncated to the month) and drop undated documents."""
        return self.keyed_by(
            "review_month", trunc(col("reviewed_at").cast("date"), "month")
        )

    def by_year(self) -> Corpus:
        """Add `review_year` (the year of `reviewed_at`) and drop undated documents."""
        return self.keyed_by("review_year", year("reviewed_at"))

    def carrying(self, *columns: str) -> Corpus:
        """Select only the given columns, plus `category` and `text`."""
        return replace(self, docs=self.docs.select(*columns, "category", "text"))

    def without_copies(self) -> Corpus:
        """Deduplicate on `review_id`, `category` and `text`, counting the rows as `copies`.

        All other columns are dropped.
        """
        # Including the text in the grouping key allows hash aggregation and avoids sorting it.
        grouped = self.docs.groupBy("review_id", "category", "text")
        return replace(self, docs=grouped.agg(count("*").alias("copies")))

    def tokenized(self) -> DataFrame:
        """Return each document's `tokens` in text order, including stopwords."""
        return tokenize(self.docs, self.profile)

    def term_sequences(self) -> DataFrame:
        """Return each document's terms as `tokens`, preserving order and duplicates."""
        return drop_words(self.tokenized(), self.stopwords)

    def term_sets(self) -> DataFrame:
        """Return each document's distinct terms as `tokens`."""
        return drop_words(deduplicate_tokens(self.tokenized()), self.stopwords)

    def matches(self, dictionary: WordList) -> DataFrame:
        """Return the distinct dictionary terms found in each document as `tokens`."""
        return deduplicate_tokens(keep_words(self.tokenized(), dictionary))

    def occurrences(self) -> DataFrame:
        """Return one row per `term` occurrence."""
        return remove_stopwords(postings(self.tokenized()), self.stopwords)

    def postings(self) -> DataFrame:
        """Return one row per document and distinct `term`."""
        return remove_stopwords(
            postings(deduplicate_tokens(self.tokenized())), self.stopwords
        )

    def frequencies(self) -> DataFrame:
        """Return the term frequency `tf` per category and term."""
        return term_frequencies(postings(self.tokenized()), stopwords=self.stopwords)

    def tally(
        self, labels: Sequence[str] = ("category",), weight: str | None = None
    ) -> DataFrame:
        """Count documents per (label, term) and per label; see `termlens.operators.counting`."""
        return count_documents(self.tokenized(), labels, self.stopwords, weight)

    def counts(self, label: str = "category", within: Sequence[str] = ()) -> TermCounts:
        """Scan the text once and materialize its counts for scoring."""
        return TermCounts.written(self.tally([*within, label]), label, within)

    def select_terms(self, k: int = DEFAULT_K) -> DataFrame:
        """Return the `k` most discriminative terms for each category."""
        return select_terms(self.counts(), k)
