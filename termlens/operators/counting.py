"""Document frequency and term frequency aggregations.

A *document counts* DataFrame (`doc_counts`) has label columns, `term` and `n`. Rows with a term
count the label's documents containing it; the null-term row counts all of the label's documents,
including those with no terms. Both are computed in a single pass over the text, and counts from
disjoint sets of documents can be merged by summing.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    when,
)

from termlens.limits import BROADCAST_BYTES, TASK_ROWS, WINDOW_LABELS
from termlens.operators.cleaning import deduplicate_tokens
from termlens.operators.materialize import (
    materialize,
    materialize_split,
    materialize_with_metrics,
    estimate_row_bytes,
)
from termlens.operators.wordlists import WordList, remove_stopwords

COUNT_TABLE_SCHEMA = "kind STRING, term STRING, category STRING, n BIGINT"


def aggregate_terms(
    postings: DataFrame, labels: Sequence[str], stopwords: WordList, *agg_exprs: Column
) -> DataFrame:
    """Aggregate postings by label and term, excluding stopwords.

    A stopword DataFrame is anti-joined after aggregation, so frequent words do not skew the join.
    """
    if isinstance(stopwords, DataFrame):
        return remove_stopwords(
            postings.groupBy(*labels, "term").agg(*agg_exprs), stopwords
        )
    return (
        remove_stopwords(postings, stopwords).groupBy(*labels, "term").agg(*agg_exprs)
    )


def explode_document_terms(tokenized_df: DataFrame) -> DataFrame:
    """Explode each document into one row per distinct `term`, plus one row with a null term."""
    terms_with_null = concat("tokens", array(lit(None)))
    return deduplicate_tokens(tokenized_df).withColumn("term", explode(terms_with_null))


def count_documents(
    tokenized_df: DataFrame,
    labels: Sequence[str] = ("category",),
    stopwords: WordList = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute document counts by label and term, optionally weighted by the `weight` column."""
    doc_count = F.sum(weight) if weight else count("*")
    return aggregate_terms(
        explode_document_terms(tokenized_df), labels, stopwords, doc_count.alias("n")
    )


def term_frequencies(
    postings: DataFrame, labels: Sequence[str] = ("category",), stopwords: WordList = ()
) -> DataFrame:
    """Count the occurrences of each term per label, as `tf`."""
    return aggregate_terms(postings, labels, stopwords, count("*").alias("tf"))


def term_category_counts(doc_counts: DataFrame) -> DataFrame:
    """Return the document count per label and term, as `a`."""
    return doc_counts.where("term IS NOT NULL").withColumnRenamed("n", "a")


def category_counts(doc_counts: DataFrame) -> DataFrame:
    """Return the document count per label, as `n_cat`."""
    return doc_counts.where("term IS NULL").drop("term").withColumnRenamed("n", "n_cat")


def term_counts(pair_counts: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Count documents per term, as `n_term`. The sum is exact as each document has one label."""
    return pair_counts.groupBy(*within, "term").agg(F.sum("a").alias("n_term"))


def corpus_size(label_sizes: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the total document count, as `n_docs`."""
    return label_sizes.groupBy(*within).agg(
        coalesce(F.sum("n_cat"), lit(0)).alias("n_docs")
    )


def count_table(doc_counts: DataFrame, count_cols: Sequence[str] = ("n",)) -> DataFrame:
    """Add cross-category totals to per-category document counts, tagging each row with a `kind`.

    The kinds are `term_category`, `term` (null category), `category` (null term) and `total`.
    """
    kind_sql = """CASE WHEN term IS NULL THEN IF(category IS NULL, 'total', 'category')
                   ELSE IF(category IS NULL, 'term', 'term_category') END"""
    return (
        doc_counts.groupingSets([["term", "category"], ["term"]], "term", "category")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .select(expr(kind_sql).alias("kind"), "term", "category", *count_cols)
    )


def from_count_table(counts_df: DataFrame) -> DataFrame:
    """Extract the per-category document counts from a count table."""
    return counts_df.where("kind IN ('term_category', 'category')").select(
        "category", "term", "n"
    )


def _size_metrics(doc_counts: DataFrame) -> dict[str, Column]:
    is_label_total = col("term").isNull()
    return {
        "labels": count_if(is_label_total),
        "label_bytes": F.sum(when(is_label_total, estimate_row_bytes(doc_counts))),
        "documents": F.sum(when(is_label_total, col("n"))),
    }


@dataclass(frozen=True)
class TermCounts:
    """Precomputed document counts and their size statistics, reusable across scoring runs.

    Attributes:
        pairs: Counts per label and term, with the key columns, `term` and `a`.
        sizes: Counts per label, with the key columns and `n_cat`.
        label: The name of the class label column.
        within: Grouping columns that split the documents into separate corpora, such as a year.
        n_docs: The sum of `n_cat`.
        has_few_labels: Whether `sizes` can be broadcast and a term's rows fit in one window
            partition.
    """

    pairs: DataFrame
    sizes: DataFrame
    label: str
    within: tuple[str, ...]
    n_docs: int
    has_few_labels: bool

    @property
    def keys(self) -> list[str]:
        """The key columns that identify a label within a corpus."""
        return [*self.within, self.label]

    @classmethod
    def written(
        cls,
        doc_counts: DataFrame,
        label_col: str = "category",
        within: Sequence[str] = (),
    ) -> TermCounts:
        """Write document counts to a table with separate partitions for label sizes and pairs."""
        is_label_total = col("term").isNull()
        sizes, pairs, metrics = materialize_split(
            doc_counts, is_label_total, **_size_metrics(doc_counts)
        )
        return cls._of_measured(sizes, pairs, metrics, label_col, within)

    @classmethod
    def of_tally(
        cls,
        doc_counts: DataFrame,
        label_col: str = "category",
        within: Sequence[str] = (),
    ) -> TermCounts:
        """Write document counts to a checkpoint, which Spark can clean up while a stream runs."""
        checkpointed_df, metrics = materialize_with_metrics(
            doc_counts, **_size_metrics(doc_counts)
        )
        return cls._of_measured(
            checkpointed_df, checkpointed_df, metrics, label_col, within
        )

    @classmethod
    def of_stored(cls, doc_counts: DataFrame) -> TermCounts:
        """Build from already stored per-category counts, computing only their size metrics."""
        metric_exprs = [
            metric.alias(name) for name, metric in _size_metrics(doc_counts).items()
        ]
        return cls._of_measured(
            doc_counts,
            doc_counts,
            doc_counts.agg(*metric_exprs).first().asDict(),
            "category",
            (),
        )

    @classmethod
    def _of_measured(
        cls,
        sizes_source: DataFrame,
        pairs_source: DataFrame,
        metrics: Mapping[str, int],
        label_col: str,
        within: Sequence[str],
    ) -> TermCounts:
        spark = sizes_source.sparkSession
        fits_window = metrics["labels"] <= WINDOW_LABELS.of(spark)
        fits_broadcast = (metrics["label_bytes"] or 0) <= BROADCAST_BYTES.of(spark)
        return cls(
            pairs=term_category_counts(pairs_source),
            sizes=category_counts(sizes_source),
            label=label_col,
            within=tuple(within),
            n_docs=metrics["documents"] or 0,
            has_few_labels=fits_window and fits_broadcast,
        )

    @classmethod
    def of_frequencies(cls, frequencies: DataFrame) -> TermCounts:
        """Materialize per-category term frequencies, counting occurrences instead of documents."""
        pairs = materialize(frequencies.withColumnRenamed("tf", "a"))
        return cls.of_parts(
            pairs, pairs.withColumnRenamed("a", "n_cat"), "category", ()
        )

    def regroup(
        self,
        relabel: Callable[[DataFrame], DataFrame],
        label_col: str = "category",
        within: Sequence[str] = (),
    ) -> TermCounts:
        """Re-aggregate the counts by new keys without rescanning the text.

        `relabel` derives the new key columns from the old ones. It may drop or duplicate rows.
        """
        pairs, spark = self.pairs, self.pairs.sparkSession
        if self.has_few_labels:
            # One shuffle by term serves both this aggregation and the term totals. `relabel`
            # duplicates rows after the shuffle, where AQE cannot see them, so count them up front
            # to choose the number of partitions.
            n_partitions = relabel(pairs).count() // max(TASK_ROWS.of(spark), 1) + 1
            pairs = pairs.repartition(
                max(n_partitions, spark.sparkContext.defaultParallelism), "term"
            )
        pairs = (
            relabel(pairs)
            .groupBy(*within, label_col, "term")
            .agg(F.sum("a").alias("a"))
        )
        return self.of_parts(pairs, relabel(self.sizes), label_col, within)

    @classmethod
    def of_parts(
        cls,
        pairs: DataFrame,
        partial_sizes: DataFrame,
        label_col: str,
        within: Sequence[str],
    ) -> TermCounts:
        """Sum `partial_sizes` into materialized label sizes, leaving `pairs` lazy."""
        sizes = partial_sizes.groupBy(*within, label_col).agg(
            lit(None).cast("string").alias("term"), F.sum("n_cat").alias("n")
        )
        return replace(cls.of_tally(sizes, label_col, within), pairs=pairs)
