"""A linear classifier stored as a sparse weight table and scored as dense matrices or in tiles."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, lit, nullif

from termlens.corpus import Corpus
from termlens.models.weight_matrices import (
    INTERCEPT,
    can_broadcast_matrices,
    predict_by_matrices,
)
from termlens.models.weight_tiles import predict_by_tiles
from termlens.operators.joins import deduplicate_with_counts
from termlens.operators.wordlists import WordList, to_word_list, to_word_table
from termlens.sources import storage

_WEIGHT_COLUMNS = ("category", "term", "weight", "per_term")


@dataclass(frozen=True)
class LinearModel:
    """A linear classifier over the distinct terms of a review.

    A category's score is its intercept plus the sum of its weights for those terms.

    Attributes:
        weights: `category`, `term`, `weight` and `per_term`. Missing weights are 0. On an intercept
            row, `per_term` is added once for each dictionary term in a review. Any other columns,
            such as the term list length `k`, identify model variants that are scored in one pass.
        dictionary: Each `term` that has weights.
        stopwords: The stopwords that the model was trained with.
    """

    weights: DataFrame
    dictionary: DataFrame
    stopwords: WordList

    @property
    def variants(self) -> list[str]:
        """The key columns that identify a model variant."""
        return [name for name in self.weights.columns if name not in _WEIGHT_COLUMNS]

    def save(self, path: str) -> None:
        """Write the weights, dictionary and stopwords as Parquet and publish them together."""
        spark = self.weights.sparkSession
        with storage.publishing(spark, path) as staging_path:
            self.weights.write.parquet(f"{staging_path}/weights")
            self.dictionary.write.parquet(f"{staging_path}/dictionary")
            to_word_table(spark, self.stopwords).write.parquet(
                f"{staging_path}/stopwords"
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        """Load a model written by `save`."""
        tables = ("weights", "dictionary", "stopwords")
        return cls(*(spark.read.parquet(f"{path}/{table}") for table in tables))

    def dictionary_sizes(self) -> DataFrame:
        """Return the `dictionary_size` of each variant."""
        n_terms = count_distinct(nullif("term", lit(INTERCEPT)))
        return self.weights.groupBy(*self.variants).agg(
            n_terms.alias("dictionary_size")
        )

    def predict(
        self, corpus: Corpus, extra_columns: Sequence[str] = (), condition: str = "true"
    ) -> DataFrame:
        """Return a prediction per distinct review and variant, with its `category` and `copies`.

        `predicted` is the highest-scoring category, with ties broken by name. `probability` is its
        softmax probability, and `n_matched` counts the review's dictionary terms. `condition` is a
        SQL predicate on the variant columns and `extra_columns` that pairs reviews with variants.
        """
        matches = corpus.carrying("review_id", *extra_columns).matches(
            to_word_list(self.dictionary)
        )
        reviews = deduplicate_with_counts(matches)
        passthrough_columns = [
            "review_id",
            *extra_columns,
            *self.variants,
            "category",
            "copies",
        ]
        if can_broadcast_matrices(self.weights, self.variants):
            return predict_by_matrices(
                reviews, self.weights, self.variants, condition, passthrough_columns
            )
        return predict_by_tiles(
            reviews, self.weights, self.variants, condition, passthrough_columns
        )
