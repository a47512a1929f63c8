"""The review warehouse: a directory of Parquet tables, each stored as `<name>.parquet`."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from termlens.corpus import Corpus
from termlens.operators.cleaning import parse_stopwords
from termlens.operators.joins import repartition_small_scan
from termlens.operators.wordlists import WordList, to_word_list
from termlens.profiles import STANDARD, Profile
from termlens.sources.replay import export_lines

# English stopwords for the general-purpose `documents` table.
DOCUMENT_STOPWORDS = frozenset("the and of is on it by for with as this are".split())


@dataclass(frozen=True)
class Warehouse:
    """Reader that loads warehouse tables in the formats that the operators expect."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table without transformations."""
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def lines(self, name: str = "review_lines") -> DataFrame:
        """Read a table of raw lines, renaming `raw_line` to `value`."""
        return self.table(name).withColumnRenamed("raw_line", "value")

    def export(self, name: str, output_dir: str) -> str:
        """Write a table of raw lines as text files under `output_dir`, and return their path."""
        return export_lines(self.lines(name), f"{output_dir}/{name}")

    def stopwords(self) -> WordList:
        """Load the stopword list for reviews."""
        return to_word_list(parse_stopwords(self.lines("stopword_lines")))

    def reviews(self, profile: Profile = STANDARD, label: str = "category") -> Corpus:
        """Load the review archive as a corpus."""
        reviews = repartition_small_scan(self.table("reviews"))
        return Corpus.from_table(
            reviews, label, "review_text", self.stopwords(), profile
        )
