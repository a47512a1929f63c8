"""Plans that compute approximate statistics for the review archive using sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termlens.analysis import sketches
from termlens.corpus import Corpus
from termlens.operators.joins import repartition_small_scan
from termlens.operators.records import parse_reviews, reject_malformed
from termlens.profiles import FREQUENCY
from termlens.sources.files import write_table
from termlens.sources.storage import resolve_store_dir
from termlens.sources.tables import Warehouse


def approx_vocabulary_sizes(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Estimate distinct term counts per category and year, with roll-ups, from stored sketches."""
    vocabulary_sketches = sketches.build_vocabulary_sketches(
        Warehouse(spark, tables).reviews()
    )
    stored_sketches = write_table(
        vocabulary_sketches, f"{resolve_store_dir(spark, store)}/vocabulary_sketches"
    )
    return sketches.estimate_vocabulary_sizes(stored_sketches)


def approx_frequent_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate which terms make up at least 0.5% of a category's tokens, in bounded memory."""
    return sketches.estimate_frequent_terms(Warehouse(spark, tables).reviews(FREQUENCY))


def approx_score_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate score percentiles per category, for choosing a threshold instead of a fixed k."""
    return sketches.estimate_score_quantiles(
        Warehouse(spark, tables).reviews().counts()
    )


def approx_top_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate the top 75 terms per category by scoring only a shortlist of candidates."""
    return sketches.select_from_shortlist(Warehouse(spark, tables).reviews())


def approx_term_count_lookup(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Estimate each incoming term's archive document frequency from a stored count-min sketch."""
    warehouse = Warehouse(spark, tables)
    sketch = sketches.CountMinSketch()
    archive = warehouse.reviews()
    path = f"{resolve_store_dir(spark, store)}/count_sketch"
    sketch_df = write_table(sketch.summarize(archive.postings()), path)
    new_reviews = Corpus(
        reject_malformed(parse_reviews(repartition_small_scan(warehouse.lines()))),
        archive.stopwords,
    )
    return sketch.estimate(sketch_df, new_reviews.occurrences())
