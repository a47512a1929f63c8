"""Convert documents (`category`, `text`) to tokens and postings. Other columns pass through."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode_outer,
    expr,
    inline_outer,
    length,
    lower,
    transform,
)
from pyspark.sql.types import ArrayType

from termlens.functions.text import count_term_occurrences, tokenize_text, strip
from termlens.profiles import EMPTY, STANDARD, Profile


def is_complete(profile: Profile) -> Column:
    """Check that `category` and `text` are non-null, and non-empty if the profile requires it."""
    if EMPTY in profile.accepted:
        return expr("category IS NOT NULL AND text IS NOT NULL")
    return expr("category != '' AND text != ''")


def drop_incomplete(docs: DataFrame, profile: Profile = STANDARD) -> DataFrame:
    """Drop documents with a missing category or text. Whitespace-only text is kept."""
    return docs.where(is_complete(profile))


def lowercase_column(df: DataFrame, column: str) -> DataFrame:
    """Lowercase a string column, or each element of an array column, using full Unicode rules."""
    if isinstance(df.schema[column].dataType, ArrayType):
        return df.withColumn(column, transform(column, lower))
    return df.withColumn(column, lower(column))


def tokenize(docs: DataFrame, profile: Profile = STANDARD) -> DataFrame:
    """Replace `text` with `tokens`, split, length-filtered and lowercased per the profile."""
    return docs.withColumn("tokens", tokenize_text(col("text"), profile)).drop("text")


def filter_tokens(tokenized: DataFrame, min_length: int) -> DataFrame:
    """Drop tokens shorter than `min_length` code points from tokenized documents."""
    filtered_tokens = F.filter("tokens", lambda token: length(token) >= min_length)
    return tokenized.withColumn("tokens", filtered_tokens)


def deduplicate_tokens(tokenized: DataFrame) -> DataFrame:
    """Deduplicate tokens within each document, so that row counts give document frequencies."""
    return tokenized.withColumn("tokens", array_distinct("tokens"))


def postings(tokenized: DataFrame) -> DataFrame:
    """Explode `tokens` into one `term` row per token."""
    # A plain explode makes Catalyst push a non-empty filter below the projection, which would
    # tokenize every text a second time.
    exploded = tokenized.withColumn("term", explode_outer("tokens")).drop("tokens")
    return exploded.where("term IS NOT NULL")


def build_postings(tokenized: DataFrame) -> DataFrame:
    """Return one row per document and distinct `term` with its `occurrences`, without a shuffle."""
    exploded = tokenized.select(
        "*", inline_outer(count_term_occurrences(col("tokens")))
    ).drop("tokens")
    return exploded.where("term IS NOT NULL")


def parse_stopwords(lines: DataFrame) -> DataFrame:
    """Parse stopword lines (`value`) into a stripped, lowercase `term`, dropping blank lines."""
    stripped = lines.select(strip(col("value")).alias("term"))
    return lowercase_column(stripped, "term").where("term != ''")
