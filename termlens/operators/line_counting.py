"""Document counts computed directly from raw lines, including a count of bad lines.

A *line counts* DataFrame (`line_counts`) holds per-category document counts plus one extra row,
where category and term are null and `n` is the number of bad lines. The bad line count is thus
computed, stored and merged along with the other counts. It needs no second pass and, unlike an
accumulator, stays exact when a stage is retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from termlens.operators.cleaning import tokenize
from termlens.operators.counting import count_documents
from termlens.operators.records import (
    REVIEW_FIELDS,
    Fields,
    enforce_strictness,
    has_status,
    parse_reviews,
)
from termlens.operators.wordlists import WordList
from termlens.profiles import STANDARD, Profile


def tally_lines(
    lines: DataFrame,
    stopwords: WordList = (),
    profile: Profile = STANDARD,
    fields: Fields = REVIEW_FIELDS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute line counts from raw JSON lines, grouped by the `within` columns."""
    parsed_df = enforce_strictness(parse_reviews(lines, fields), profile)
    is_accepted = has_status(profile.accepted)
    docs = parsed_df.where(~has_status(profile.skipped)).select(
        *within,
        when(is_accepted, col("category")).alias("category"),
        when(is_accepted, col("text")).otherwise("").alias("text"),
    )
    return count_documents(tokenize(docs, profile), [*within, "category"], stopwords)


def filter_review_counts(line_counts: DataFrame) -> DataFrame:
    """Return only the review counts, dropping the bad line count."""
    return line_counts.where("category IS NOT NULL")


def bad_line_count() -> Column:
    """Return an aggregate expression for the number of bad lines in a line counts DataFrame."""
    return expr("coalesce(sum(IF(category IS NULL, n, 0)), 0)")
