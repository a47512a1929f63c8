"""Term filtering by word lists, such as stopwords or a dictionary.

A word list is either a Python collection, which is inlined in the query plan as a hash set and
needs no shuffle, or a DataFrame with a distinct `term` column, which is joined and can be any size.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)

from termlens.limits import INLINE_WORDS
from termlens.operators.joins import deduplicate_with_counts, join_summary
from termlens.operators.materialize import materialize_lookup_table
from termlens.sources.local import local_table

WordList = Collection[str] | DataFrame


def to_word_list(terms_df: DataFrame) -> WordList:
    """Return the `term` column as a set if it is small enough to inline, else as a lookup table."""
    inline_limit = INLINE_WORDS.of(terms_df.sparkSession)
    head_rows = terms_df.select("term").take(inline_limit + 1)
    if len(head_rows) <= inline_limit:
        return frozenset(row.term for row in head_rows)
    return materialize_lookup_table(terms_df.select("term").distinct())


def to_word_table(spark: SparkSession, words: WordList) -> DataFrame:
    """Convert a word list to a DataFrame, unless it already is one."""
    if isinstance(words, DataFrame):
        return words
    return local_table(spark, [(word,) for word in sorted(words)], "term STRING")


def _membership_sql(col_name: str, words: Collection[str]) -> str:
    """Build a SQL `IN` predicate, since `Column.isin` would make one JVM call per word."""
    if isinstance(words, str):
        raise TypeError("expected a collection of words, not one string")
    literals = [
        f"'{word}'" if word.isalnum() else f"string(X'{word.encode().hex()}')"
        for word in sorted(words)
    ]
    return f"({col_name} IN ({', '.join(literals)}))" if literals else "false"


def flag_words(df: DataFrame, words: WordList, flag_col: str) -> DataFrame:
    """Add a boolean column indicating whether `term` is in `words`."""
    if not isinstance(words, DataFrame):
        return df.withColumn(flag_col, expr(_membership_sql("term", words)))
    flagged_df = df.join(
        words.select("term", lit(True).alias(flag_col)), "term", "left"
    )
    return flagged_df.select(*df.columns, col(flag_col).isNotNull().alias(flag_col))


def remove_stopwords(postings: DataFrame, stopwords: WordList) -> DataFrame:
    """Drop rows whose `term` is a stopword. Rows with a null term are kept."""
    if isinstance(stopwords, DataFrame):
        return postings.join(stopwords, "term", "left_anti").select(*postings.columns)
    return postings.where(f"term IS NULL OR NOT {_membership_sql('term', stopwords)}")


def keep_words(tokenized_df: DataFrame, words: WordList) -> DataFrame:
    """Keep only `words` in each `tokens` array, preserving order, duplicates and all rows."""
    return _filter_token_arrays(tokenized_df, words, keep=True)


def drop_words(tokenized_df: DataFrame, words: WordList) -> DataFrame:
    """Remove `words` from each `tokens` array, preserving order, duplicates and all rows."""
    return _filter_token_arrays(tokenized_df, words, keep=False)


def _filter_token_arrays(
    tokenized_df: DataFrame, words: WordList, keep: bool
) -> DataFrame:
    if not isinstance(words, DataFrame):
        predicate = ("" if keep else "NOT ") + _membership_sql("token", words)
        return tokenized_df.withColumn(
            "tokens", expr(f"filter(tokens, token -> {predicate})")
        )

    # No row id is needed: each distinct array is filtered once and joined back on its hash.
    hashed_df = tokenized_df.withColumn("_digest", unhex(sha2(to_json("tokens"), 256)))
    distinct_arrays = deduplicate_with_counts(
        hashed_df.select("_digest", "tokens"), "_digest"
    )
    exploded_df = distinct_arrays.selectExpr(
        "_digest", "copies AS _copies", "posexplode_outer(tokens) AS (position, term)"
    )
    should_keep = col("term").isNotNull() & (col("is_listed") == keep)
    ordered_tokens = sort_array(
        collect_list(when(should_keep, struct("position", "term")))
    )["term"]
    filtered_arrays = (
        flag_words(exploded_df, words, "is_listed")
        .groupBy("_digest", "_copies")
        .agg(ordered_tokens.alias("tokens"))
    )
    joined_df = join_summary(
        hashed_df.drop("tokens"), filtered_arrays, ["_digest"], "_copies"
    )
    return joined_df.select(*tokenized_df.columns)
