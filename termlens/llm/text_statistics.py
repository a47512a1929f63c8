"""Text quality counts and ratios, implemented as built-in column expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    col,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from termlens.llm.documents import SPACES, text_or_empty

REPEAT_WINDOW = 5

# Features available to rules, each mapped to its (numerator, denominator) count columns.
FEATURES = {
    "n_words": ("n_words", None),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "sentences_per_word": ("n_sentence_ends", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
}

_POSITION_MASK = (1 << 31) - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`.

    An expression referenced inside a lambda is otherwise re-evaluated for every array element.
    """
    return transform(array(value), body)[0]


def _filter_duplicate_items(
    items: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Sort `items` and keep those that have the same key as an adjacent item."""
    return _let(
        sort_array(items),
        lambda sorted_items: F.filter(
            sorted_items,
            lambda item, i: key_fn(item).isin(
                key_fn(get(sorted_items, i - 1)), key_fn(get(sorted_items, i + 1))
            ),
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram of `REPEAT_WINDOW` words that occurs more than once.

    N-grams are first sorted as integers, with a hash in the high bits and the position in the low
    bits. Only those that share a hash are then compared by their words.
    """

    def encode_ngram(start: Column) -> Column:
        # Hash the words directly to avoid building a string for every n-gram.
        ngram_hash = xxhash64(
            *[get(words, start + offset) for offset in range(REPEAT_WINDOW)]
        )
        return ngram_hash.bitwiseAND(~_POSITION_MASK).bitwiseOR(start)

    def decode_ngram(code: Column) -> Column:
        start = code.bitwiseAND(_POSITION_MASK).cast("int")
        ngram = concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW))
        return struct(ngram.alias("window"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    codes = transform(sequence(lit(0), size(words) - REPEAT_WINDOW), encode_ngram)
    candidates = _filter_duplicate_items(
        codes, lambda code: code.bitwiseAND(~_POSITION_MASK)
    )
    duplicates = _filter_duplicate_items(
        transform(candidates, decode_ngram), lambda item: item["window"]
    )
    n_covered = _let(sort_array(duplicates["start"]), count_covered_words)
    return when(size(words) > REPEAT_WINDOW, n_covered).otherwise(0)


def _build_count_columns(
    text: Column, words: Column, lines: Column
) -> dict[str, Column]:
    return {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_distinct_words": size(array_distinct(words)),
        "n_sentence_ends": regexp_count(text, lit("[.!?]+")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_digits": regexp_count(text, lit("[0-9]")),
    }


def compute_text_statistics(
    df: DataFrame, passthrough_cols: Iterable[str], count_cols: Iterable[str]
) -> DataFrame:
    """Return `passthrough_cols` and the requested counts over each full `text` (0 for null text).

    The counts are emitted by a generator expression, so a later filter does not recompute them.
    """
    text = text_or_empty()
    names = list(dict.fromkeys(count_cols))
    words_and_lines = struct(
        array_remove(split(text, f"[{SPACES}]"), "").alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{SPACES}]")).alias(
            "lines"
        ),
    )

    def build_counts_struct(parts: Column) -> Column:
        count_exprs = _build_count_columns(text, parts["words"], parts["lines"])
        return struct(*[count_exprs[name].cast("long").alias(name) for name in names])

    return df.select(
        *passthrough_cols,
        inline(transform(array(words_and_lines), build_counts_struct)),
    )


def get_required_counts(features: Iterable[str]) -> list[str]:
    """Return the count columns needed to compute the given features."""
    return [count for name in features for count in FEATURES[name] if count]


def feature(name: str) -> Column:
    """Build a feature from the `compute_text_statistics` columns. A ratio of 0/0 evaluates to 0."""
    numerator, denominator = FEATURES[name]
    return col(numerator) / (greatest(denominator, lit(1)) if denominator else 1)
