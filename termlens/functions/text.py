"""Expressions that cut, trim and print text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    coalesce,
    concat_ws,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from termlens.functions.evaluation import let
from termlens.profiles import WHITE_SPACE, Profile

# The lower case of sigma depends on its neighbours, and that of the dotted I is two code points
# long. For every other letter, lower-casing before and after the split give the same terms.
_CAPITAL_SIGMA = "Σ"
_CAPITAL_DOTTED_I = "İ"

# The backslash, then every character that some reader takes for the end of a line.
_LINE_ESCAPES = {
    "\\": "\\\\",
    "\n": "\\n",
    "\r": "\\r",
    **{end: f"\\u{ord(end):04x}" for end in "\x0b\x0c\x1c\x1d\x1e\x85\u2028\u2029"},
}


def tokenize_text(text: Column, profile: Profile) -> Column:
    """The lower-cased pieces of a text that are long enough, in order and with repeats."""
    piece = lit(f"[^{profile.delimiters}]{{{max(profile.min_length, 1)},}}")
    folded_first = regexp_extract_all(lower(text), piece, 0)
    if profile.fold_before_split:
        return folded_first

    # Pieces are rejoined with spaces, which hide them from each other while they are folded.
    # Unlike a lambda per piece, this stays inside whole-stage code generation.
    rejoined = array_join(regexp_extract_all(text, piece, 0), " ")
    folded_last = array_remove(split(lower(rejoined), " "), "")
    order_matters = text.contains(_CAPITAL_SIGMA) | text.contains(_CAPITAL_DOTTED_I)
    return when(order_matters, folded_last).otherwise(folded_first)


def build_bigrams(tokens: Column) -> Column:
    """Every two neighbours of a token array, joined by a space."""
    followers = F.slice(tokens, 2, size(tokens))
    return transform(followers, lambda token, i: concat_ws(" ", get(tokens, i), token))


def count_term_occurrences(tokens: Column) -> Column:
    """Each distinct `term` of a token array with its `occurrences`: a run of the sorted array."""

    def runs(ordered: Column) -> Column:
        def end_of_run(term: Column, i: Column) -> Column:
            return when(~term.eqNullSafe(get(ordered, i + 1)), i + 1)

        def run(start: Column, end: Column) -> Column:
            length = (end - coalesce(start, lit(0))).cast("long")
            return struct(
                get(ordered, end - 1).alias("term"), length.alias("occurrences")
            )

        return let(
            array_compact(transform(ordered, end_of_run)),
            lambda ends: transform(ends, lambda end, i: run(get(ends, i - 1), end)),
        )

    return let(sort_array(tokens), runs)


def strip(text: Column) -> Column:
    """A text without outer Unicode white space; `trim` removes only spaces."""
    return regexp_replace(text, f"\\A[{WHITE_SPACE}]+|[{WHITE_SPACE}]+\\z", "")


def format_six_decimals(value: Column) -> Column:
    """A double as plain text with six decimals, rounded half up."""
    return value.cast("decimal(38,6)").cast("string")


def escape_line_breaks(text: Column) -> Column:
    """A text that fits on one line of a file and can be restored from it."""
    for character, escape in _LINE_ESCAPES.items():
        text = replace(text, lit(character), lit(escape))
    return text
