"""Tests for tokenization and word-list filtering."""

from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from termlens import FREQUENCY, PROFILES, REPORT, STANDARD
from termlens.functions.text import build_bigrams
from termlens.operators.cleaning import (
    drop_incomplete,
    filter_tokens,
    lowercase_column,
    tokenize,
)
from termlens.operators.wordlists import (
    drop_words,
    flag_words,
    keep_words,
    remove_stopwords,
    to_word_list,
    to_word_table,
)
from termlens.sources.files import read_stopwords
from termlens.sources.local import local_table
from tests import brute_force
from tests.helpers import assert_rows, write_lines

# Input text, then its expected tokens under the standard, report and frequency profiles.
TOKEN_CASES = [
    ("Don't STOP-me", "don stop me", "don t stop me", "don t stop me"),
    ("mp3player 4K", "mp player", "mp player k", "mp player k"),
    ("up\\down", "up down", "up\\down", "up down"),
    ("one\ntwo", "one two", "one\ntwo", "one\ntwo"),
    ("aa\xa0bb\x1fcc", "aa bb cc", "aa\xa0bb\x1fcc", "aa\xa0bb\x1fcc"),
    ("ab٣cd", "ab٣cd", "ab cd", "ab cd"),
    ("<b>x^y|z", "<b>x^y|z", "<b>x^y|z", "<b>x^y|z"),
    ("5€uro §law $usd", "uro law usd", "uro law usd", "uro law usd"),
    ("Größe ÉTÉ", "größe été", "größe été", "größe été"),
    ("ΟΔΟΣ.Α", "οδος", "οδοσ α", "οδοσ α"),
    ("İ", "", "i\N{COMBINING DOT ABOVE}", "i\N{COMBINING DOT ABOVE}"),
    ("😀 😀😀", "😀😀", "😀 😀😀", "😀 😀😀"),
    ("go go GO", "go go go", "go go go", "go go go"),
    ("...", "", "", ""),
]

EDGE_CASE_TEXT = st.text(
    st.sampled_from("ΣσİIıßǅ٣５😀€§—’\x85\xa0\N{IDEOGRAPHIC SPACE}\N{LINE SEPARATOR}")
    | st.sampled_from("\N{ZERO WIDTH SPACE}\N{COMBINING ACUTE ACCENT}\N{KELVIN SIGN}")
    | st.characters(max_codepoint=0x7F),
    max_size=40,
)


def tokenize_texts(spark, texts, profile):
    docs = local_table(spark, enumerate(texts), "number INT, text STRING")
    return [row.tokens for row in sorted(tokenize(docs, profile).collect())]


@pytest.mark.parametrize(
    "column, profile", [(1, STANDARD), (2, REPORT), (3, FREQUENCY)]
)
def test_each_profile_produces_expected_tokens(spark, column, profile):
    expected = [case[column].split(" ") if case[column] else [] for case in TOKEN_CASES]
    assert tokenize_texts(spark, [case[0] for case in TOKEN_CASES], profile) == expected


@pytest.mark.parametrize("name", PROFILES)
@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(EDGE_CASE_TEXT, min_size=40, max_size=60))
def test_tokenize_matches_brute_force_on_arbitrary_text(spark, name, texts):
    expected = [brute_force.tokens(text, name) for text in texts]
    assert tokenize_texts(spark, texts, PROFILES[name]) == expected


def test_long_texts_and_tokens_are_not_truncated(spark):
    text = "Ab " * 50_000 + "é😀" * 100_000
    assert tokenize_texts(spark, [text], STANDARD) == [
        ["ab"] * 50_000 + ["é😀" * 100_000]
    ]


def test_profile_min_length_can_be_overridden(spark):
    assert tokenize_texts(spark, ["a bb ccc"], replace(STANDARD, min_length=3)) == [
        ["ccc"]
    ]


def test_only_standard_profile_drops_rows_with_empty_fields(spark):
    rows = [("A", " "), ("A", ""), ("", "x"), (None, "x"), ("A", None)]
    docs = local_table(spark, rows, "category STRING, text STRING")
    assert_rows(drop_incomplete(docs), rows[:1])
    assert_rows(drop_incomplete(docs, REPORT), rows[:3])


def test_pretokenized_text_can_be_filtered_and_lowercased(spark):
    tokenized = local_table(spark, [(["", "İ", "ÉTÉ", "ß!"],)], "tokens ARRAY<STRING>")
    assert_rows(
        lowercase_column(filter_tokens(tokenized, 2), "tokens"), [(["été", "ß!"],)]
    )


def test_build_bigrams_pairs_adjacent_tokens(spark):
    rows = [([],), (["a"],), (["a", "b", "a"],)]
    tokenized = local_table(spark, rows, "tokens ARRAY<STRING>")
    bigrams = tokenized.select(build_bigrams(col("tokens")))
    assert_rows(bigrams, [([],), ([],), (["a b", "b a"],)])


def test_stopwords_are_trimmed_and_lowercased(spark, tmp_path, either_size):
    path = write_lines(
        tmp_path / "stop.txt", ["the", "  AND\t\r", "", "\xa0Is\x1f", "the", "a b"]
    )
    assert_rows(
        to_word_table(spark, read_stopwords(spark, path)),
        zip(["a b", "and", "is", "the"]),
    )


def test_word_lists_filter_arrays_and_rows(spark, either_size):
    # Include words that would break the SQL if they were not escaped correctly.
    words = ["aa", "it's", "\\", "${x}", "é\n"]
    word_list = to_word_list(to_word_table(spark, words))
    rows = [(1, ["bb", *words, "cc", "aa", "bb"]), (2, ["aa"]), (2, ["aa"]), (3, [])]
    tokenized = local_table(spark, rows, "number INT, tokens ARRAY<STRING>")
    assert_rows(
        drop_words(tokenized, word_list),
        [(1, ["bb", "cc", "bb"]), (2, []), (2, []), (3, [])],
    )
    assert_rows(keep_words(tokenized, word_list), [(1, [*words, "aa"]), *rows[1:]])

    terms = local_table(spark, zip(["it's", "bb", None]), "term STRING")
    assert_rows(remove_stopwords(terms, word_list), [("bb",), (None,)])
    assert_rows(
        flag_words(terms.dropna(), word_list, "listed"), [("it's", True), ("bb", False)]
    )


def test_rejects_bare_string_as_word_list(spark):
    with pytest.raises(TypeError):
        remove_stopwords(to_word_table(spark, ["the"]), "the")
