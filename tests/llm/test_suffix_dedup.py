"""Test suffix arrays against a naive sort, and byte deduplication against brute-force counts."""

import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from termlens.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from termlens.llm.suffix_dedup import find_repeated_bytes
from tests.llm import brute_force
from tests.llm.corpora import (
    replace_random_words,
    edge_case_documents,
    random_text,
    make_documents_df,
)


def assert_matches_brute_force(spark, documents, window, **options):
    expected = []
    for (doc_id, text), mask in zip(
        documents, brute_force.repeated_bytes([text for _, text in documents], window)
    ):
        kept_bytes = bytes(
            byte
            for byte, is_repeated in zip((text or "").encode(), mask)
            if not is_repeated
        )
        expected.append(
            (doc_id, len(mask), sum(mask), brute_force.spans(mask), kept_bytes)
        )
    actual = [
        (*row[:3], list(map(tuple, row.spans)), bytes(row.kept))
        for row in find_repeated_bytes(
            make_documents_df(spark, documents), window, **options
        ).collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@settings(deadline=None)
@given(st.binary() | st.text("ab", max_size=300).map(str.encode))
@example(b"a" * 700)
@example(b"abaab" * 150)
@example(random_text(900, 1).encode() + random_text(60, 1).encode())
def test_suffix_array_and_permuted_lcp_match_brute_force(data):
    symbols = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(symbols)
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
    predecessors, plcp = compute_permuted_lcp(symbols, suffix_array)
    assert (
        predecessors[suffix_array].tolist() == [len(data), *suffix_array][: len(data)]
    )
    assert plcp.tolist() == [
        len(commonprefix([data[start:], data[prev_start:]]))
        for start, prev_start in enumerate(predecessors)
    ]


def test_edge_case_documents(spark):
    assert_matches_brute_force(spark, edge_case_documents(), 400)


def test_matches_require_full_window_and_never_span_documents(spark):
    exact, short, split = (
        random_text(200, seed, "abcdefgh")[:400] for seed in range(3)
    )
    texts = [
        f"<{exact}>",
        f"[{exact}]",
        f"<{short[1:]}>",
        f"[{short[1:]}]",
        "z" * 400,
        "y" * 401,
    ]
    texts += [split, split[:200], split[200:], "uvw" * 135, random_text(25, 9) * 4]
    assert_matches_brute_force(spark, list(enumerate(texts)), 400)


@pytest.mark.parametrize("window", [1, 14])
def test_two_letter_alphabet(spark, window):
    rng = random.Random(2)
    documents = [
        (n, "".join(rng.choices("ab", k=rng.randrange(70)))) for n in range(70)
    ]
    assert_matches_brute_force(
        spark, [*documents, (70, "abc")], window, shard_bytes=2000
    )


def test_skewed_anchors_are_split_across_shards_without_losing_matches(spark):
    base = random_text(200, "base")
    short = random_text(55, "short")
    documents = [
        (
            n,
            (
                replace_random_words(base, 2, n)
                if n % 2
                else f"{random_text(20, n)} {short} {random_text(20, -n - 100)}"
            ),
        )
        for n in range(60)
    ]
    assert_matches_brute_force(spark, documents, 400, shard_bytes=20_000)
