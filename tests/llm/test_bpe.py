"""Test BPE encoding and decoding against the `tokenizers` library."""

import json
import os
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from termlens.llm.bpe import decode_ids, encode_texts, load_vocabulary
from termlens.llm.vocabulary import Vocabulary
from termlens.sources.local import local_table
from tests.helpers import assert_rows
from tests.llm.corpora import edge_case_documents, make_documents_df

WORDWISE = "word_bpe_49k.json"
BYTEWISE = "byte_bpe_50k.json"
FRAGMENTS = [
    *"al.' \n\xa0Σ1̈",
    "'s",
    "'LL",
    "  ",
    "<|",
    "<|endoftext|>",
    "<|startoftext|>",
]


def tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def both(name: str) -> tuple[Vocabulary, Tokenizer]:
    tokenizer_json = tokenizer_path(name).read_text()
    return Vocabulary(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@pytest.mark.parametrize("name", [WORDWISE, BYTEWISE])
@settings(deadline=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
@example([f"A{chr(code)}b {chr(code)} .{chr(code)}1" for code in range(0x400)])
@example(
    [symbol * length for symbol in ("a", "!", "ha", "😀") for length in range(1, 40)]
)
def test_encode_and_decode_match_reference_tokenizer(name, texts):
    vocabulary, tokenizer = both(name)
    ids = pa.concat_arrays([ids for _, ids in vocabulary.encode(pa.array(texts))])
    expected_ids = [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert ids.to_pylist() == expected_ids
    expected_texts = [
        tokenizer.decode(text_ids, skip_special_tokens=False)
        for text_ids in expected_ids
    ]
    assert vocabulary.decode(ids).to_pylist() == expected_texts


def test_handles_edge_case_documents(spark):
    tokenizer, expected = both(WORDWISE)[1], []
    for doc_id, text in edge_case_documents():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False)))
    df = make_documents_df(spark, edge_case_documents())
    assert_rows(encode_texts(df, load_vocabulary(spark), decoded=True), expected)


def test_byte_level_vocabulary_round_trips_all_texts(spark):
    vocabulary = load_vocabulary(spark, tokenizer_path(BYTEWISE).as_uri())
    decoded_df = decode_ids(
        encode_texts(make_documents_df(spark, edge_case_documents()), vocabulary),
        vocabulary,
    )
    assert_rows(
        decoded_df, [(doc_id, text or "") for doc_id, text in edge_case_documents()]
    )


def test_decode_skips_null_and_unknown_ids(spark):
    rows = [(1, None), (2, [0, None, -5, 10**6, 1]), (None, [])]
    encoded_df = local_table(spark, rows, "doc_id BIGINT, ids ARRAY<INT>")
    assert_rows(
        decode_ids(encoded_df, both(WORDWISE)[0]), [(1, ""), (2, '! "'), (None, "")]
    )


def test_rejects_unsupported_tokenizer_configs():
    config = json.loads(tokenizer_path(WORDWISE).read_text())
    with pytest.raises(ValueError, match="supported"):
        Vocabulary(json.dumps(config | {"normalizer": {"type": "NFKC"}}))
    config["model"]["merges"].reverse()
    with pytest.raises(ValueError, match="later merge"):
        Vocabulary(json.dumps(config))
