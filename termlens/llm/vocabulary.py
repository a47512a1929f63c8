"""Batch encoding and decoding with a byte-level BPE vocabulary from a `tokenizers` JSON file.

A block of texts is split into roughly word-sized chunks that can be encoded independently. Only the
distinct chunks are normalized, pre-tokenized and merged; each text is then assembled from those.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers

from termlens.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    to_byte_buffer,
    to_list_array,
    iter_batch_slices,
)
from termlens.llm.pair_index import MergeTable, merge_pairs

# Bytes that byte-level BPE maps to themselves. The rest map, in order, to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(0x100)) - set(_PRINTABLE_BYTES))
_CHAR_TO_BYTE = dict(enumerate(_NON_PRINTABLE_BYTES, start=0x100))
_BYTE_TO_CHAR = {byte: character for character, byte in _CHAR_TO_BYTE.items()}

# Normalizers and split pattern of tokenizers that lowercase text and drop whitespace.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_CHUNKS_PER_BATCH = 1 << 15
_OUTPUT_SLICE_BYTES = 1 << 20


def _is_wordwise(config: dict) -> bool:
    """Return whether the tokenizer drops whitespace. Raise `ValueError` if it is unsupported."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    *steps, last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in config["added_tokens"]:
        options += [
            token[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
    has_supported_options = not any(options) and not last_step.get("add_prefix_space")
    decoder = config["decoder"] or last_step
    if has_supported_options and (
        model["type"],
        last_step.get("type"),
        decoder.get("type"),
    ) == (
        "BPE",
        "ByteLevel",
        "ByteLevel",
    ):
        if config["normalizer"] is None and not steps and last_step["use_regex"]:
            return False
        split_step = {"type": "Split", "behavior": "Removed", "invert": True}
        if (
            (config["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
            and steps == [split_step | {"pattern": {"Regex": _WORDWISE_PATTERN}}]
            and not last_step["use_regex"]
        ):
            return True
    raise ValueError(
        "only byte-level BPE with GPT-2 or lower-cased word splitting is supported"
    )


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_CHAR_TO_BYTE).encode("latin-1")


class Vocabulary:
    """Encodes and decodes like the `tokenizers` library, without adding special tokens."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        self._wordwise = _is_wordwise(config)
        self._decodes_bytes = bool(config["decoder"])
        model = config["model"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._merges = MergeTable(np.array(merges, np.int32).reshape(-1, 3))
        alphabet = [chr(_BYTE_TO_CHAR.get(byte, byte)) for byte in range(0x100)]
        self._inner_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self._final_ids = np.array(
            [vocab[char + suffix] for char in alphabet], np.int32
        )

        to_bytes = _token_to_bytes if self._decodes_bytes else str.encode
        id_to_bytes = {token_id: to_bytes(token) for token, token_id in vocab.items()}
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._special.items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )
        # Tasks load this vocabulary-free config to get the library's Unicode handling.
        empty_model = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._text_rules = json.dumps(config | empty_model)

    def __len__(self) -> int:
        return len(self._spellings)

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, pa.ListArray]]:
        """Yield `(row slice, token ids)` for successive slices of `texts`, which must be non-null."""
        chunks, offsets = self._chunks(texts)
        tokens = self._encode_chunks(chunks.dictionary)
        for row_slice in iter_batch_slices(
            pc.binary_length(texts).to_numpy(), _OUTPUT_SLICE_BYTES
        ):
            slice_offsets = offsets[row_slice.start : row_slice.stop + 1]
            chunk_tokens = tokens.take(
                chunks.indices[slice_offsets[0] : slice_offsets[-1]]
            )
            yield row_slice, to_list_array(
                chunk_tokens.values,
                chunk_tokens.offsets.to_numpy()[slice_offsets - slice_offsets[0]],
            )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids, skipping null and unknown ids. A null list yields empty text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        tokens = self._spellings.take(
            pa.array(flat_ids, mask=flat_ids.view("u4") >= len(self))
        )
        if tokens.null_count:
            offsets = sizes_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        if not self._decodes_bytes:
            return pc.binary_join(to_list_array(tokens, offsets), b" ").view(
                pa.string()
            )
        joined = pc.binary_join(to_list_array(tokens, offsets), b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _chunks(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the dictionary-encoded chunks of all texts and each text's offset into them."""
        if self._wordwise:
            words = pc.ascii_split_whitespace(texts)
            return words.values.dictionary_encode(), words.offsets.to_numpy()
        data, offsets = to_byte_buffer(texts)
        follows_printable = (data[:-1] > ord(" ")) & (data[:-1] <= ord("~"))
        chunk_offsets = np.union1d(
            offsets, np.flatnonzero(follows_printable & (data[1:] == ord(" "))) + 1
        )
        chunks = to_binary_array(data, chunk_offsets).view(pa.string())
        return chunks.dictionary_encode(), np.searchsorted(chunk_offsets, offsets)

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        pre_tokenize = self._splitter()
        word_arrays = [pa.array([], pa.string())]
        word_counts = []
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            chunk_words = list(
                map(
                    pre_tokenize,
                    chunks[start : start + _CHUNKS_PER_BATCH].to_numpy(False),
                )
            )
            word_arrays.append(
                pa.array(list(chain.from_iterable(chunk_words)), pa.string())
            )
            word_counts.extend(map(len, chunk_words))
        ids, offsets = merge_pairs(
            *self._symbols(pa.concat_arrays(word_arrays)), self._merges
        )
        return to_list_array(
            ids, offsets[sizes_to_offsets(np.array(word_counts, np.int64))]
        )

    def _splitter(self) -> Callable[[str], list[str]]:
        """Return a function that pre-tokenizes a chunk into words and special tokens."""
        tokenizer = tokenizers.Tokenizer.from_str(self._text_rules)
        longest_first = sorted(self._special, key=len, reverse=True)
        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Latin-1 is the same in every Unicode version, so it can bypass the library.
        special_first_chars = re.escape("".join(token[0] for token in self._special))
        needs_library = re.compile(
            rf"[\x00-\x20\x7f-\xa0Ā-\U0010ffff{special_first_chars}]"
        ).search
        find_words = regex.compile(_WORDWISE_PATTERN).findall

        def split_with_library(chunk: str) -> list[str]:
            words = []
            for i, part in enumerate(special_pattern.split(chunk)):
                if i % 2:
                    words.append(part)
                    continue
                normalized = (
                    tokenizer.normalizer.normalize_str(part)
                    if tokenizer.normalizer
                    else part
                )
                pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
                words += [_token_to_bytes(word).decode() for word, _ in pre_tokens]
            return words

        def split_wordwise(chunk: str) -> list[str]:
            if needs_library(chunk):
                return split_with_library(chunk)
            return [chunk.lower()] if chunk.isalpha() else find_words(chunk.lower())

        return split_wordwise if self._wordwise else split_with_library

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Convert each word to its single-byte token ids, and each special token to its own id."""
        special_indices = pc.index_in(
            words, pa.array(self._special.keys(), pa.string())
        )
        data, offsets = to_byte_buffer(
            pc.if_else(special_indices.is_valid(), "?", words)
        )
        symbols = self._inner_ids[data]
        last_positions = offsets[1:] - 1
        special_ids = pa.array(self._special.values(), pa.int32()).take(special_indices)
        symbols[last_positions] = pc.coalesce(
            special_ids, pa.array(self._final_ids[data[last_positions]])
        )
        return symbols, offsets
