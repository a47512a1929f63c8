"""BPE encoding and decoding of a corpus, using a pair occurrence index over each partition's words.

Encoding is a single scan without a shuffle. Each partition is indexed in blocks of
`ENCODING_BLOCK_BYTES` to bound task memory. See `termlens.llm.pair_index` for the merge algorithm.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from termlens.llm.documents import repartition_if_small, text_or_empty
from termlens.llm.tasks import Columns, map_batches, map_partitions
from termlens.llm.vocabulary import Vocabulary

DEFAULT_VOCABULARY = "word_bpe_49k.json"
ENCODING_BLOCK_BYTES = 16 << 20


def load_vocabulary(spark: SparkSession, path: str | None = None) -> Vocabulary:
    """Load a `tokenizers` JSON file from any file system, defaulting to the one in TOKENIZER_DIR."""
    if path is None:
        path = (
            f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_VOCABULARY}"
        )
    return Vocabulary(spark.read.text(path, wholetext=True).first().value)


def map_encoded(
    texts_df: DataFrame,
    vocabulary: Vocabulary,
    func: Callable[[pa.RecordBatch, pa.ListArray], Columns],
    schema: str,
) -> DataFrame:
    """Encode `text` and apply `func` to each batch of rows and its token ids in the same task."""

    def encode_partition(blocks: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for block in blocks:
            for rows, token_ids in vocabulary.encode(block["text"]):
                yield func(block[rows], token_ids)

    return map_partitions(texts_df, encode_partition, schema, ENCODING_BLOCK_BYTES)


def encode_texts(
    df: DataFrame, vocabulary: Vocabulary, decoded: bool = False
) -> DataFrame:
    """Return each row's `doc_id`, the token `ids` of its full text and optionally the `decoded` text.

    Null or empty text produces no ids. Special tokens that appear literally in the text are encoded
    as their ids, but none are added. Rows are encoded independently, including those with a null or
    duplicate `doc_id`. Other columns are ignored.
    """

    def build_columns(batch: pa.RecordBatch, token_ids: pa.ListArray) -> Columns:
        encoded = {"doc_id": batch["doc_id"], "ids": token_ids}
        return (
            encoded | {"decoded": vocabulary.decode(token_ids)} if decoded else encoded
        )

    texts_df = repartition_if_small(df).select(
        col("doc_id").cast("long"), text_or_empty()
    )
    schema = "doc_id BIGINT, ids ARRAY<INT>" + (", decoded STRING" if decoded else "")
    return map_encoded(texts_df, vocabulary, build_columns, schema)


def decode_ids(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's `doc_id` and the `text` decoded from `ids`, skipping null and unknown ids."""

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield {"doc_id": batch["doc_id"], "text": vocabulary.decode(batch["ids"])}

    ids_df = encoded_df.select(
        col("doc_id").cast("long"), col("ids").cast("array<int>")
    )
    return map_batches(ids_df, decode_batches, "doc_id BIGINT, text STRING")
