"""Language identification with a byte-level convolutional network (see `termlens.llm.byte_network`).

The network is trained on windows from a bounded sample of labelled documents. Inference scores
every window of every text in one scan without a shuffle, then takes a length-weighted vote per text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, expr, xxhash64

from termlens.llm.arrays import to_byte_buffer
from termlens.llm.byte_network import (
    WINDOW_BYTES,
    WINDOW_STRIDE,
    ByteNetwork,
    split_into_windows,
    train_network,
    extract_windows,
)
from termlens.llm.documents import repartition_if_small, text_or_empty
from termlens.llm.tasks import Columns, map_blocks
from termlens.operators.materialize import materialize_lookup_table

UNDETERMINED = "und"

_WINDOWS_PER_EXAMPLE = 8


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and the language of each class. Both are unset if there was no training data."""

    languages: tuple[str, ...] = ()
    network: ByteNetwork | None = None

    def predict(self, block: pa.RecordBatch) -> Columns:
        """Predict the language of each text in a block, scored by its share of the weighted vote."""
        predictions = np.full(len(block), len(self.languages))
        scores = np.zeros(len(block))
        has_letter = pc.match_substring_regex(block["text"], r"\pL")
        valid_rows = np.flatnonzero(has_letter)
        if self.network and len(valid_rows):
            windows, text_indices, weights = split_into_windows(
                *to_byte_buffer(block["text"].filter(has_letter))
            )
            weighted_probs = self.network.probabilities(windows).T * weights
            votes = np.array(
                [
                    np.bincount(text_indices, class_probs)
                    for class_probs in weighted_probs
                ]
            )
            predictions[valid_rows], scores[valid_rows] = votes.argmax(0), votes.max(
                0
            ) / votes.sum(0)
        predicted_langs = pa.array([*self.languages, UNDETERMINED]).take(predictions)
        return {
            "doc_id": block["doc_id"],
            "lang_pred": predicted_langs,
            "score": scores,
        }


def train_language_identifier(
    df: DataFrame, max_examples: int = 8000, n_filters: int = 16
) -> LanguageIdentifier:
    """Train on the `text` and `lang` of at most `max_examples` documents.

    Documents are sampled by text hash and balanced across languages as far as the data allows, so
    rare languages are learned too. Duplicate texts count once, so they cannot dominate the sample.
    Windows are spread evenly over each text. Rows with a null language or a null or empty text are
    ignored. `n_filters` is per filter width; increase it when there are many languages.
    """
    labelled_df = df.where("lang IS NOT NULL AND text != ''").selectExpr(
        "string(lang) AS lang", "binary(text) AS text"
    )
    n_texts = count_distinct(xxhash64("text")).alias("n_texts")
    lang_counts_df = materialize_lookup_table(labelled_df.groupBy("lang").agg(n_texts))
    n_windows_sql = (
        f"least({_WINDOWS_PER_EXAMPLE}, ceil(length(text) / {WINDOW_STRIDE}))"
    )
    examples = (
        labelled_df.join(lang_counts_df, "lang")
        # Approximate rank of the text within its language, in pseudo-random order.
        .withColumn(
            "place", expr("floor((xxhash64(text) / pow(2, 64) + 0.5) * n_texts)")
        )
        .where(col("place") < max_examples)
        .selectExpr(
            "place",
            "lang",
            f"""transform(sequence(0, {n_windows_sql} - 1), number -> substring(
                text, 1 + number * length(text) DIV {n_windows_sql}, {WINDOW_BYTES})) AS windows""",
        )
        .distinct()
        .orderBy("place", "lang", "windows")
        .take(max_examples)
    )
    if not examples:
        return LanguageIdentifier()
    window_langs = [row.lang for row in examples for _ in row.windows]
    languages, labels = np.unique(
        np.array(window_langs, dtype=object), return_inverse=True
    )
    data, offsets = to_byte_buffer(
        pa.array([window for row in examples for window in row.windows])
    )
    windows = extract_windows(data, offsets[:-1], np.diff(offsets))
    return LanguageIdentifier(
        tuple(languages), train_network(windows, labels, n_filters)
    )


def identify_languages(df: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Return each row's `doc_id`, `lang_pred` and `score` (0 to 1), based only on its full text.

    Texts that are null or contain no letters get `und` with a score of 0, as do all texts if the
    model had no training data. Ties go to the first language by name. Rows are classified
    independently, including those with a null or duplicate `doc_id`. Other columns are ignored.
    """
    texts_df = repartition_if_small(df).select(
        col("doc_id").cast("long"), text_or_empty()
    )
    return map_blocks(
        texts_df, model.predict, "doc_id BIGINT, lang_pred STRING, score DOUBLE"
    )
