"""Document scoring with a hashed maximum-entropy language model trained on Spark.

A word's probability is the probability of its slot given the context (see `termlens.llm.maxent`)
times its relative frequency within the slot, which comes from exact counts over the full
vocabulary. The count table grows with the corpus, so it stays distributed: only frequent words are
broadcast to tasks, and rare words are looked up with a join.

Training uses iterative parameter mixing (McDonald et al., 2010). In each round, every task starts
from the same weights and takes gradient steps over its own partition. Each weight row is then
updated by the mean of the per-task deltas, weighted by token count.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, pmod, xxhash64

from termlens.llm.arrays import sizes_to_offsets, to_list_array
from termlens.llm.documents import Documents, repartition_if_small, text_or_empty
from termlens.llm.lexicon import N_PREFIXES, Lexicon, Tokens
from termlens.llm.maxent import WIDTH, SlotModel
from termlens.llm.parcels import PAYLOAD_SCHEMA, pack_records, unpack_records
from termlens.llm.staging import staging, store
from termlens.llm.tasks import Columns, map_batches, map_blocks, map_partitions
from termlens.operators.joins import get_shuffle_partitions

# A word is frequent if its share of all tokens exceeds 1 / MAX_FREQUENT_WORDS, which also bounds
# the number of frequent words.
MAX_FREQUENT_WORDS = 1 << 21

_WEIGHT_DELTA_DTYPE = np.dtype(
    [("row", "i4"), ("n_tokens", "f4"), ("change", "f2", WIDTH)]
)
_SCORED_SCHEMA = (
    "key BIGINT, doc_id BIGINT, n_tokens BIGINT, slot_score DOUBLE, frequent_score DOUBLE,"
    " rare_words ARRAY<BIGINT>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: counts (`n` per `word` hash), corpus totals, lexicon and slot model."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    lexicon: Lexicon
    slots: SlotModel


def _count_words(block: pa.RecordBatch) -> Columns:
    tokens = Tokens.of(block["text"])
    codes, word_hashes = pd.factorize(tokens.hashes)
    prefixes = np.empty(len(word_hashes), np.int32)
    prefixes[codes] = tokens.leads
    return {"word": word_hashes, "lead": prefixes, "n": np.bincount(codes)}


def _train_partition(
    blocks: Iterable[pa.RecordBatch], shared: Broadcast, n_parts: int
) -> Iterator[Columns]:
    """Train a copy of the model on one partition and yield the deltas of the updated weight rows."""
    lexicon, initial_model = _restore(shared)
    model = SlotModel(initial_model.weights.copy(), initial_model.priors)
    token_counts = np.zeros(len(model.weights), np.int64)
    for block in blocks:
        _, contexts, slots = lexicon.describe(Tokens.of(block["text"]))
        # Shuffle the tokens; otherwise each mini-batch would be biased towards one document.
        order = np.random.default_rng(0).permutation(len(slots))
        model.learn(contexts.take(order, axis=1), slots[order], token_counts)
    rows = np.flatnonzero(token_counts)
    deltas = np.rec.fromarrays(
        [rows, token_counts[rows], (model.weights - initial_model.weights)[rows]],
        _WEIGHT_DELTA_DTYPE,
    )
    yield pack_records(deltas, rows % n_parts)


def _average_deltas(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[Columns]:
    """Compute the token-weighted mean delta of each weight row in constant memory."""
    sums = np.zeros((n_rows, WIDTH))
    n_tokens = np.zeros(n_rows)
    for batch in batches:
        deltas = unpack_records(batch, _WEIGHT_DELTA_DTYPE)
        weights = deltas["n_tokens"].astype(np.float64)
        flat_indices = deltas["row"][:, None] * np.int64(WIDTH) + np.arange(WIDTH)
        np.add.at(
            sums.ravel(),
            flat_indices.ravel(),
            (deltas["change"] * weights[:, None]).ravel(),
        )
        np.add.at(n_tokens, deltas["row"], weights)
    rows = np.flatnonzero(n_tokens)
    means = np.rec.fromarrays(
        [rows, n_tokens[rows], sums[rows] / n_tokens[rows, None]], _WEIGHT_DELTA_DTYPE
    )
    yield pack_records(means, np.zeros_like(rows))


def _score_block(block: pa.RecordBatch, shared: Broadcast) -> Columns:
    lexicon, model = _restore(shared)
    tokens = Tokens.of(block["text"])
    ranks, contexts, slots = lexicon.describe(tokens)
    slot_scores = (
        model.log10_probabilities(contexts, slots) - np.log10(lexicon.masses)[slots]
    )
    log_counts = np.append(np.log10(lexicon.counts + 1), 0)[ranks]
    return {
        "key": block["key"],
        "doc_id": block["doc_id"],
        "n_tokens": np.diff(tokens.bounds),
        "slot_score": tokens.per_text(slot_scores),
        "frequent_score": tokens.per_text(log_counts),
        "rare_words": to_list_array(
            tokens.hashes[ranks < 0], sizes_to_offsets(ranks < 0)[tokens.bounds]
        ),
    }


def _broadcast_model(
    texts: DataFrame, lexicon: Lexicon, slot_model: SlotModel
) -> Broadcast:
    """Broadcast the bounded-size model state as plain arrays, so unpickling needs no custom class."""
    return texts.sparkSession.sparkContext.broadcast((vars(lexicon), vars(slot_model)))


def _restore(shared: Broadcast) -> tuple[Lexicon, SlotModel]:
    lexicon_fields, model_fields = shared.value
    return Lexicon(**lexicon_fields), SlotModel(**model_fields)


def _train_round(texts: DataFrame, lexicon: Lexicon, slot_model: SlotModel) -> None:
    """Run one training pass over `texts` and update the weights in place."""
    broadcast = _broadcast_model(texts, lexicon, slot_model)
    n_parts = get_shuffle_partitions(texts.sparkSession)
    deltas_df = map_partitions(
        texts,
        partial(_train_partition, shared=broadcast, n_parts=n_parts),
        PAYLOAD_SCHEMA,
    )
    average_fn = partial(_average_deltas, n_rows=len(slot_model.weights))
    with staging(texts.sparkSession) as stage:
        payloads_df = stage(
            map_batches(
                deltas_df.repartition("destination"), average_fn, PAYLOAD_SCHEMA
            )
        )
        mean_deltas = unpack_records(payloads_df.toArrow(), _WEIGHT_DELTA_DTYPE)
    slot_model.weights[mean_deltas["row"]] += mean_deltas["change"]
    broadcast.destroy()


def train_language_model(
    df: DataFrame, hash_bits: int = 16, rounds: int = 2, epochs: int = 1
) -> LanguageModel:
    """Train a model on all tokens in `df`. Each round of an epoch uses a disjoint subset of rows.

    Each feature has `2**hash_bits` weight rows. Tokens are words with A to Z lowercased, plus one
    end token per text, so a null or empty text is one token. Rows are not deduplicated.
    """
    texts = repartition_if_small(df).select(
        xxhash64("doc_id").alias("lot"), text_or_empty()
    )
    partial_counts_df = map_blocks(
        texts, _count_words, "word BIGINT, lead INT, n BIGINT"
    )
    counts_df = store(
        partial_counts_df.groupBy("word").agg(
            F.min("lead").alias("lead"), F.sum("n").alias("n")
        )
    )
    n_tokens = 0
    n_distinct = 0
    prefix_masses = np.zeros(N_PREFIXES)
    for prefix, token_count, distinct_count in (
        counts_df.groupBy("lead").agg(F.sum("n"), count("*")).collect()
    ):
        n_tokens = n_tokens + token_count
        n_distinct = n_distinct + distinct_count
        prefix_masses[prefix] = token_count + distinct_count

    frequent_df = counts_df.where(col("n") > n_tokens // MAX_FREQUENT_WORDS)
    lexicon = Lexicon.build(frequent_df.toArrow(), prefix_masses)
    slot_model = SlotModel.untrained(lexicon.masses, hash_bits)
    for round_idx in range(epochs * rounds):
        _train_round(
            texts.where(pmod("lot", lit(rounds)) == round_idx % rounds),
            lexicon,
            slot_model,
        )
    return LanguageModel(counts_df, n_tokens, n_distinct, lexicon, slot_model)


def score_documents(df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each document.

    `score` is the log10 probability of the full text under the model, and `base_score` is the same
    under a unigram model with add-one smoothing. A null or empty text is scored as its end token.
    Every row is scored, even if its id is null or duplicated or the model was trained on no rows.
    """
    texts = Documents.of(df).texts
    score_fn = partial(
        _score_block, shared=_broadcast_model(texts, model.lexicon, model.slots)
    )
    log_total = math.log10(model.n_tokens + model.n_distinct + 1)
    with staging(df.sparkSession) as stage:
        scored_df = stage(map_blocks(texts, score_fn, _SCORED_SCHEMA))
        rare_scores_df = (
            scored_df.select("key", explode("rare_words").alias("word"))
            .join(model.counts, "word")
            .groupBy("key")
            .agg(
                count("*").alias("n_rare_known"),
                expr("sum(log10(n + 1)) AS rare_score"),
            )
        )
        log_counts = expr("frequent_score + coalesce(rare_score, 0)")
        return store(
            scored_df.withColumn("n_frequent", expr("n_tokens - size(rare_words)"))
            .join(rare_scores_df, "key", "left")
            .select(
                "doc_id",
                "n_tokens",
                expr("n_frequent + coalesce(n_rare_known, 0) AS n_known"),
                (log_counts - col("n_tokens") * log_total).alias("base_score"),
                (log_counts + col("slot_score")).alias("score"),
            )
        )
