"""Topic modeling by expectation-maximization (EM), and the topic mixture of each category.

The model is latent Dirichlet allocation with smoothed point estimates (Asuncion et al., "On
Smoothing and Inference for Topic Models", 2009). Terms are hashed into a fixed number of buckets,
so each iteration uses every term and review while the model size stays bounded. The vocabulary is
never collected to the driver: topics are labeled by joining it with the buckets.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from termlens.corpus import Corpus
from termlens.functions.evaluation import pushdown_barrier
from termlens.operators.materialize import materialize
from termlens.operators.ranking import top_k
from termlens.sources.local import local_table

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOPIC_SCHEMA = "category STRING, topic_no INT, share DOUBLE, corpus_share DOUBLE, topic_terms ARRAY<STRING>"

# The bucket-to-row index, each row's IDF weight, and each row's expected count per topic.
Model = tuple[np.ndarray, np.ndarray, np.ndarray]
# The log-likelihood and the expected counts.
SufficientStats = tuple[float, np.ndarray]

# Partial sums from the tasks are reduced in slices of at most this many values.
_SLICE = 2**18
_REVIEW_SMOOTHING, _TERM_SMOOTHING = 0.1, 0.1
# Review topic mixtures have converged once their mean L1 change falls below this.
_MIXTURE_TOLERANCE = 0.01
_TOKENS_PER_BATCH = 20_000
# Warm-start on a sample of about this many tokens, which saves most of the distributed iterations.
_INIT_TOKENS = 100_000


def compute_topic_mixture(
    corpus: Corpus,
    topics: int = 12,
    buckets: int = 2**17,
    described_by: int = 10,
    tolerance: float = 0.002,
    seed: int = 0,
) -> DataFrame:
    """Return one row per category and topic, to find themes shared across categories.

    `share` is the topic's mean weight over the category's reviews with at least one term, and
    `corpus_share` is the same mean over all categories. `topic_terms` lists the topic's
    `described_by` most distinctive terms. Tokens are weighted by inverse document frequency (IDF)
    to downweight common terms. Training stops when the relative gain in log-likelihood falls below
    `tolerance`.
    """
    spark = corpus.docs.sparkSession
    bucket_expr = f"int(pmod(xxhash64(term), {buckets}))"
    sequences = corpus.carrying().term_sequences()
    reviews = materialize(
        sequences.select("category", pushdown_barrier(col("tokens")).alias("tokens"))
        .where("size(tokens) > 0")
        .selectExpr("category", f"transform(tokens, term -> {bucket_expr}) AS buckets")
    )
    n_reviews, n_tokens = reviews.selectExpr("count(*)", "sum(size(buckets))").first()
    if not n_reviews:
        return local_table(spark, [], TOPIC_SCHEMA)

    doc_freqs = (
        reviews.selectExpr("explode(array_distinct(buckets)) AS bucket")
        .groupBy("bucket")
        .count()
    )
    doc_freqs = doc_freqs.toArrow().sort_by("bucket")
    bucket_to_row = np.zeros(buckets, np.int32)
    bucket_to_row[doc_freqs["bucket"]] = np.arange(len(doc_freqs))
    idf = np.log((n_reviews + 1) / doc_freqs["count"].to_numpy()).astype(np.float32)

    is_sampled = pmod(xxhash64("buckets"), lit(n_tokens)) < _INIT_TOKENS
    sample = (
        reviews.where(is_sampled).select("buckets").distinct().toArrow().to_batches()
    )
    initial_counts = np.random.default_rng(seed).gamma(4, size=(len(doc_freqs), topics))
    counts = _fit_em(
        initial_counts,
        lambda counts: _compute_expected_counts(sample, (bucket_to_row, idf, counts)),
        tolerance / 10,
    )
    counts = _fit_em(
        counts,
        lambda counts: _distributed_e_step(reviews, (bucket_to_row, idf, counts)),
        tolerance,
    )

    broadcast_model = spark.sparkContext.broadcast((bucket_to_row, idf, counts))
    mixtures = materialize(
        reviews.mapInArrow(
            partial(_compute_topic_mixtures, broadcast_model),
            "category STRING, mix ARRAY<DOUBLE>",
        )
        .select("category", posexplode("mix").alias("topic_no", "weight"))
        .groupBy("category", "topic_no")
        .agg(avg("weight").alias("share"), F.sum("weight").alias("weight"))
    )
    corpus_shares = mixtures.groupBy("topic_no").agg(
        (F.sum("weight") / n_reviews).alias("corpus_share")
    )
    term_counts = (
        corpus.occurrences()
        .groupBy("term")
        .count()
        .withColumn("bucket", expr(bucket_expr))
    )
    bucket_scores = doc_freqs.select(["bucket"]).append_column(
        "merits", _to_list_array(_compute_divergence_scores(counts, idf))
    )
    topic_terms = _describe_topics(
        term_counts, spark.createDataFrame(bucket_scores), described_by
    )
    # Safe to broadcast: there is only one row per topic.
    topic_summary = broadcast(corpus_shares.join(topic_terms, "topic_no"))
    return mixtures.join(topic_summary, "topic_no").select(
        "category", "topic_no", "share", "corpus_share", "topic_terms"
    )


def _fit_em(
    counts: np.ndarray,
    e_step: Callable[[np.ndarray], SufficientStats],
    tolerance: float,
) -> np.ndarray:
    """Update the bucket-topic counts with `e_step` until the log-likelihood converges."""
    previous_log_likelihood, gain = -np.inf, 0.0
    while True:
        log_likelihood, counts = e_step(counts)
        # Gains grow at first after random initialization, so only stop once they are decreasing.
        previous_gain = gain
        gain = log_likelihood - previous_log_likelihood
        if gain <= tolerance * -log_likelihood and gain <= previous_gain < np.inf:
            return counts
        previous_log_likelihood = log_likelihood


def _distributed_e_step(reviews: DataFrame, model: Model) -> SufficientStats:
    """Run `_compute_expected_counts` over all reviews.

    Partial sums are reduced on the executors, so the driver receives only the total.
    """
    broadcast_model = reviews.sparkSession.sparkContext.broadcast(model)
    n_slices = model[2].size // _SLICE + 1

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = np.array_split(
            np.append(*_compute_expected_counts(batches, broadcast_model.value)),
            n_slices,
        )
        for slice_id, values in enumerate(slices):
            yield pa.record_batch({"slice": [slice_id], "sums": [values.tobytes()]})

    partial_sums = (
        reviews.select("buckets")
        .mapInArrow(compute_partial_sums, "slice BIGINT, sums BINARY")
        .rdd
    )
    totals = partial_sums.mapValues(np.frombuffer).reduceByKey(np.add, n_slices)
    sums = np.concatenate([total for _, total in sorted(totals.collect())])
    totals.cleanShuffleDependencies()
    broadcast_model.destroy()
    return sums[0], sums[1:].reshape(model[2].shape)


def _compute_expected_counts(
    batches: Iterable[pa.RecordBatch], model: Model
) -> SufficientStats:
    """Return the log-likelihood and expected bucket-topic counts for the given reviews."""
    log_likelihood = 0.0
    counts = np.zeros(model[2].shape[::-1])
    for _, _, rows, responsibilities, chunk_log_likelihood in _infer_topics(
        batches, model
    ):
        log_likelihood += chunk_log_likelihood
        for topic_counts, topic_responsibilities in zip(counts, responsibilities):
            np.add.at(topic_counts, rows, topic_responsibilities.astype(np.float64))
    return log_likelihood, counts.T


def _compute_topic_mixtures(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for reviews, mixtures, *_ in _infer_topics(batches, shared.value):
        mixtures = mixtures / mixtures.sum(axis=0, dtype=np.float64)
        yield pa.record_batch(
            {"category": reviews["category"], "mix": _to_list_array(mixtures.T)}
        )


def _infer_topics(batches: Iterable[pa.RecordBatch], model: Model) -> Iterator[tuple]:
    """Infer topic mixtures for one chunk of reviews at a time.

    Yields the reviews, their mixtures, each token's model row and IDF-weighted topic
    responsibilities, and the chunk's log-likelihood.
    """
    bucket_to_row, idf, counts = model
    smoothed = counts + _TERM_SMOOTHING
    bucket_probs = np.ascontiguousarray((smoothed / smoothed.sum(axis=0)).T, np.float32)
    for batch in batches:
        chunk_ids = batch["buckets"].offsets.to_numpy()[:-1] // _TOKENS_PER_BATCH
        for start, end in pairwise(
            np.flatnonzero(np.diff(chunk_ids, prepend=-1, append=-1))
        ):
            reviews = batch[start:end]
            lengths = reviews["buckets"].value_lengths().to_numpy()
            rows = bucket_to_row[reviews["buckets"].flatten()]
            token_probs = bucket_probs.take(rows, axis=1)
            weights = idf[rows]
            mixtures = np.full(
                (len(token_probs), len(reviews)), 1 / len(token_probs), np.float32
            )
            delta = 1.0
            while delta > _MIXTURE_TOLERANCE:
                responsibilities = token_probs * np.repeat(mixtures, lengths, axis=1)
                marginals = responsibilities.sum(axis=0)
                responsibilities *= weights / marginals
                sums = (
                    np.add.reduceat(responsibilities, lengths.cumsum() - lengths, 1)
                    + _REVIEW_SMOOTHING
                )
                previous_mixtures = mixtures
                mixtures = sums / sums.sum(axis=0)
                delta = np.abs(mixtures - previous_mixtures).sum(axis=0).mean()
            yield reviews, mixtures, rows, responsibilities, float(
                weights @ np.log(marginals)
            )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _compute_divergence_scores(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return each bucket's per-token contribution to each topic's KL divergence from the corpus."""
    smoothed = counts + _TERM_SMOOTHING
    bucket_probs = smoothed / smoothed.sum(axis=0)
    totals = smoothed.sum(axis=1, keepdims=True)
    return (
        bucket_probs
        * np.log(bucket_probs * totals.sum() / totals)
        * idf[:, None]
        / totals
    )


def _describe_topics(
    term_counts: DataFrame, bucket_scores: DataFrame, size: int
) -> DataFrame:
    """Return the `size` most distinctive terms of each topic as `topic_terms`.

    `bucket_scores` has at most one row per bucket, so it is safe to broadcast.
    """
    scored = term_counts.join(broadcast(bucket_scores), "bucket").select(
        "term", "count", posexplode("merits").alias("topic_no", "merit")
    )
    top_terms = top_k(
        scored, ["topic_no"], [expr("merit * count").desc(), "term"], size
    )
    terms_by_rank = sort_array(collect_list(struct("rank", "term")))["term"]
    return top_terms.groupBy("topic_no").agg(terms_by_rank.alias("topic_terms"))
