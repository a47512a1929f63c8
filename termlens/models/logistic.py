"""One-vs-rest logistic regression on binary term presence features.

Each category has `k` + 1 weights, regardless of the number of categories. Executors aggregate its
gradient and Hessian and compute its Newton step, so the weights stay distributed throughout.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_repeat, col, collect_list, expr, lit

from termlens.corpus import Corpus
from termlens.models.linear import INTERCEPT, LinearModel
from termlens.operators.cleaning import postings
from termlens.operators.counting import TermCounts
from termlens.operators.joins import deduplicate_with_counts
from termlens.operators.materialize import (
    SizedFrame,
    materialize,
    materialize_with_metrics,
    materialize_with_size,
)
from termlens.operators.scoring import DEFAULT_K, label_totals, select_terms
from termlens.operators.wordlists import to_word_list

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PARTIAL_SUMS_SCHEMA = "label STRING, weights ARRAY<DOUBLE>, loss DOUBLE, system BINARY"
_NEWTON_STEP_SCHEMA = "label STRING, weights ARRAY<DOUBLE>, loss DOUBLE"
# Just enough regularization to keep the intercept finite for a single-category corpus.
_INTERCEPT_PENALTY = 0.01


def fit_logistic(
    corpus: Corpus, k: int = DEFAULT_K, penalty: float = 1.0, tolerance: float = 0.01
) -> LinearModel:
    """Select `k` terms per category, then fit their weights with an L2 `penalty`.

    Training stops when the relative decrease in total loss falls below `tolerance`.
    """
    counts = corpus.counts()
    selected_terms = materialize_with_size(
        select_terms(counts, k).selectExpr(
            "category AS label", "int(rank) AS rank", "term"
        )
    )
    examples = _build_training_examples(corpus, counts, selected_terms)
    # Initial values print as long as fitted ones, so the size estimate holds for every iteration.
    initial_weights = array_repeat(lit(math.pi / 1e9), k + 1).alias("weights")
    fitted = materialize_with_size(
        counts.sizes.select(col("category").alias("label"), initial_weights)
    )

    loss, previous_loss = math.inf, None
    while previous_loss is None or loss < (1 - tolerance) * previous_loss:
        joined = examples.join(fitted.lookup, "label").sortWithinPartitions("label")
        partial_sums = (
            joined.mapInArrow(_accumulate_loss_and_derivatives, _PARTIAL_SUMS_SCHEMA)
            .repartition("label")
            .sortWithinPartitions("label")
        )
        updated, metrics = materialize_with_metrics(
            partial_sums.mapInArrow(
                partial(_newton_step, penalty=penalty), _NEWTON_STEP_SCHEMA
            ),
            loss=F.sum("loss"),
        )
        fitted = SizedFrame(updated.drop("loss"), fitted.n_rows, fitted.is_small)
        previous_loss, loss = loss, metrics["loss"] or 0

    # Rescale the one-vs-rest log-odds, since their softmax would otherwise double-count evidence.
    scale = 1 - 1 / max(fitted.n_rows, 1)
    intercepts = fitted.rows.select("label", lit(0), lit(INTERCEPT))
    weights = (
        selected_terms.rows.union(intercepts)
        .join(fitted.lookup, "label")
        .select(
            lit(k).alias("k"),
            col("label").alias("category"),
            "term",
            (expr("weights[rank]") * scale).alias("weight"),
            lit(0.0).alias("per_term"),
        )
    )
    return LinearModel(
        weights, selected_terms.rows.select("term").distinct(), corpus.stopwords
    )


def _build_training_examples(
    corpus: Corpus, counts: TermCounts, selected_terms: SizedFrame
) -> DataFrame:
    """Build weighted training examples for each label.

    Each row represents `n` reviews that contain the label's terms at `ranks`. Of those reviews,
    `members` are positive examples.
    """
    matches = corpus.carrying("review_id").matches(to_word_list(selected_terms.rows))
    matched = materialize(
        postings(deduplicate_with_counts(matches))
        .join(selected_terms.lookup, "term")
        .groupBy("review_id", "label", "category", "copies")
        .agg(collect_list("rank").alias("ranks"))
        .selectExpr(
            "label",
            "ranks",
            "copies AS n",
            "IF(category = label, copies, 0) AS members",
        )
    )
    # Aggregate all reviews that contain none of a label's terms into a single example.
    totals = label_totals(counts).selectExpr(
        "category AS label", "n_docs AS n", "n_cat AS members"
    )
    signed_counts = totals.union(matched.selectExpr("label", "-n", "-members")).groupBy(
        "label"
    )
    unmatched = signed_counts.agg(
        array().cast("array<int>"), F.sum("n"), F.sum("members")
    )
    return matched.union(materialize(unmatched))


def _split_by_label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches that are sorted by label into single-label slices."""
    for batch in batches:
        codes = batch["label"].dictionary_encode().indices.to_numpy()
        boundaries = np.flatnonzero(np.diff(codes, prepend=-1, append=-1))
        yield from (batch[start:end] for start, end in pairwise(boundaries))


def _accumulate_loss_and_derivatives(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each label's partial loss and `system`: the Hessian stacked on top of the gradient."""
    for examples in _split_by_label(batches):
        weights = examples["weights"][0].values.to_numpy()
        ranks = examples["ranks"]
        n_reviews = examples["n"].to_numpy()
        n_positive = examples["members"].to_numpy()
        features = np.zeros((len(examples), len(weights)))
        features[:, 0] = 1
        features[
            np.repeat(np.arange(len(n_reviews)), ranks.value_lengths()), ranks.flatten()
        ] = 1

        logits = features @ weights
        softplus = np.logaddexp(0, logits)
        probs = np.exp(logits - softplus)
        hessian = (features.T * (n_reviews * probs * (1 - probs))) @ features
        system = np.vstack([hessian, (n_reviews * probs - n_positive) @ features])
        loss = n_reviews @ softplus - n_positive @ logits
        first_row = examples.select(["label", "weights"])[:1]
        yield first_row.append_column("loss", [loss]).append_column(
            "system", [system.tobytes()]
        )


def _newton_step(
    batches: Iterable[pa.RecordBatch], penalty: float
) -> Iterator[pa.RecordBatch]:
    """Yield each label's weights after one Newton step, and its penalized loss before the step."""
    for label, parts in groupby(
        _split_by_label(batches), lambda part: part["label"][0].as_py()
    ):
        loss = system = 0
        for part in parts:
            weights = part["weights"][0].values.to_numpy()
            loss += part["loss"].to_numpy().sum()
            system += sum(np.frombuffer(value.as_buffer()) for value in part["system"])
        system = system.reshape(-1, len(weights))
        penalties = np.append(_INTERCEPT_PENALTY, np.full(len(weights) - 1, penalty))
        step = np.linalg.solve(
            system[:-1] + np.diag(penalties), system[-1] + penalties * weights
        )
        loss += penalties @ weights**2 / 2
        yield pa.record_batch(
            {"label": [label], "weights": [weights - step], "loss": [loss]}
        )
