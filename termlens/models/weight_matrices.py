"""Scoring for linear models that are small enough to broadcast as dense matrices.

This keeps one row per review and variant. Joining reviews with the weights would instead produce a
row per term and category, all of which would have to be aggregated again.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    col,
    collect_list,
    count_distinct,
    explode,
    lit,
    sequence,
    struct,
)
from pyspark.sql.types import StructType

from termlens.limits import BROADCAST_BYTES
from termlens.sources.local import local_table

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sentinel term for a category's intercept. Real terms are never empty.
INTERCEPT = ""
# Scores within this tolerance are tied, so predictions do not depend on summation order.
TIE_TOLERANCE = 1e-9

# The sorted categories, the terms, the term-by-category weights, and each category's `per_term`.
Matrix = tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]

_PREDICTION_SCHEMA = "n_matched BIGINT, predicted STRING, probability DOUBLE"
_BYTES_PER_WEIGHT, _BYTES_PER_NAME = 8, 64
_MAX_WEIGHTS_PER_CHUNK = 100_000


def can_broadcast_matrices(weights: DataFrame, variants: Sequence[str]) -> bool:
    """Return whether `weights` is non-empty and all its matrices fit within the broadcast limit."""
    n_terms = count_distinct("term")
    n_categories = count_distinct("category")
    n_bytes = (
        n_terms * n_categories * _BYTES_PER_WEIGHT
        + (n_terms + n_categories) * _BYTES_PER_NAME
    )
    total_bytes = (
        weights.groupBy(*variants)
        .agg(n_bytes.alias("_size"))
        .agg(F.sum("_size"))
        .first()[0]
    )
    return 0 < (total_bytes or 0) <= BROADCAST_BYTES.of(weights.sparkSession)


def predict_by_matrices(
    reviews: DataFrame,
    weights: DataFrame,
    variants: Sequence[str],
    condition: str,
    passthrough_columns: Sequence[str],
) -> DataFrame:
    """Predict from `tokens` for each review-variant pair that satisfies `condition`.

    The result has the `passthrough_columns` followed by the prediction columns.
    """
    variant_ids, matrices = _build_matrices(weights, variants)
    review_variants = (
        reviews.where("tokens IS NOT NULL")
        .withColumn("_variant", explode(sequence(lit(0), lit(len(matrices) - 1))))
        .join(broadcast(variant_ids), "_variant")
        .where(condition)
        .select(
            *passthrough_columns,
            "_variant",
            array_append("tokens", INTERCEPT).alias("tokens"),
        )
    )
    schema = StructType(
        [
            *review_variants.select(*passthrough_columns).schema,
            *StructType.fromDDL(_PREDICTION_SCHEMA),
        ]
    )
    broadcast_matrices = reviews.sparkSession.sparkContext.broadcast(matrices)
    return review_variants.mapInArrow(
        partial(_predict_batches, broadcast_matrices), schema
    )


def _build_matrices(
    weights: DataFrame, variants: Sequence[str]
) -> tuple[DataFrame, list[Matrix]]:
    """Return a lookup table of `_variant` IDs and the list of matrices indexed by those IDs."""
    join_keys = [*variants, "category"]
    intercepts = defaultdict(list)
    rows = (
        weights.where(col("term") == INTERCEPT).select(*join_keys, "per_term").collect()
    )
    for row in sorted(rows, key=lambda row: row.category):
        intercepts[row[: len(variants)]].append(row)
    category_index = [
        (*variant, row.category, variant_id, column)
        for variant_id, variant in enumerate(intercepts)
        for column, row in enumerate(intercepts[variant])
    ]
    schema = ", ".join(
        f"`{name}` {dtype}" for name, dtype in weights.select(join_keys).dtypes
    )
    category_index = local_table(
        weights.sparkSession, category_index, f"{schema}, _variant INT, _column INT"
    )
    packed = (
        weights.join(broadcast(category_index), join_keys)
        .groupBy("_variant", "term")
        .agg(collect_list(struct("_column", "weight")).alias("cells"))
        .toArrow()
    )

    matrices = []
    for variant_id, intercept_rows in enumerate(intercepts.values()):
        terms = packed.filter(pc.equal(packed["_variant"], variant_id))
        cells = terms["cells"].combine_chunks()
        dense = np.zeros((len(terms), len(intercept_rows)))
        columns, values = cells.flatten().flatten()
        dense[cells.value_parent_indices(), columns] = values
        categories, per_term = zip(
            *((row.category, row.per_term) for row in intercept_rows)
        )
        axis_labels = pa.array(categories), terms["term"].combine_chunks()
        matrices.append((*axis_labels, dense, np.array(per_term)))
    return category_index.where("_column = 0").select(*variants, "_variant"), matrices


def _predict_batches(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        variant_ids = batch["_variant"].to_numpy()
        for variant_id in np.unique(variant_ids):
            yield _predict_batch(
                batch.filter(variant_ids == variant_id), shared.value[variant_id]
            )


def _predict_batch(reviews: pa.RecordBatch, matrix: Matrix) -> pa.RecordBatch:
    """Score a batch of reviews in chunks. Every review matches at least the intercept row."""
    categories, terms, weights, per_term = matrix
    term_indices = pc.index_in(reviews["tokens"].flatten(), terms)
    rows = term_indices.drop_null().to_numpy()
    lengths = np.bincount(
        reviews["tokens"].value_parent_indices().filter(term_indices.is_valid())
    )
    offsets = np.append(0, lengths.cumsum())
    n_matched = lengths - 1

    best_index = np.empty(len(reviews), np.int64)
    probability = np.empty(len(reviews))
    chunk_ids = offsets[:-1] * len(categories) // _MAX_WEIGHTS_PER_CHUNK
    for start, end in pairwise(
        np.flatnonzero(np.diff(chunk_ids, prepend=-1, append=-1))
    ):
        matched_weights = weights[rows[offsets[start] : offsets[end]]]
        scores = np.add.reduceat(matched_weights, offsets[start:end] - offsets[start])
        scores += n_matched[start:end, None] * per_term
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        best_index[start:end] = np.argmax(odds >= np.exp(-TIE_TOLERANCE), axis=1)
        probability[start:end] = odds[
            np.arange(end - start), best_index[start:end]
        ] / odds.sum(axis=1)
    return (
        reviews.drop_columns(["_variant", "tokens"])
        .append_column("n_matched", pa.array(n_matched))
        .append_column("predicted", categories.take(best_index))
        .append_column("probability", pa.array(probability))
    )
