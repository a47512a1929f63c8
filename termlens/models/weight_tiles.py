"""Scoring by sparse matrix multiplication for linear models that are too large to broadcast.

Reviews are partitioned into tiles and categories into blocks, and each task scores one tile against
one block. It processes the reviews in chunks and returns only the candidate categories. Apart from
one copy of the dictionary, task size therefore does not grow with more reviews or categories.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise
from operator import and_, eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    exp,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from termlens.functions.evaluation import pushdown_barrier, let
from termlens.limits import TASK_ROWS
from termlens.models.weight_matrices import INTERCEPT, TIE_TOLERANCE
from termlens.operators.materialize import materialize_lookup_table, materialize
from termlens.operators.ranking import add_row_numbers
from termlens.sources.local import local_table

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CANDIDATE_SCHEMA = "n_matched BIGINT, name STRING, score DOUBLE, mass DOUBLE"
_FIRST_BEST_INDEX = (
    f"int(array_position(transform(odds, x -> x >= exp(-{TIE_TOLERANCE})), true)) - 1"
)
_TOTAL_ODDS = (
    "aggregate(zip_with(odds, contenders.mass, (x, n) -> x * n), 0D, (s, x) -> s + x)"
)
_MAX_WEIGHTS_PER_CHUNK = 100_000


class _WeightBlocks(NamedTuple):
    """A model split into numbered blocks, with each `_block`'s variant and packed weights."""

    n_blocks: int
    owners: DataFrame
    packed: DataFrame


def predict_by_tiles(
    reviews: DataFrame,
    weights: DataFrame,
    variants: Sequence[str],
    condition: str,
    kept: Sequence[str],
) -> DataFrame:
    """Predict from `tokens` for each review-variant pair that satisfies `condition`.

    The result has the `kept` columns followed by the prediction columns.
    """
    spark = reviews.sparkSession
    task_rows = max(TASK_ROWS.of(spark), 1)
    parallelism = spark.sparkContext.defaultParallelism
    blocks = _split_into_blocks(weights, variants, task_rows)
    review_blocks = (
        materialize(reviews.where("tokens IS NOT NULL"))
        .withColumn("_block", _explode_range(blocks.n_blocks))
        .join(broadcast(blocks.owners), "_block")
        .where(condition)
    )
    block_loads = review_blocks.groupBy("_block").agg(
        expr("sum(size(tokens) + 1) AS load")
    )
    max_load = block_loads.agg(F.max("load")).first()[0] or 0
    n_tiles = max(max_load // task_rows + 1, parallelism // blocks.n_blocks)

    def group_by_task(df: DataFrame, tile_id: Column) -> GroupedData:
        task_id = col("_block") * n_tiles + col("_tile")
        keyed = df.withColumn("_tile", tile_id).withColumn("_task", task_id)
        return keyed.repartitionById(blocks.n_blocks * n_tiles, "_task").groupBy(
            "_task"
        )

    tiles = group_by_task(
        review_blocks.select(
            *kept, "_block", array_append("tokens", INTERCEPT).alias("tokens")
        ),
        pmod(xxhash64("review_id"), lit(n_tiles)).cast("int"),
    )
    replicated_blocks = group_by_task(blocks.packed, _explode_range(n_tiles))
    schema = StructType(
        [*review_blocks.select(*kept).schema, *StructType.fromDDL(_CANDIDATE_SCHEMA)]
    )
    candidates = tiles.cogroup(replicated_blocks).applyInArrow(
        lambda tile, block: _contenders(tile, block, kept), schema
    )
    return _select_prediction(candidates, kept)


def _explode_range(n: int) -> Column:
    return explode(sequence(lit(0), lit(n - 1)))


def _split_into_blocks(
    weights: DataFrame, variants: Sequence[str], size: int
) -> _WeightBlocks:
    """Assign each variant's categories to blocks round-robin.

    A block holds about `size` weights, or as many as the variant has terms if that is larger.
    """
    variant_sizes = (
        weights.groupBy(*variants).agg(count("*"), count_distinct("term")).collect()
    )
    block_variants = []
    cases = [lit(None).cast("array<int>")]
    for *variant, n_weights, n_terms in variant_sizes:
        start, end = len(block_variants), len(block_variants) + math.ceil(
            n_weights / max(size, n_terms)
        )
        is_variant = reduce(and_, map(eq, map(col, variants), variant), lit(True))
        cases.append(when(is_variant, sequence(lit(start), lit(end - 1))))
        block_variants += [(*variant, block_id) for block_id in range(start, end)]
    block_ids = coalesce(*cases)
    join_keys = [*variants, "category"]

    category_index = add_row_numbers(
        weights.where(col("term") == INTERCEPT).select(join_keys), join_keys, "_column"
    )
    block_offset = (col("_column") % F.size(block_ids)).cast("int")
    cells = weights.join(
        materialize_lookup_table(
            category_index.withColumn("_block", block_ids[block_offset])
        ),
        join_keys,
    )
    # Scores depend on the number of matched terms, so each block needs the full dictionary.
    terms = weights.where(F.size(block_ids) > 1).select(*variants, "term").distinct()
    block_terms = terms.withColumn("_block", explode(block_ids))
    packed = _pack(cells.unionByName(block_terms, allowMissingColumns=True))

    schema = ", ".join(
        f"`{name}` {dtype}" for name, dtype in block_terms.drop("term").dtypes
    )
    return _WeightBlocks(
        max(len(block_variants), 1),
        local_table(weights.sparkSession, block_variants, schema),
        packed,
    )


def _pack(weights: DataFrame) -> DataFrame:
    """Pack weights into one sparse row per block and term. The intercept row holds the `labels`."""
    label = when(col("term") == INTERCEPT, struct("category", "per_term")).alias(
        "label"
    )
    cell = when(col("_column").isNotNull(), struct("_column", "weight", label))
    return materialize(
        weights.groupBy("_block", "term")
        .agg(sort_array(collect_list(cell)).alias("cells"))
        .select(
            "_block",
            "term",
            col("cells._column").alias("columns"),
            col("cells.weight").alias("weights"),
            array_compact("cells.label").alias("labels"),
        )
    )


def _score_block(
    tokens: pa.Array, block: pa.Table
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the start index, `n_matched` and score matrix for each chunk of reviews."""
    columns, weights, labels = (
        block[name].combine_chunks() for name in ("columns", "weights", "labels")
    )
    row_sizes = columns.value_lengths().to_numpy()
    per_term = labels.flatten().field("per_term").to_numpy()
    row_ends = row_sizes.cumsum()
    n_categories = len(per_term)
    weights = weights.flatten().to_numpy()
    _, columns = np.unique(columns.flatten().to_numpy(), return_inverse=True)

    term_indices = pc.index_in(tokens.flatten(), block["term"])
    rows = term_indices.drop_null().to_numpy()
    review_indices = (
        tokens.value_parent_indices().filter(term_indices.is_valid()).to_numpy()
    )
    lengths = np.bincount(review_indices)
    offsets = np.append(0, lengths.cumsum())
    n_matched = lengths - 1
    chunk_ids = (
        np.append(0, row_sizes[rows].cumsum())[offsets[:-1]] // _MAX_WEIGHTS_PER_CHUNK
    )
    for start, end in pairwise(
        np.flatnonzero(np.diff(chunk_ids, prepend=-1, append=-1))
    ):
        chunk = slice(offsets[start], offsets[end])
        sizes = row_sizes[rows[chunk]]
        cell_indices = np.arange(sizes.sum()) + np.repeat(
            row_ends[rows[chunk]] - sizes.cumsum(), sizes
        )
        score_indices = (
            np.repeat((review_indices[chunk] - start) * n_categories, sizes)
            + columns[cell_indices]
        )
        sums = np.bincount(score_indices, weights[cell_indices]).reshape(
            -1, n_categories
        )
        yield start, n_matched[start:end], sums + n_matched[start:end, None] * per_term


def _contenders(tile: pa.Table, block: pa.Table, kept: Sequence[str]) -> pa.Table:
    """Return each review's candidate categories from one block.

    A candidate ties with the block's top score and scores higher than every preceding category.
    For the top candidate, `mass` is the block's total odds relative to its own. Otherwise it is 0.
    """
    if not len(tile):
        return pa.table({})
    chunks = []
    for start, n_matched, scores in _score_block(
        tile["tokens"].combine_chunks(), block
    ):
        running_max = np.maximum.accumulate(scores, axis=1)
        odds = np.exp(scores - running_max[:, -1:])
        is_new_max = np.diff(running_max, axis=1, prepend=-np.inf) > 0
        rows, columns = np.nonzero(is_new_max & (odds >= np.exp(-TIE_TOLERANCE)))
        candidate_scores = scores[rows, columns]
        mass = odds.sum(axis=1)[rows] * (candidate_scores == running_max[rows, -1])
        chunks.append((start + rows, n_matched[rows], columns, candidate_scores, mass))
    rows, n_matched, columns, candidate_scores, mass = map(np.concatenate, zip(*chunks))
    categories = block["labels"].combine_chunks().flatten().field("category")
    return (
        tile.select(kept)
        .take(rows)
        .append_column("n_matched", pa.array(n_matched))
        .append_column("name", categories.take(columns))
        .append_column("score", pa.array(candidate_scores))
        .append_column("mass", pa.array(mass))
    )


def _select_prediction(candidates: DataFrame, kept: Sequence[str]) -> DataFrame:
    """Select the top category across blocks and its softmax probability, breaking ties by name."""
    return (
        candidates.groupBy(*kept, "n_matched")
        .agg(expr("sort_array(collect_list(struct(name, score, mass))) AS contenders"))
        .withColumn("odds", pushdown_barrier(let(col("contenders.score"), _odds)))
        .withColumn("best", expr(_FIRST_BEST_INDEX))
        .selectExpr(
            *kept,
            "n_matched",
            "contenders[best].name AS predicted",
            f"odds[best] / {_TOTAL_ODDS} AS probability",
        )
    )


def _odds(scores: Column) -> Column:
    """Return each category's probability relative to the best, avoiding underflow on long texts."""
    return let(
        array_max(scores),
        lambda max_score: transform(scores, lambda s: exp(s - max_score)),
    )
