"""Permutation test that estimates the null distribution of each category's maximum score.

Reviews are randomly ordered once. Each label permutation is then a formula mapping positions to
categories, which any task can evaluate. The postings therefore cross the network only once,
regardless of the number of permutations, and each task recounts its own terms under all of them.
"""

from __future__ import annotations

import math
import random
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from termlens.corpus import Corpus
from termlens.operators.counting import TermCounts, count_documents, term_counts
from termlens.operators.joins import deduplicate_with_counts
from termlens.operators.materialize import (
    materialize_lookup_table,
    materialize,
    materialize_with_metrics,
)
from termlens.operators.ranking import add_row_numbers
from termlens.operators.scoring import add_chi_square, score_terms
from termlens.sources.local import local_table

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CELL_SCHEMA = "shuffle BIGINT, label BIGINT, term STRING, n_term BIGINT, a BIGINT"
_MAX_CELLS_PER_BATCH = 1_000_000

CellFilter = Callable[..., np.ndarray]


class RandomPermutations:
    """Random affine permutations that map positions 0 to n - 1 onto n slots."""

    def __init__(self, n: int, n_permutations: int, seed: int) -> None:
        self.n = max(n, 1)
        self.maps: list[tuple[int, int]] = []
        rng = random.Random(seed)
        while len(self.maps) < n_permutations:
            stride = rng.randint(1, self.n)
            if math.gcd(stride, self.n) == 1:
                self.maps.append((stride, rng.randrange(self.n)))

    def deal(self, positions: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the slots that `positions` map to under each permutation."""
        for stride, offset in self.maps:
            # Both products may overflow int64, but their difference is small and remains exact.
            quotients = (positions * (stride / self.n)).astype(np.int64)
            yield (positions * stride - quotients * self.n + offset) % self.n


def compute_permutation_thresholds(
    corpus: Corpus,
    shuffles: int = 99,
    level: float = 0.05,
    seed: int = 0,
    segment_size: int = 20_000,
    label_batch_size: int = 2000,
) -> DataFrame:
    """Compute a chi-square significance threshold for each category that has at least one term.

    Labels are permuted `shuffles` times, keeping duplicates of a review together, and each
    category's maximum score is recorded per permutation. `mean_chance_chi2` is the mean of these
    maxima, and `threshold_chi2` controls the family-wise error rate over all terms at `level`.
    `top_chi2` is the observed maximum, `p_value` is the fraction of permutations that reach it
    (including the observed labelling), and `terms_above_threshold` counts the significant terms.

    Postings of frequent terms are split into segments of about `segment_size`, and categories are
    processed in batches of `label_batch_size`. Neither setting affects the result.
    """
    threshold_rank = math.floor(level * (shuffles + 1) + 1e-9)
    if not 1 <= threshold_rank <= shuffles:
        raise ValueError(
            f"{shuffles} shuffles cannot give a threshold at level {level}"
        )

    reviews = shuffle_reviews(corpus, seed)
    counts = TermCounts.of_tally(count_documents(reviews, weight="copies"))
    null_distribution = materialize_lookup_table(
        _compute_null_max_scores(
            reviews, counts, shuffles, seed, segment_size, label_batch_size
        )
        .groupBy("category")
        .agg(sort_array(collect_list("top"), asc=False).alias("tops"))
        .withColumn("threshold_chi2", col("tops")[threshold_rank - 1])
    )
    return (
        score_terms(counts)
        .join(null_distribution.drop("tops"), "category")
        .groupBy("category", "n_cat")
        .agg(
            F.max("chi2").alias("top_chi2"),
            expr("count_if(chi2 > threshold_chi2)").alias("terms_above_threshold"),
        )
        .join(null_distribution, "category")
        .selectExpr(
            "category",
            "n_cat",
            "size(tops) AS shuffles",
            "aggregate(tops, 0D, (total, top) -> total + top) / size(tops) AS mean_chance_chi2",
            "threshold_chi2",
            "top_chi2",
            "(1 + size(filter(tops, top -> top >= top_chi2))) / (1 + size(tops)) AS p_value",
            "terms_above_threshold",
        )
    )


def shuffle_reviews(corpus: Corpus, seed: int) -> DataFrame:
    """Return the distinct reviews with their terms and a seeded random, zero-based `position`."""
    order_by = [xxhash64("review_id", lit(seed)), "review_id"]
    positions = add_row_numbers(
        corpus.docs.select("review_id").distinct(), order_by, "position", first=0
    )
    term_sets = deduplicate_with_counts(corpus.carrying("review_id").term_sets())
    return materialize(term_sets.join(positions.hint("shuffle_hash"), "review_id"))


def _compute_null_max_scores(
    reviews: DataFrame,
    counts: TermCounts,
    n_permutations: int,
    seed: int,
    segment_size: int,
    label_batch_size: int,
) -> DataFrame:
    """Return the maximum score (`top`) per category and permutation, or 0 if it has no terms."""
    spark = reviews.sparkSession
    labels, metrics = materialize_with_metrics(
        reviews.groupBy("category").count(), n=F.sum("count")
    )
    shuffles = RandomPermutations(metrics["n"] or 0, n_permutations, seed)
    frequent_terms = term_counts(counts.pairs).where(col("n_term") > segment_size)
    postings = reviews.withColumn("term", explode("tokens")).join(
        materialize_lookup_table(frequent_terms.withColumnRenamed("n_term", "n_split")),
        "term",
        "left",
    )
    segments = materialize(_segment_postings(postings, segment_size))
    # Reviews have different duplicate counts, so a category's row count varies between
    # permutations. Compute it by counting a sentinel term assigned to every review.
    sentinel_postings = reviews.withColumns(
        {"term": lit(""), "n_split": lit(counts.n_docs)}
    )
    sentinel_segments = materialize(_segment_postings(sentinel_postings, segment_size))

    max_scores = local_table(spark, [], "shuffle BIGINT, category STRING, top DOUBLE")
    slot_bounds = np.zeros(1, np.int64)
    for label_batch in batched(
        labels.orderBy("category").toLocalIterator(), label_batch_size
    ):
        # Assign each label a contiguous range of slots, one per review.
        slot_bounds = np.cumsum([slot_bounds[-1], *(size for _, size in label_batch)])
        sizes = _count_permuted_cells(
            sentinel_segments, shuffles, slot_bounds
        ).collect()
        label_shares = np.zeros((n_permutations, len(label_batch)))
        for size in sizes:
            label_shares[size.shuffle, size.label] = size.a / counts.n_docs
        category_sizes = local_table(
            spark,
            [
                (size.shuffle, size.label, label_batch[size.label].category, size.a)
                for size in sizes
            ],
            "shuffle BIGINT, label BIGINT, category STRING, n_cat BIGINT",
        )
        cells = _count_permuted_cells(
            segments,
            shuffles,
            slot_bounds,
            partial(_mark_top_cells, label_shares, counts.n_docs),
        )
        contingency_tables = category_sizes.join(cells, ["shuffle", "label"], "left")
        scores = add_chi_square(
            contingency_tables.withColumn("n_docs", lit(counts.n_docs))
        )
        max_scores = max_scores.union(
            materialize(scores.groupBy("shuffle", "category").agg(F.max("chi2")))
        )
    return max_scores


def _segment_postings(postings: DataFrame, segment_size: int) -> DataFrame:
    """Collect each term's review positions and duplicate counts into arrays of bounded length.

    `n_split` is the total count for terms frequent enough to be split, and null otherwise.
    """
    segment_id = expr(f"pmod(position, ceil(n_split / {segment_size}))")
    return (
        postings.groupBy("term", "n_split", segment_id)
        .agg(
            collect_list(struct("position", "copies")).alias("members"),
            F.sum("copies").alias("n"),
        )
        .selectExpr(
            "term",
            "coalesce(n_split, n) AS n_term",
            "n_split IS NOT NULL AS is_split",
            "members.position",
            "members.copies",
        )
    )


def _count_permuted_cells(
    segments: DataFrame,
    shuffles: RandomPermutations,
    slot_bounds: np.ndarray,
    cell_filter: CellFilter | None = None,
) -> DataFrame:
    """Count documents per permutation, label and term.

    Split terms are always kept. Unsplit terms are kept only if `cell_filter` selects them.
    """
    chunk_size = max(_MAX_CELLS_PER_BATCH // len(slot_bounds), 1)

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                yield from _count_cells(
                    batch.slice(start, chunk_size), shuffles, slot_bounds, cell_filter
                )

    cells = segments.mapInArrow(count_batches, _CELL_SCHEMA)
    return cells.groupBy("shuffle", "label", "term", "n_term").agg(
        F.sum("a").alias("a")
    )


def _count_cells(
    segments: pa.RecordBatch,
    shuffles: RandomPermutations,
    slot_bounds: np.ndarray,
    cell_filter: CellFilter | None,
) -> Iterator[pa.RecordBatch]:
    positions, copies = (
        segments[name].flatten().to_numpy() for name in ("position", "copies")
    )
    # Each segment has underflow and overflow bins for slots outside this batch of labels.
    n_bins = len(slot_bounds) + 1
    bin_offsets = np.repeat(
        np.arange(len(segments)) * n_bins, segments["position"].value_lengths()
    )
    n_term = segments["n_term"].to_numpy()
    is_split = segments["is_split"].to_numpy(zero_copy_only=False)
    for shuffle, slots in enumerate(shuffles.deal(positions)):
        bin_indices = bin_offsets + np.searchsorted(slot_bounds, slots, "right")
        cell_counts = np.bincount(bin_indices, copies, len(segments) * n_bins).reshape(
            -1, n_bins
        )[:, 1:-1]
        row, label = cell_counts.nonzero()
        a, keep = cell_counts[row, label], is_split[row]
        if cell_filter:
            keep = keep | cell_filter(shuffle, label, a, n_term[row], ~keep)
        yield pa.record_batch(
            {
                "shuffle": np.full(keep.sum(), shuffle),
                "label": label[keep],
                "term": segments["term"].take(row[keep]),
                "n_term": n_term[row[keep]],
                "a": a[keep].astype(np.int64),
            }
        )


def _mark_top_cells(
    label_shares: np.ndarray,
    n_docs: int,
    shuffle: int,
    label: np.ndarray,
    a: np.ndarray,
    n_term: np.ndarray,
    competes: np.ndarray,
) -> np.ndarray:
    """Return a mask selecting one top chi-square cell per label, among those in `competes`."""
    # Compute chi-square without the factors that are constant within a label.
    denominator = np.maximum(n_term * (float(n_docs) - n_term), 1)
    scores = (a - n_term * label_shares[shuffle, label]) ** 2 / denominator
    max_scores = np.zeros(label_shares.shape[1])
    np.maximum.at(max_scores, label, scores * competes)
    max_indices = np.flatnonzero(competes & (scores == max_scores[label]))
    mask = np.zeros(len(label), dtype=bool)
    mask[max_indices[np.unique(label[max_indices], return_index=True)[1]]] = True
    return mask
