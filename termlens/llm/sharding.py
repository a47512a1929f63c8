"""Sharding by balanced label propagation, co-locating linked documents in evenly sized shards.

Linked documents are initially hash-partitioned. Each iteration uses a join to count every
document's neighbours per shard, then moves documents to their best shard subject to its byte
quota, as in Ugander and Backstrom (2013). Unlinked documents never add to the edge cut, so they
are assigned last, to balance the shards. Only a few values per shard are collected to the driver.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    desc,
    floor,
    length,
    lit,
    log2,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from termlens.llm.documents import Documents
from termlens.llm.groups import (
    explode_salts,
    with_salt,
    with_prefix_sum,
    with_group_aggregates,
)
from termlens.llm.staging import Stage, staging, store
from termlens.sources.local import local_table
from termlens.sources.storage import publishing

# Per-document storage overhead in a shard, in addition to the text.
HEADER_BYTES = 8

# Propagation stops when two consecutive iterations reduce the edge cut by less than this fraction.
_TOLERANCE = 0.01
# Number of largest documents per shard that are assigned greedily, one at a time.
_LARGEST_PER_SHARD = 16


def _bisect_right(position: Column, bounds: Sequence[float], offset: int = 0) -> Column:
    """Build a binary search expression that counts the sorted bounds at or below `position`."""
    if not bounds:
        return lit(offset)
    middle = len(bounds) // 2
    return when(
        position < bounds[middle], _bisect_right(position, bounds[:middle], offset)
    ).otherwise(_bisect_right(position, bounds[middle + 1 :], offset + middle + 1))


def _compute_load_increments(loads: np.ndarray, total: int) -> np.ndarray:
    """Return the increments that make the loads sum to `total` and as even as possible."""
    sorted_loads = np.sort(loads)
    levels = (sorted_loads.cumsum() + total - loads.sum()) / np.arange(
        1, len(loads) + 1
    )
    return np.maximum(levels[levels >= sorted_loads][-1] - loads, 0)


@dataclass(frozen=True)
class _ShardBalancer:
    """Assigns `nodes`, which have `key` and `size` columns, to size-balanced shards."""

    nodes: DataFrame
    n_nodes: int
    total_size: int
    n_shards: int
    stage: Stage

    def propagate(self, links_df: DataFrame, slack: float) -> DataFrame:
        """Run label propagation and return each linked node's `shard` and its `own_votes` there."""
        pairs_df = links_df.toDF("one", "other").where("one != other")
        # Add self-loops so that a node's current shard is always a candidate.
        edges_expr = "stack(4, one, other, other, one, one, one, other, other) AS (key, neighbour)"
        edges_df = self.stage(pairs_df.selectExpr(edges_expr).distinct())
        degrees_df = edges_df.groupBy("key").agg(F.count("*").alias("degree"))
        shard = pmod(xxhash64("key"), lit(self.n_shards)).cast("int").alias("shard")
        assigned_df = self.stage(
            self.nodes.join(degrees_df, "key").select("key", "size", "degree", shard)
        )
        edges_df = with_salt(
            edges_df,
            assigned_df.withColumnRenamed("key", "neighbour"),
            "neighbour",
            "degree",
        )

        capacity = int(self.total_size / self.n_shards * (1 + slack))
        cut_sizes = []
        for iteration in count():
            # To avoid oscillation, alternate between moving local key minima and all other nodes.
            move_local_minima = iteration % 2 == 1
            proposals_df = self.stage(
                self._wishes(assigned_df, edges_df, move_local_minima)
            )
            loads, cut_degrees = self._sums(proposals_df, "size", "degree - own_votes")
            cut_sizes.append(cut_degrees.sum())
            if not cut_sizes[-1] or (
                iteration >= 2 and cut_sizes[-1] >= (1 - _TOLERANCE) * cut_sizes[-3]
            ):
                return proposals_df
            assigned_df = self._move(proposals_df, capacity - loads, move_local_minima)

    def trim(self, assigned_df: DataFrame) -> DataFrame:
        """Evict nodes from overfull shards, least connected first, and return all nodes.

        `shard` is null for evicted and unlinked nodes.
        """
        priority = -floor(log2("own_votes"))
        cumulative_df = self._queue(assigned_df, "shard", priority)
        fits_in_shard = F.expr("before + size / 2") <= self.total_size / self.n_shards
        return self.stage(
            self.nodes.join(
                cumulative_df.where(fits_in_shard).select("key", "shard"), "key", "left"
            )
        )

    def fill(self, nodes_df: DataFrame) -> DataFrame:
        """Assign nodes with a null `shard` to shards with spare capacity."""
        assigned_df = nodes_df.where("shard IS NOT NULL")
        unassigned_df = nodes_df.where("shard IS NULL").drop("shard")
        (loads,) = self._sums(assigned_df, "size")
        load_heap = sorted(zip(loads.tolist(), count()))
        greedy_assignments = []
        by_size_df = unassigned_df.select("key", "size").orderBy(desc("size"), "key")
        for key, size in by_size_df.take(_LARGEST_PER_SHARD * self.n_shards):
            load, shard = load_heap[0]
            heapq.heapreplace(load_heap, (load + size, shard))
            loads[shard] += size
            greedy_assignments.append((key, size, shard))
        if not greedy_assignments:
            return assigned_df

        last_key, last_size, _ = greedy_assignments[-1]
        remaining_df = unassigned_df.where(
            f"size < {last_size} OR size = {last_size} AND key > {last_key}"
        )
        bounds = _compute_load_increments(loads, self.total_size).cumsum()[:-1].tolist()
        range_assigned_df = self._queue(
            remaining_df.withColumn("shard", lit(0)), "shard"
        ).select(
            *unassigned_df.columns,
            _bisect_right(F.expr("before + size / 2"), bounds).alias("shard"),
        )
        greedy_df = local_table(
            unassigned_df.sparkSession,
            greedy_assignments,
            "key BIGINT, size BIGINT, shard INT",
        )
        return assigned_df.unionByName(
            unassigned_df.join(broadcast(greedy_df), ["key", "size"])
        ).unionByName(range_assigned_df)

    def _wishes(
        self, assigned_df: DataFrame, edges_df: DataFrame, move_local_minima: bool
    ) -> DataFrame:
        """Propose a `target` shard for each node: the one with the most of its neighbours."""
        neighbours_df = assigned_df.selectExpr(
            "key AS neighbour", "shard AS target", "size", "degree"
        )
        votes_df = (
            edges_df.join(explode_salts(neighbours_df, "degree"), ["neighbour", "salt"])
            .groupBy("key", "target")
            .agg(
                F.count("*").alias("votes"),
                F.min("neighbour").alias("eldest"),
                F.max("neighbour").alias("youngest"),
                F.max("degree").alias("reach"),
                F.expr("max(size) FILTER (WHERE neighbour = key) AS own_size"),
            )
        )
        tie_breaker = F.expr("youngest" if move_local_minima else "~eldest").alias(
            "appeal"
        )
        proposals_df = votes_df.groupBy("key").agg(
            F.max("own_size").alias("size"),
            F.sum("votes").alias("degree"),
            F.expr("min(eldest) = key AS is_eldest"),
            F.expr("max(target) FILTER (WHERE own_size IS NOT NULL) AS shard"),
            F.expr("max(votes) FILTER (WHERE own_size IS NOT NULL) AS own_votes"),
            F.max(struct("votes", tie_breaker, "target", "reach")).alias("best"),
        )
        return proposals_df.select("*", "best.*").drop("best", "appeal")

    def _move(
        self, proposals_df: DataFrame, quotas: np.ndarray, move_local_minima: bool
    ) -> DataFrame:
        """Apply proposed moves within quota, prioritizing large gains, then small neighbourhoods."""
        quota = lit(quotas)[col("target")]
        candidates_df = proposals_df.where(
            F.expr(f"is_eldest = {move_local_minima} AND target != shard")
        )
        priority = F.expr(
            "floor(log2(reach)) - 64 * floor(log2(votes - own_votes + 1))"
        )
        cumulative_df = self._queue(
            candidates_df.where(col("size") <= quota), "target", priority
        )
        moves_df = cumulative_df.where(F.expr("before + size") <= quota).selectExpr(
            "key", "target AS moved"
        )
        assigned_df = proposals_df.select("key", "size", "degree", "shard").join(
            moves_df, "key", "left"
        )
        return assigned_df.withColumn("shard", coalesce("moved", "shard")).drop("moved")

    def _queue(
        self, nodes_df: DataFrame, group_col: str, priority: Column | int = 0
    ) -> DataFrame:
        size = col("size")
        return with_prefix_sum(
            nodes_df, group_col, ["key"], size, "before", self.n_nodes, priority
        )

    def _sums(self, assigned_df: DataFrame, *exprs: str) -> np.ndarray:
        """Sum each SQL expression per shard."""
        sums = np.zeros((len(exprs), self.n_shards), np.int64)
        aggregates = [F.sum(F.expr(expr)) for expr in exprs]
        for shard, *values in assigned_df.groupBy("shard").agg(*aggregates).collect():
            sums[:, shard] = values
        return sums


def _build_key_edges(nodes_df: DataFrame, links_df: DataFrame | None) -> DataFrame:
    """Build edges between keys. By default, link each duplicate text to its first occurrence."""
    if links_df is None:
        duplicates_df = with_group_aggregates(
            nodes_df, "digest", F.min("key").alias("first"), having="n_members > 1"
        )
        return duplicates_df.select("key", "first")
    keys_df = nodes_df.groupBy("doc_id").agg(F.min("key"))
    edges_df = links_df.toDF("one", "other").join(keys_df.toDF("one", "one_key"), "one")
    return edges_df.join(keys_df.toDF("other", "other_key"), "other").select(
        "one_key", "other_key"
    )


def assign_shards(
    df: DataFrame | Documents,
    n_shards: int,
    links_df: DataFrame | None = None,
    slack: float = 0.1,
) -> DataFrame:
    """Return `key`, `doc_id`, `size`, `text_crc32`, `shard` and `slot` for each document.

    Shards are balanced by byte size, and slots are consecutive from 0 within a shard. `links_df`
    has two columns of document ids, such as hyperlinks or near-duplicate pairs; by default
    identical texts are linked. A group too large for one shard is split. During propagation, a
    shard may exceed its target size by the fraction `slack`.

    Every row is assigned, including those with null or duplicate ids, and null text is treated as
    empty. Links with a null or unknown id are ignored, and a duplicate id resolves to its first
    row. With fewer documents than shards, some shards stay empty.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    documents = Documents.of(df)
    text_bytes = col("text").cast("binary")
    with staging(documents.spark) as stage:
        nodes_df = stage(
            documents.texts.select(
                "key",
                "doc_id",
                (length(text_bytes).cast("long") + HEADER_BYTES).alias("size"),
                crc32(text_bytes).alias("text_crc32"),
                unhex(sha2(text_bytes, 256)).alias("digest"),
            )
        )
        total_size = nodes_df.agg(F.sum("size")).first()[0] or 0
        balancer = _ShardBalancer(
            nodes_df.drop("digest"), documents.n_rows, total_size, n_shards, stage
        )
        linked_df = balancer.propagate(_build_key_edges(nodes_df, links_df), slack)
        assigned_df = store(balancer.fill(balancer.trim(linked_df)))
    # Shards were filled by key hash, so that hash alone would not spread the rows within a shard.
    identity_cols = ["text_crc32", "key"]
    return with_prefix_sum(
        assigned_df, "shard", identity_cols, lit(1), "slot", documents.n_rows
    )


def write_shards(
    df: DataFrame, folder: str, n_shards: int, links_df: DataFrame | None = None
) -> None:
    """Publish `slot`, `doc_id` and `text` as Parquet, partitioned by shard and sorted by slot."""
    documents = Documents.of(df)
    assigned_df = assign_shards(documents, n_shards, links_df).select(
        "key", "shard", "slot"
    )
    output_df = documents.rows.join(assigned_df, "key").select(
        "shard", "slot", "doc_id", "text"
    )
    with publishing(documents.spark, folder) as temp_path:
        output_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(temp_path)
