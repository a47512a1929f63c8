"""Near-duplicate detection using SuperMinHash, LSH banding, verification and union-find.

1. Compute all signatures in one pass. Documents with identical shingle sets are deduplicated to
   the first one.
2. Verify each member of an LSH bucket against the bucket's leader (its first member). This is
   linear in the bucket size and resolves a cluster of near-duplicates however large it is.
3. Resolve buckets that still span multiple components exactly. A document can only match another
   component through shingles that both components share, so documents with too few of those are
   pruned. This removes documents that only have boilerplate in common. The remaining candidates
   are compared with the members of other components in tiles of bounded size.

Bucket sizes are not capped, and candidate pairs are never materialized. Each tile is verified on
the full shingle sets in one task, whose union-find emits only edges that merge two components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
    xxhash64,
)

from termlens.llm.arrays import sizes_to_offsets, to_list_array, concat_ranges
from termlens.llm.documents import Documents
from termlens.llm.groups import join_salted, with_group_aggregates
from termlens.llm.staging import Stage, staging, store
from termlens.llm.superminhash import LshBanding, build_shingle_sets, compute_signatures
from termlens.llm.tasks import Columns, map_blocks, map_groups
from termlens.operators.graph import connected_components

_SIGNATURE_SCHEMA = (
    "key BIGINT, doc_id BIGINT, n_shingles BIGINT, digest BINARY, buckets ARRAY<BIGINT>"
)
_SIGNATURE_BLOCK_BYTES = 512 << 10

# Per-document overhead, in shingles, which bounds the number of tiny documents in a tile.
_ROW_WEIGHT = 64


class _UnionFind:
    """Disjoint sets over the integers 0 to `size - 1`. The root of a set is its smallest member."""

    def __init__(self, size: int) -> None:
        self._parents = np.arange(size)

    def find(self, nodes: np.ndarray) -> np.ndarray:
        roots = self._parents[nodes]
        while not np.array_equal(parents := self._parents[roots], roots):
            roots = parents
        self._parents[nodes] = roots
        return roots

    def unite(self, nodes: np.ndarray) -> None:
        roots = self.find(nodes)
        self._parents[roots] = roots.min()


@dataclass(frozen=True)
class _Matcher:
    """Executor-side shingling, signature computation and verification."""

    shingle_words: int
    similarity: Fraction
    banding: LshBanding

    def sign(self, block: pa.RecordBatch) -> Columns:
        shingles, sizes = build_shingle_sets(block["text"], self.shingle_words)
        buckets = self.banding.buckets(compute_signatures(shingles, sizes))
        shingle_sets = np.split(shingles, np.cumsum(sizes)[:-1])
        return {
            "key": block["key"],
            "doc_id": block["doc_id"],
            "n_shingles": sizes,
            "digest": list(map(xxhash.xxh3_128_digest, shingle_sets)),
            "buckets": to_list_array(
                buckets.ravel(), np.arange(len(sizes) + 1) * buckets.shape[1]
            ),
        }

    def shingle(self, block: pa.RecordBatch) -> Columns:
        shingles, sizes = build_shingle_sets(block["text"], self.shingle_words)
        shingle_sets = to_list_array(shingles.view(np.int64), sizes_to_offsets(sizes))
        return {"key": block["key"], "shingles": shingle_sets}

    def is_similar[Counts: (np.ndarray, Column)](
        self, shared: Counts, total_size: Counts
    ) -> Counts:
        """Check the Jaccard threshold, given two sets' intersection size and the sum of their sizes."""
        numerator, denominator = self.similarity.as_integer_ratio()
        return denominator * shared >= numerator * (total_size - shared)

    def verify(self, tile: pa.Table) -> Columns:
        """Link each probe in a tile to the similar targets that are not already in its component."""
        shingle_sets = tile["shingles"].combine_chunks()
        codes, unique_shingles = pd.factorize(shingle_sets.flatten().to_numpy())
        sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
        offsets = sizes_to_offsets(sizes)
        n_sharable = tile["n_sharable"].to_numpy()
        labels, components = np.unique(
            tile["component"].to_numpy(), return_inverse=True
        )
        is_probe = tile["is_probe"].to_numpy()
        # Similarity is symmetric, so loop over the smaller side.
        probes, targets = sorted(
            [np.flatnonzero(is_probe), np.flatnonzero(~is_probe)], key=len
        )

        union_find = _UnionFind(len(labels))
        in_probe = np.zeros(len(unique_shingles), bool)
        for probe in probes:
            roots = union_find.find(components)
            may_match = self.is_similar(
                n_sharable.clip(max=n_sharable[probe]), sizes + sizes[probe]
            )
            candidates = targets[(may_match & (roots != roots[probe]))[targets]]
            probe_codes = codes[offsets[probe] : offsets[probe + 1]]
            in_probe[probe_codes] = True
            hits = in_probe[
                codes[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            in_probe[probe_codes] = False
            n_shared = np.add.reduceat(
                hits, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            matches = candidates[
                self.is_similar(n_shared, sizes[candidates] + sizes[probe])
            ]
            union_find.unite(components[np.append(matches, probe)])

        roots = labels[union_find.find(np.arange(len(labels)))]
        return {"component": labels[roots != labels], "root": roots[roots != labels]}


def _relabel_components(df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Replace each row's `component` with the component it was merged into, if any."""
    joined_df = df.join(mapping_df.toDF("component", "root"), "component", "left")
    return joined_df.withColumn("component", coalesce("root", "component")).drop("root")


def _filter_multi_component_groups(df: DataFrame, group_col: str) -> DataFrame:
    """Keep only rows whose group contains more than one component."""
    is_mixed = (F.min("component") < F.max("component")).alias("is_mixed")
    return with_group_aggregates(df, group_col, is_mixed, having="is_mixed").drop(
        "is_mixed"
    )


@dataclass(frozen=True)
class _ComponentLinker:
    """Runs the Spark jobs that turn LSH buckets into connected components."""

    matcher: _Matcher
    tile_shingles: int
    stage: Stage

    def merges(
        self, signatures_df: DataFrame, texts_df: DataFrame
    ) -> Iterator[DataFrame]:
        """Yield component-to-root mappings, which must be applied in order."""
        banded_df = signatures_df.select(
            "key", "n_shingles", explode("buckets").alias("bucket")
        )
        leader = F.min("key").alias("leader")
        members_df = self.stage(
            with_group_aggregates(banded_df, "bucket", leader, having="n_members > 1")
        )
        member_texts_df = texts_df.join(
            members_df.select("key").distinct(), "key", "left_semi"
        )
        schema = "key BIGINT, shingles ARRAY<BIGINT>"
        shingles_df = self.stage(
            map_blocks(
                member_texts_df.select("key", "text"), self.matcher.shingle, schema
            )
        )

        leader_mapping_df = self._components(
            self._leader_tiles(members_df), shingles_df
        )
        yield leader_mapping_df
        labeled_df = _relabel_components(
            members_df.withColumn("component", col("key")), leader_mapping_df
        )
        unresolved_df = self.stage(_filter_multi_component_groups(labeled_df, "bucket"))
        if not unresolved_df.isEmpty():
            candidates_df = self.stage(
                unresolved_df.join(self._contenders(unresolved_df, shingles_df), "key")
            )
            if not candidates_df.isEmpty():
                yield self._components(
                    self._exhaustive_tiles(candidates_df), shingles_df
                )

    def _leader_tiles(self, members_df: DataFrame) -> DataFrame:
        """Build tiles that compare each leader with the other members of the buckets it leads."""
        followers_df = members_df.where("key != leader").drop("bucket").distinct()
        n_blocks = self._n_blocks(F.sum(col("n_shingles") + _ROW_WEIGHT)).alias(
            "n_blocks"
        )
        return (
            with_group_aggregates(followers_df, "leader", n_blocks)
            .selectExpr(
                "xxhash64(leader, pmod(xxhash64(key), n_blocks)) AS tile",
                "stack(2, key, false, leader, true) AS (member, is_probe)",
            )
            .distinct()
            .selectExpr("tile", "member AS key", "member AS component", "is_probe")
            .withColumn("n_sharable", lit(None).cast("long"))
        )

    def _contenders(
        self, unresolved_df: DataFrame, shingles_df: DataFrame
    ) -> DataFrame:
        """Return `key` and `n_sharable` for each document that could match another component."""
        postings_df = (
            unresolved_df.select("key", "component", "n_shingles")
            .distinct()
            .join(shingles_df, "key")
            .select(
                "key", "component", "n_shingles", explode("shingles").alias("shingle")
            )
        )
        candidates_df = (
            _filter_multi_component_groups(postings_df, "shingle")
            .groupBy("key", "component", "n_shingles")
            .agg(
                count("*").alias("n_sharable"), bit_xor("shingle").alias("sharable_set")
            )
            .where(
                self.matcher.is_similar(
                    col("n_sharable"), expr("n_sharable + n_shingles")
                )
            )
        )
        # Keep the smallest document per component and sharable set: it matches if any of them does.
        smallest = F.min(struct("n_shingles", "key", "n_sharable")).alias("smallest")
        representatives_df = candidates_df.groupBy("component", "sharable_set").agg(
            smallest
        )
        return representatives_df.select("smallest.key", "smallest.n_sharable")

    def _exhaustive_tiles(self, members_df: DataFrame) -> DataFrame:
        """Build tiles that compare members outside a bucket's largest component with the whole bucket."""
        component_stats_df = members_df.groupBy("bucket", "component").agg(
            count("*").alias("n_members"),
            F.sum(col("n_shingles") + _ROW_WEIGHT).alias("weight"),
            bit_xor(xxhash64("key")).alias("lineup"),
        )
        bucket_stats_df = component_stats_df.groupBy("bucket").agg(
            F.sum("n_members").alias("n_members"),
            count("*").alias("n_components"),
            bit_xor("lineup").alias("lineup"),
            F.max(struct("weight", "component"))["component"].alias("heaviest"),
            self._n_blocks(F.sum("weight") - F.max("weight")).alias("probe_blocks"),
            self._n_blocks(F.sum("weight")).alias("target_blocks"),
        )
        # Deduplicate buckets by membership hash (`lineup`) so that each is verified only once.
        multi_component_df = join_salted(
            members_df, bucket_stats_df.where("n_components > 1"), "bucket"
        )
        deduplicated_df = self.stage(
            multi_component_df.drop("bucket", "leader").distinct()
        )
        probes_df = deduplicated_df.where("component != heaviest").selectExpr(
            "*",
            "true AS is_probe",
            "pmod(xxhash64(key), probe_blocks) AS probe_block",
            "explode(sequence(0, target_blocks - 1)) AS target_block",
        )
        targets_df = deduplicated_df.selectExpr(
            "*",
            "false AS is_probe",
            "explode(sequence(0, probe_blocks - 1)) AS probe_block",
            "pmod(xxhash64(key), target_blocks) AS target_block",
        )
        tile = xxhash64("lineup", "probe_block", "target_block").alias("tile")
        return probes_df.union(targets_df).select(
            tile, "key", "component", "is_probe", "n_sharable"
        )

    def _n_blocks(self, weight: Column) -> Column:
        return ceil(weight / self.tile_shingles)

    def _components(self, tiles_df: DataFrame, shingles_df: DataFrame) -> DataFrame:
        tile_shingles_df = tiles_df.join(shingles_df, "key").withColumn(
            "n_sharable", coalesce("n_sharable", F.size("shingles"))
        )
        edges_df = map_groups(
            tile_shingles_df,
            "tile",
            self.matcher.verify,
            "component BIGINT, root BIGINT",
        )
        return connected_components(self.stage(edges_df))


def find_near_duplicates(
    df: DataFrame | Documents,
    similarity: float = 0.75,
    shingle_words: int = 5,
    miss_rate: float = 1e-5,
    tile_shingles: int = 500_000,
) -> DataFrame:
    """Return `key`, `doc_id`, `n_shingles`, `component_id` and `kept` for each document.

    Two documents match if the Jaccard similarity of their shingle sets is at least `similarity`.
    `component_id` is the id of the first document in the connected component. Only that row is
    marked `kept`, even among duplicate rows. A text that is null or has no words never matches.

    Every match is verified on the full shingle sets. LSH banding misses a pair at the threshold
    with probability below `miss_rate`, and more similar pairs far less often. `tile_shingles`
    bounds the memory of a verification task and does not affect the result.
    """
    if not 0 < similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "similarity must lie in (0, 1], and a shingle has at least one word"
        )
    documents = Documents.of(df)
    banding = LshBanding.for_similarity(similarity, miss_rate)
    matcher = _Matcher(
        shingle_words, Fraction(similarity).limit_denominator(10_000), banding
    )
    with staging(documents.spark) as stage:
        signatures_df = stage(
            map_blocks(
                documents.texts, matcher.sign, _SIGNATURE_SCHEMA, _SIGNATURE_BLOCK_BYTES
            )
        )
        digest_groups_df = stage(
            with_group_aggregates(
                signatures_df, "digest", F.min("key").alias("original")
            )
        )
        deduplicated_df = digest_groups_df.where("n_shingles > 0 AND key = original")
        components_df = digest_groups_df.selectExpr(
            "key",
            "doc_id",
            "n_shingles",
            "IF(n_shingles > 0, original, key) AS component",
        )
        # Both sides of the joins below are plain shuffles, so AQE can split skewed join keys.
        for mapping_df in _ComponentLinker(matcher, tile_shingles, stage).merges(
            deduplicated_df, documents.texts
        ):
            components_df = _relabel_components(components_df, mapping_df)
        component_ids_df = signatures_df.selectExpr(
            "key AS component", "doc_id AS component_id"
        )
        return store(
            components_df.join(component_ids_df, "component").selectExpr(
                "key", "doc_id", "n_shingles", "component_id", "key = component AS kept"
            )
        )


def drop_near_duplicates(
    df: DataFrame, similarity: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as `kept`, with all columns unchanged."""
    documents = Documents.of(df)
    return documents.only(
        find_near_duplicates(documents, similarity, shingle_words).where("kept")
    )
