"""Tests that sharding produces balanced sizes, contiguous slots and few cross-shard edges."""

import random
import zlib
from collections import Counter, defaultdict

from termlens.llm import queries
from termlens.llm.sharding import assign_shards, write_shards
from termlens.sources.local import local_table
from tests.llm.corpora import edge_case_documents, random_text, make_documents_df


def check_shard_sizes(rows) -> list[int]:
    """Assert that slots are contiguous and return the sorted byte sizes of the non-empty shards."""
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sorted(shard_sizes.values())


def count_shards_per_text(rows) -> Counter:
    return Counter(crc for crc, _ in {(row.text_crc32, row.shard) for row in rows})


def test_edge_case_documents_with_more_shards_than_documents(spark):
    rows = assign_shards(make_documents_df(spark, edge_case_documents()), 24).collect()
    encoded = [
        (doc_id, (text or "").encode()) for doc_id, text in edge_case_documents()
    ]
    assert Counter((row.doc_id, row.size, row.text_crc32) for row in rows) == Counter(
        (doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded
    )
    assert {row.shard for row in rows} <= set(range(24))
    assert check_shard_sizes(rows)[-1] == max(row.size for row in rows)


def test_sample_corpus_has_balanced_shards_and_colocated_duplicates(
    spark, sample_tables
):
    rows = queries.sharding(spark, sample_tables).collect()
    shard_sizes = check_shard_sizes(rows)
    assert len(shard_sizes) == 24 and shard_sizes[-1] < 1.03 * shard_sizes[0]
    assert set(count_shards_per_text(rows).values()) == {1}
    assert {(row.law, row.grown_shard) for row in rows} == {("bytes", None)}


def test_splits_oversized_group_and_keeps_small_groups_together(spark):
    documents = [(n, random_text(10, n // 3 if n % 3 else "hot")) for n in range(900)]
    rows = assign_shards(make_documents_df(spark, documents), 8).collect()
    shard_sizes = check_shard_sizes(rows)
    assert len(rows) == 900 and shard_sizes[-1] < 1.05 * shard_sizes[0]
    assert sum(n_shards > 1 for n_shards in count_shards_per_text(rows).values()) <= 15


def test_explicit_edges_colocate_communities(spark):
    rng = random.Random(3)
    edges = [
        (n, n // 10 * 10 + rng.randrange(10)) for n in range(600) for _ in range(4)
    ]
    invalid_edges = [(None, 1), (1, 10**6), (2, 2)]
    rows = assign_shards(
        make_documents_df(spark, [(n, random_text(5, n)) for n in range(600)]),
        4,
        local_table(spark, edges + invalid_edges, "source BIGINT, target BIGINT"),
    ).collect()
    shard_by_doc = {row.doc_id: row.shard for row in rows}
    shard_sizes = check_shard_sizes(rows)
    # Hash partitioning would cut two thirds of these edges.
    assert sum(
        shard_by_doc[src] != shard_by_doc[dst] for src, dst in edges
    ) < 0.15 * len(edges)
    assert len(shard_by_doc) == 600 and shard_sizes[-1] < 1.05 * shard_sizes[0]


def test_write_shards_preserves_all_documents(spark, tmp_path):
    documents = [(n, random_text(5, n)) for n in range(20)]
    write_shards(make_documents_df(spark, documents), f"{tmp_path}/shards", 3)
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3
    written_df = spark.read.parquet(f"{tmp_path}/shards").select("doc_id", "text")
    assert sorted(map(tuple, written_df.collect())) == documents
