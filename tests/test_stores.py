"""Tests for persisted tables under replayed, out-of-order and interrupted updates."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from termlens import Corpus
from termlens.operators.counting import count_table
from termlens.sources.local import local_table
from termlens.sources.tables import Warehouse
from termlens.sources.versions import IncrementalTable, VersionedTable
from termlens.stores.counts import ARCHIVE, CountStore
from termlens.stores.history import ReportHistory
from termlens.stores.index import look_up, write_index
from termlens.stores.monthly import MonthlyCounts
from termlens.stores.reviews import CountedReviewStore, ReviewStore
from termlens.streaming.job import EDIT_SCHEMA
from tests.helpers import (
    assert_rows,
    make_corpus,
    get_physical_plan,
    make_review_line,
    stopping_before_completing,
)
from tests.samples import SHOP_REVIEWS, SHOP_STOPWORDS

EARLY = datetime(2025, 1, 1)
LATE = datetime(2025, 2, 1)
ARCHIVE_ROWS = [
    (1, "A", "aa bb"),
    (1, "A", "aa bb"),
    (2, "A", "bb"),
    (3, "B", "cc"),
    (4, None, "dd"),
]
CHANGE_ROWS = [
    (1, 1, "upsert", "B", "aa ee", LATE),
    (2, 3, "delete", "B", "ignored", LATE),
    (3, 9, "delete", None, None, EARLY),
    (4, 5, "upsert", "A", "loses the tie", EARLY),
    (5, 2, "purge", None, None, LATE),
    (6, 1, "delete", None, None, None),
    (7, 3, "upsert", "B", "too old", EARLY),
    (8, 5, "upsert", "A", None, EARLY),
]
EXPECTED_MERGED_ROWS = [
    (1, "B", "aa ee", "updated"),
    (2, "A", "bb", "kept"),
    (4, None, "dd", "kept"),
    (5, "A", None, "inserted"),
]


def create_archive_df(spark):
    return local_table(
        spark, ARCHIVE_ROWS, "review_id BIGINT, category STRING, review_text STRING"
    )


def test_version_is_written_once_and_visible_only_after_commit(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id BIGINT")
    assert_rows(table.read_latest(), [])
    table.write(1, spark.range(1))
    table.write(1, spark.range(5))
    with stopping_before_completing(table):
        table.write(2, spark.range(7))
    assert_rows(table.read_latest(), [(0,)])
    table.write(2, spark.range(2))
    assert_rows(
        VersionedTable(spark, str(tmp_path), "id BIGINT").read_latest(), [(0,), (1,)]
    )


def test_incremental_table_reads_latest_snapshot_and_later_increments(spark, tmp_path):
    def sum_counts(df):
        return df.agg(F.sum("n").alias("n"))

    table = IncrementalTable(
        spark, str(tmp_path), "n BIGINT", sum_counts, snapshot_every=2
    )
    for version in (0, 1, 1, 3, 4, 5):
        table.append(version, local_table(spark, [(10**version,)], "n BIGINT"))
    assert_rows(table.uncombined(), [(11011,), (100000,)])
    assert_rows(table.read(), [(111011,)])
    assert_rows(table.read(as_of=3), [(1011,)])
    with pytest.raises(ValueError, match="comes after"):
        table.append(2, table.read())


def test_files_are_merged_exactly_once_despite_interrupted_write(spark, shop, tmp_path):
    def create_file_lines_df(*review_ids):
        rows = [
            (f"{n}.jsonl", make_review_line(*review))
            for n, *review in SHOP_REVIEWS
            if n in review_ids
        ]
        return local_table(
            spark, [*rows, ("bad.jsonl", "?")], "file_name STRING, value STRING"
        )

    store = CountStore(spark, str(tmp_path))
    store.start_from(shop.where("review_id <= 3"))
    store.merge_files(create_file_lines_df(4, 5), SHOP_STOPWORDS)
    with stopping_before_completing(store.ledger.increments):
        store.merge_files(create_file_lines_df(6, 7), SHOP_STOPWORDS)
    assert_rows(
        store.count_table(), count_table(shop.where("review_id <= 5").tally()).collect()
    )

    reopened_store = CountStore(spark, str(tmp_path))
    reopened_store.start_from(shop)
    reopened_store.merge_files(create_file_lines_df(5, 6, 7, 8), SHOP_STOPWORDS)
    reopened_store.merge_files(create_file_lines_df(4, 8), SHOP_STOPWORDS)
    assert_rows(reopened_store.count_table(), count_table(shop.tally()).collect())
    totals_df = reopened_store.compare_with(ARCHIVE).where("kind = 'total'")
    assert_rows(totals_df, [("total", None, None, 3, 8)])
    assert reopened_store.bad_lines() == 1


@pytest.mark.parametrize(
    "loads",
    [
        [CHANGE_ROWS],
        [CHANGE_ROWS[:4], CHANGE_ROWS[4:]],
        [CHANGE_ROWS[4:], CHANGE_ROWS[:4]],
    ],
)
def test_edit_merge_is_order_independent_and_idempotent(spark, tmp_path, loads):
    store = ReviewStore(spark, str(tmp_path))
    store.changes.snapshot_every = 2
    store.start_from(create_archive_df(spark))
    for edits in loads:
        store.merge(local_table(spark, edits, EDIT_SCHEMA))
    versions = store.changes.increments.versions()
    store.merge(local_table(spark, CHANGE_ROWS, EDIT_SCHEMA))
    assert store.changes.increments.versions() == versions
    assert_rows(store.read(), EXPECTED_MERGED_ROWS)


def test_counts_catch_up_with_edits_after_interrupted_write(
    spark, tmp_path, either_size
):
    store = CountedReviewStore(spark, str(tmp_path), ())
    edits_df = local_table(spark, CHANGE_ROWS, EDIT_SCHEMA)
    store.start_from(create_archive_df(spark))
    with stopping_before_completing(store.counts.ledger.increments):
        store.merge(edits_df.where("edit_id > 3"))
    store.merge(edits_df)
    expected_df = make_corpus(
        spark, [review[1:3] for review in EXPECTED_MERGED_ROWS]
    ).tally()
    assert_rows(store.counts.count_table(), count_table(expected_df).collect())
    assert_rows(store.counts.ledger.read(), expected_df.collect())


def test_load_rewrites_only_affected_month_partitions(spark, tmp_path):
    def make_batch(*reviews):
        rows = [
            ("A", text, month and datetime(2024, month, 15)) for text, month in reviews
        ]
        schema = "category STRING, text STRING, reviewed_at TIMESTAMP_NTZ"
        return Corpus.from_table(local_table(spark, rows, schema))

    january, february, march = (date(2024, month, 1) for month in (1, 2, 3))
    store = MonthlyCounts(spark, str(tmp_path))
    store.load(1, make_batch(("aa bb", 1), ("aa", 2), ("cc", 3)))
    for _ in range(2):
        store.load(3, make_batch(("aa", 1), ("42", 3), ("undated", None)))

    expected = [
        (january, "A", "aa", 2, 1),
        (january, "A", "bb", 1, 0),
        (march, "A", "cc", 1, 0),
    ]
    assert_rows(store.written_by(3), expected)
    sizes_df = store.read().where("term IS NULL").select("review_month", "n")
    assert_rows(sizes_df, [(january, 2), (february, 1), (march, 2)])
    assert len(list(tmp_path.glob("*/review_month=2024-02-01"))) == 1
    with pytest.raises(ValueError, match="comes after"):
        store.load(2, make_batch())


def test_catch_up_completes_partially_loaded_months(spark, sample_tables, tmp_path):
    def run_catch_up(dir_name, cutoff):
        corpus = (
            Warehouse(spark, sample_tables).reviews().where(f"arrived_at < '{cutoff}'")
        )
        store = MonthlyCounts(spark, f"{tmp_path}/{dir_name}")
        return store, store.written_by(store.catch_up(corpus, corpus.docs))

    for cutoff in (
        "2024-10-15",
        "2024-11-15",
        "2024-12-01",
        "2024-12-10",
        "2025-01-01",
    ):
        incremental_store, written_df = run_catch_up("kept", cutoff)
    rebuilt_store, expected_df = run_catch_up("fresh", cutoff)
    assert_rows(written_df, expected_df.collect())
    assert_rows(
        incremental_store.read().drop("n_new"),
        rebuilt_store.read().drop("n_new").collect(),
    )
    versions = incremental_store.table.versions()
    assert run_catch_up("kept", cutoff)[0].table.versions() == versions


def test_small_merge_prunes_partitions_and_joins_do_not_shuffle_archive(
    spark, tmp_path, beyond_limits
):
    store = ReviewStore(spark, str(tmp_path))
    store.archive.reviews_per_file = 100
    store.start_from(
        spark.range(900).selectExpr("id review_id", "'A' category", "'old' review_text")
    )
    for table in spark.catalog.listTables(pattern="termlens_archive_*"):
        spark.sql(f"DROP TABLE {table.name}")

    reopened_store = ReviewStore(spark, str(tmp_path))
    reopened_store.merge(
        local_table(spark, [(1, 7, "delete", None, None, LATE)], EDIT_SCHEMA)
    )
    assert reopened_store.read().count() == 899
    for join_type in ("left_semi", "left_anti"):
        plan = get_physical_plan(
            reopened_store.archive.join(spark.range(9).toDF("review_id"), join_type)
        )
        above_scan, scan = plan.split("FileScan", 1)
        assert (
            "Exchange" not in above_scan
            and "Sort" not in above_scan
            and "Bucketed: true" in scan
        )

    other_partition_files = list(tmp_path.glob("archive/*/id_range=[1-9]/*.parquet"))
    assert len(other_partition_files) == 12
    for file in other_partition_files:
        file.write_text("corrupted on purpose")
    reopened_store.merge(
        local_table(spark, [(2, 8, "upsert", "B", "new", LATE)], EDIT_SCHEMA)
    )
    assert_rows(
        reopened_store.changes.read().select("replaced.review_text"), [("old",)] * 2
    )


def test_history_completes_partial_day_recovers_from_interruption_and_retains_past_reports(
    spark, tmp_path
):
    def run_catch_up(n_lines, n_edits):
        lines = [
            (make_review_line("C", "ff"), EARLY),
            ("?", EARLY),
            (make_review_line("C", "gg"), EARLY),
        ]
        edits = [
            (*CHANGE_ROWS[1], EARLY),
            (*CHANGE_ROWS[6], LATE),
            (*CHANGE_ROWS[0], LATE),
        ]
        history.catch_up(
            local_table(
                spark, lines[:n_lines], "value STRING, arrived_at TIMESTAMP_NTZ"
            ),
            local_table(
                spark, edits[:n_edits], f"{EDIT_SCHEMA}, arrived_at TIMESTAMP_NTZ"
            ),
            days_at_once=1,
        )

    history = ReportHistory(spark, str(tmp_path), k=1)
    history.start_from(create_archive_df(spark))
    run_catch_up(1, 0)
    with stopping_before_completing(history.selections):
        run_catch_up(3, 3)
    assert_rows(
        history.read().select("term", "n_docs"), [("bb", 4), ("cc", 4), ("ff", 4)]
    )
    run_catch_up(3, 3)
    versions = history.changes.versions()
    run_catch_up(3, 3)
    assert history.changes.versions() == versions and history.bad_lines() == 1

    early_report, late_report = (
        [row.line for row in history.report(d.date()).collect()] for d in (EARLY, LATE)
    )
    assert early_report == ["A bb:4.000000", "C ff:1.333333", "bb ff"]
    assert late_report == [
        "A bb:4.000000",
        "B aa:4.000000",
        "C ff:1.333333",
        "aa bb ff",
    ]


def test_index_lookup_reads_only_matching_bucket(spark, shop, tmp_path):
    path = tmp_path / "index"
    index_df = write_index(
        replace(shop, docs=shop.docs.union(shop.docs)), str(path), buckets=3
    )
    matching_file = index_df.where("term = 'loud'").select(input_file_name()).first()[0]
    other_files = [
        file
        for file in path.rglob("*.parquet")
        if not matching_file.endswith(str(file))
    ]
    assert other_files
    for file in other_files:
        file.write_text("corrupted on purpose")
    expected = [
        ("loud", 1, "Audio", 2),
        ("loud", 3, "Audio", 1),
        ("loud", 7, "Garden", 1),
    ]
    assert_rows(look_up(spark, str(path), "loud"), expected)
