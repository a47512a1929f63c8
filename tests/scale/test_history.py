"""Tests that backfilling more days adds tasks without increasing task size or input scans."""

from datetime import date, datetime
from itertools import product
from unittest import mock

import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id

from termlens.session import session_settings
from termlens.sources.local import local_table
from termlens.stores import history
from termlens.stores.archive import REVIEW_SCHEMA
from tests import brute_force
from tests.helpers import SimulatedInterrupt, assert_rows, make_review_line

EDIT_SCHEMA = f"""edit_id BIGINT, edit_kind STRING, {REVIEW_SCHEMA}, edited_at TIMESTAMP_NTZ,
    arrived_at TIMESTAMP_NTZ"""

# Three days of synthetic data with duplicates, nulls, empty texts and malformed lines.
FIRST, SECOND, THIRD = (datetime(2025, 1, day) for day in (1, 2, 3))
REVIEWS = [
    (1, "A", "aa bb"),
    (1, "A", "aa bb"),
    (2, "B", "bb"),
    (3, None, "cc"),
    (4, "C", "42"),
]
LINES = [
    *[(make_review_line("B", "aa dd"), FIRST)] * 2,
    ("?", FIRST),
    (make_review_line("A", ""), SECOND),
    (make_review_line(None, "ee"), THIRD),
    ("{", THIRD),
]
EDITS = [
    (1, "delete", 1, None, None, SECOND, FIRST),
    (2, "upsert", 1, "A", "too old", None, SECOND),
    (3, "upsert", 2, "B", None, FIRST, SECOND),
    *[(4, "upsert", 1, "A", "dd", THIRD, THIRD)] * 2,
    (5, None, 4, None, None, THIRD, THIRD),
]
UNCHANGED_DOCS = [("B", ["aa", "dd"]), ("B", ["aa", "dd"]), ("C", [])]
EXPECTED_CORPORA = {
    FIRST: [*UNCHANGED_DOCS, ("B", ["bb"])],
    SECOND: UNCHANGED_DOCS,
    THIRD: [*UNCHANGED_DOCS, ("A", ["dd"])],
}


def selections(*days):
    return [
        (day.date(), category, rank, *scored_term, len(EXPECTED_CORPORA[day]))
        for day in days
        for category, ranking in brute_force.rankings(EXPECTED_CORPORA[day]).items()
        for rank, scored_term in enumerate(ranking, start=1)
    ]


def backfill_daily(spark, store):
    lines_df = local_table(spark, LINES, "value STRING, arrived_at TIMESTAMP_NTZ")
    store.catch_up(lines_df, local_table(spark, EDITS, EDIT_SCHEMA), days_at_once=1)


@pytest.fixture
def started(spark, tmp_path):
    store = history.ReportHistory(spark, str(tmp_path))
    store.start_from(local_table(spark, REVIEWS, REVIEW_SCHEMA))
    return store


def test_daily_count_partitions_stay_near_task_row_limit(spark, tmp_path):
    text = " ".join("".join(letters) for letters in product("abcdefgh", repeat=3))
    reviews_df = local_table(spark, [(1, "A", text), (2, "B", text)], REVIEW_SCHEMA)
    days = range(1, 11)
    line_rows = [
        (make_review_line("A", "fresh"), datetime(2025, 1, day)) for day in days
    ]
    lines_df = local_table(spark, line_rows, "value STRING, arrived_at TIMESTAMP_NTZ")

    store = history.ReportHistory(spark, str(tmp_path), k=1)
    store.start_from(reviews_df)
    with (
        session_settings(spark, {"spark.termlens.taskRows": "1000"}),
        mock.patch.object(
            history, "score_terms", wraps=history.score_terms
        ) as score_terms_spy,
    ):
        store.catch_up(lines_df, local_table(spark, [], EDIT_SCHEMA))
    pairs_df = score_terms_spy.call_args.args[0].pairs
    partition_sizes = [
        n for _, n in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 10 * 1025 and max(partition_sizes) <= 2000
    expected = [
        (date(2025, 1, day), category, 1, "aaa", 2 + day)
        for day in days
        for category in "AB"
    ]
    assert_rows(store.read().drop("chi2"), expected)


def test_backfill_reads_lines_archive_and_stored_counts_once(spark, started, tmp_path):
    archive = started.base.reviews.archive
    original_replace = started.selections.replace

    def replace_and_corrupt_counts(version, rows):
        original_replace(version, rows)
        (day,) = started.selections.dates_in(version)
        terms_df = started.changes.current([day]).where("term IS NOT NULL")
        input_paths = {path for (path,) in terms_df.select(input_file_name()).collect()}
        input_paths.update(started.base.counts.ledger.uncombined().inputFiles())
        files = [
            file
            for file in tmp_path.rglob("*.parquet")
            if f"file://{file}" in input_paths
        ]
        assert len(files) == len(input_paths) > 1
        for file in files:
            file.write_text("corrupted on purpose")

    with (
        mock.patch.object(started.selections, "replace", replace_and_corrupt_counts),
        mock.patch.object(archive, "read", wraps=archive.read) as archive_read_spy,
        mock.patch.object(
            history, "tally_lines", wraps=history.tally_lines
        ) as tally_lines_spy,
    ):
        backfill_daily(spark, started)
    assert (archive_read_spy.call_count, tally_lines_spy.call_count) == (1, 1)
    assert started.bad_lines() == 2
    assert_rows(started.read(), selections(FIRST, SECOND, THIRD))


def test_interrupted_backfill_keeps_completed_day_and_resumes_without_duplicates(
    spark, started
):
    original_replace = started.selections.replace

    def interrupt_after_first_day(version, rows):
        if started.selections.versions():
            raise SimulatedInterrupt
        original_replace(version, rows)

    with (
        mock.patch.object(started.selections, "replace", interrupt_after_first_day),
        pytest.raises(SimulatedInterrupt),
    ):
        backfill_daily(spark, started)
    assert_rows(started.read(), selections(FIRST))
    backfill_daily(spark, started)
    assert_rows(started.read(), selections(FIRST, SECOND, THIRD))
    assert [started.bad_lines([day.date()]) for day in EXPECTED_CORPORA] == [1, 0, 1]


def test_changes_stored_without_is_bad_column_are_still_counted(spark, started):
    original_replace = started.changes.replace

    def replace_without_is_bad(version, rows, **_):
        original_replace(version, rows.drop("is_bad"))

    lines_df = local_table(spark, LINES[:3], "value STRING, arrived_at TIMESTAMP_NTZ")
    with mock.patch.object(started.changes, "replace", replace_without_is_bad):
        started.catch_up(lines_df, local_table(spark, EDITS[:1], EDIT_SCHEMA))
    backfill_daily(spark, started)
    assert_rows(started.read(), selections(FIRST, SECOND, THIRD))
    assert started.bad_lines() == 2
