"""Tests for streaming jobs: recovery from mid-batch failures, and late or out-of-order data."""

import uuid
from datetime import datetime
from itertools import batched

import pytest

from termlens.operators.counting import count_table
from termlens.sources.local import local_table
from termlens.sources.replay import replay_by_arrival
from termlens.streaming.counts import DocumentCountStream, ReportStream
from termlens.streaming.edits import EditStream
from termlens.streaming.lines import BadRecordMonitor, NewTermStream, TaggingStream
from termlens.streaming.trends import BurstStream, MonthlyFrequencyStream
from tests.helpers import (
    assert_rows,
    make_review_line,
    stopping_before_completing,
    write_lines,
)
from tests.samples import SHOP_REVIEWS, SHOP_TOP_4_REPORT, SHOP_STOPWORDS

JANUARY, FEBRUARY, MARCH, APRIL = (datetime(2025, month, 1) for month in range(1, 5))
SHOP_LINES = [(make_review_line(category, text),) for _, category, text in SHOP_REVIEWS]


def run(job, rows=()):
    """Write any given rows to the job's input directory, then process all available input."""
    input_dir = f"{job.folder}/inbox"
    if rows:
        batch_df = local_table(job.spark, rows, job.input_schema)
        batch_df.write.save(f"{input_dir}/{uuid.uuid4().hex}", job.input_format)
    job.catch_up(input_dir)


@pytest.fixture
def archive(spark):
    rows = [(1, "A", "aa ab"), (2, "B", "bb ab"), (3, None, "unfiled")]
    return local_table(
        spark, rows, "review_id BIGINT, category STRING, review_text STRING"
    )


def test_replay_orders_batches_by_arrival_time(spark, tmp_path):
    rows = [("c", MARCH), ("", JANUARY), ("b", FEBRUARY)]
    lines_df = local_table(spark, rows, "value STRING, arrived_at TIMESTAMP_NTZ")
    batch_paths = replay_by_arrival(lines_df, f"{tmp_path}/inbox", "text")
    assert [spark.read.text(path).collect() for path in batch_paths] == [
        [("",)],
        [("b",)],
        [("c",)],
    ]


def test_document_counts_resume_after_failure(spark, shop, tmp_path):
    job = DocumentCountStream(spark, str(tmp_path), SHOP_STOPWORDS)
    run(job, [*SHOP_LINES[:3], ("?",)])
    with stopping_before_completing(job.counts.ledger.increments):
        run(job, [*SHOP_LINES[3:6], ("?",)])
    resumed_job = DocumentCountStream(spark, str(tmp_path), SHOP_STOPWORDS)
    run(resumed_job, SHOP_LINES[6:])
    assert_rows(resumed_job.result(), count_table(shop.tally()).collect())
    assert resumed_job.counts.bad_lines() == 2


def test_live_query_processes_one_file_per_trigger_and_snapshots_counts(
    spark, shop, tmp_path
):
    for file_index, lines in enumerate(batched(SHOP_LINES, 2)):
        write_lines(
            tmp_path / "inbox" / f"{file_index}.jsonl",
            [line for (line,) in lines] + ["?"],
        )
    job = DocumentCountStream(spark, str(tmp_path), SHOP_STOPWORDS)
    job.counts.ledger.snapshot_every = 3
    query = job.start(
        job.watch(f"{tmp_path}/inbox", max_files=1), interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert list(job.counts.ledger.snapshots.versions()) == [3]
    assert_rows(job.result(), count_table(shop.tally()).collect())
    assert job.counts.bad_lines() == 4


@pytest.mark.parametrize("deliveries", [1, 2])
def test_backfill_resumes_after_failure(spark, shop, tmp_path, deliveries):
    rows = [
        (*line, datetime(2025, 1, day)) for day, line in enumerate(SHOP_LINES, start=1)
    ]
    history_df = local_table(spark, rows, "value STRING, arrived_at TIMESTAMP_NTZ")
    job = DocumentCountStream(spark, str(tmp_path), SHOP_STOPWORDS)
    with stopping_before_completing(job.counts.ledger.increments):
        job.backfill(history_df, deliveries)
    assert_rows(
        job.backfill(history_df, deliveries), count_table(shop.tally()).collect()
    )


def test_report_does_not_double_count_when_retried_after_counting(spark, tmp_path):
    job = ReportStream(spark, str(tmp_path), SHOP_STOPWORDS, k=4)
    run(job, SHOP_LINES[:3])
    with stopping_before_completing(job.report_rows):
        run(job, SHOP_LINES[3:])
    assert len(list(tmp_path.glob("reports/report-*"))) == 1
    run(ReportStream(spark, str(tmp_path), SHOP_STOPWORDS, k=4))
    assert (
        max(tmp_path.glob("reports/report-*")).read_text().splitlines()
        == SHOP_TOP_4_REPORT
    )


def test_bad_record_monitor_resumes_and_updates_earlier_days(spark, tmp_path):
    job = BadRecordMonitor(spark, str(tmp_path))
    run(job, [(1, JANUARY, make_review_line("A", "fine")), (2, APRIL, "{}")])
    with stopping_before_completing(job.days):
        run(job, [(3, JANUARY, "")])
    run(job)
    assert_rows(
        job.result(),
        [(JANUARY.date(), 1, 0, 0, 1, 0.5), (APRIL.date(), 0, 0, 1, 0, 0.0)],
    )


def test_new_term_first_occurrence_can_arrive_in_later_batch(spark, archive, tmp_path):
    job = NewTermStream(spark, str(tmp_path))
    job.start_from(archive)
    run(job, [(1, MARCH, make_review_line("A", "aa novel novel"))])
    earlier_rows = [
        (3, JANUARY, make_review_line("C", "novel")),
        (2, JANUARY, make_review_line("B", "novel unfiled")),
    ]
    with stopping_before_completing(job.new_terms.increments):
        run(job, earlier_rows)
    run(job)
    assert_rows(job.result(), [("novel", 2, "B", 3), ("unfiled", 2, "B", 1)])


def test_tagging_appends_each_valid_line_exactly_once(spark, archive, tmp_path):
    job = TaggingStream(spark, str(tmp_path))
    job.start_from(archive)
    run(
        job,
        [
            (1, MARCH, make_review_line("A", "bb ab bb")),
            (2, MARCH, make_review_line("New", "ab")),
        ],
    )
    with stopping_before_completing(job.tagged):
        run(job, [(3, MARCH, make_review_line("B", "nothing")), (4, MARCH, "?")])
    run(job)
    assert_rows(
        job.result(), [(1, "A", 1, "B", 2), (2, "New", 0, "A", 1), (3, "B", 0, None, 0)]
    )


def test_late_reviews_update_stored_monthly_frequencies(spark, tmp_path):
    job = MonthlyFrequencyStream(spark, str(tmp_path))
    run(job, [("A", "x x", JANUARY, JANUARY), ("", "x", FEBRUARY, JANUARY)])
    with stopping_before_completing(job.frequencies.increments):
        run(job, [("A", "x", JANUARY, APRIL), ("A", "x", None, APRIL)])
    run(job)
    assert_rows(
        job.result(),
        [(JANUARY.date(), "A", "x", 3, 1), (FEBRUARY.date(), "", "x", 1, 0)],
    )


def test_late_reviews_retract_only_invalidated_bursts(spark, tmp_path):
    def make_ten_reviews(text, month):
        return [("A", text, month, APRIL)] * 10

    job = BurstStream(spark, str(tmp_path))
    run(
        job,
        make_ten_reviews("calm", JANUARY)
        + make_ten_reviews("hype", FEBRUARY)
        + make_ten_reviews("hype", MARCH)
        + make_ten_reviews("fad", APRIL),
    )
    hype_burst = (FEBRUARY.date(), "hype", 10, 0, 20.0)
    fad_burst = (APRIL.date(), "fad", 10, 0, 20.0)
    assert_rows(job.result(), [hype_burst, fad_burst])
    with stopping_before_completing(job.bursts):
        run(
            job,
            make_ten_reviews("fad hype", MARCH)[:4]
            + make_ten_reviews("hype", APRIL)[:4],
        )
    run(job, make_ten_reviews("undated", None))
    assert_rows(job.result(), [hype_burst])


def test_late_review_rescores_only_its_month_and_the_next(spark, tmp_path):
    job = BurstStream(spark, str(tmp_path))
    run(
        job,
        [("A", "calm", month, APRIL) for month in (JANUARY, FEBRUARY, MARCH, APRIL)],
    )
    run(job, [("A", "late", JANUARY, APRIL)])
    assert job.counts.dates_in(2) == [JANUARY.date()]
    assert job.bursts.dates_in(2) == [JANUARY.date(), FEBRUARY.date()]


def test_stale_edit_in_later_batch_is_ignored(spark, archive, tmp_path):
    job = EditStream(spark, str(tmp_path), k=1)
    job.start_from(archive)
    run(job, [(1, 1, "delete", None, None, MARCH), (2, 7, "upsert", "C", "cc", MARCH)])
    assert_rows(job.result(), [("B", 1, "ab", 2.0), ("C", 1, "cc", 2.0)])
    with stopping_before_completing(job.selections):
        run(
            job,
            [
                (3, 1, "upsert", "A", "back", JANUARY),
                (4, 7, "upsert", "C", "dd", APRIL),
            ],
        )
    run(job)
    assert_rows(job.result(), [("B", 1, "ab", 2.0), ("C", 1, "dd", 2.0)])
