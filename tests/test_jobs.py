"""Tests for the file-based jobs and their CLI."""

import gzip
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, raise_error, when

from termlens import REPORT, cli
from termlens.jobs import counts, reports
from termlens.jobs.loading import quarantine_bad_lines
from termlens.operators.counting import count_table
from termlens.sources.files import read_counts, scan_reviews, write_report
from tests.helpers import assert_rows, make_review_line, write_lines
from tests.samples import SHOP_REVIEWS, SHOP_TOP_4_REPORT, SHOP_STOPWORDS

SHOP_LINES = [make_review_line(category, text) for _, category, text in SHOP_REVIEWS]
# Synthetic test data: two malformed lines and one with no review text.
BAD_LINES = ["", '{"category": "Audio", "reviewText": "cut of', '{"category": "Audio"}']


@pytest.fixture
def inputs(tmp_path):
    plain_path = write_lines(tmp_path / "in" / "a.jsonl", SHOP_LINES[:5] + BAD_LINES)
    gzip_path = tmp_path / "in" / "b.jsonl.gz"
    gzip_path.write_bytes(gzip.compress("\r\n".join(SHOP_LINES[5:]).encode()))
    return [plain_path, str(gzip_path)]


@pytest.fixture
def stopwords(tmp_path):
    return write_lines(tmp_path / "stopwords.txt", SHOP_STOPWORDS)


@pytest.fixture
def out(tmp_path):
    (tmp_path / "out").mkdir()
    return tmp_path / "out"


def test_writes_single_report_from_multiple_files(spark, inputs, stopwords, out):
    result = reports.write_report_from_files(
        spark, inputs, stopwords, f"{out}/report.txt", k=4
    )
    assert (out / "report.txt").read_text().splitlines() == SHOP_TOP_4_REPORT
    assert result.bad_records == 2
    assert [path.name for path in out.glob("[!.]*")] == ["report.txt"]


def test_line_breaks_are_escaped_in_file_but_not_in_rows(spark, tmp_path, out):
    lines = [
        make_review_line("A", "x\ny\\n\N{LINE SEPARATOR}"),
        make_review_line("", ""),
        *BAD_LINES,
    ]
    path = write_lines(tmp_path / "a.jsonl", lines)
    result = reports.write_report_from_files(
        spark, path, None, f"{out}/report.txt", profile=REPORT
    )
    escaped = "x\\ny\\\\n\\u2028"
    assert (out / "report.txt").read_text().splitlines() == [
        f"A {escaped}:2.000000",
        escaped,
    ]
    assert max(result.rows.collect()).line == "x\ny\\n\N{LINE SEPARATOR}"
    assert result.bad_records == 3


def test_failed_report_leaves_no_partial_output(spark, out):
    line = when(col("id") < 5, "fine").otherwise(raise_error("lost"))
    report = spark.range(9).select(col("id").alias("line_no"), line.alias("line"))
    with pytest.raises(SparkRuntimeException):
        write_report(report, f"{out}/report.txt")
    assert list(out.iterdir()) == []


def test_existing_output_is_not_overwritten(spark, inputs, out):
    existing_path = write_lines(out / "report.txt", ["earlier"])
    with pytest.raises(FileExistsError):
        reports.write_report_from_files(spark, inputs, None, existing_path)
    assert Path(existing_path).read_text() == "earlier\n"


@pytest.mark.parametrize("table_format", ["parquet", "json"])
def test_counts_round_trip_in_each_format(
    spark, shop, inputs, stopwords, out, table_format
):
    result = counts.count_documents(
        spark, inputs, stopwords, f"{out}/counts", table_format
    )
    expected = count_table(shop.tally()).collect()
    assert_rows(result.rows, expected)
    assert_rows(read_counts(spark, f"{out}/counts", table_format), expected)
    assert result.bad_records == 2


def test_strict_job_writes_nothing_until_bad_lines_are_quarantined(spark, inputs, out):
    with pytest.raises(SparkRuntimeException, match="review line"):
        counts.count_occurrences(spark, inputs, None, f"{out}/frequencies")
    assert list(out.iterdir()) == []

    clean_input = quarantine_bad_lines(scan_reviews(spark, inputs), f"{out}/lines")
    frequencies = counts.count_occurrences(
        spark, clean_input, None, f"{out}/frequencies"
    )
    assert_rows(
        frequencies.where("term = 'loud'"),
        [("Audio", "loud", 3), ("Garden", "loud", 1)],
    )
    assert_rows(spark.read.text(f"{out}/lines/outcome=bad"), zip(BAD_LINES))


def test_scoring_resumes_from_complete_counts_only(
    spark, shop, tmp_path, stopwords, out
):
    def run_job(output_name):
        dirs = f"{out}/work", f"{out}/{output_name}"
        return counts.count_then_select(spark, path, stopwords, *dirs)

    path = write_lines(tmp_path / "a.jsonl", SHOP_LINES)
    expected = shop.select_terms().collect()
    assert_rows(run_job("first"), expected)

    with mock.patch.object(
        counts, "tally_files", wraps=counts.tally_files
    ) as tally_spy:
        assert_rows(run_job("resumed"), expected)
        assert tally_spy.call_count == 0
        (success_marker,) = (out / "work").glob("*/*/_SUCCESS")
        success_marker.unlink()
        assert_rows(run_job("unfinished"), expected)
        assert tally_spy.call_count == 1


def test_counts_are_recomputed_when_inputs_change(spark, tmp_path, out):
    def select_terms(output_name):
        paths = (
            f"{tmp_path}/in",
            f"{tmp_path}/stop.txt",
            f"{out}/work",
            f"{out}/{output_name}",
        )
        return {row.term for row in counts.count_then_select(spark, *paths).collect()}

    write_lines(tmp_path / "stop.txt", ["aa"])
    write_lines(tmp_path / "in" / "a.jsonl", [make_review_line("Old", "aa bb")])
    assert select_terms("first") == {"bb"}
    write_lines(tmp_path / "in" / "b.jsonl", [make_review_line("New", "cc")])
    assert select_terms("added") == {"bb", "cc"}
    write_lines(tmp_path / "stop.txt", ["bb"])
    assert select_terms("other_stopwords") == {"aa", "cc"}


class TestCommandLine:
    @pytest.fixture(autouse=True)
    def _session(self, spark):
        """Ensure the test SparkSession is active so the CLI commands reuse it."""

    def test_report(self, inputs, stopwords, out, capsys):
        cli.main(
            [
                "report",
                *inputs,
                "--stopwords",
                stopwords,
                "-k4",
                "--output",
                f"{out}/r.txt",
            ]
        )
        assert (out / "r.txt").read_text().splitlines() == SHOP_TOP_4_REPORT
        assert capsys.readouterr().out == "bad records: 2\n"

    def test_count_then_score(self, spark, shop, inputs, stopwords, out):
        cli.main(
            ["count", *inputs, "--stopwords", stopwords, "--output", f"{out}/counts"]
        )
        cli.main(["score", f"{out}/counts", "--output", f"{out}/terms"])
        assert_rows(spark.read.parquet(f"{out}/terms"), shop.select_terms().collect())

    def test_select_and_frequencies_with_custom_fields(self, spark, tmp_path, out):
        lines = ['{"stars": 5, "title": "Good good"}', '{"stars": 0, "title": "Bad"}']
        options = [
            write_lines(tmp_path / "a.jsonl", lines),
            "--label=stars",
            "--text=title",
        ]
        cli.main(["select", *options, "--output", f"{out}/terms"])
        cli.main(["frequencies", *options, "--output", f"{out}/tf"])
        expected = [("5", 1, "good", 2.0), ("0", 1, "bad", 2.0)]
        assert_rows(spark.read.parquet(f"{out}/terms"), expected)
        assert_rows(
            spark.read.parquet(f"{out}/tf"), [("5", "good", 2), ("0", "bad", 1)]
        )

    def test_table_report(self, shop, stopwords, out):
        shop.docs.toDF("id", "shelf", "body").write.parquet(f"{out}/table")
        options = ["--label=shelf", "--text=body", "--stopwords", stopwords, "-k4"]
        cli.main(["table-report", f"{out}/table", *options, "--output", f"{out}/r.txt"])
        assert (out / "r.txt").read_text().splitlines() == SHOP_TOP_4_REPORT

    def test_merge_skips_already_ingested_files(self, inputs, out, capsys):
        cli.main(["merge", inputs[0], "--output", f"{out}/store"])
        cli.main(["merge", *inputs, "--output", f"{out}/store"])
        assert capsys.readouterr().out == "bad records so far: 2\n" * 2

    def test_watch(self, inputs, stopwords, out):
        input_dir = str(Path(inputs[0]).parent)
        cli.main(
            ["watch", input_dir, "--stopwords", stopwords, "-k4", "--output", str(out)]
        )
        report = out / "reports" / "report-00000001.txt"
        assert report.read_text().splitlines() == SHOP_TOP_4_REPORT

    def test_run_persists_plan_artifacts(self, spark, odd_tables, out):
        options = ["--store", f"{out}/store", "--output", f"{out}/rows"]
        cli.main(["run", "merged_dictionary", odd_tables, *options])
        stored_df = spark.read.parquet(f"{out}/store/dictionary").drop("idf")
        assert_rows(spark.read.parquet(f"{out}/rows"), stored_df.collect())
