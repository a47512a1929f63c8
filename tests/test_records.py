"""Tests for JSON line parsing and bad record handling."""

import json
import math
import random

import pytest
from pyspark.errors import SparkRuntimeException

from termlens import FREQUENCY, PROFILES, REPORT, Fields
from termlens.jobs.loading import load_lines
from termlens.operators.records import (
    count_bad_records,
    check_files,
    parse_reviews,
    reject_malformed,
)
from termlens.sources.local import local_table
from tests.helpers import assert_rows, make_review_line
from tests.samples import DIRTY_LINES


def create_lines_df(spark, lines):
    rows = [(line_id, "reviews.jsonl", line) for line_id, line in enumerate(lines)]
    return local_table(spark, rows, "line_id BIGINT, file_name STRING, value STRING")


@pytest.fixture
def dirty(spark):
    return create_lines_df(spark, [line for line, *_ in DIRTY_LINES])


def filter_cases_by_status(*statuses):
    return [case for case in DIRTY_LINES if case[1] in statuses]


def get_expected_status(line):
    try:
        record = json.loads(line)
    except ValueError:
        return "malformed"
    if not isinstance(record, dict):
        return "malformed"
    fields = [record.get("category"), record.get("reviewText")]
    if None in fields:
        return "missing"
    if not isinstance(fields[1], str):
        return "malformed"
    return "empty" if "" in fields else "ok"


def test_parse_reviews_assigns_expected_status(dirty):
    assert_rows(
        parse_reviews(dirty).select("value", "status", "category", "text"), DIRTY_LINES
    )


def test_status_matches_python_json_decoder_on_fuzzed_lines(spark):
    # The lines are synthetic and deliberately corrupted.
    rng = random.Random(3)
    fragments = [
        *'{}[]",:\\\t /.e-+0',
        "",
        "null",
        "NaN",
        "INF",
        "Infinity",
        "]}",
        ',"x":',
        "\\u00",
    ]
    lines = []
    for _ in range(20_000):
        line = rng.choice(DIRTY_LINES)[0]
        for _ in range(rng.choice([1, 1, 2])):
            start = rng.randint(0, len(line))
            line = (
                line[:start]
                + rng.choice(fragments)
                + line[start + rng.choice([0, 1, 3, 6]) :]
            )
        lines.append(line)
    parsed_rows = (
        parse_reviews(create_lines_df(spark, lines)).select("value", "status").collect()
    )
    assert [
        row for row in parsed_rows if row.status != get_expected_status(row.value)
    ] == []


def test_non_finite_label_preserves_json_text(spark):
    labels = [math.nan, -math.inf, '"NaN"']
    parsed_df = parse_reviews(
        create_lines_df(spark, [make_review_line(label, "hose") for label in labels])
    )
    assert_rows(parsed_df.select("category"), zip(["NaN", "-Infinity", '"NaN"']))


def test_very_small_or_large_numeric_label_preserves_json_text(spark):
    numbers = [
        0.0001,
        -0.00012345678901234567,
        1e-5,
        2.5e-300,
        0.5,
        12345678.5,
        1e7,
        1e15,
        -1e16,
    ]
    lines_df = create_lines_df(
        spark, [make_review_line(label, "hose") for label in [*numbers, "1.0E-4"]]
    )
    assert_rows(
        parse_reviews(lines_df).select("category"),
        zip([*map(json.dumps, numbers), "1.0E-4"]),
    )


def test_parse_reviews_supports_custom_fields(spark):
    lines_df = create_lines_df(
        spark, ['{"a.b": 0, "say \\"it\\"": "Fine"}', make_review_line("A", "hose")]
    )
    parsed_df = parse_reviews(lines_df, Fields(label="a.b", text='say "it"'))
    expected = [("ok", "0", "Fine"), ("missing", None, None)]
    assert_rows(parsed_df.select("status", "category", "text"), expected)


def test_accepted_statuses_depend_on_profile(dirty):
    standard_df = reject_malformed(parse_reviews(dirty)).select("category", "text")
    report_df = reject_malformed(parse_reviews(dirty), REPORT).select(
        "category", "text"
    )
    assert_rows(standard_df, [case[2:] for case in filter_cases_by_status("ok")])
    assert_rows(report_df, [case[2:] for case in filter_cases_by_status("ok", "empty")])


def test_strict_profile_raises_with_offending_line(spark):
    parsed_df = parse_reviews(
        create_lines_df(spark, [make_review_line("A", "fine"), '{"category":"A"}'])
    )
    with pytest.raises(
        SparkRuntimeException, match='missing review line: {"category":"A"}'
    ):
        reject_malformed(parsed_df, FREQUENCY).collect()


def test_bad_record_counts_account_for_every_line(dirty):
    n_ok, n_empty, n_missing, n_malformed = (
        len(filter_cases_by_status(status))
        for status in ("ok", "empty", "missing", "malformed")
    )
    assert_rows(
        count_bad_records(parse_reviews(dirty), list(PROFILES.values())),
        [
            ("standard", n_ok, n_empty + n_missing, n_malformed, False),
            ("report", n_ok + n_empty, 0, n_missing + n_malformed, False),
            ("frequency", n_ok + n_empty, 0, n_missing + n_malformed, True),
        ],
    )


def test_check_files_locates_first_bad_line_in_id_order(spark, either_size):
    valid_line = make_review_line("A", "")
    rows = [
        (90, "a", "?"),
        (-5, "a", valid_line),
        (40, "a", "{}"),
        (7, "a", valid_line),
        (8, "b", valid_line),
    ]
    lines_df = local_table(
        spark, rows, "line_id BIGINT, file_name STRING, value STRING"
    )
    expected = [("a", 4, 2, False, 3, "missing"), ("b", 1, 0, True, None, None)]
    assert_rows(check_files(lines_df), expected)


def test_load_lines_routes_each_line_to_exactly_one_output(dirty, tmp_path):
    reviews_df, rejects_df = load_lines(dirty, str(tmp_path / "loaded"))
    assert_rows(
        reviews_df.select("status", "category", "review_text"),
        [case[1:] for case in filter_cases_by_status("ok", "empty")],
    )
    assert_rows(
        rejects_df.select("raw_line", "status", "file_name"),
        [
            (*case[:2], "reviews.jsonl")
            for case in filter_cases_by_status("missing", "malformed")
        ],
    )
