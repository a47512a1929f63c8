"""Parsing of raw JSON lines into documents, with a validation status for each line."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    col,
    count,
    count_if,
    expr,
    format_string,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from termlens.functions.evaluation import pushdown_barrier
from termlens.functions.json_fields import (
    parse_with_checksum,
    extract_single_object,
    is_json_string,
    normalize_json_number,
)
from termlens.operators.joins import join_summary
from termlens.operators.materialize import materialize
from termlens.profiles import (
    EMPTY,
    FREQUENCY,
    MALFORMED,
    MISSING,
    OK,
    STANDARD,
    Profile,
)


@dataclass(frozen=True)
class Fields:
    """The top-level JSON keys that hold a review's label and its text."""

    label: str = "category"
    text: str = "reviewText"


REVIEW_FIELDS = Fields()


def has_status(statuses: Sequence[str]) -> Column:
    """Return a predicate that matches parsed lines with any of the given statuses."""
    return col("status").isin(*statuses)


def parse_reviews(lines: DataFrame, fields: Fields = REVIEW_FIELDS) -> DataFrame:
    """Parse the JSON in the `value` column and add `status`, `category` and `text`.

    The first matching rule sets the status: `malformed` unless the line is exactly one JSON object,
    `missing` if a field is absent or null, `malformed` if the text is not a string, `empty` if a
    field is '', otherwise `ok`. Category and text are null unless the status is `ok` or `empty`.
    """
    line = col("value")
    record = col("_record")
    field_names = [fields.label, fields.text]
    label = record[fields.label]
    text = record[fields.text]
    status = (
        when(record.isNull(), MALFORMED)
        .when(label.isNull() | text.isNull(), MISSING)
        .when(~is_json_string(line, fields.text, text), MALFORMED)
        .when((label == "") | (text == ""), EMPTY)
        .otherwise(OK)
    )
    is_parsed = has_status([OK, EMPTY])
    category = normalize_json_number(line, fields.label, label)
    return (
        lines.withColumn("_parsed", parse_with_checksum(line, field_names))
        .withColumn("_record", extract_single_object(line, col("_parsed"), field_names))
        .withColumn("status", pushdown_barrier(status))
        .withColumns(
            {"category": when(is_parsed, category), "text": when(is_parsed, text)}
        )
        .drop("_parsed", "_record")
    )


def enforce_strictness(parsed_df: DataFrame, profile: Profile) -> DataFrame:
    """Make the job fail fast on a bad line if the profile is strict."""
    if not profile.strict:
        return parsed_df
    message = format_string("%s review line: %s", "status", "value")
    return parsed_df.where(assert_true(~has_status(profile.bad), message).isNull())


def reject_malformed(parsed_df: DataFrame, profile: Profile = STANDARD) -> DataFrame:
    """Return the documents a profile accepts. Bad lines are dropped, or fail the job if strict."""
    accepted_df = enforce_strictness(parsed_df, profile).where(
        has_status(profile.accepted)
    )
    return accepted_df.drop("value", "status")


def count_bad_records(
    parsed_df: DataFrame, profiles: Sequence[Profile] = (STANDARD,)
) -> DataFrame:
    """Count the lines each profile accepts, skips and rejects, in a single pass."""
    profile_stats = [
        struct(
            lit(profile.name).alias("profile"),
            count_if(has_status(profile.accepted)).alias("accepted"),
            count_if(has_status(profile.skipped)).alias("skipped"),
            count_if(has_status(profile.bad)).alias("bad_records"),
            (lit(profile.strict) & (count_if(has_status(profile.bad)) > 0)).alias(
                "job_fails"
            ),
        )
        for profile in profiles
    ]
    return parsed_df.agg(array(*profile_stats).alias("outcomes")).select(
        inline("outcomes")
    )


def check_files(
    lines: DataFrame, profile: Profile = FREQUENCY, fields: Fields = REVIEW_FIELDS
) -> DataFrame:
    """Validate each `file_name` against a profile, reporting its bad line count and first bad line.

    `line_id` orders the lines within a file. The first bad line's number is found by counting the
    ids up to it, which avoids sorting a file or collecting it in a single task.
    """
    bad_line_id = when(has_status(profile.bad), col("line_id"))
    status_counts = (
        parse_reviews(lines, fields)
        .groupBy("file_name", "status")
        .agg(count("*").alias("n"), F.min(bad_line_id).alias("bad_id"))
    )
    file_stats = materialize(
        status_counts.groupBy("file_name").agg(
            F.sum("n").alias("n_lines"),
            expr("sum(IF(bad_id IS NULL, 0, n))").alias("bad_lines"),
            F.min("bad_id").alias("bad_id"),
            min_by("status", "bad_id").alias("first_bad_status"),
        )
    )
    invalid_files = file_stats.where("bad_lines > 0").select(
        "file_name", "n_lines", "bad_id"
    )
    first_bad_lines = (
        join_summary(
            lines.select("file_name", "line_id"),
            invalid_files,
            ["file_name"],
            "n_lines",
        )
        .groupBy("file_name")
        .agg(expr("count_if(line_id <= bad_id)").alias("first_bad_line"))
    )
    return file_stats.join(first_bad_lines, "file_name", "left").selectExpr(
        "file_name",
        "n_lines",
        "bad_lines",
        "bad_lines = 0 AS passes",
        "first_bad_line",
        "first_bad_status",
    )
