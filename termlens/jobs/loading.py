"""Jobs that split raw review lines into valid and rejected records in a single pass."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from termlens.operators.records import REVIEW_FIELDS, Fields, has_status, parse_reviews
from termlens.profiles import EMPTY, FREQUENCY, OK, Profile
from termlens.sources import storage
from termlens.sources.files import write_table


class LoadedLines(NamedTuple):
    """The valid and rejected records of a load. Every input line is in exactly one of them."""

    reviews: DataFrame
    rejects: DataFrame


def load_lines(
    lines: DataFrame, output_folder: str, fields: Fields = REVIEW_FIELDS
) -> LoadedLines:
    """Write lines (`line_id`, `file_name`, `value`) as typed reviews, or verbatim as rejects.

    The outputs are the partitions `outcome=reviews` and `outcome=rejects`, published together.
    """
    is_review = has_status([OK, EMPTY])
    classified_lines = parse_reviews(lines, fields).select(
        "line_id",
        "file_name",
        "status",
        "category",
        col("text").alias("review_text"),
        when(~is_review, col("value")).alias("raw_line"),
        when(is_review, "reviews").otherwise("rejects").alias("outcome"),
    )
    output_df = write_table(classified_lines, output_folder, partition_by=["outcome"])
    return LoadedLines(
        reviews=output_df.where("outcome = 'reviews'").drop("outcome", "raw_line"),
        rejects=output_df.where("outcome = 'rejects'").drop(
            "outcome", "category", "review_text"
        ),
    )


def quarantine_bad_lines(
    lines: DataFrame,
    output_folder: str,
    profile: Profile = FREQUENCY,
    fields: Fields = REVIEW_FIELDS,
) -> list[str]:
    """Copy lines verbatim to the partitions `outcome=clean` and `outcome=bad`.

    Returns the input paths for a strict run over the clean lines.
    """
    spark = lines.sparkSession
    outcome = when(has_status(profile.bad), "bad").otherwise("clean").alias("outcome")
    classified_lines = parse_reviews(lines, fields).select("value", outcome)
    with storage.publishing(spark, output_folder) as staging_path:
        classified_lines.write.partitionBy("outcome").text(staging_path)
    clean_path = f"{output_folder}/outcome=clean"
    return [clean_path] if storage.exists(spark, clean_path) else []
