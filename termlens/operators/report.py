"""Text report formatting: one line of scored terms per category, then a line listing all terms.

These steps process at most k rows per category, regardless of the corpus size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    collect_set,
    concat_ws,
    lit,
    sort_array,
    struct,
)

from termlens.functions.text import format_six_decimals
from termlens.operators.materialize import materialize
from termlens.operators.ranking import add_row_numbers

REPORT_SCHEMA = "line_no BIGINT, section INT, category STRING, line STRING"


def format_category_lines(
    selected_terms: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Format one `<category> term:score term:score ...` line per category, in rank order."""
    entry = concat_ws(":", "term", format_six_decimals(col("chi2"))).alias("entry")
    entries = sort_array(collect_list(struct("rank", entry)))["entry"]
    line = concat_ws(" ", "category", entries).alias("line")
    return selected_terms.groupBy(*within, "category").agg(line)


def format_dictionary_line(
    selected_terms: DataFrame, distinct: bool = False, within: Sequence[str] = ()
) -> DataFrame:
    """Format all selected terms as one sorted line.

    A term appears once for each category that selected it, unless `distinct` is set.
    """
    terms = collect_set("term") if distinct else collect_list("term")
    return selected_terms.groupBy(*within).agg(
        array_join(sort_array(terms), " ").alias("line")
    )


def assemble_report(category_lines: DataFrame, dictionary_line: DataFrame) -> DataFrame:
    """Number the category lines in code-point order (section 0), then the dictionary line (1)."""
    lines = category_lines.withColumn("section", lit(0)).unionByName(
        dictionary_line.withColumn("section", lit(1)), allowMissingColumns=True
    )
    numbered_lines = add_row_numbers(lines, ["section", "category"], "line_no")
    return numbered_lines.select("line_no", "section", "category", "line")


def render_report(selected_terms: DataFrame, distinct: bool = False) -> DataFrame:
    """Build the full report, materialized so it can be written and read without recomputation."""
    selected_terms = materialize(selected_terms)
    return assemble_report(
        format_category_lines(selected_terms),
        format_dictionary_line(selected_terms, distinct),
    )
