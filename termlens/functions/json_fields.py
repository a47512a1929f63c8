"""Strict parsing of selected fields from a JSON object.

Spark's JSON reader unwraps arrays and ignores trailing content after the first value. To detect
both, each line is parsed as the first element of an array, followed by a sentinel holding the
line's checksum. The sentinel is the second element only if the line is exactly one JSON value.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    format_string,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "_unreadable",
}
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Matches text that could be Spark's rendering of a non-string JSON value. Spark quotes NaN.
_RENDERED_VALUE = r'\A(?:[-0-9\[{"]|true\z|false\z)'
# Spark's scientific notation for floats below 0.001 or at least 10,000,000, such as 1.0E-4.
_SCIENTIFIC = r"\A-?\d\.\d+E-?\d+\z"


def _line_checksum(line: Column) -> Column:
    return xxhash64(line).cast("string")


def _has_nonstandard_infinity(line: Column) -> Column:
    """Check for INF or +Infinity outside strings, which Spark accepts in addition to Infinity."""
    has_substring = line.contains("INF") | line.contains("+Infinity")
    return has_substring & regexp_replace(line, _JSON_STRING, "").rlike(
        r"INF|\+Infinity"
    )


def parse_with_checksum(line: Column, field_names: Sequence[str]) -> Column:
    """Parse the given top-level fields of a line. Pass the result to `extract_single_object`."""
    record_schema = StructType(
        [StructField(name, StringType()) for name in field_names]
    )
    schema = (
        StructType()
        .add("values", ArrayType(record_schema))
        .add("_unreadable", StringType())
    )
    sentinel_prefix = ",{" + json.dumps(field_names[0]) + ":"
    wrapped = concat(
        lit('{"values":['), line, lit(sentinel_prefix), _line_checksum(line), lit("}]}")
    )
    return from_json(wrapped, schema, _OPTIONS)


def extract_single_object(
    line: Column, parsed: Column, field_names: Sequence[str]
) -> Column:
    """Return the given fields as a struct, or null if the line is not exactly one JSON object.

    Every field is a string or null; other JSON values are serialized as compact JSON text.
    """
    values = parsed["values"]
    is_single_value = (
        parsed["_unreadable"].isNull()
        & (size(values) == 2)
        & (get(values, 1)[field_names[0]] == _line_checksum(line))
        & ~_has_nonstandard_infinity(line)
    )
    return when(is_single_value, get(values, 0))


def is_json_string(line: Column, field_name: str, decoded: Column) -> Column:
    """Check whether a decoded field was a JSON string, such as "5" rather than 5.

    Only the few ambiguous values are reparsed, as variants.
    """
    variant = from_json(line, StructType().add(field_name, VariantType()), _OPTIONS)[
        field_name
    ]
    return ~decoded.rlike(_RENDERED_VALUE) | schema_of_variant(variant).eqNullSafe(
        "STRING"
    )


def _format_json_number(scientific: Column) -> Column:
    """Format a number like Python's JSON encoder: fixed-point for magnitudes in [1e-4, 1e16)."""
    mantissa = regexp_replace(substring_index(scientific, "E", 1), r"\.0\z", "")
    exponent = substring_index(scientific, "E", -1).try_cast("int")
    padded = scientific.try_cast("decimal(38, 21)").cast("string")
    fixed_point = regexp_replace(padded, r"(\.\d+?)0*\z", "$1")
    with_exponent = format_string("%se%+03d", mantissa, exponent)
    return when(exponent.between(-4, 15), fixed_point).otherwise(with_exponent)


def normalize_json_number(line: Column, field_name: str, decoded: Column) -> Column:
    """Normalize a decoded number to conventional JSON formatting, leaving strings unchanged.

    Spark quotes NaN and Infinity, and renders 0.0001 as 1.0E-4.
    """
    is_quoted = decoded.isin('"NaN"', '"Infinity"', '"-Infinity"')
    needs_normalizing = (is_quoted | decoded.rlike(_SCIENTIFIC)) & ~is_json_string(
        line, field_name, decoded
    )
    number = when(is_quoted, btrim(decoded, lit('"'))).otherwise(
        _format_json_number(decoded)
    )
    return when(needs_normalizing, number).otherwise(decoded)
