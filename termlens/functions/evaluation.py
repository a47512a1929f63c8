"""Helpers that prevent repeated evaluation of expensive expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def pushdown_barrier(value: Column) -> Column:
    """Wrap a value in a single-row generator to block predicate pushdown.

    Catalyst pushes a filter below a projection by inlining the projected expression into the
    filter, but cannot push it below the generator that produces the column. Use the result as a
    top-level column, not nested in another expression.
    """
    return explode(array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a lambda."""
    return transform(array(value), body)[0]
