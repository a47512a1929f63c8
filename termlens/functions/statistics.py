"""Statistics for the 2x2 contingency table of a term and a label.

The expressions reference four document count columns: `a` (documents with both the term and the
label), `n_term` (with the term), `n_cat` (with the label) and `n_docs` (the whole corpus).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    exp,
    expr,
    floor,
    lit,
    log10,
    sequence,
    sqrt,
    when,
)

# Exact at any corpus size: falls back to slower decimals when a product could overflow a long.
_EXCESS = """
    CASE WHEN double(n_term) * n_docs < 9e18
        THEN double(a * n_docs - n_term * n_cat)
        ELSE double(CAST(a AS DECIMAL(18)) * CAST(n_docs AS DECIMAL(18))
                    - CAST(n_term AS DECIMAL(18)) * CAST(n_cat AS DECIMAL(18)))
    END"""

# These settings make the tail probability accurate to about 13 digits.
_EXPANSION_TERMS = 64
_SERIES_CUTOFF = 8.0
_MIN_P_VALUE = 1e-300


def excess_over_expected() -> Column:
    """Compute `a * n_docs - n_term * n_cat`.

    Positive if the term is overrepresented in the label, negative if it is underrepresented.
    """
    return expr(_EXCESS)


def pearson_chi2() -> Column:
    """Compute Pearson's chi-square without continuity correction, between 0 and `n_docs`.

    Returns 0 if the term or the label covers the whole corpus.
    """
    denominator = (
        "(double(n_term) * (n_docs - n_term)) * (double(n_cat) * (n_docs - n_cat))"
    )
    score = f"try_divide(double(n_docs) * {_EXCESS} * {_EXCESS}, {denominator})"
    return expr(f"least(coalesce({score}, 0D), double(n_docs))")


def information_gain() -> Column:
    """Compute the mutual information, in bits, between term presence and label membership."""
    # (cell count, row total, column total, sign of the deviation from the expected count)
    cells = (
        ("a", "n_term", "n_cat", "+"),
        ("n_term - a", "n_term", "n_docs - n_cat", "-"),
        ("n_cat - a", "n_docs - n_term", "n_cat", "-"),
        ("n_docs - n_term - n_cat + a", "n_docs - n_term", "n_docs - n_cat", "+"),
    )
    # log1p preserves precision when a cell is close to its expected count.
    nats = " + ".join(
        f"IF({cell} > 0, ({cell}) * log1p({sign}{_EXCESS} / (double({row}) * ({column}))), 0D)"
        for cell, row, column, sign in cells
    )
    return expr(f"greatest(({nats}) / (n_docs * ln(2)), 0D)")


def chi2_p_value(chi2: Column) -> Column:
    """Compute the upper-tail chi-square p-value for one degree of freedom, or 0 if below 1e-300.

    Evaluates erfc(sqrt(chi2 / 2)) using the power series of erf for small scores and Laplace's
    continued fraction for large ones.
    """
    x = sqrt(chi2 / 2)
    gaussian = exp(-chi2 / 2) / math.sqrt(math.pi)
    indices = sequence(lit(_EXPANSION_TERMS), lit(1))
    series = aggregate(indices, lit(1.0), lambda acc, n: 1 + chi2 * acc / (2 * n + 1))
    fraction = aggregate(indices, x, lambda acc, n: x + n / 2 / acc)
    p_value = when(chi2 < _SERIES_CUTOFF, 1 - 2 * x * gaussian * series).otherwise(
        gaussian / fraction
    )
    return when(p_value >= _MIN_P_VALUE, p_value).otherwise(0.0)


def round_to_significant_digits(value: Column, digits: int) -> Column:
    """Round a non-negative double to the given number of significant digits."""
    scale = F.pow(lit(10.0), digits - 1 - floor(log10(value)))
    return when(value > 0, floor(value * scale + 0.5) / scale).otherwise(0.0)
