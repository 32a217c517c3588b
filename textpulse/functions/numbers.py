"""Numeric parsing and arithmetic that tolerate invalid values."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than a cast, which also accepts 'NaN', '1d' and hexadecimal.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

_MIN_P_VALUE = 1e-300


def finite_number(text: Column) -> Column:
    """Parse text as a finite decimal number, ignoring surrounding spaces; null for any other input."""
    number = F.when(text.rlike(rf"\A *{DECIMAL_PATTERN} *\z"), text.try_cast("double"))
    # Adding zero normalizes -0.0 to 0.0.
    return F.when(F.abs(number) < math.inf, number + 0.0)


def all_finite(vector: Column) -> Column:
    """Return true for a non-empty float array with no nulls, NaNs or infinities; otherwise false or null."""
    # NaN sorts above infinity, and array_contains returns null if there is no match and the array contains nulls.
    return (F.array_max(vector) < math.inf) & ~F.array_contains(
        vector, F.lit(-math.inf).cast("float")
    )


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two counts as decimals to avoid 64-bit overflow."""
    return left.cast("decimal(19,0)") * right.cast("decimal(19,0)")


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def sign_test(n_positive: Column, n_negative: Column) -> Column:
    """Return the exact two-sided sign test p-value (binomial, p = 0.5), or 0 if it is below 1e-300."""

    @F.arrow_udf("double")
    def p_values(fewer: pa.Array, tosses: pa.Array) -> pa.Array:
        return pa.array(
            map(_two_sided_p_value, fewer.to_pylist(), tosses.to_pylist()), pa.float64()
        )

    return p_values(F.least(n_positive, n_negative), n_positive + n_negative)


def _two_sided_p_value(fewer: int, tosses: int) -> float:
    if 2 * fewer + 1 >= tosses:
        return 1.0
    log_pmf = (
        math.lgamma(tosses + 1)
        - math.lgamma(fewer + 1)
        - math.lgamma(tosses - fewer + 1)
        - tosses * math.log(2)
    )
    # Tail terms are relative to the PMF at the observed count. Terms 20 standard deviations further out are negligible.
    counts = np.arange(fewer, max(0, fewer - 10 * math.isqrt(tosses) - 10), -1)
    p_value = math.exp(
        log_pmf + math.log(2 + 2 * np.cumprod(counts / (tosses - counts + 1)).sum())
    )
    return min(1.0, p_value) if p_value >= _MIN_P_VALUE else 0.0
