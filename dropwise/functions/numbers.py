"""Numeric validation predicates, and helpers that replace invalid values with null so aggregates skip them."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import col, when


def is_finite(name: str) -> Column:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above infinity, so two comparisons suffice."""
    return (col(name) > -math.inf) & (col(name) < math.inf)


def is_positive(name: str) -> Column:
    """Check that a value is finite and greater than 0, which excludes sentinel values such as 0 and -99."""
    return (col(name) > 0) & (col(name) < math.inf)


def finite_or_null(name: str) -> Column:
    return when(is_finite(name), col(name))


def positive_or_null(name: str) -> Column:
    return when(is_positive(name), col(name))
