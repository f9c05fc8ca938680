"""Column expressions for labelling rows and bucketing numeric values."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnan, when

from dropwise.functions.udfs import SqlFunction

# A car is premium above this asking price.
PREMIUM_PRICE = 70_000

# Minimum customer rating for each label, and the default label for ratings below all thresholds.
RATING_THRESHOLDS = {"Amazing": 9, "Good": 8, "Average": 5}
LOWEST_RATING_LABEL = "Bad"
RATING_LABELS = (*RATING_THRESHOLDS, LOWEST_RATING_LABEL)


def label_by_threshold(
    value: Column, threshold: float, above_label: str, default_label: str
) -> Column:
    """Return `above_label` for values strictly above the threshold, else `default_label` (including for nulls)."""
    return when(value > threshold, above_label).otherwise(default_label)


def bucket(
    value: Column, thresholds: Mapping[str, float], default_label: str
) -> Column:
    """Return the label of the highest threshold the value meets, or `default_label`. Nulls are preserved.

    NaN maps to `default_label`, even though Spark orders it above every number.
    """
    label = when(isnan(value), default_label)
    for name in _sort_labels_by_threshold(thresholds):
        label = label.when(value >= thresholds[name], name)
    return label.when(value.isNotNull(), default_label)


def first_failed_rule(**failure_conditions: Column) -> Column:
    """Return the name of the first rule whose failure condition is true, or null if there is none."""
    return coalesce(
        *(when(condition, name) for name, condition in failure_conditions.items())
    )


def price_tier(price: Column, threshold: float = PREMIUM_PRICE) -> Column:
    """Classify a price as `premium` or `regular`. A price equal to the threshold is regular."""
    return label_by_threshold(price, threshold, "premium", "regular")


def rating_label(rating: Column) -> Column:
    """Map a customer rating to its label. Ratings outside 1 to 10 use the same thresholds."""
    return bucket(rating, RATING_THRESHOLDS, LOWEST_RATING_LABEL)


def bucket_function(thresholds: Mapping[str, float], default_label: str) -> SqlFunction:
    """Build an equivalent of `bucket` that can be registered as a SQL UDF."""

    def quote(label: str) -> str:
        return "'" + label.replace("\\", "\\\\").replace("'", "\\'") + "'"

    branches = [
        f"WHEN value >= {thresholds[name]} THEN {quote(name)}"
        for name in _sort_labels_by_threshold(thresholds)
    ]
    cases = [
        f"WHEN isnan(value) THEN {quote(default_label)}",
        *branches,
        f"WHEN value IS NOT NULL THEN {quote(default_label)}",
    ]
    return SqlFunction("value DOUBLE", f"CASE {' '.join(cases)} END")


def _sort_labels_by_threshold(thresholds: Mapping[str, float]) -> list[str]:
    return sorted(thresholds, key=thresholds.get, reverse=True)


RATING_LABEL_FUNCTION = bucket_function(RATING_THRESHOLDS, LOWEST_RATING_LABEL)
