"""Outlier-robust means using iterative sigma clipping."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, log, sqrt, try_divide

from dropwise.operators.aggregates import aggregate, count_by
from dropwise.storage import materialize

# Prevents rounding errors from clipping a group whose values are all equal.
_EPSILON = 1e-9


def clipped_means(
    df: DataFrame,
    key_col: str,
    value_col: str,
    n_sigma: float = 3,
    max_passes: int = 10,
) -> DataFrame:
    """Compute the mean of the positive values in `value_col` per key, after sigma clipping on a log scale.

    Each pass removes values more than `n_sigma` sample standard deviations from the group mean. Returns `row_count`
    (before clipping), `kept_count` and `clipped_mean` (after clipping), and the number of `passes` that removed values.

    A group's retained values always lie in one interval, so the values are aggregated and materialized once. Only a
    table of bounds, with one row per unconverged group, changes between passes.
    """
    value_counts = count_by(df, [key_col, value_col], "copies").withColumn(
        "log", log(value_col)
    )
    values = materialize(value_counts, "clipping")
    active_groups = materialize(
        aggregate(
            values,
            [key_col],
            row_count=F.sum("copies"),
            centre=F.sum(col("copies") * col("log")) / F.sum("copies"),
            low=lit(-math.inf),
            high=lit(math.inf),
        ),
        "clipping",
    )
    results = []
    for iteration in range(max_passes + 1):
        groups = materialize(
            _run_clipping_pass(values, active_groups, key_col, value_col, n_sigma),
            "clipping",
        )
        is_done = col("settled") | lit(iteration == max_passes)
        results.append(groups.where(is_done).withColumn("passes", lit(iteration)))
        active_groups = groups.where(~is_done)
        if active_groups.isEmpty():
            break
    return reduce(DataFrame.unionByName, results).select(
        key_col, "row_count", "kept_count", "clipped_mean", "passes"
    )


def _run_clipping_pass(
    values: DataFrame, groups: DataFrame, key_col: str, value_col: str, n_sigma: float
) -> DataFrame:
    """Compute statistics for the values within each group's bounds, and tighten the bounds for the next pass."""
    inliers = values.join(groups, key_col).where(
        col("log").between(col("low"), col("high"))
    )
    # Centre the values on the previous mean to avoid catastrophic cancellation in the variance.
    frequency = col("copies")
    deviation = col("log") - col("centre")
    count = col("kept_count")
    stats = aggregate(
        inliers,
        [key_col, "row_count", "centre"],
        kept_count=F.sum(frequency),
        clipped_mean=F.sum(frequency * col(value_col)) / F.sum(frequency),
        shift=F.sum(frequency * deviation) / F.sum(frequency),
        squares=F.sum(frequency * deviation * deviation),
        least=F.min("log"),
        greatest=F.max("log"),
    )
    variance = try_divide(col("squares") - count * col("shift") ** 2, count - 1)
    max_deviation = n_sigma * sqrt(greatest(variance, lit(0.0))) + _EPSILON
    mean = col("centre") + col("shift")
    return stats.select(
        key_col,
        "row_count",
        "kept_count",
        "clipped_mean",
        mean.alias("centre"),
        greatest("least", mean - max_deviation).alias("low"),
        least("greatest", mean + max_deviation).alias("high"),
        (
            (col("least") >= mean - max_deviation)
            & (col("greatest") <= mean + max_deviation)
        ).alias("settled"),
    )
