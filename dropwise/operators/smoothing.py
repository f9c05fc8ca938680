"""Exponential smoothing, without leaving the JVM and without cutting history short."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    first,
    floor,
    lit,
    row_number,
    when,
)

# Terms within a block are scaled by at most ten to this power.
_BLOCK_DIGITS = 8


def with_exponential_smoothing(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    weight: float,
    name: str,
) -> DataFrame:
    """Add `name`: a series' first value, and from then on `weight * value + (1 - weight) * previous`.

    Unrolled, the recursion is a running sum of `value / decay ** step`, which would overflow on a long series.
    So the sum starts afresh in short blocks, and a fold over the ends of earlier blocks carries the level on.

    A series is sorted by one task, so give it one row per key and period, such as a day.
    """
    if not 0 < weight < 1:
        raise ValueError("The weight must lie between 0 and 1")
    decay = 1 - weight
    block_rows = max(1, int(-_BLOCK_DIGITS / math.log10(decay)))
    series = Window.partitionBy(*keys).orderBy(time)
    block = (
        Window.partitionBy(*keys, "_block")
        .orderBy(time)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    earlier = series.rowsBetween(Window.unboundedPreceding, -1)

    numbered = rows.withColumn("_index", row_number().over(series) - 1)
    step = col("_index") % block_rows + 1
    fading = F.pow(lit(decay), step)
    summed = numbered.withColumn(
        "_block", floor(col("_index") / block_rows)
    ).withColumn("_own", fading * F.sum(weight * col(value) / fading).over(block))
    carried = summed.withColumns(
        {
            "_ends": collect_list(when(step == block_rows, col("_own"))).over(earlier),
            "_start": first(value).over(series),
        }
    )
    level = aggregate(
        "_ends", col("_start"), lambda before, end: end + decay**block_rows * before
    )
    smoothed = when(col("_index") == 0, col(value)).otherwise(
        col("_own") + fading * level
    )
    return carried.select(*rows.columns, smoothed.alias(name))
