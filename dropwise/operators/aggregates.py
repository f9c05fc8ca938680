"""Grouped aggregations. Each task partially aggregates before the shuffle, so hot keys do not cause skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, struct

from dropwise.functions.times import batch_time


def aggregate(
    rows: DataFrame, keys: Sequence[str | Column], /, **measures: Column
) -> DataFrame:
    """Group by `keys`, including null keys, and return one column per named measure."""
    return rows.groupBy(*keys).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )


def count_by(rows: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Return the row count per key in `output_col`."""
    return aggregate(rows, keys, **{output_col: count("*")})


def max_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key, comparing the `order_by` columns in order. Null sorts lowest and NaN highest.

    Only the key and `order_by` columns are returned, so the result is deterministic even with ties.
    """
    return aggregate(rows, keys, best=F.max(struct(*order_by))).select(*keys, "best.*")


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows per group, with their rank in `place`. Each task shuffles only its local top rows."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", rank).where(col("place") <= n)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    Streaming `dropDuplicates` shuffles all duplicates of a row to one task, whereas an aggregation combines them
    before the shuffle. A row is new if and only if its first and latest batch times are equal.
    """
    seen = aggregate(
        stream.withColumn("_batch", batch_time()),
        stream.columns,
        _first=F.min("_batch"),
        _last=F.max("_batch"),
    )
    return seen.where(col("_first") == col("_last")).select(*stream.columns)
