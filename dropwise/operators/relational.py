"""Projection, filtering, sorting and SQL for batch and streaming DataFrames."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col


def project(rows: DataFrame, *col_names: str, **computed: Column | str) -> DataFrame:
    """Select the named columns, followed by each keyword's expression or column, aliased to that keyword."""
    aliased = [
        (col(v) if isinstance(v, str) else v).alias(name)
        for name, v in computed.items()
    ]
    return rows.select(*col_names, *aliased)


def filter_rows(rows: DataFrame, *conditions: Column | str) -> DataFrame:
    """Keep rows that meet all conditions, given as Columns or SQL strings. A null result drops the row."""
    return reduce(lambda df, condition: df.where(condition), conditions, rows)


def all_not_null(*col_names: str) -> Column:
    """Build a predicate that all columns are non-null. Unlike `dropna`, it keeps NaN and is pushed down to the scan."""
    return reduce(and_, (col(name).isNotNull() for name in col_names))


def sql(spark: SparkSession, statement: str, /, **views: DataFrame) -> DataFrame:
    """Register each batch or streaming DataFrame as a temporary view named by its keyword, then run the statement."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)


class Order:
    """Sort columns and direction. Strings compare by code point; null sorts lowest and NaN highest."""

    def __init__(self, *columns: str, descending: bool = False):
        self.columns = columns
        self.descending = descending

    def sort(self, rows: DataFrame) -> DataFrame:
        return (
            rows.orderBy(*self.columns, ascending=not self.descending)
            if self.columns
            else rows
        )
