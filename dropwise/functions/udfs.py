"""Helpers for exposing user-defined functions (UDFs) as column functions or named SQL functions."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import pandas_udf, udf


@dataclass(frozen=True)
class SqlFunction:
    """A SQL UDF definition, such as `SqlFunction("price DOUBLE", "price * 1.05")`. Spark inlines it."""

    parameters: str
    body: str


def from_python(
    function: Callable, return_type: str = "string"
) -> Callable[..., Column]:
    """Wrap a scalar Python function in a null-safe UDF.

    Values are serialized in Arrow batches. If any argument is null, the UDF returns null without calling the
    function, so a function that does not handle nulls will not fail the streaming query.
    """

    def call_null_safe(*args):
        return None if any(arg is None for arg in args) else function(*args)

    return udf(call_null_safe, return_type, useArrow=True)


def column_function(
    function: Callable, input_kind: str, return_type: str = "string"
) -> Callable[..., Column]:
    """Build a column function from one that takes a `column`, a pandas `series` or a scalar `value`.

    `column` runs in the JVM, `series` calls Python once per batch of rows, and `value` calls Python once per row.
    """
    wrappers = {
        "column": lambda func, _: func,
        "series": pandas_udf,
        "value": from_python,
    }
    if input_kind not in wrappers:
        raise ValueError(
            f"A function takes one of {', '.join(wrappers)}, not {input_kind!r}"
        )
    return wrappers[input_kind](function, return_type)


def register(
    spark: SparkSession,
    name: str,
    function: SqlFunction | Callable,
    return_type: str = "string",
) -> None:
    """Register a SQL or Python function as a named, session-scoped UDF."""
    if not name.isidentifier():
        raise ValueError(f"Not a function name: {name!r}")
    if isinstance(function, SqlFunction):
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({function.parameters}) "
            f"RETURNS {return_type} RETURN {function.body}"
        )
    else:
        spark.udf.register(name, from_python(function, return_type))
