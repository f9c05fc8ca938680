"""Strict CSV parsing that reports why a line is malformed, where the permissive reader only returns nulls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_csv,
    inline,
    lit,
    try_to_timestamp,
    when,
)

from dropwise.functions.labels import first_failed_rule
from dropwise.sources import csv_format
from dropwise.sources.feeds import INTEGER, NUMBER, TEXT, TIME, Feed, Field

_NUMERIC_PATTERNS = {
    INTEGER: r"\A[+-]?[0-9]+\z",
    NUMBER: r"\A(NaN|[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\z",
}


def parse_strictly(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse `line_text` into the feed's typed columns, adding a `reason` for lines that violate the schema.

    The reason is `cell_count` for a wrong number of cells, or else the name of the first column with an
    invalid number or timestamp.
    """
    schema_ddl = ", ".join(f"{name} string" for name in [*feed.columns, "misfit"])
    line = csv_format.truncate_extra_cells(col("line_text"), len(feed.fields))
    cells = from_csv(
        line,
        schema_ddl,
        csv_format.READ_OPTIONS | {"columnNameOfCorruptRecord": "misfit"},
    )
    # Use a generator so that each line is parsed once, rather than once per referenced column.
    parsed_df = lines_df.select("*", inline(array(cells)))
    typed_cols = {
        field.name: _cast_field(col(field.name), field)
        for field in feed.fields
        if field.type != TEXT
    }
    cast_failures = {
        name: col(name).isNotNull() & value.isNull()
        for name, value in typed_cols.items()
    }
    reason = first_failed_rule(cell_count=col("misfit").isNotNull(), **cast_failures)
    return parsed_df.withColumns({"reason": reason, **typed_cols}).drop("misfit")


def parse_by_position(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse `line` into the feed's typed columns, using each row's `positions` to map cells to columns."""
    names = [f"_cell_{i}" for i in range(len(feed.fields))]
    line = csv_format.truncate_extra_cells(col("line"), len(names))
    cells = from_csv(
        line, ", ".join(f"{name} string" for name in names), csv_format.READ_OPTIONS
    )
    parsed_df = lines_df.select("*", inline(array(cells))).withColumn(
        "_cells", array(*names)
    )
    mapped_df = parsed_df.withColumns(
        {
            name: col("_cells")[col("positions")[i]]
            for i, name in enumerate(feed.columns)
        }
    )
    typed_cols = (
        _cast_field(col(field.name), field).alias(field.name) for field in feed.fields
    )
    return mapped_df.select(*lines_df.columns, *typed_cols)


def cast_numeric_columns(df: DataFrame, feed: Feed) -> DataFrame:
    """Cast the feed's double columns from strings. Values other than decimal numbers or NaN become null.

    Spark's CSV parser would accept `Inf`, `0x1p3` and `12d` as numbers.
    """
    raw_cols = {name: col(f"`{name.replace('`', '``')}`") for name in feed.columns}
    double_fields = (field for field in feed.fields if field.type == NUMBER)
    return df.withColumns(
        {
            field.name: _cast_field(raw_cols[field.name], field)
            for field in double_fields
        }
    )


def _cast_field(text: Column, field: Field) -> Column:
    if field.type == TEXT:
        return text
    if field.type == TIME:
        return try_to_timestamp(
            concat(text, lit("Z")), lit(f"{csv_format.TIMESTAMP_FORMAT}X")
        )
    return when(text.rlike(_NUMERIC_PATTERNS[field.type]), text.try_cast(field.type))
