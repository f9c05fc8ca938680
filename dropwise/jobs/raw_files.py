"""Jobs that parse raw source files into typed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dropwise.operators.relational import sql
from dropwise.sources.drop_folder import (
    DropFolder,
    read_line_stream,
    read_stream,
    read_table,
)
from dropwise.sources.feeds import (
    CAR_ADS,
    GDP_POPULATION,
    INVOICES,
    LIFE_EXPECTANCY,
    STOCK_PRICES,
)
from dropwise.sources.strict import parse_strictly
from dropwise.streaming.run import Run
from dropwise.streaming.sinks import (
    Preview,
    to_epoch_folders,
    to_files,
    to_table_or_quarantine,
)


def preview_gdp_table(
    spark: SparkSession, source: DropFolder, *, pattern: str = "*.csv"
) -> DataFrame:
    """Load the GDP files matching `pattern` as one lookup table, and show its first 20 rows."""
    table = read_table(spark, source, GDP_POPULATION, pattern)
    table.show(20)
    return table


def preview_life_reports(
    spark: SparkSession, source: DropFolder, output: str | None, run: Run
) -> StreamingQuery:
    """Parse each life expectancy file once, and show the first 20 reports of each batch."""
    return to_epoch_folders(
        read_stream(spark, source, LIFE_EXPECTANCY), output, run, preview=Preview(20)
    )


def ingest_bars(
    spark: SparkSession, source: DropFolder, output: str, run: Run
) -> StreamingQuery:
    """Parse stock price files into a table. Columns are mapped by position because headers vary between producers."""
    return to_files(read_stream(spark, source, STOCK_PRICES), output, run)


def ingest_invoices(
    spark: SparkSession,
    source: DropFolder,
    output: str,
    run: Run,
    *,
    view: str = "till_exports",
) -> StreamingQuery:
    """Parse point-of-sale exports into a table with normalized column names.

    The stream remains available to SQL as `view` with the source header names, which need backtick quoting.
    """
    select_list = ", ".join(
        f"`{field.heading}` AS {field.name}" for field in INVOICES.fields
    )
    raw_invoices = read_stream(spark, source, INVOICES.as_headed())
    return to_files(
        sql(spark, f"SELECT {select_list} FROM {view}", **{view: raw_invoices}),
        output,
        run,
    )


def ingest_adverts(
    spark: SparkSession, source: DropFolder, output: str, run: Run
) -> StreamingQuery:
    """Load valid adverts into `output/accepted`, and lines that violate the schema into `output/quarantine`."""
    parsed = parse_strictly(read_line_stream(spark, source, CAR_ADS), CAR_ADS)
    return to_table_or_quarantine(
        parsed,
        output,
        run,
        accepted=CAR_ADS.columns,
        quarantined=["file_name", "line_text"],
    )
