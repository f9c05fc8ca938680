"""Ingestion jobs for the article sales feed: preview, archive, export, scheduled load and compaction."""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, substring, when
from pyspark.sql.streaming import StreamingQuery

from dropwise.functions.times import parse_compact_date, start_of_week
from dropwise.operators.aggregates import aggregate
from dropwise.operators.relational import all_not_null, project
from dropwise.session import cached
from dropwise.sources.drop_folder import DropFolder, read_stream
from dropwise.sources.feeds import ARTICLE_SALES
from dropwise.storage import create_work_folder
from dropwise.streaming.monitoring import ProgressLog, observe_file_count
from dropwise.streaming.run import AVAILABLE_NOW, Run, await_termination
from dropwise.streaming.sinks import Preview, for_each_batch, to_epoch_folders, to_files
from dropwise.streaming.tables import (
    EpochTable,
    KeyedTable,
    SnapshotTable,
    read_output,
    partition_by_date_weeks,
)

# Maps the field names expected by downstream consumers to their source columns.
EXPORT_FIELDS = {
    "date": "sale_date",
    "countryCode": "country_code",
    "soldUnits": "sold_units",
}


def preview_sales(
    spark: SparkSession, source: DropFolder, output: str | None, run: Run
) -> StreamingQuery:
    """Show the first 10 sales of each batch as files arrive."""
    return to_epoch_folders(
        read_stream(spark, source, ARTICLE_SALES), output, run, preview=Preview(10)
    )


def archive_sales(
    spark: SparkSession, source: DropFolder, output: str, run: Run
) -> StreamingQuery:
    """Append every sale, unchanged and exactly once, to JSON Lines files with the source field names."""
    return to_files(
        read_stream(spark, source, ARTICLE_SALES.as_headed()),
        output,
        run,
        format="json",
    )


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Read the committed rows of an archive written by `archive_sales`."""
    return read_output(spark, archive).toDF(*ARTICLE_SALES.columns)


def export_sales(
    spark: SparkSession, source: DropFolder, output: str, run: Run
) -> StreamingQuery:
    """Append the date, country and units of every sale to JSON Lines files with camelCase field names."""
    return to_files(
        project(read_stream(spark, source, ARTICLE_SALES), **EXPORT_FIELDS),
        output,
        run,
        format="json",
    )


def total_weekly_units(
    spark: SparkSession, archive: str, output: str, run: Run
) -> StreamingQuery:
    """Stream the sales archive and maintain sale counts and unit totals per week and country in `output/weekly`.

    Sales without a valid date go to `output/quarantine`. Start `archive_sales` first, because this stream reads its
    log of committed files. The stored totals are the only state, so late data is never dropped.
    """
    archive_stream = spark.readStream.schema(ARTICLE_SALES.as_headed().schema).json(
        archive
    )
    sales = archive_stream.toDF(*ARTICLE_SALES.columns)
    sale_date = parse_compact_date(col("sale_date"))

    def merge_totals(df: DataFrame) -> DataFrame:
        return aggregate(
            df,
            ["week_start", "country_code"],
            sale_count=F.sum("sale_count"),
            total_units=F.sum("total_units"),
        )

    def compute_weekly_totals(df: DataFrame) -> DataFrame:
        counts = project(
            df,
            "country_code",
            week_start=start_of_week(sale_date),
            sale_count=lit(1),
            total_units="sold_units",
        )
        return merge_totals(counts.where(all_not_null("week_start")))

    quarantine_table = EpochTable.declare(f"{output}/quarantine", sales)
    weekly_table = KeyedTable.declare(
        f"{output}/weekly",
        compute_weekly_totals(sales),
        part=partition_by_date_weeks("week_start"),
    )

    def write_batch(batch: DataFrame, epoch: int) -> None:
        with cached(batch):
            quarantine_table.append(batch.where(sale_date.isNull()), epoch)
            weekly_table.fold(compute_weekly_totals(batch), merge_totals, epoch)

    return for_each_batch(
        sales, write_batch, run, outputs=[quarantine_table, weekly_table]
    )


class LoadReport(NamedTuple):
    """Input metrics and the resulting table row count for one scheduled run. Files without rows are not counted."""

    rows_read: int
    rows_stored: int
    file_count: int
    batch_count: int


def catch_up_sales(
    spark: SparkSession,
    source: DropFolder,
    output: str,
    run: Run,
    *,
    max_files: int = 2,
) -> LoadReport:
    """Incrementally load new files into a table, up to `max_files` per batch, then stop and return a report."""
    sales = observe_file_count(
        read_stream(spark, source, ARTICLE_SALES, max_files=max_files)
    )
    # The report covers every batch of the run, but Spark retains only the last 100 progress updates by default.
    with ProgressLog(spark, create_work_folder(spark, "progress").path) as progress:
        query = await_termination(
            to_files(sales, output, replace(run, trigger=AVAILABLE_NOW))
        )
    row_count, file_count, batch_count = (
        progress.read(query)
        .agg(F.sum("input_rows"), F.sum("file_count"), count("*"))
        .first()
    )
    return LoadReport(
        row_count or 0, read_output(spark, output).count(), file_count or 0, batch_count
    )


def compact_archive(spark: SparkSession, archive: str, output: str) -> DataFrame:
    """Compact the archive's small files into a Parquet table partitioned by sale month.

    The new table replaces the previous one only if its row count matches the archive's. Returns row, unit and file
    counts per month, read back from the output. Sales without a valid date go to the `invalid` partition.
    """
    # The archive is listed once, so batches committed during compaction are neither rewritten nor counted.
    sales, observation = read_archive(spark, archive), Observation()
    has_valid_date = parse_compact_date(col("sale_date")).isNotNull()
    month = when(has_valid_date, substring("sale_date", 1, 6)).otherwise("invalid")
    sales_with_month = sales.observe(observation, count("*").alias("rows")).withColumn(
        "sale_month", month
    )
    summary = None

    def validate_row_count(written_df: DataFrame) -> None:
        nonlocal summary
        # Safe to collect: at most one row per calendar month, regardless of table size.
        summary = aggregate(
            written_df.withColumn("file", col("_metadata.file_path")),
            ["sale_month"],
            row_count=count("*"),
            total_units=F.sum("sold_units"),
            file_count=count_distinct("file"),
        ).toArrow()
        compacted_count = sum(summary["row_count"].to_pylist())
        if compacted_count and compacted_count == observation.get["rows"]:
            return
        # Fall back to a full count: observed metrics may be missing for empty input and double-count recomputed stages.
        if (archive_count := sales.count()) != compacted_count:
            raise OSError(
                f"The archive has {archive_count} rows, but {compacted_count} were written"
            )

    table = SnapshotTable.declare(output, sales_with_month)
    # Rebalancing coalesces a small partition into one file and splits a large one into evenly sized files.
    table.replace(
        sales_with_month.hint("rebalance", "sale_month"),
        partition_by=["sale_month"],
        check=validate_row_count,
    )
    return spark.createDataFrame(summary)
