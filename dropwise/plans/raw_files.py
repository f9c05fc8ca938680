"""Plans that ingest raw, unparsed source files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dropwise.jobs import raw_files as jobs
from dropwise.plans.replay import Replay, run_on_raw_files, extract_file_id
from dropwise.plans.sql_parts import file_lines_sql, line_error_sql, parse_files_sql
from dropwise.sources.feeds import (
    CAR_ADS,
    GDP_POPULATION,
    INVOICES,
    LIFE_EXPECTANCY,
    STOCK_PRICES,
)
from dropwise.streaming.tables import SnapshotTable

PARSED_GDP_SQL = parse_files_sql(GDP_POPULATION, "file_name LIKE '%.csv'")


def gdp_csv_static_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table from all GDP files with a `.csv` extension."""
    with Replay(spark, data_dir) as replay:
        return SnapshotTable.store(
            replay.output,
            jobs.preview_gdp_table(spark, replay.raw_files(GDP_POPULATION)),
        )


PARSED_LIFE_REPORTS_SQL = parse_files_sql(LIFE_EXPECTANCY)


def life_csv_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all reports from the life expectancy files, regardless of file extension."""
    return run_on_raw_files(spark, data_dir, LIFE_EXPECTANCY, jobs.preview_life_reports)


PARSED_BARS_SQL = parse_files_sql(STOCK_PRICES)


def stock_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all bars from the stock price files."""
    return run_on_raw_files(spark, data_dir, STOCK_PRICES, jobs.ingest_bars)


PARSED_INVOICES_SQL = parse_files_sql(INVOICES)


def invoice_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all invoices from the point-of-sale exports."""
    return run_on_raw_files(spark, data_dir, INVOICES, jobs.ingest_invoices)


MALFORMED_ADVERT_LINES_SQL = f"""
    SELECT file_id, line_text, {line_error_sql(CAR_ADS)} AS reason FROM {file_lines_sql(CAR_ADS)} WHERE reason IS NOT NULL
"""


def car_csv_ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the advert lines that fail schema validation, with their file ID and failure reason."""
    quarantine_df = run_on_raw_files(
        spark, data_dir, CAR_ADS, jobs.ingest_adverts, result="quarantine"
    )
    return quarantine_df.select(
        extract_file_id(col("file_name")).alias("file_id"), "line_text", "reason"
    )
