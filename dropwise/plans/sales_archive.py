"""Plans for ingesting and archiving the article sales feed."""

from pyspark.sql import DataFrame, SparkSession

from dropwise.jobs import sales_archive as jobs
from dropwise.plans.replay import Replay, over_backlog, run_on_raw_files
from dropwise.plans.sql_parts import WEEK_START, parse_files_sql
from dropwise.sources.feeds import ARTICLE_SALES
from dropwise.streaming.run import await_termination

PARSED_SALES_SQL = parse_files_sql(ARTICLE_SALES)


def article_csv_console_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales in the raw files, as emitted by the preview stream."""
    return run_on_raw_files(spark, data_dir, ARTICLE_SALES, jobs.preview_sales)


ARCHIVED_SALES_SQL = (
    "SELECT sale_date, article_id, country_code, sold_units FROM article_sales"
)


def article_sales_json_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all sales as JSON and read the archive back."""
    return over_backlog(spark, data_dir, ARTICLE_SALES, jobs.archive_sales).toDF(
        *ARTICLE_SALES.columns
    )


EXPORTED_SALES_SQL = "SELECT sale_date, country_code, sold_units FROM article_sales"


def article_sales_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export sales as JSON with camelCase keys and read them back with the library's column names."""
    return over_backlog(spark, data_dir, ARTICLE_SALES, jobs.export_sales).toDF(
        *jobs.EXPORT_FIELDS.values()
    )


WEEKLY_UNITS_SQL = f"""
    SELECT {WEEK_START} AS week_start, country_code, count(*) AS sale_count, sum(sold_units)::BIGINT AS total_units
    FROM (
        SELECT *, try_strptime(sale_date, '%Y%m%d')::DATE AS day
        FROM ({PARSED_SALES_SQL}) WHERE regexp_full_match(sale_date, '[0-9]{{8}}')
    )
    WHERE day >= DATE '0001-01-01' GROUP BY ALL
"""


def article_csv_to_weekly_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw files into the JSON archive, then aggregate sale counts and units by week and country."""
    with Replay(spark, data_dir) as replay:
        source = replay.raw_files(ARTICLE_SALES)
        archive_path = replay.path("archive")
        await_termination(
            jobs.archive_sales(
                spark, source, archive_path, replay.run().branch("archive")
            )
        )
        await_termination(
            jobs.total_weekly_units(
                spark, archive_path, replay.output, replay.run().branch("weekly")
            )
        )
        return replay.read("weekly")


def article_sales_scheduled_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental load after each drop and return the metrics of each run."""
    with Replay(spark, data_dir) as replay:
        drops = replay.hold(ARTICLE_SALES)
        load_metrics = [
            (
                drop_no,
                *jobs.catch_up_sales(
                    spark, drops.land(drop_no), replay.output, replay.run()
                ),
            )
            for drop_no in drops.numbers
        ]
    schema = "drop_no int, rows_read bigint, rows_stored bigint, file_count bigint, batch_count bigint"
    return spark.createDataFrame(load_metrics, schema)


def article_archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the sales, compact the archive, and return row, unit and file counts per month."""
    with Replay(spark, data_dir) as replay:
        archive_path = replay.path("archive")
        await_termination(
            jobs.archive_sales(
                spark, replay.backlog(ARTICLE_SALES), archive_path, replay.run()
            )
        )
        return jobs.compact_archive(spark, archive_path, replay.output)
