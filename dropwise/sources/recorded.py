"""Readers for recorded deliveries: one Parquet table per feed, plus a table of raw files."""

from pyspark.sql import DataFrame, SparkSession

from dropwise.sources.feeds import Feed

FILES_TABLE = "csv_files"
FILES_SCHEMA = "file_id bigint, folder string, file_name string, file_text string, drop_no int, arrived_at timestamp"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_recorded_rows(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read all recorded rows of a feed, with `drop_no` and `arrived_at`. Timestamps without a time zone are UTC."""
    return spark.read.schema(feed.with_delivery().schema).parquet(
        table_path(data_dir, feed.name)
    )


def read_recorded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per raw file. `folder` is the name of the feed whose drop folder contained the file."""
    return spark.read.schema(FILES_SCHEMA).parquet(table_path(data_dir, FILES_TABLE))
