"""Streaming and batch readers for drop folders of CSV files with headers."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    nullif,
    regexp_extract,
    replace,
    substring_index,
    url_decode,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from dropwise.functions.names import is_hidden
from dropwise.sources import csv_format
from dropwise.sources.feeds import TEXT, Feed
from dropwise.sources.strict import cast_numeric_columns

MAX_CELLS = 2**18

_VISIBLE_FILES_GLOB = "[!._]*"


@dataclass(frozen=True)
class DropFolder:
    """A landing folder for a feed's files, including its subfolders.

    Names that start with `.` or `_` are ignored, so a producer can upload under a hidden name and then rename.
    Blank lines and each file's header are skipped. Missing and unparsable cells are null.

    Attributes:
        path: The folder path.
        stamped: Whether each line ends with the metadata columns `drop_no` and `arrived_at`. Otherwise, `drop_no`
            comes from a parent folder named `drop=<number>`, if any, and `arrived_at` from the modification time.
        exported: Whether the files were exported from typed data, so `""` is an empty string and value formats
            need no validation.
        multiline: Whether quoted cells may contain line breaks. If so, each file is read by a single task.
        max_cells: Maximum cells per line. Exceeding it fails the job, which can be restarted with a higher limit.
            Every open file uses a few bytes of memory per allowed cell.
    """

    path: str
    stamped: bool = False
    exported: bool = False
    multiline: bool = False
    max_cells: int = MAX_CELLS

    @property
    def csv_options(self) -> dict[str, str]:
        dialect = (
            csv_format.EXPORT_READ_OPTIONS if self.exported else csv_format.READ_OPTIONS
        )
        return dialect | {
            "header": "true",
            "multiLine": str(self.multiline),
            "maxColumns": str(self.max_cells),
        }


def build_stream_reader(
    spark: SparkSession, max_files: int | None = None
) -> DataStreamReader:
    """Build a stream reader that reads each non-hidden file once, up to `max_files` per micro-batch."""
    # By default Spark skips files more than a week older than the newest, which would often miss late deliveries.
    reader = spark.readStream.options(
        recursiveFileLookup=True,
        pathGlobFilter=_VISIBLE_FILES_GLOB,
        maxFileAge="36500d",
    )
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def build_batch_reader(spark: SparkSession, pattern: str = "*") -> DataFrameReader:
    """Build a recursive batch reader for files whose names match a glob pattern."""
    return spark.read.options(recursiveFileLookup=True, pathGlobFilter=pattern)


def read_stream(
    spark: SparkSession,
    folder: DropFolder,
    feed: Feed,
    *,
    max_files: int | None = None,
    delivery: bool = False,
) -> DataFrame:
    """Read the feed as a stream, appending `drop_no` and `arrived_at` if `delivery` is set."""
    return _with_delivery_columns(
        _parse(build_stream_reader(spark, max_files), folder, feed),
        folder,
        feed,
        delivery,
    )


def read_table(
    spark: SparkSession,
    folder: DropFolder,
    feed: Feed,
    pattern: str = "*.csv",
    *,
    delivery: bool = False,
) -> DataFrame:
    """Read files whose names match the case-sensitive glob `pattern` into a batch DataFrame."""
    df = _parse(build_batch_reader(spark, pattern), folder, feed)
    return _with_delivery_columns(
        df.where(~is_hidden(col("_metadata.file_name"))), folder, feed, delivery
    )


def read_line_stream(spark: SparkSession, folder: DropFolder, feed: Feed) -> DataFrame:
    """Stream the raw lines that `read_stream` would parse, as `file_name` and `line_text`."""
    lines_df = (
        build_stream_reader(spark)
        .schema(StructType().add(feed.headers[0], TEXT))
        .options(header=True, sep=csv_format.NONCHARACTER, quote="")
        .csv(folder.path)
    )
    return lines_df.toDF("line_text").select(_file_name(), "line_text")


def read_files(spark: SparkSession, root: str) -> DataFrame:
    """Read one row per file under `root`, which contains a drop folder named after each feed.

    Columns follow the recorded files table, with a hash of the path as `file_id`. Zero-byte files are skipped.
    """
    return (
        build_batch_reader(spark)
        .text(root, wholetext=True)
        .select(
            xxhash64("_metadata.file_path").alias("file_id"),
            regexp_extract(
                "_metadata.file_path", r"/([^/]*)/(drop=[^/]*/)?[^/]*\z", 1
            ).alias("folder"),
            _file_name(),
            col("value").alias("file_text"),
            col("_metadata.file_modification_time").alias("arrived_at"),
        )
    )


def file_path() -> Column:
    """Return each row's source file path, in the same format as `storage.qualify_path`."""
    return _decode_uri_path(replace("_metadata.file_path", lit(":///"), lit(":/")))


def _file_name() -> Column:
    return _decode_uri_path(col("_metadata.file_name")).alias("file_name")


def _decode_uri_path(encoded_path: Column) -> Column:
    """Decode a URI-encoded path reported by Spark, preserving literal plus signs."""
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


def _parse(
    reader: DataFrameReader | DataStreamReader, folder: DropFolder, feed: Feed
) -> DataFrame:
    typed_feed = feed.with_delivery() if folder.stamped else feed
    raw_feed = typed_feed if folder.exported else typed_feed.with_numbers_as_text()
    # Read with the source column names so that Spark only warns about real header mismatches.
    df = (
        reader.schema(raw_feed.as_headed().schema)
        .options(**folder.csv_options)
        .csv(folder.path)
        .toDF(*typed_feed.columns)
    )
    return df if folder.exported else cast_numeric_columns(df, typed_feed)


def _with_delivery_columns(
    df: DataFrame, folder: DropFolder, feed: Feed, delivery: bool
) -> DataFrame:
    if not delivery:
        return df.drop("drop_no", "arrived_at") if folder.stamped else df
    if folder.stamped:
        return df
    drop_no = regexp_extract(
        substring_index("_metadata.file_path", "/", -2), r"\Adrop=(-?[0-9]{1,9})/", 1
    )
    return df.select(
        "*",
        nullif(drop_no, lit("")).cast("int").alias("drop_no"),
        col("_metadata.file_modification_time").alias("arrived_at"),
    )
