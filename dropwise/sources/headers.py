"""Header validation. Detects misfiled files and reordered columns, which positional parsing silently accepts."""

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat_ws,
    create_map,
    from_csv,
    inline,
    lit,
    lower,
    ltrim,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from dropwise.functions.names import is_hidden
from dropwise.sources import csv_format
from dropwise.sources.drop_folder import DropFolder
from dropwise.sources.feeds import FEEDS, Feed
from dropwise.sources.strict import cast_numeric_columns

_BUNDLE_SCHEMA = "file_name string, file_text string"

_NOT_BLANK = r"[^\x00-\x20]"
_LEADING_BOM = r"\A\uFEFF"
_FIRST_LINE = r"\A\uFEFF?(?:[\x00-\x20]*[\r\n])?\uFEFF?([^\r\n]*)"


def header_line(text: Column) -> Column:
    """Return the first non-blank line without its byte order mark (BOM) or line ending, or null if there is none."""
    line = regexp_extract(text, _FIRST_LINE, 1)
    return when(line.rlike(_NOT_BLANK), line)


def extract_data_lines(text: Column) -> Column:
    """Return an array of the non-blank lines after the header."""
    return F.filter(
        split(regexp_replace(text, _FIRST_LINE, ""), r"[\r\n]"),
        lambda line: line.rlike(_NOT_BLANK),
    )


def match_feed_by_header(header: Column) -> Column:
    """Return the name of the feed matching `header`, ignoring case and a leading BOM, or null if none matches."""
    entries = [
        lit(text)
        for feed in FEEDS
        for line in feed.headers
        for text in (line.lower(), feed.name)
    ]
    return try_element_at(
        create_map(*entries), lower(regexp_replace(header, _LEADING_BOM, ""))
    )


def validate_headers(files_df: DataFrame, expected_feed: Column) -> DataFrame:
    """Add a `verdict` (`empty`, `ok`, `misfiled` or `mismatch`) and the `matched_feed` for each `header_line`."""
    matched_feed = match_feed_by_header(col("header_line"))
    verdict = (
        when(col("header_line").isNull(), "empty")
        .when(matched_feed == expected_feed, "ok")
        .when(matched_feed.isNotNull(), "misfiled")
        .otherwise("mismatch")
    )
    return files_df.withColumns({"verdict": verdict, "matched_feed": matched_feed})


def read_all_lines(
    reader: DataFrameReader | DataStreamReader, folder: DropFolder
) -> DataFrame:
    """Read all non-blank lines, including headers, with their file path and input split offset."""
    lines_df = reader.text(folder.path)
    visible_df = lines_df.where(
        ~is_hidden(col("_metadata.file_name")) & col("value").rlike(_NOT_BLANK)
    )
    return visible_df.select(
        "_metadata.file_path",
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("line"),
    )


def read_bundled_lines(
    reader: DataFrameReader | DataStreamReader, folder: DropFolder
) -> DataFrame:
    """Read lines like `read_all_lines`, but from Parquet bundles with a `file_name` and `file_text` per row.

    File paths are `<bundle>/<row number>/<name>`, so names need not be unique. Each line is treated as its own split.
    """
    bundles_df = reader.schema(_BUNDLE_SCHEMA).parquet(folder.path)
    name = coalesce("file_name", lit(""))
    path = concat_ws(
        "/", "_metadata.file_path", col("_metadata.row_index").cast("string"), name
    )
    visible_df = bundles_df.where(
        ~is_hidden(col("_metadata.file_name")) & ~is_hidden(name)
    )
    files_df = visible_df.select(
        path.alias("file_path"),
        regexp_replace("file_text", _LEADING_BOM, "").alias("text"),
    )
    lines_df = files_df.select(
        "file_path", posexplode(split("text", r"[\r\n]")).alias("split", "line")
    )
    return lines_df.where(col("line").rlike(_NOT_BLANK))


def strip_bom(lines_df: DataFrame) -> DataFrame:
    """Strip leading BOMs, as found in concatenated files, from `read_all_lines` output and drop blank lines."""
    return lines_df.withColumn("line", ltrim("line", lit("\ufeff"))).where(
        col("line").rlike(_NOT_BLANK)
    )


def extract_header_lines(lines_df: DataFrame) -> DataFrame:
    """Return the `header_line` of each file in a batch of `read_all_lines` output.

    Each task partially aggregates its lines, so large files are read in parallel and never fully held in memory.
    """
    # The ID only needs to order lines within a split. Splits are scanned sequentially, even on task retry.
    indexed_df = lines_df.withColumn("line_id", monotonically_increasing_id())
    return indexed_df.groupBy("file_path").agg(
        min_by("line", struct("split", "line_id")).alias("header_line")
    )


def validate_file_headers(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Extract each file's header and validate it against the expected feed."""
    return validate_headers(extract_header_lines(lines_df), lit(feed.name))


def with_column_positions(files_df: DataFrame) -> DataFrame:
    """Add the `feed` matching each `header_line`, ignoring column order and case, and its column `positions`."""
    cells = split(lower("header_line"), ",")
    names_df = files_df.withColumn(
        "names",
        transform(cells, lambda cell: regexp_replace(cell, r'\A"(.*)"\z', "$1")),
    )

    def match_layout(feed: Feed, headings: list[str]) -> Column:
        positions = array(
            *(array_position("names", heading) - 1 for heading in headings)
        )
        layout = struct(lit(feed.name).alias("feed"), positions.alias("positions"))
        return when(sort_array("names") == lit(sorted(headings)), layout)

    layouts = (
        match_layout(feed, header.lower().split(","))
        for feed in FEEDS
        for header in feed.headers
    )
    return names_df.withColumn("layout", coalesce(*layouts)).select(
        *files_df.columns, "layout.*"
    )


def parse_valid_files(
    lines_df: DataFrame, headers_df: DataFrame, feed: Feed
) -> DataFrame:
    """Parse typed rows from the files that `validate_file_headers` marked `ok`.

    Splits can differ between scans, so headers are removed by matching their text, one occurrence per file.
    """
    valid_headers_df = headers_df.where(col("verdict") == "ok").select(
        "file_path", "header_line"
    )
    valid_lines_df = lines_df.join(valid_headers_df, "file_path", "left_semi").select(
        "file_path", "line"
    )
    matches_header = match_feed_by_header(col("line")).isNotNull()
    body_df = valid_lines_df.where(~matches_header).union(
        valid_lines_df.where(matches_header).exceptAll(valid_headers_df)
    )
    line = csv_format.truncate_extra_cells(col("line"), len(feed.fields))
    cells = from_csv(
        line, feed.with_numbers_as_text().schema.toDDL(), csv_format.READ_OPTIONS
    )
    return cast_numeric_columns(body_df.select(inline(array(cells))), feed)
