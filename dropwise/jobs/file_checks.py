"""Checks on the files of all feeds, for mistakes that a stream would read without complaint.

They take a table of files: `sources.recorded.recorded_files`, or `sources.drop_folder.read_files`.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    min_by,
    sha2,
    struct,
)

from dropwise.functions.names import is_hidden
from dropwise.operators.aggregates import aggregate
from dropwise.operators.relational import filter_rows, project
from dropwise.sources.feeds import FEEDS
from dropwise.sources.headers import extract_data_lines, header_line, validate_headers
from dropwise.sources.strict import parse_strictly
from dropwise.storage import materialize

FILE_COLUMNS = ("file_id", "folder", "file_name")


def check_headers(files: DataFrame) -> DataFrame:
    """Judge each file's header against the feed of its folder, to catch misfiled and reordered files."""
    visible = filter_rows(files, ~is_hidden(col("file_name")))
    return validate_headers(
        project(visible, *FILE_COLUMNS, header_line=header_line(col("file_text"))),
        col("folder"),
    )


def find_redeliveries(files: DataFrame) -> DataFrame:
    """List files that repeat an earlier one in their folder. A stream knows files by name, and reads these twice.

    Texts are read once and compared by their SHA-256 digest, so only a few bytes per file are shuffled.
    """
    filled = filter_rows(files, ~is_hidden(col("file_name")), col("file_text") != "")
    digests = materialize(
        project(filled, *FILE_COLUMNS, "arrived_at", digest=sha2("file_text", 256)),
        "digests",
    )
    keys = ["folder", "digest"]
    sets = aggregate(
        digests,
        keys,
        original_file_id=min_by("file_id", struct("arrived_at", "file_id")),
        copy_count=count("*"),
    )
    # Written out, so that the join is planned afresh: broadcast if small, else split where one set is huge.
    repeated = materialize(sets.where(col("copy_count") > 1), "copies")
    copies = digests.join(repeated, keys).where(
        col("file_id") != col("original_file_id")
    )
    return copies.select(*FILE_COLUMNS, "original_file_id", "copy_count")


def count_line_faults(files: DataFrame) -> DataFrame:
    """Count, per feed and reason, the lines that break the schema and the files they are in. Sound lines are `ok`."""
    visible = filter_rows(files, ~is_hidden(col("file_name")))
    lines = project(
        visible,
        "file_id",
        "folder",
        line_text=explode(extract_data_lines(col("file_text"))),
    )
    checked = (
        parse_strictly(lines.where(col("folder") == feed.name), feed).select(
            "file_id", "folder", "reason"
        )
        for feed in FEEDS
    )
    reasons = reduce(DataFrame.unionByName, checked).fillna({"reason": "ok"})
    return aggregate(
        reasons,
        ["folder", "reason"],
        line_count=count("*"),
        file_count=count_distinct("file_id"),
    )
