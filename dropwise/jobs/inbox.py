"""Ingestion from a shared drop folder that receives files for all feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from dropwise.session import cached, settings, get_shuffle_config
from dropwise.sources.drop_folder import DropFolder, build_stream_reader
from dropwise.sources.feeds import FEEDS, Feed
from dropwise.sources.headers import (
    extract_header_lines,
    read_all_lines,
    read_bundled_lines,
    with_column_positions,
    strip_bom,
)
from dropwise.sources.strict import parse_by_position
from dropwise.storage import spilled
from dropwise.streaming.run import Run
from dropwise.streaming.sinks import for_each_batch
from dropwise.streaming.tables import EpochTable


def load_inbox(
    spark: SparkSession,
    source: DropFolder,
    output: str,
    run: Run,
    *,
    bundled: bool = False,
) -> StreamingQuery:
    """Detect each file's feed from its header and append its rows to `output/<feed>`, mapping columns by name.

    Header matching ignores order and case, so misplaced files and reordered columns load correctly. Repeated header
    lines are skipped. `output/files` lists every non-blank file with its feed. Files that match no feed are also
    printed to the console and do not fail the job.

    Spark lists and tracks a stream's files individually on the driver, so large numbers of small files should be
    `bundled`: stored unparsed in Parquet files with `file_name` and `file_text` columns.
    """
    run.pin(spark, "bundled", bundled)
    read_lines = read_bundled_lines if bundled else read_all_lines
    all_lines = strip_bom(read_lines(build_stream_reader(spark), source))

    def select_data_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
        matched_lines = lines.join(files.where("feed IS NOT NULL"), "file_path")
        return matched_lines.where("line != header_line").select(
            "file_path", "line", "positions", "feed"
        )

    def parse_feed(feed: Feed, data_lines: DataFrame) -> DataFrame:
        return parse_by_position(
            data_lines.where(col("feed") == feed.name), feed
        ).select("file_path", *feed.columns)

    files_table = EpochTable.declare(
        f"{output}/files", with_column_positions(extract_header_lines(all_lines))
    )
    all_data_lines = select_data_lines(all_lines, files_table.read())
    feed_tables = {
        feed: EpochTable.declare(
            f"{output}/{feed.name}", parse_feed(feed, all_data_lines)
        )
        for feed in FEEDS
    }

    def write_batch(lines: DataFrame, epoch: int) -> None:
        with settings(lines.sparkSession, get_shuffle_config(lines)), cached(lines):
            files_table.append(
                with_column_positions(extract_header_lines(lines)), epoch
            )
            new_files = files_table.read_epoch(epoch)
            new_files.where("feed IS NULL").select("file_path", "header_line").show(
                truncate=200
            )
            batch_feed_names = {
                row.feed for row in new_files.select("feed").distinct().collect()
            }
            # Join lines to headers once and partition by feed, so each feed scans only its own partition.
            with spilled(select_data_lines(lines, new_files), "feed") as data_lines:
                for feed in (feed for feed in FEEDS if feed.name in batch_feed_names):
                    feed_tables[feed].append(parse_feed(feed, data_lines), epoch)

    return for_each_batch(
        all_lines, write_batch, run, outputs=[files_table, *feed_tables.values()]
    )
