"""Plans for file-level data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from dropwise.jobs import file_checks as jobs
from dropwise.plans.sql_parts import VISIBLE_FILES, file_lines_sql, line_error_sql
from dropwise.sources.feeds import FEEDS
from dropwise.sources.recorded import read_recorded_files

_KNOWN_HEADERS = ", ".join(
    f"('{header}', '{feed.name}')" for feed in FEEDS for header in feed.headers
)

HEADER_VALIDATION_SQL = f"""
    SELECT file_id, folder, file_name, header_line, CASE
        WHEN header_line IS NULL THEN 'empty' WHEN matched_feed IS NULL THEN 'mismatch'
        WHEN matched_feed = folder THEN 'ok' ELSE 'misfiled'
    END AS verdict, matched_feed
    FROM {VISIBLE_FILES} LEFT JOIN (VALUES {_KNOWN_HEADERS}) known (header, matched_feed)
        ON lower(header_line) = lower(header)
"""


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each file's header matches its own feed, another feed or no known feed."""
    return jobs.check_headers(read_recorded_files(spark, data_dir))


REDELIVERED_FILES_SQL = f"""
    SELECT file_id, folder, file_name,
        first_value(file_id) OVER (PARTITION BY folder, file_text ORDER BY arrived_at, file_id) AS original_file_id,
        count(*) OVER (PARTITION BY folder, file_text) AS copy_count
    FROM {VISIBLE_FILES} WHERE file_text <> '' QUALIFY file_id <> original_file_id
"""


def csv_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an earlier file under another name, with the ID of the original."""
    return jobs.find_redeliveries(read_recorded_files(spark, data_dir))


LINE_ERROR_COUNTS_SQL = " UNION ALL ".join(f"""
    SELECT '{feed.name}' AS folder, coalesce({line_error_sql(feed)}, 'ok') AS reason,
        count(*) AS line_count, count(DISTINCT file_id) AS file_count
    FROM {file_lines_sql(feed)} GROUP BY reason
    """ for feed in FEEDS)


def csv_line_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines and files by feed and type of schema violation."""
    return jobs.count_line_faults(read_recorded_files(spark, data_dir))
