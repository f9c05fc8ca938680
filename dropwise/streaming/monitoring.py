"""Streaming query progress, metrics and state, exposed as DataFrames."""

import json
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_set,
    explode,
    from_json,
    inline,
    lit,
    size,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import StreamingQueryProgress

from dropwise import storage
from dropwise.functions.times import shift_timestamp

_PROGRESS_SCHEMA = """
    name string, id string, runId string, batchId bigint, timestamp timestamp, batchDuration bigint,
    numInputRows bigint, processedRowsPerSecond double, eventTime struct<watermark: timestamp>,
    stateOperators array<struct<
        numRowsTotal: bigint, numRowsUpdated: bigint, numRowsRemoved: bigint, numRowsDroppedByWatermark: bigint
    >>,
    observedMetrics struct<
        files: struct<file_count: bigint>, lead: struct<micros: bigint>, landings: struct<first: bigint, mean: double>
    >
"""


def observe_file_count(df: DataFrame) -> DataFrame:
    """Add an observed metric counting the files that contributed rows to each batch. For streams with a file limit."""
    file_count = size(collect_set("_file")).alias("file_count")
    return (
        df.withColumn("_file", col("_metadata.file_path"))
        .observe("files", file_count)
        .drop("_file")
    )


def observe_wait_times(df: DataFrame) -> DataFrame:
    """Add observed metrics for each batch's earliest and mean `arrived_at`, used to compute wait times."""
    arrival_ms = unix_millis("arrived_at")
    return df.observe(
        "landings", F.min(arrival_ms).alias("first"), avg(arrival_ms).alias("mean")
    )


def print_query_info(query: StreamingQuery) -> StreamingQuery:
    """Print a query's name and IDs. The query ID is tied to the checkpoint; the run ID changes on every start."""
    print(json.dumps({"name": query.name, "query_id": query.id, "run_id": query.runId}))
    return query


def get_completed_batches(query: StreamingQuery) -> list[dict]:
    """Return the progress reports of a query's recently completed batches as dicts."""
    return [
        json.loads(progress.json)
        for progress in query.recentProgress
        if _is_completed_batch(progress)
    ]


def get_status_report(query: StreamingQuery) -> dict:
    """Return a query's status, recent progress and last progress."""
    batches = get_completed_batches(query)
    return {
        "status": query.status,
        "recent_progress": batches,
        "last_progress": batches[-1] if batches else None,
    }


def build_progress_table(spark: SparkSession, query: StreamingQuery) -> DataFrame:
    """Return one row per batch of a run. Fails if Spark may have evicted reports; use `ProgressLog` to keep all."""
    if (
        len(query.recentProgress)
        >= int(spark.conf.get("spark.sql.streaming.numRecentProgressUpdates")) - 1
    ):
        raise ValueError(
            "Spark no longer holds all reports of this run. Record them with a ProgressLog."
        )
    json_reports = array(
        *(lit(json.dumps(batch)) for batch in get_completed_batches(query))
    ).cast("array<string>")
    return _parse_progress_reports(
        spark.range(1, numPartitions=1).select(explode(json_reports).alias("value"))
    )


def read_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Read the reports that a `ProgressLog` wrote to `folder`, one row per batch."""
    return _parse_progress_reports(spark.read.text(folder))


def read_state(spark: SparkSession, saved_checkpoint: str) -> DataFrame:
    """Read aggregation state from a checkpoint: grouping keys, aggregation buffers and `partition_id`."""
    return (
        spark.read.format("statestore")
        .load(saved_checkpoint)
        .select("key.*", "value.*", "partition_id")
    )


def _is_completed_batch(progress: StreamingQueryProgress) -> bool:
    """Return whether a report is for a completed batch. Idle queries also report, using the next batch's ID."""
    return "addBatch" in progress.durationMs


def _parse_progress_reports(json_df: DataFrame) -> DataFrame:
    def sum_state_metric(metric: str):
        return aggregate(
            f"stateOperators.{metric}", lit(0).cast("bigint"), lambda acc, x: acc + x
        )

    def compute_wait_ms(arrival_metric: str):
        # Clamp to zero, since a file can arrive between the batch start and the file listing.
        wait_ms = (
            unix_millis("timestamp") - col(f"observedMetrics.landings.{arrival_metric}")
        ).cast("bigint")
        return when(wait_ms < 0, 0).otherwise(wait_ms)

    reports_df = json_df.select(inline(array(from_json("value", _PROGRESS_SCHEMA))))
    return reports_df.select(
        col("name").alias("query_name"),
        col("id").alias("query_id"),
        col("runId").alias("run_id"),
        col("batchId").alias("batch_id"),
        col("timestamp").alias("started_at"),
        col("batchDuration").alias("duration_ms"),
        col("numInputRows").alias("input_rows"),
        coalesce("processedRowsPerSecond", lit(0.0)).alias("rows_per_second"),
        shift_timestamp(
            "eventTime.watermark", -coalesce("observedMetrics.lead.micros", lit(0))
        ).alias("watermark_at"),
        sum_state_metric("numRowsTotal").alias("state_rows"),
        sum_state_metric("numRowsUpdated").alias("updated_groups"),
        sum_state_metric("numRowsRemoved").alias("released_groups"),
        sum_state_metric("numRowsDroppedByWatermark").alias("late_groups"),
        col("observedMetrics.files.file_count"),
        compute_wait_ms("first").alias("longest_wait_ms"),
        compute_wait_ms("mean").alias("mean_wait_ms"),
    )


class ProgressLog(StreamingQueryListener):
    """Listener that writes one JSON progress file per batch for queries started within a `with` block.

    Reports arrive asynchronously. Exiting the block waits for the final reports of all terminated queries.
    """

    def __init__(self, spark: SparkSession, folder: str, timeout_seconds: float = 120):
        self._spark = spark
        self._folder = folder
        self._patience_seconds = timeout_seconds
        self._runs: set[str] = set()
        self._ended: set[str] = set()
        self._errors: list[Exception] = []
        self._changed = threading.Condition()

    def __enter__(self) -> "ProgressLog":
        storage.make_folder(self._spark, self._folder)
        self._spark.streams.addListener(self)
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        inactive_run_ids = self._runs - {
            query.runId for query in self._spark.streams.active
        }
        with self._changed:
            is_complete = self._changed.wait_for(
                lambda: inactive_run_ids <= self._ended, self._patience_seconds
            )
        self._spark.streams.removeListener(self)
        if error is None and (self._errors or not is_complete):
            raise OSError(
                f"The progress log in {self._folder} is incomplete"
            ) from next(iter(self._errors), None)

    def read(self, *queries: StreamingQuery) -> DataFrame:
        """Read batch progress for the given queries, excluding other queries and earlier runs in the folder."""
        run_ids = [query.runId for query in queries]
        return read_progress(self._spark, self._folder).where(
            col("run_id").isin(run_ids)
        )

    def onQueryStarted(self, event) -> None:
        self._runs.add(str(event.runId))

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if str(progress.runId) in self._runs and _is_completed_batch(progress):
            path = f"{self._folder}/{progress.runId}-{progress.batchId}.json"
            try:
                storage.write_text(self._spark, path, progress.json)
            except Exception as error:
                self._errors.append(error)

    def onQueryTerminated(self, event) -> None:
        with self._changed:
            self._ended.add(str(event.runId))
            self._changed.notify_all()
