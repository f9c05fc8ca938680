"""Operational jobs for monitoring feed deliveries and benchmarking triggers."""

import time
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from dropwise.jobs.car_statistics import average_body_prices
from dropwise.operators.aggregates import aggregate
from dropwise.operators.relational import all_not_null, project
from dropwise.sources.drop_folder import DropFolder, read_stream
from dropwise.sources.feeds import FEEDS, Feed
from dropwise.streaming.monitoring import ProgressLog
from dropwise.streaming.run import IMMEDIATE, Run, running, supervise_queries
from dropwise.streaming.sinks import to_snapshot
from dropwise.streaming.tables import read_output

TRIAL_INTERVALS = (0, 5, 60)

_IDLE_PROGRESS_CONF = {"spark.sql.streaming.noDataProgressEventInterval": "500ms"}


def _track_deliveries(
    spark: SparkSession, feed: Feed, source: DropFolder, output: str, run: Run
) -> StreamingQuery:
    """Maintain the row count, incomplete row count, and first and last arrival times for each drop of a feed."""
    delivery_stats = aggregate(
        read_stream(spark, source, feed, delivery=True),
        ["drop_no"],
        row_count=count("*"),
        incomplete_rows=count_if(~all_not_null(*feed.columns)),
        first_arrival=F.min("arrived_at"),
        last_arrival=F.max("arrived_at"),
    )
    return to_snapshot(
        delivery_stats.select(lit(feed.name).alias("feed"), "*"), output, run
    )


def report_deliveries(
    spark: SparkSession, sources: Mapping[str, DropFolder], output: str, run: Run
) -> DataFrame:
    """Run one named query per feed concurrently until all terminate, and return delivery statistics per drop.

    `sources` maps feed names to drop folders. A failed feed is reported in `StreamsFailedError`, does not block
    the others, and resumes from its own checkpoint on restart.
    """

    def start_query(feed: Feed) -> StreamingQuery:
        return _track_deliveries(
            spark,
            feed,
            sources[feed.name],
            f"{output}/{feed.name}",
            run.branch(feed.name),
        )

    supervise_queries({feed.name: partial(start_query, feed) for feed in FEEDS})
    return reduce(
        DataFrame.unionByName,
        (read_output(spark, f"{output}/{feed.name}") for feed in FEEDS),
    )


def compare_triggers(
    spark: SparkSession,
    source: DropFolder,
    output: str,
    run: Run,
    *,
    intervals: Sequence[int] = TRIAL_INTERVALS,
    max_files: int | None = None,
    trial_seconds: int = 300,
    deliver: Callable[[], None] | None = None,
) -> DataFrame:
    """Benchmark `average_body_prices` on one live folder with several triggers, and return per-batch timings.

    `intervals` are in seconds, and 0 triggers as soon as possible. All trials see the same file arrivals and use the
    same file limit. After the first batch they run for `trial_seconds`, or until `deliver` returns if it is given,
    and each stops after its next trigger. Requires a new checkpoint.

    Wait times measure the latency from a row's `arrived_at` to the start of its batch. `overrun_ms` is the batch
    duration in excess of the interval. Choose the longest interval with acceptable latency and no overruns, since
    it needs the fewest batches.
    """
    with ProgressLog(spark, f"{output}/progress") as progress, ExitStack() as stack:
        trials = {
            interval: stack.enter_context(
                running(_start_trial(spark, source, output, run, interval, max_files))
            )
            for interval in sorted(set(intervals))
        }
        _await_triggers(trials.values(), since=0)
        if deliver:
            deliver()
        else:
            time.sleep(trial_seconds)
        _await_triggers(trials.values(), since=time.time())

    interval_ms = coalesce(
        *(
            when(col("run_id") == query.runId, 1000 * seconds)
            for seconds, query in trials.items()
        )
    )
    overrun = when(
        (interval_ms > 0) & (col("duration_ms") > interval_ms),
        col("duration_ms") - interval_ms,
    ).otherwise(0)
    metric_columns = (
        "batch_id",
        "started_at",
        "input_rows",
        "duration_ms",
        "mean_wait_ms",
        "longest_wait_ms",
    )
    batches = progress.read(*trials.values()).withColumnRenamed("query_name", "trigger")
    return project(batches, "trigger", *metric_columns, overrun_ms=overrun).orderBy(
        "trigger", "batch_id"
    )


def _start_trial(
    spark: SparkSession,
    source: DropFolder,
    output: str,
    run: Run,
    interval: int,
    max_files: int | None,
) -> StreamingQuery:
    label = f"every-{interval}-seconds" if interval else IMMEDIATE
    run = replace(run.branch(label), trigger=f"{interval} seconds").with_options(
        _IDLE_PROGRESS_CONF
    )
    if run.has_begun(spark):
        raise ValueError(f"{run.checkpoint} has been used before")
    return average_body_prices(
        spark, source, f"{output}/{label}", run, max_files=max_files
    )


def _await_triggers(queries: Iterable[StreamingQuery], since: float) -> None:
    """Wait for each query to complete a trigger that started at or after `since`.

    `processAllAvailable` would take one extra trigger.
    """
    for query in queries:
        while (
            not (progress := query.lastProgress)
            or datetime.fromisoformat(progress.timestamp).timestamp() < since
        ):
            if not query.isActive:
                raise query.exception() or RuntimeError(
                    f"{query.name} was stopped before its trial ended"
                )
            time.sleep(0.1)
