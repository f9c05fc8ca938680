"""Watermarked window aggregations over stock bars, with late data auditing and restatement."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count,
    count_if,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from dropwise.operators.aggregates import aggregate
from dropwise.operators.lateness import (
    evaluate_lateness_thresholds,
    compare_on_time_and_full_means,
    compute_watermark,
    aggregate_windows_by_drop,
)
from dropwise.operators.relational import project
from dropwise.operators.windows import aggregate_by_window
from dropwise.session import cached
from dropwise.sources.drop_folder import DropFolder, read_stream
from dropwise.sources.feeds import STOCK_PRICES
from dropwise.streaming.run import Run
from dropwise.streaming.sinks import for_each_batch, to_upserts
from dropwise.streaming.tables import (
    EpochTable,
    KeyedTable,
    partition_by_timestamp_weeks,
)

LATENESS_MINUTES = 10

# 10 minutes, then 1, 7, 30, 90 and 180 days.
CANDIDATE_MINUTES = (10, 1_440, 10_080, 43_200, 129_600, 259_200)

WEEK = "7 days"
WINDOW_KEYS = ["window_start", "ticker"]

_ONE_WEEK = partition_by_timestamp_weeks("window_start", weeks=1)


def update_window_highs(
    spark: SparkSession,
    source: DropFolder,
    output: str,
    run: Run,
    *,
    size: str = WEEK,
    slide: str = "3 days",
    lateness_minutes: int = LATENESS_MINUTES,
) -> StreamingQuery:
    """Upsert mean highs over sliding windows. Closed windows are evicted from state and ignore late bars."""
    means = aggregate_by_window(
        read_stream(spark, source, STOCK_PRICES),
        "quoted_at",
        size,
        ["ticker"],
        slide=slide,
        lateness=f"{lateness_minutes} minutes",
        quote_count=count("*"),
        avg_high=avg("high_price"),
    )
    # Closing a window emits nothing here, so state eviction can wait for the next batch with data.
    run = run.with_options({"spark.sql.streaming.noDataMicroBatches.enabled": "false"})
    run = run.with_prompt_watermark().with_large_state()
    return to_upserts(
        means,
        output,
        run,
        keys=WINDOW_KEYS,
        part=partition_by_timestamp_weeks("window_start"),
    )


def publish_weekly_closes(
    spark: SparkSession,
    source: DropFolder,
    output: str,
    run: Run,
    *,
    lateness_minutes: int = LATENESS_MINUTES,
) -> StreamingQuery:
    """Append each ticker's weekly mean close once, when the watermark passes the end of the week.

    Each week has its own partition, which the stream never rewrites. Use `restate_weekly_closes` to correct it.
    """
    weekly_closes = aggregate_by_window(
        read_stream(spark, source, STOCK_PRICES),
        "quoted_at",
        WEEK,
        ["ticker"],
        lateness=f"{lateness_minutes} minutes",
        quote_count=count("*"),
        avg_close=avg("close_price"),
    )
    table = KeyedTable.declare(output, weekly_closes, part=_ONE_WEEK)
    return for_each_batch(
        weekly_closes,
        table.append,
        run.with_prompt_watermark().with_large_state(),
        outputs=[table],
    )


def audit_late_bars(
    spark: SparkSession,
    source: DropFolder,
    output: str,
    run: Run,
    *,
    lateness_minutes: int = LATENESS_MINUTES,
) -> StreamingQuery:
    """Write bars older than the watermark to `output/late`, and per-batch metrics to `output/audit`.

    Spark does not expose which rows are late, so each audit row stores the max event time so far for the next batch.
    """
    bars = read_stream(spark, source, STOCK_PRICES, delivery=True)
    watermark = compute_watermark(
        col("seen_before"), timedelta(minutes=lateness_minutes)
    )
    is_late = col("quoted_at") < watermark

    def build_audit_row(df: DataFrame, prev_max_event_time: Column) -> DataFrame:
        seconds_late = call_function(
            "div", unix_micros(watermark) - unix_micros("quoted_at"), lit(10**6)
        )
        return aggregate(
            df.withColumn("seen_before", prev_max_event_time),
            [],
            drop_no=F.max("drop_no"),
            watermark_at=F.max(watermark),
            row_count=count("*"),
            untimed_rows=count_if(col("quoted_at").isNull()),
            late_rows=count_if(is_late),
            max_lateness_seconds=F.max(when(is_late, seconds_late)),
            latest_quoted_at=greatest(F.max("quoted_at"), prev_max_event_time),
        )

    late_table = EpochTable.declare(f"{output}/late", bars)
    audit_table = EpochTable.declare(
        f"{output}/audit", build_audit_row(bars, lit(None).cast("timestamp"))
    )

    def write_batch(batch: DataFrame, epoch: int) -> None:
        prev_audit = (
            audit_table.read_epoch(epoch - 1)
            .select(unix_micros("latest_quoted_at"))
            .first()
        )
        prev_max_event_time = timestamp_micros(
            lit(prev_audit[0] if prev_audit else None).cast("bigint")
        )
        with cached(batch):
            late_table.append(
                batch.withColumn("seen_before", prev_max_event_time)
                .where(is_late)
                .drop("seen_before"),
                epoch,
            )
            audit_table.append(build_audit_row(batch, prev_max_event_time), epoch)

    return for_each_batch(bars, write_batch, run, outputs=[late_table, audit_table])


class WeeklyCloses:
    """Weekly mean closes from bars with `drop_no`, both as a stream would publish them and including late data."""

    def __init__(self, bars: DataFrame, lateness_minutes: int = LATENESS_MINUTES):
        self._weeks = compare_on_time_and_full_means(
            _aggregate_weekly_by_drop(bars),
            ["ticker"],
            timedelta(minutes=lateness_minutes),
        )

    def backfill(self, published: str) -> None:
        """Backfill `published` with the output `publish_weekly_closes` would produce with one drop per batch."""
        closed = self._weeks.where(col("closed") & (col("timely_rows") > 0))
        self._upsert(closed, "timely_rows", "timely_mean", published)

    def restate(self, published: str) -> DataFrame:
        """Upsert corrected means for all weeks with late bars, and return the changes.

        The means are recomputed from the bars rather than adjusted incrementally, so restating is idempotent.
        """
        stale = self._weeks.where(col("all_rows") > col("timely_rows"))
        self._upsert(stale, "all_rows", "full_mean", published)
        late_count = col("all_rows") - col("timely_rows")
        return project(
            stale,
            *WINDOW_KEYS,
            late_rows=late_count,
            published_avg="timely_mean",
            restated_avg="full_mean",
        )

    @staticmethod
    def _upsert(
        weekly_stats: DataFrame, count_col: str, mean_col: str, published: str
    ) -> None:
        updates = project(
            weekly_stats,
            "window_start",
            "window_end",
            "ticker",
            quote_count=count_col,
            avg_close=mean_col,
        )
        KeyedTable.declare(published, updates, part=_ONE_WEEK).upsert(
            updates, WINDOW_KEYS
        )


def restate_weekly_closes(
    bars: DataFrame, published: str, *, lateness_minutes: int = LATENESS_MINUTES
) -> DataFrame:
    """Restate the output of `publish_weekly_closes` and return the changed weeks. That job must be stopped first."""
    return WeeklyCloses(bars, lateness_minutes).restate(published)


def compare_lateness(
    bars: DataFrame, *, candidate_minutes: Sequence[int] = CANDIDATE_MINUTES
) -> DataFrame:
    """Compare candidate watermark delays for the weekly closes: bars dropped versus windows held open."""
    return evaluate_lateness_thresholds(
        _aggregate_weekly_by_drop(bars), ["ticker"], candidate_minutes
    ).orderBy("lateness_minutes")


def _aggregate_weekly_by_drop(bars: DataFrame) -> DataFrame:
    return aggregate_windows_by_drop(bars, "quoted_at", WEEK, ["ticker"], "close_price")
