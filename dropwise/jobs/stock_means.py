"""Mean prices per ticker, overall and by time window. Late bars are never dropped."""

import json
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count
from pyspark.sql.streaming import StreamingQuery

from dropwise.functions.numbers import is_positive
from dropwise.functions.times import to_utc_date
from dropwise.operators.aggregates import aggregate
from dropwise.operators.relational import Order, filter_rows, all_not_null
from dropwise.operators.smoothing import with_exponential_smoothing
from dropwise.operators.windows import aggregate_by_window
from dropwise.sources.drop_folder import DropFolder, read_stream
from dropwise.sources.feeds import STOCK_PRICES
from dropwise.streaming.monitoring import (
    print_query_info,
    build_progress_table,
    get_status_report,
)
from dropwise.streaming.run import ONCE, Run, await_termination
from dropwise.streaming.sinks import Preview, to_snapshot

DEFAULT_QUERY_NAME = "aggregations"

_PREVIEW = Preview(20, truncate=False)


def average_closes(
    spark: SparkSession, source: DropFolder, output: str | None, run: Run
) -> StreamingQuery:
    """Maintain the running mean closing price per ticker."""
    means = aggregate(
        read_stream(spark, source, STOCK_PRICES),
        ["ticker"],
        avg_close=avg("close_price"),
    )
    return to_snapshot(means, output, run, preview=_PREVIEW)


def resume_average_closes(
    spark: SparkSession, source: DropFolder, output: str | None, run: Run
) -> StreamingQuery:
    """Maintain the mean close and bar count per ticker in a named query, printing the query info on each start."""
    bars = read_stream(spark, source, STOCK_PRICES)
    means = aggregate(
        bars, ["ticker"], avg_close=avg("close_price"), quote_count=count("*")
    )
    return print_query_info(
        to_snapshot(
            means, output, run.by_default(name=DEFAULT_QUERY_NAME), preview=_PREVIEW
        )
    )


def average_closes_once(
    spark: SparkSession, source: DropFolder, output: str | None, run: Run
) -> DataFrame:
    """Update the mean closes in a single batch, print the query's status, and return its progress."""
    once_run = replace(run, trigger=ONCE).by_default(name=DEFAULT_QUERY_NAME)
    query = await_termination(average_closes(spark, source, output, once_run))
    print(json.dumps(get_status_report(query), indent=2))
    return build_progress_table(spark, query)


def average_window_closes(
    spark: SparkSession,
    source: DropFolder,
    output: str | None,
    run: Run,
    *,
    size: str = "7 days",
    slide: str | None = None,
) -> StreamingQuery:
    """Maintain the mean close per ticker over tumbling or sliding windows, sorted by window start."""
    bars = read_stream(spark, source, STOCK_PRICES)
    means = aggregate_by_window(
        bars, "quoted_at", size, ["ticker"], slide=slide, avg_close=avg("close_price")
    )
    return to_snapshot(
        means,
        output,
        run.with_large_state(),
        preview=_PREVIEW,
        order=Order("window_start", "ticker"),
    )


def average_window_highs(
    spark: SparkSession,
    source: DropFolder,
    output: str | None,
    run: Run,
    *,
    size: str = "7 days",
    slide: str = "3 days",
    lateness: str = "10 minutes",
    max_files: int = 1,
) -> StreamingQuery:
    """Maintain a full snapshot of mean highs over sliding windows. The watermark is reported but evicts no state."""
    bars = read_stream(spark, source, STOCK_PRICES, max_files=max_files)
    means = aggregate_by_window(
        bars,
        "quoted_at",
        size,
        ["ticker"],
        slide=slide,
        lateness=lateness,
        avg_high=avg("high_price"),
    )
    return to_snapshot(means, output, run.with_large_state(), preview=_PREVIEW)


def smooth_daily_closes(bars: DataFrame, *, weight: float = 0.25) -> DataFrame:
    """Return each ticker's daily mean close and its exponential moving average, with smoothing factor `weight`.

    Bars are aggregated by day before each series is built, so tickers with many bars do not cause skew.
    """
    valid_bars = filter_rows(bars, is_positive("close_price")).where(
        all_not_null("ticker", "quoted_at")
    )
    daily_closes = aggregate(
        valid_bars,
        ["ticker", to_utc_date(col("quoted_at")).alias("trade_day")],
        day_close=avg("close_price"),
    )
    return with_exponential_smoothing(
        daily_closes, ["ticker"], "trade_day", "day_close", weight, "smoothed_close"
    )
