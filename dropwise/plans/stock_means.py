"""Plans for mean prices per ticker, and for the progress metrics and state of their streaming queries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dropwise.functions.times import SECONDS_PER_DAY
from dropwise.jobs import stock_means as jobs
from dropwise.jobs.own_logic import run_sql
from dropwise.operators.relational import project
from dropwise.plans.replay import Replay, over_backlog
from dropwise.plans.sql_parts import assign_windows_sql
from dropwise.sources.feeds import STOCK_PRICES
from dropwise.sources.recorded import read_recorded_rows
from dropwise.streaming.monitoring import ProgressLog, read_state
from dropwise.streaming.run import IMMEDIATE, await_termination

MEAN_CLOSES_SQL = (
    "SELECT ticker, avg(close_price) AS avg_close FROM stock_prices GROUP BY ticker"
)


def ticker_avg_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean closing price per ticker."""
    return over_backlog(spark, data_dir, STOCK_PRICES, jobs.average_closes)


def ticker_avg_close_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean closing price per ticker with streaming SQL, reading two files per batch."""
    statement = "SELECT ticker, avg(close_price) AS avg_close FROM bars GROUP BY ticker"
    sql_job = partial(
        run_sql,
        schema=STOCK_PRICES.name,
        view="bars",
        max_files=2,
        preview_rows=30,
        truncate=False,
    )
    return over_backlog(
        spark,
        data_dir,
        STOCK_PRICES,
        partial(sql_job, statement=statement, mode="complete"),
    )


MEAN_CLOSES_WITH_COUNTS_SQL = """
    SELECT ticker, avg(close_price) AS avg_close, count(*) AS quote_count FROM stock_prices GROUP BY ticker
"""


def ticker_avg_close_resume(
    spark: SparkSession, data_dir: str, *, stop_after_drop: int = 3
) -> DataFrame:
    """Compute the mean close and bar count per ticker, stopping partway and resuming from the checkpoint."""
    with Replay(spark, data_dir) as replay:
        drops = replay.hold(STOCK_PRICES)
        await_termination(
            jobs.resume_average_closes(
                spark, drops.land(stop_after_drop), replay.output, replay.run()
            )
        )
        await_termination(
            jobs.resume_average_closes(spark, drops.land(), replay.output, replay.run())
        )
        return replay.read()


def ticker_run_once_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the progress metrics of a query that processes the whole backlog in one batch."""
    with Replay(spark, data_dir) as replay:
        progress_df = jobs.average_closes_once(
            spark, replay.backlog(STOCK_PRICES), replay.output, replay.run()
        )
    columns = (
        "query_name",
        "batch_id",
        "input_rows",
        "state_rows",
        "query_id",
        "run_id",
        "duration_ms",
    )
    return progress_df.where(col("input_rows") > 0).select(*columns)


def ticker_batch_progress_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running mean query's input rows, state size, duration and throughput for each drop's batch."""
    with Replay(spark, data_dir) as replay, ProgressLog(
        spark, replay.path("progress")
    ) as progress_log:
        drops = replay.hold(STOCK_PRICES)
        query = jobs.average_closes(
            spark, drops.folder, replay.output, replay.run(IMMEDIATE)
        )
        drops.feed_in_turn(query)
    columns = (
        "batch_id",
        "input_rows",
        "updated_groups",
        "state_rows",
        "duration_ms",
        "rows_per_second",
    )
    return progress_log.read(query).where(col("input_rows") > 0).select(*columns)


RUNNING_SUMS_SQL = """
    SELECT ticker, coalesce(sum(close_price), 0) AS close_sum, count(close_price) AS close_count
    FROM stock_prices GROUP BY ticker
"""


def ticker_checkpoint_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the mean close's aggregation state (sum and count per ticker) from the stopped query's checkpoint."""
    with Replay(spark, data_dir) as replay:
        await_termination(
            jobs.average_closes(spark, replay.backlog(STOCK_PRICES), None, replay.run())
        )
    return project(
        read_state(spark, replay.run().checkpoint),
        "ticker",
        close_sum="sum",
        close_count="count",
    )


def _window_means_sql(price_type: str, slide_days: int) -> str:
    windowed_bars_sql = assign_windows_sql(
        "stock_prices", "quoted_at", 7 * SECONDS_PER_DAY, slide_days * SECONDS_PER_DAY
    )
    return f"""
        SELECT window_start, window_end, ticker, avg({price_type}_price) AS avg_{price_type}
        FROM {windowed_bars_sql} GROUP BY ALL ORDER BY window_start, ticker NULLS FIRST
    """


WEEKLY_CLOSES_SQL = _window_means_sql("close", slide_days=7)


def ticker_weekly_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean close per ticker and week, in time order. Weeks start on Thursdays."""
    return over_backlog(spark, data_dir, STOCK_PRICES, jobs.average_window_closes)


SLIDING_CLOSES_SQL = _window_means_sql("close", slide_days=3)


def ticker_sliding_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean close per ticker over seven-day windows that slide every three days, in time order."""
    return over_backlog(
        spark,
        data_dir,
        STOCK_PRICES,
        partial(jobs.average_window_closes, slide="3 days"),
    )


SLIDING_HIGHS_SQL = _window_means_sql("high", slide_days=3)


def ticker_sliding_high_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean high per ticker and sliding window. Late bars are included despite the watermark."""
    return over_backlog(spark, data_dir, STOCK_PRICES, jobs.average_window_highs)


SMOOTHED_CLOSES_SQL = """
    SELECT *, list_reduce(
        list(day_close) OVER (PARTITION BY ticker ORDER BY trade_day), lambda level, x: 0.25 * x + 0.75 * level
    ) AS smoothed_close
    FROM (
        SELECT ticker, quoted_at::DATE AS trade_day, avg(close_price) AS day_close FROM stock_prices
        WHERE ticker IS NOT NULL AND quoted_at IS NOT NULL AND close_price > 0 AND isfinite(close_price) GROUP BY ALL
    )
"""


def ticker_smoothed_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's daily close and its exponential moving average."""
    return jobs.smooth_daily_closes(read_recorded_rows(spark, data_dir, STOCK_PRICES))
