"""Plans for late-arriving price bars. Lateness depends on batch boundaries, so each drop is one batch."""

from pyspark.sql import DataFrame, SparkSession

from dropwise.functions.times import SECONDS_PER_DAY
from dropwise.jobs import stock_lateness as jobs
from dropwise.plans.replay import Replay, replay_drops
from dropwise.plans.sql_parts import assign_windows_sql
from dropwise.sources.feeds import STOCK_PRICES
from dropwise.sources.recorded import read_recorded_rows

_WATERMARKED_BARS = """(
    SELECT * FROM stock_prices JOIN (
        SELECT drop_no, max(max(quoted_at)) OVER (ORDER BY drop_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 10 MINUTES AS watermark_at
        FROM stock_prices GROUP BY drop_no
    ) USING (drop_no)
)"""
_WEEKLY_BARS = assign_windows_sql(
    _WATERMARKED_BARS, "quoted_at", 7 * SECONDS_PER_DAY, 7 * SECONDS_PER_DAY
)
_SLIDING_BARS = assign_windows_sql(
    _WATERMARKED_BARS, "quoted_at", 7 * SECONDS_PER_DAY, 3 * SECONDS_PER_DAY
)
_IS_ON_TIME = "coalesce(window_end > watermark_at, true)"

ON_TIME_HIGHS_SQL = f"""
    SELECT window_start, window_end, ticker, count(*) AS quote_count, avg(high_price) AS avg_high
    FROM {_SLIDING_BARS} WHERE {_IS_ON_TIME} GROUP BY ALL
"""


def ticker_sliding_high_drop_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean high per ticker and sliding window, excluding bars that arrived after the window closed."""
    return replay_drops(spark, data_dir, STOCK_PRICES, jobs.update_window_highs)


FINALIZED_WEEKS_SQL = f"""
    SELECT window_start, window_end, ticker, count(*) AS quote_count, avg(close_price) AS avg_close
    FROM {_WEEKLY_BARS}
    WHERE {_IS_ON_TIME} AND window_end <= (SELECT max(quoted_at) - INTERVAL 10 MINUTES FROM stock_prices)
    GROUP BY ALL
"""


def ticker_weekly_close_finalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean close per ticker for the weekly windows finalized by the watermark."""
    return replay_drops(spark, data_dir, STOCK_PRICES, jobs.publish_weekly_closes)


LATENESS_AUDIT_SQL = f"""
    SELECT drop_no, watermark_at, count(*) AS row_count, count(*) - count(quoted_at) AS untimed_rows,
        count(*) FILTER (quoted_at < watermark_at) AS late_rows,
        max((epoch_us(watermark_at) - epoch_us(quoted_at)) // 1000000) FILTER (quoted_at < watermark_at)
            AS max_lateness_seconds
    FROM {_WATERMARKED_BARS} GROUP BY drop_no, watermark_at
"""


def stock_late_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watermark, late row count and maximum lateness for each drop."""
    audit_df = replay_drops(
        spark,
        data_dir,
        STOCK_PRICES,
        jobs.audit_late_bars,
        stamped=True,
        result="audit",
    )
    return audit_df.drop("latest_quoted_at")


RESTATED_WEEKS_SQL = f"""
    SELECT window_start, ticker, count(*) FILTER (NOT {_IS_ON_TIME}) AS late_rows,
        avg(close_price) FILTER ({_IS_ON_TIME}) AS published_avg, avg(close_price) AS restated_avg
    FROM {_WEEKLY_BARS} GROUP BY window_start, ticker HAVING late_rows > 0
"""


def ticker_weekly_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published and restated mean closes for the weeks affected by late bars."""
    with Replay(spark, data_dir) as replay:
        weekly_closes = jobs.WeeklyCloses(
            read_recorded_rows(spark, data_dir, STOCK_PRICES)
        )
        weekly_closes.backfill(replay.output)
        return weekly_closes.restate(replay.output)


LATENESS_TRADEOFF_SQL = f"""
    SELECT lateness_minutes, sum(lost)::BIGINT AS lost_rows, count(*) FILTER (lost > 0) AS incomplete_groups,
        count(*) FILTER (window_end > (SELECT max(quoted_at) FROM stock_prices) - to_minutes(lateness_minutes))
            AS open_groups
    FROM (
        SELECT lateness_minutes, window_end, ticker,
            count(*) FILTER (window_end <= watermark_at + to_minutes(10 - lateness_minutes)) AS lost
        FROM (SELECT *, unnest({list(jobs.CANDIDATE_MINUTES)}) AS lateness_minutes FROM {_WEEKLY_BARS})
        GROUP BY lateness_minutes, window_end, ticker
    ) GROUP BY lateness_minutes ORDER BY lateness_minutes
"""


def stock_lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare watermark delays by how many late bars they would drop and how many weekly windows would stay open."""
    return jobs.compare_lateness(read_recorded_rows(spark, data_dir, STOCK_PRICES))
