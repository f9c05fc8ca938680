"""Plans for current quote tables and record-high price alerts."""

from pyspark.sql import DataFrame, SparkSession

from dropwise.functions.times import SECONDS_PER_DAY
from dropwise.jobs import stock_quotes as jobs
from dropwise.plans.replay import replay_drops, over_backlog
from dropwise.plans.sql_parts import assign_windows_sql
from dropwise.sources.feeds import STOCK_PRICES

CURRENT_BARS_SQL = """
    SELECT ticker, quoted_at, open_price, high_price, low_price, close_price, adj_close, volume, arrived_at
    FROM stock_prices WHERE ticker IS NOT NULL AND quoted_at IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY ticker, quoted_at
        ORDER BY arrived_at DESC, close_price DESC, open_price DESC, high_price DESC, low_price DESC,
            adj_close DESC, volume DESC
    )
"""


def stock_quotes_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all bars and their corrections, and return the latest version of each bar."""
    return over_backlog(
        spark, data_dir, STOCK_PRICES, jobs.upsert_quotes, stamped=True, result="quotes"
    )


LATEST_QUOTES_SQL = """
    SELECT ticker, quoted_at, close_price, arrived_at
    FROM stock_prices WHERE ticker IS NOT NULL AND quoted_at IS NOT NULL AND close_price IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY ticker ORDER BY quoted_at DESC, arrived_at DESC, close_price DESC)
"""


def ticker_latest_quote_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest closing price for each ticker."""
    return over_backlog(
        spark, data_dir, STOCK_PRICES, jobs.store_latest_quotes, stamped=True
    )


RECORD_HIGHS_SQL = """
    SELECT drop_no, ticker,
        max(max(high_price)) OVER (
            PARTITION BY ticker ORDER BY drop_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS previous_high,
        max(high_price) AS new_high
    FROM stock_prices WHERE ticker IS NOT NULL AND isfinite(high_price)
    GROUP BY drop_no, ticker QUALIFY new_high > previous_high
"""


def ticker_record_high_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each drop in which a ticker exceeded its previous record high."""
    return replay_drops(
        spark,
        data_dir,
        STOCK_PRICES,
        jobs.alert_record_highs,
        stamped=True,
        result="alerts",
    )


_COMPLETE_BARS = """(
    SELECT * FROM stock_prices
    WHERE ticker IS NOT NULL AND isfinite(open_price) AND isfinite(high_price) AND isfinite(low_price)
        AND isfinite(close_price) AND isfinite(volume)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY ticker, quoted_at
        ORDER BY arrived_at DESC, close_price DESC, open_price DESC, high_price DESC, low_price DESC, volume DESC
    )
)"""

WEEKLY_BARS_SQL = f"""
    SELECT window_start, ticker, arg_min(open_price, quoted_at) AS open_price, max(high_price) AS high_price,
        min(low_price) AS low_price, arg_max(close_price, quoted_at) AS close_price, sum(volume) AS volume,
        count(*) AS bar_count
    FROM {assign_windows_sql(_COMPLETE_BARS, "quoted_at", 7 * SECONDS_PER_DAY, 7 * SECONDS_PER_DAY)} GROUP BY ALL
"""


def ticker_weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the corrected bars into weekly OHLCV bars per ticker."""
    return over_backlog(
        spark, data_dir, STOCK_PRICES, jobs.roll_up_weeks, stamped=True, result="weekly"
    )
