"""Jobs that maintain current quote tables, apply corrections, and alert on record highs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, max_by, min_by
from pyspark.sql.streaming import StreamingQuery

from dropwise.functions.numbers import is_finite
from dropwise.functions.times import to_utc_date, utc_start_of_day, start_of_week
from dropwise.operators.aggregates import aggregate, max_row_per_key
from dropwise.operators.relational import filter_rows, all_not_null, project
from dropwise.session import cached
from dropwise.sources.drop_folder import DropFolder, read_stream
from dropwise.sources.feeds import STOCK_PRICES
from dropwise.streaming.run import Run
from dropwise.streaming.sinks import for_each_batch
from dropwise.streaming.tables import (
    EpochTable,
    KeyedTable,
    SnapshotTable,
    partition_by_hash,
    partition_by_timestamp_weeks,
)

BAR_KEYS = ["ticker", "quoted_at"]

# Keep the latest version of a bar by arrival time. Value columns only break ties, to make the result deterministic.
_DEDUP_ORDER_COLUMNS = [
    "arrived_at",
    "close_price",
    "open_price",
    "high_price",
    "low_price",
    "adj_close",
    "volume",
]
_BAR_VALUE_COLUMNS = [
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "adj_close",
    "volume",
]


def current_bars(bars: DataFrame) -> DataFrame:
    """Deduplicate to the latest version of each bar, keeping the value columns present in `bars`."""
    order_cols = [name for name in _DEDUP_ORDER_COLUMNS if name in bars.columns]
    value_cols = [name for name in _BAR_VALUE_COLUMNS if name in bars.columns]
    return max_row_per_key(bars, BAR_KEYS, order_cols).select(
        *BAR_KEYS, *value_cols, "arrived_at"
    )


def upsert_quotes(
    spark: SparkSession,
    source: DropFolder,
    output: str,
    run: Run,
    *,
    weeks_per_part: int = 4,
) -> StreamingQuery:
    """Upsert bars into `output/quotes` by ticker and timestamp. Bars with a null key go to `output/quarantine`."""
    bars = read_stream(spark, source, STOCK_PRICES, delivery=True)
    has_key = all_not_null(*BAR_KEYS)
    quarantine = EpochTable.declare(f"{output}/quarantine", bars)
    quotes = KeyedTable.declare(
        f"{output}/quotes",
        current_bars(bars),
        part=partition_by_timestamp_weeks("quoted_at", weeks_per_part),
    )

    def write_batch(batch: DataFrame, epoch: int) -> None:
        with cached(batch):
            quarantine.append(batch.where(~has_key), epoch)
            quotes.fold(batch.where(has_key).drop("drop_no"), current_bars, epoch)

    return for_each_batch(bars, write_batch, run, outputs=[quarantine, quotes])


def store_latest_quotes(
    spark: SparkSession, source: DropFolder, output: str, run: Run, *, buckets: int = 8
) -> StreamingQuery:
    """Maintain the latest close per ticker. An out-of-order bar never overwrites a more recent quote."""
    bars = read_stream(spark, source, STOCK_PRICES, delivery=True)
    closes = bars.where(all_not_null(*BAR_KEYS, "close_price")).select(
        *BAR_KEYS, "close_price", "arrived_at"
    )

    def keep_latest(df: DataFrame) -> DataFrame:
        return max_row_per_key(
            df, ["ticker"], ["quoted_at", "arrived_at", "close_price"]
        ).select(*closes.columns)

    table = KeyedTable.declare(
        output, closes, part=partition_by_hash(["ticker"], buckets)
    )
    return for_each_batch(
        closes,
        lambda batch, epoch: table.fold(keep_latest(batch), keep_latest, epoch),
        run,
        outputs=[table],
    )


def alert_record_highs(
    spark: SparkSession, source: DropFolder, output: str, run: Run
) -> StreamingQuery:
    """Append an alert to `output/alerts` whenever a batch exceeds a ticker's previous record high.

    A stateful function keyed by ticker would process every bar of a hot key in one task. Instead, `output/highs` stores
    each ticker's high before and within the last batch, so a replayed batch produces the same alerts.
    """
    stream = read_stream(spark, source, STOCK_PRICES, delivery=True).where(
        all_not_null("ticker")
    )
    bars = project(
        filter_rows(stream, is_finite("high_price")),
        "drop_no",
        "ticker",
        new_high="high_price",
    )

    def merge_highs(new_bars: DataFrame, previous_highs: DataFrame) -> DataFrame:
        combined = new_bars.unionByName(previous_highs, allowMissingColumns=True)
        max_exprs = {
            name: F.max(name) for name in ("drop_no", "previous_high", "new_high")
        }
        return aggregate(combined, ["ticker"], **max_exprs).select(
            "drop_no", "ticker", "previous_high", "new_high"
        )

    schema_template = merge_highs(
        bars, project(bars, "ticker", previous_high="new_high")
    )
    highs = SnapshotTable.declare(f"{output}/highs", schema_template)
    alerts = EpochTable.declare(f"{output}/alerts", schema_template)

    def write_batch(batch: DataFrame, epoch: int) -> None:
        previous_highs = project(
            highs.read(), "ticker", previous_high=greatest("previous_high", "new_high")
        )
        highs.replace(merge_highs(batch, previous_highs), epoch)
        alerts.append(highs.read().where(col("new_high") > col("previous_high")), epoch)

    return for_each_batch(bars, write_batch, run, outputs=[highs, alerts])


def aggregate_weekly_bars(bars: DataFrame) -> DataFrame:
    """Compute OHLCV per `window_start` and ticker. `bars` must be unique by ticker and timestamp."""
    return aggregate(
        bars,
        ["window_start", "ticker"],
        open_price=min_by("open_price", "quoted_at"),
        high_price=F.max("high_price"),
        low_price=F.min("low_price"),
        close_price=max_by("close_price", "quoted_at"),
        volume=F.sum("volume"),
        bar_count=count("*"),
    )


def roll_up_weeks(
    spark: SparkSession,
    source: DropFolder,
    output: str,
    run: Run,
    *,
    weeks_per_part: int = 4,
) -> StreamingQuery:
    """Maintain weekly bars in `output/weekly`, built from the corrected, complete bars in `output/bars`.

    A correction can lower a week's high, which a running aggregate cannot retract. The weeks affected by each
    batch are therefore recomputed from the stored bars.
    """
    value_cols = [name for name in _BAR_VALUE_COLUMNS if name != "adj_close"]
    stream = read_stream(spark, source, STOCK_PRICES, delivery=True).where(
        all_not_null(*BAR_KEYS)
    )
    valid_bars = filter_rows(stream, *map(is_finite, value_cols)).select(
        *BAR_KEYS, *value_cols, "arrived_at"
    )

    def with_week_start(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "window_start",
            utc_start_of_day(start_of_week(to_utc_date(col("quoted_at")))),
        )

    bars_table = KeyedTable.declare(
        f"{output}/bars",
        valid_bars,
        part=partition_by_timestamp_weeks("quoted_at", weeks_per_part),
    )
    weekly_table = KeyedTable.declare(
        f"{output}/weekly",
        aggregate_weekly_bars(with_week_start(valid_bars)),
        part=partition_by_timestamp_weeks("window_start", weeks_per_part),
    )

    def write_batch(batch: DataFrame, epoch: int) -> None:
        keys = ["window_start", "ticker"]
        with cached(batch):
            bars_table.fold(batch, current_bars, epoch)
            affected_keys = with_week_start(batch).select(*keys).distinct()
            weekly_bars = aggregate_weekly_bars(
                with_week_start(bars_table.read_near(batch))
            ).join(affected_keys, keys)
            weekly_table.upsert(weekly_bars, keys, epoch)

    return for_each_batch(
        valid_bars, write_batch, run, outputs=[bars_table, weekly_table]
    )
