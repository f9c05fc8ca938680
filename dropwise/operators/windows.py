"""Time window aggregation and date range merging."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, datediff, expr, lit, pmod, window

from dropwise.functions.times import WATERMARK_OFFSET_MICROS, shift_timestamp
from dropwise.operators.aggregates import aggregate


def aggregate_by_window(
    rows: DataFrame,
    time: str,
    size: str,
    keys: Sequence[str],
    /,
    *,
    slide: str | None = None,
    lateness: str | None = None,
    **measures: Column,
) -> DataFrame:
    """Aggregate by time window and key, returning `window_start`, `window_end`, the keys and the measures.

    Windows are half-open and aligned to 1970-01-01 UTC. They are tumbling unless a `slide` interval is given.
    Rows with a null timestamp are excluded.

    `lateness` sets the watermark delay behind the maximum event time. In update and append mode, windows that
    end at or before the watermark are closed: their state is evicted and late rows are dropped. No row is late,
    however old, until an event time has been observed. In complete mode windows never close.
    """
    offset_micros = lit(0)
    if lateness:
        slide_seconds = (
            expr(f"INTERVAL '{slide or size}'")
            .cast("interval second")
            .cast("decimal(18, 6)")
        )
        offset_micros = WATERMARK_OFFSET_MICROS + pmod(
            lit(-WATERMARK_OFFSET_MICROS), (slide_seconds * 10**6).cast("long")
        )
        rows = rows.withColumn("_led_time", shift_timestamp(time, offset_micros))
        time = "_led_time"
        rows = report_watermark_offset(rows, offset_micros).withWatermark(
            time, lateness
        )
    aggregated_df = aggregate(rows, [window(time, size, slide), *keys], **measures)
    bounds = (
        shift_timestamp(f"window.{bound}", -offset_micros).alias(f"window_{bound}")
        for bound in ("start", "end")
    )
    return aggregated_df.select(*bounds, *keys, *measures)


def report_watermark_offset(rows: DataFrame, offset_micros: Column) -> DataFrame:
    """Report a stream's watermark offset as an observed metric, so that progress tables show the true watermark."""
    return (
        rows.observe("lead", offset_micros.alias("micros"))
        if rows.isStreaming
        else rows
    )


def merge_date_ranges(
    ranges_df: DataFrame, keys: Sequence[str], max_gap_days: int
) -> DataFrame:
    """Merge each key's date ranges (`first_day` to `last_day`) that overlap or are at most `max_gap_days` apart.

    All other columns are summed. The output is valid input, so new days can be merged incrementally and a
    late-arriving day can bridge two ranges. Pass one range per key and day, so that the rows per key are bounded
    by the number of days.
    """
    key_window = Window.partitionBy(*keys).orderBy("first_day")
    previous_max_day = F.max("last_day").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = ranges_df.withColumn(
        "_after_gap", datediff("first_day", previous_max_day) > max_gap_days
    )
    numbered_df = flagged_df.withColumn(
        "_spell", count_if("_after_gap").over(key_window)
    )
    sums = {
        name: F.sum(name)
        for name in ranges_df.columns
        if name not in (*keys, "first_day", "last_day")
    }
    merged_df = aggregate(
        numbered_df,
        [*keys, "_spell"],
        first_day=F.min("first_day"),
        last_day=F.max("last_day"),
        **sums,
    )
    return merged_df.drop("_spell")
