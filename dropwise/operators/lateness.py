"""Offline analysis of how a watermark affects a stream, based on the recorded rows."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from dropwise.operators.aggregates import aggregate
from dropwise.operators.relational import project
from dropwise.operators.windows import aggregate_by_window
from dropwise.storage import materialize


def compute_watermark(max_event_time: Column, lateness: timedelta) -> Column:
    """Return the watermark: the maximum event time minus the allowed lateness."""
    return timestamp_micros(unix_micros(max_event_time) - _to_micros(lateness))


def aggregate_windows_by_drop(
    df: DataFrame, time_col: str, size: str, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Pre-aggregate by tumbling window, key and `drop_no`, so that any lateness threshold can be evaluated.

    Each row includes `seen_before`, the maximum event time in all earlier drops, and `seen_at_end`, the overall
    maximum. Rows with a null drop number are treated as the earliest drop.
    """
    df = df.fillna({"drop_no": -(2**31)})
    measures = {
        "row_count": count("*"),
        "value_count": count(value_col),
        "value_sum": F.sum(value_col),
    }
    sums_df = materialize(
        aggregate_by_window(
            df, time_col, size, [*keys, "drop_no"], latest=F.max(time_col), **measures
        ),
        "lateness",
    )
    # The unpartitioned window is safe because its input has only one row per drop.
    drop_window = Window.orderBy("drop_no")
    drop_times_df = project(
        aggregate(sums_df, ["drop_no"], latest=F.max("latest")),
        "drop_no",
        seen_before=F.max("latest").over(
            drop_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        seen_at_end=F.max("latest").over(
            drop_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        ),
    )
    return sums_df.join(materialize(drop_times_df, "lateness"), "drop_no")


def compare_on_time_and_full_means(
    windows_df: DataFrame, keys: Sequence[str], lateness: timedelta
) -> DataFrame:
    """Compare on-time rows with all rows per window and key, assuming one micro-batch per drop.

    Takes the output of `aggregate_windows_by_drop`. Returns `timely_rows` and `timely_mean` for rows that arrived
    before their window closed, `all_rows` and `full_mean` for all rows, and whether the final watermark has
    `closed` the window.
    """
    lateness_micros = lit(_to_micros(lateness))

    def sum_on_time(col_name: str) -> Column:
        return F.sum(
            when(_is_window_closed("seen_before", lateness_micros), 0).otherwise(
                col(col_name)
            )
        )

    return aggregate(
        windows_df,
        ["window_start", "window_end", *keys],
        timely_rows=sum_on_time("row_count"),
        timely_mean=try_divide(sum_on_time("value_sum"), sum_on_time("value_count")),
        all_rows=F.sum("row_count"),
        full_mean=try_divide(F.sum("value_sum"), F.sum("value_count")),
        closed=bool_or(_is_window_closed("seen_at_end", lateness_micros)),
    )


def evaluate_lateness_thresholds(
    windows_df: DataFrame, keys: Sequence[str], candidate_minutes: Sequence[int]
) -> DataFrame:
    """Count discarded late rows, incomplete groups and open groups for each candidate lateness threshold.

    Takes the output of `aggregate_windows_by_drop`.
    """
    candidates_df = windows_df.withColumn(
        "lateness_minutes", explode(lit(sorted(set(candidate_minutes))))
    )
    lateness_micros = col("lateness_minutes").cast("bigint") * _to_micros(
        timedelta(minutes=1)
    )
    groups_df = aggregate(
        candidates_df,
        ["lateness_minutes", "window_start", *keys],
        lost=F.sum(
            when(
                _is_window_closed("seen_before", lateness_micros), col("row_count")
            ).otherwise(0)
        ),
        closed=bool_or(_is_window_closed("seen_at_end", lateness_micros)),
    )
    return aggregate(
        groups_df,
        ["lateness_minutes"],
        lost_rows=F.sum("lost"),
        incomplete_groups=count_if(col("lost") > 0),
        open_groups=count_if(~col("closed")),
    )


def _is_window_closed(max_time_col: str, lateness_micros: Column) -> Column:
    return coalesce(
        unix_micros("window_end") <= unix_micros(max_time_col) - lateness_micros,
        lit(False),
    )


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)
