"""Forecast daily counts for many time series, each with its own level, trend and day-of-week seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
)

from dropwise.operators.aggregates import aggregate
from dropwise.storage import materialize

HALF_LIFE_WEEKS = 3.0

# Seasonality and trend of sparse series are shrunk towards pooled estimates. Each prior weight is the amount of data
# at which a series' own estimate counts as much as the pooled one: an event count for day-of-week seasonality, and
# an inverse variance for weekly growth (standard deviation of 0.3% between series, 1% overall).
_PATTERN_PRIOR = 20_000
_GROWTH_PRIOR = 1 / 0.003**2
_POOLED_GROWTH_PRIOR = 1 / 0.01**2


def forecast_counts(
    daily_counts: DataFrame,
    key_col: str,
    start_date: date,
    horizon_days: int,
    half_life_weeks: float = HALF_LIFE_WEEKS,
) -> DataFrame:
    """Forecast each series in `daily_counts` (`key_col`, `day`, `count`) for `horizon_days` days from `start_date`.

    Only data before `start_date` is used. Level and trend are fitted to all weekly totals by weighted least squares.
    Weights halve every `half_life_weeks`, so the fit adapts when a series starts, ends or shifts. Day-of-week
    seasonality weights all weeks equally. Returns `key_col`, `day`, `forecast` and `naive`, a seasonal naive baseline
    equal to the count on the same weekday of the last observed week.
    """
    series_stats = materialize(
        _summarize_series(daily_counts, key_col, start_date, half_life_weeks),
        "forecast",
    )
    pooled = series_stats.agg(
        array(
            *(try_divide(F.sum(col("weekdays")[d]), F.sum("total")) for d in range(7))
        ).alias("pattern"),
        (F.sum("rise") / (F.sum("evidence") + _POOLED_GROWTH_PRIOR)).alias("growth"),
    ).first()

    days_ahead = col("days_ahead")
    weekday = days_ahead % 7
    pooled_share = lit(pooled.pattern).cast("array<double>")[weekday]
    weekday_share = (col("weekdays")[weekday] + _PATTERN_PRIOR * pooled_share) / (
        col("total") + _PATTERN_PRIOR
    )
    growth = (col("rise") + _GROWTH_PRIOR * lit(pooled.growth)) / (
        col("evidence") + _GROWTH_PRIOR
    )
    weeks_from_centre = col("mean_age") + 1 + floor(days_ahead / 7)
    week_total = col("level") * greatest(1 + growth * weeks_from_centre, lit(0.0))
    return series_stats.withColumn(
        "days_ahead", explode(sequence(lit(0), lit(horizon_days - 1)))
    ).select(
        key_col,
        date_add(lit(start_date), days_ahead).alias("day"),
        (week_total * weekday_share).alias("forecast"),
        col("last_week")[weekday].alias("naive"),
    )


def _summarize_series(
    daily_counts: DataFrame, key_col: str, start_date: date, half_life_weeks: float
) -> DataFrame:
    """Return one row of summary statistics per series. The relative weekly growth rate is `rise / evidence`."""
    day_offset = datediff("day", lit(start_date))
    weekday = pmod(day_offset, 7)
    age_weeks = floor((-day_offset - 1) / 7)

    def decay_weight(age: Column) -> Column:
        return F.pow(0.5, age / half_life_weeks)

    def sum_counts_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    def sum_weighted_ages(power: int) -> Column:
        """Sum the decay-weighted `age**power` over all weeks since the series began, including weeks with no events."""
        return F.aggregate(
            sequence(lit(0), "oldest"),
            lit(0.0),
            lambda acc, age: acc + decay_weight(age) * age**power,
        )

    stats = aggregate(
        daily_counts.where(day_offset < 0),
        [key_col],
        total=F.sum("count"),
        weekdays=array(*(sum_counts_where(weekday == d) for d in range(7))),
        last_week=array(*(sum_counts_where(day_offset == d - 7) for d in range(7))),
        oldest=F.max(age_weeks),
        weighted=F.sum(decay_weight(age_weeks) * col("count")),
        moment=F.sum(decay_weight(age_weeks) * age_weeks * col("count")),
    )
    total_weight = sum_weighted_ages(0)
    weighted_count = col("weighted")
    mean_age = sum_weighted_ages(1) / total_weight
    return stats.withColumns(
        {
            "mean_age": mean_age,
            "level": weighted_count / total_weight,
            "rise": weighted_count * mean_age - col("moment"),
            "evidence": weighted_count
            * (sum_weighted_ages(2) / total_weight - mean_age**2),
        }
    )
