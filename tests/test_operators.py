"""Test operators against plain Python reference implementations, using inputs that stress each algorithm."""

import itertools
import math
import random
import statistics
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from dropwise.operators.aggregates import max_row_per_key, top_per_group
from dropwise.operators.clipping import clipped_means
from dropwise.operators.forecasting import forecast_counts
from dropwise.operators.relational import filter_rows, project
from dropwise.operators.sketches import FrequentItems, distinct_estimate
from dropwise.operators.smoothing import with_exponential_smoothing
from dropwise.operators.windows import merge_date_ranges
from tests.comparison import assert_rows_equal, collect_rows


def test_filter_combines_column_and_sql_predicates_and_drops_nulls(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (None, 1), (1, None)], "a int, b int")

    result_df = project(
        filter_rows(df, col("a") > 0, "b != 0"),
        "b",
        first="a",
        total=col("a") + col("b"),
    )

    assert result_df.columns == ["b", "first", "total"] and collect_rows(result_df) == [
        (1, 1, 2)
    ]


def test_max_row_per_key_returns_entire_row(spark):
    rows = [("a", 1, None), ("a", None, 9.0), ("b", 1, math.inf), ("b", 1, math.nan)]

    result_df = max_row_per_key(
        spark.createDataFrame(rows, "key string, version int, x double"),
        ["key"],
        ["version", "x"],
    )

    assert_rows_equal(result_df, [("a", 1, None), ("b", 1, math.nan)])


def test_top_per_group_prunes_before_shuffle(spark, capsys):
    top_per_group(
        spark.range(100).withColumn("key", col("id") % 2), ["key"], [desc("id")], 3
    ).explain()

    assert "Partial" in capsys.readouterr().out.partition("Exchange")[2]


@pytest.mark.parametrize("weight", [0.001, 0.25, 0.999_999_999])
def test_exponential_smoothing_matches_recurrence_on_long_series(spark, weight):
    rng = random.Random(1)
    series = {"long": [1e200, *(rng.uniform(1, 100) for _ in range(3000))], None: [5.0]}
    rows = [
        (key, step, value)
        for key, values in series.items()
        for step, value in enumerate(values)
    ]

    smoothed_df = with_exponential_smoothing(
        spark.createDataFrame(rows, "key string, step int, x double"),
        ["key"],
        "step",
        "x",
        weight,
        "s",
    )

    def smooth_in_python(values):
        return itertools.accumulate(
            values, lambda level, value: weight * value + (1 - weight) * level
        )

    expected = [
        (key, step, level)
        for key, values in series.items()
        for step, level in enumerate(smooth_in_python(values))
    ]
    assert_rows_equal(smoothed_df.drop("x"), expected)


def test_merges_nested_date_ranges(spark):
    day_ranges = [(1, 20), (1, 1), (3, 3), (12, 12), (22, 22), (25, 25), (25, 26)]
    rows = [
        ("a", date(2024, 1, first), date(2024, 1, last), 1)
        for first, last in day_ranges
    ]

    merged_df = merge_date_ranges(
        spark.createDataFrame(rows, "key string, first_day date, last_day date, n int"),
        ["key"],
        2,
    )

    assert_rows_equal(
        merged_df,
        [
            ("a", date(2024, 1, 1), date(2024, 1, 22), 5),
            ("a", date(2024, 1, 25), date(2024, 1, 26), 2),
        ],
    )


def test_clipped_means_match_iterative_sigma_clipping(spark):
    def clip_in_python(values):
        count, passes = len(values), 0
        while passes < 4 and len(values) > 1:
            logs = [math.log(value) for value in values]
            mean, max_deviation = (
                statistics.mean(logs),
                3 * statistics.stdev(logs) + 1e-9,
            )
            inliers = [
                value
                for value, log in zip(values, logs)
                if abs(log - mean) <= max_deviation
            ]
            if inliers == values:
                break
            values, passes = inliers, passes + 1
        return count, len(values), statistics.mean(values), passes

    rng = random.Random(2)
    groups = {
        "lone": [5.0],
        "equal": [0.1] * 50,
        "both ends": [1.0, 1e7, *(rng.lognormvariate(9, 0.3) for _ in range(200))],
        "endless": [100.0] * 60 + [100 * 1.0001 ** (4**power) for power in range(9)],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]

    result_df = clipped_means(
        spark.createDataFrame(rows, "key string, x double"), "key", "x", max_passes=4
    )

    assert_rows_equal(
        result_df, [(key, *clip_in_python(values)) for key, values in groups.items()]
    )
    assert clip_in_python(groups["endless"])[-1] == 4


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    bucket = col("id") % 10_000
    item = (
        when(bucket < 3000, "hot")
        .when(bucket < 3050, "just in")
        .when(bucket < 3089, "just out")
        .otherwise(F.hex("id"))
    )
    df = spark.range(1_000_000).select(item.alias("item"))
    sketch = FrequentItems("item", share=0.005, tolerance=0.001, shards=2)

    frequent_items = {
        name: (estimate, total)
        for name, estimate, total in collect_rows(sketch.report(sketch.summarize(df)))
    }

    assert frequent_items == {
        "hot": (pytest.approx(300_000, abs=1000), 1_000_000),
        "just in": (pytest.approx(5000, abs=1000), 1_000_000),
    }
    assert df.agg(distinct_estimate("item")).first()[0] == pytest.approx(
        691_103, rel=0.03
    )


def test_forecast_extrapolates_trend_and_seasonality_and_ignores_future_data(spark):
    first_day = date(2024, 6, 1)

    def compute_daily_count(offset):
        return (10_000 + 100 * (offset // 7)) * (offset % 7 + 1) * 100

    history = [
        ("growing", offset, compute_daily_count(offset)) for offset in range(-140, 0)
    ] + [("ended", -200, 50)]
    future = [("growing", 0, 10**12), ("new", 3, 5)]
    rows = [
        (key, first_day + timedelta(offset), count)
        for key, offset, count in history + future
    ]
    daily_df = spark.createDataFrame(rows, "key string, day date, count long")

    forecasts = collect_rows(forecast_counts(daily_df, "key", first_day, 14))

    assert {
        (key, (day - first_day).days): (forecast, naive)
        for key, day, forecast, naive in forecasts
    } == {
        **{
            ("growing", n): (
                pytest.approx(compute_daily_count(n), rel=1e-3),
                compute_daily_count(n % 7 - 7),
            )
            for n in range(14)
        },
        **{("ended", n): (pytest.approx(0, abs=0.02), 0) for n in range(14)},
    }
    assert all(forecast > 0 for key, _, forecast, _ in forecasts if key == "ended")
