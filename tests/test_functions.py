import itertools
import math
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, expr, lit

from dropwise.functions.labels import (
    RATING_THRESHOLDS,
    bucket_function,
    first_failed_rule,
    price_tier,
    rating_label,
)
from dropwise.functions.names import safe_name
from dropwise.functions.numbers import finite_or_null, positive_or_null
from dropwise.functions.times import (
    to_utc_date,
    utc_start_of_day,
    parse_compact_date,
    parse_event_time,
    start_of_week,
)
from dropwise.functions.udfs import from_python, register
from tests.comparison import collect_rows
from tests.odd_rows import LINE_BREAKS, TEXTS

RATINGS = [4.9, 5.0, 7.9, 8.0, 8.9, 9.0, -1.0, math.inf, math.nan, None]
LABELS = [
    "Bad",
    "Average",
    "Average",
    "Good",
    "Good",
    "Amazing",
    "Bad",
    "Amazing",
    "Bad",
    None,
]


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, values, data_type):
        df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
        return [value for (value,) in collect_rows(df.select(expression))]

    return evaluate_expression


def test_rating_labels_at_thresholds(evaluate):
    assert evaluate(rating_label(col("x")), RATINGS, "double") == LABELS


def test_sql_udf_returns_same_labels_and_escapes_literals(spark, evaluate):
    register(spark, "verdict", bucket_function(RATING_THRESHOLDS, "Don't \\ ask"))

    expected = ["Don't \\ ask" if label == "Bad" else label for label in LABELS]
    assert evaluate(expr("verdict(x)"), RATINGS, "double") == expected


def test_python_udf_skips_null_inputs(spark, evaluate):
    register(spark, "stars", lambda rating: "*" * int(rating))

    assert evaluate(expr("stars(x)"), [2.5, None], "double") == ["**", None]
    assert evaluate(from_python(len, "int")("x"), ["abc", "", None], "string") == [
        3,
        0,
        None,
    ]


def test_register_rejects_sql_injection_in_function_name(spark):
    with pytest.raises(ValueError, match="function name"):
        register(spark, "f() RETURN 1 --", len)


def test_premium_tier_starts_above_threshold(evaluate):
    tiers = evaluate(
        price_tier(col("x")), [70_000.0, 70_000.01, math.nan, -1.0, None], "double"
    )

    assert tiers == ["regular", "premium", "premium", "regular", "regular"]


def test_first_failed_rule_takes_precedence(evaluate):
    reason = first_failed_rule(negative=col("x") < 0, small=col("x") < 10)

    assert evaluate(reason, [-1, 5, 10, None], "int") == [
        "negative",
        "small",
        None,
        None,
    ]


def test_numeric_guards_return_null_for_invalid_values(evaluate):
    numbers = [-1.0, 0.0, 2.0, math.inf, -math.inf, math.nan, None]

    assert evaluate(finite_or_null("x"), numbers, "double") == [
        -1.0,
        0.0,
        2.0,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(positive_or_null("x"), numbers, "double") == [
        None,
        None,
        2.0,
        None,
        None,
        None,
        None,
    ]


def test_parse_event_time_matches_python_datetime(spark):
    def parse_in_python(month, day, year, hour, minute):
        if (
            max(len(month), len(day), len(hour)) > 2
            or len(year) != 4
            or len(minute) != 2
        ):
            return None
        try:
            return datetime(*map(int, (year, month, day, hour, minute)))
        except ValueError:
            return None

    cases = list(
        itertools.product(
            ["0", "2", "03", "003", "13"],
            ["1", "10", "29", "31"],
            ["2023", "2024", "1900", "24", "0000"],
            ["0", "02", "23", "24"],
            ["5", "30", "60"],
        )
    )
    rows = [("/".join(fields[:3]), ":".join(fields[3:])) for fields in cases]
    df = spark.createDataFrame(rows, "day string, time string")

    assert collect_rows(df.select(parse_event_time(df.day, df.time))) == [
        (parse_in_python(*fields),) for fields in cases
    ]


def test_parse_event_time_accepts_custom_format(evaluate):
    event_time = parse_event_time(col("x"), lit("07:08:09"), "dd.MM.yyyy HH:mm:ss")

    assert evaluate(event_time, ["05.01.2019", "5.1.2019", None], "string") == [
        datetime(2019, 1, 5, 7, 8, 9),
        None,
        None,
    ]


def test_parse_compact_date_accepts_only_valid_dates(evaluate):
    date_strings = [
        "20240229",
        "20230229",
        "2024022",
        "20240229\n",
        "2024-2-9",
        "+2024011",
        "",
        None,
    ]

    assert evaluate(parse_compact_date(col("x")), date_strings, "string") == [
        date(2024, 2, 29)
    ] + 7 * [None]


def test_weeks_start_on_thursday_before_and_after_unix_epoch(evaluate):
    days = [date(1969, 12, 20) + timedelta(n) for n in range(30)]

    assert evaluate(start_of_week(col("x")), days, "date") == [
        day - timedelta((day.weekday() - 3) % 7) for day in days
    ]
    assert evaluate(to_utc_date(utc_start_of_day(col("x"))), days, "date") == days


def test_safe_names_are_sanitized_short_and_unique_ignoring_case(evaluate):
    keys = TEXTS + LINE_BREAKS
    names = evaluate(safe_name(col("x")), keys, "string")

    assert names[keys.index("FR")] == "FR"
    assert len({name.lower() for name in names}) == len(keys)
    assert all(re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9-]{0,99}", name) for name in names)
