"""Tests for plans with estimates, timestamps or run metrics: compare exact values and check bounds on the rest."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta

import pytest

from dropwise.plans import (
    car_pricing,
    car_statistics,
    invoice_intake,
    invoice_ratings,
    operations,
    sales_archive,
    sales_insights,
    stock_means,
)
from dropwise.plans.replay import Replay
from dropwise.plans.sql_parts import DATED_SALES, WEEK_START
from dropwise.streaming.run import await_termination
from tests.comparison import assert_rows_equal, rank, collect_rows, fetch_sql_rows
from tests.odd_rows import EARLY_DELIVERY, LATE_DELIVERY


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


@pytest.fixture(params=["one run", "three runs"])
def any_batching(request, monkeypatch):
    """Process a plan's backlog either in a single run or with two restarts."""

    def run_with_restarts(spark, data_dir, feed, job):
        with Replay(spark, data_dir) as replay:
            drops = replay.hold(feed)
            for drop_no in (1, 3, math.inf):
                await_termination(
                    job(spark, drops.land(drop_no), replay.output, replay.run())
                )
            return replay.read()

    if request.param == "three runs":
        for module in (sales_insights, car_statistics):
            monkeypatch.setattr(module, "over_backlog", run_with_restarts)


def test_scheduled_runs_report_counts_per_drop(spark, data_dir):
    runs = collect_rows(sales_archive.article_sales_scheduled_catch_up(spark, data_dir))

    expected_sql = "SELECT drop_no, count(*), sum(count(*)) OVER (ORDER BY drop_no) FROM article_sales GROUP BY 1"
    assert_rows_equal([run[:3] for run in runs], fetch_sql_rows(data_dir, expected_sql))
    assert all(
        num_files >= 1 and num_batches == math.ceil(num_files / 2)
        for *_, num_files, num_batches in runs
    )


def test_compaction_preserves_totals_and_writes_one_file_per_month(spark, data_dir):
    months = collect_rows(sales_archive.article_archive_compaction(spark, data_dir))

    expected_sql = f"""
        SELECT if(sale_date IN (SELECT sale_date FROM {DATED_SALES}), sale_date[:6], 'invalid'),
            count(*), sum(sold_units)
        FROM article_sales GROUP BY 1
    """
    assert_rows_equal(
        [month[:3] for month in months], fetch_sql_rows(data_dir, expected_sql)
    )
    assert {num_files for *_, num_files in months} == {1}


def test_approx_distinct_article_counts_are_within_tolerance(
    spark, data_dir, any_batching
):
    weeks = collect_rows(
        sales_insights.country_weekly_distinct_articles(spark, data_dir)
    )

    statement = f"""
        SELECT {WEEK_START}, country_code, count(*), count(DISTINCT article_id)
        FROM {DATED_SALES} WHERE article_id IS NOT NULL GROUP BY ALL
    """
    exact = {row[:3]: row[3] for row in fetch_sql_rows(data_dir, statement)}
    assert_rows_equal([week[:3] for week in weeks], exact)
    assert all(
        week[3] >= 1
        and abs(week[3] - exact[week[:3]]) <= max(3, 0.05 * exact[week[:3]])
        for week in weeks
    )


def test_frequent_articles_have_no_false_negatives(spark, data_dir, any_batching):
    actual = collect_rows(sales_insights.frequent_articles(spark, data_dir))

    counts = dict(
        fetch_sql_rows(
            data_dir,
            "SELECT article_id, count(article_id) FROM article_sales GROUP BY 1",
        )
    )
    total = sum(counts.values())
    assert {article for article, count in counts.items() if count >= 0.005 * total} <= {
        row[0] for row in actual
    }
    for article, estimate, total_rows in actual:
        assert (
            counts[article] >= 0.004 * total
            and abs(estimate - counts[article]) <= 0.001 * total
        )
        assert total_rows == total


def test_forecast_beats_seasonal_naive_baseline_on_holdout(spark, data_dir):
    forecasts = collect_rows(sales_insights.country_demand_forecast(spark, data_dir))

    sales = Counter(
        fetch_sql_rows(
            data_dir,
            f"SELECT country_code, day FROM {DATED_SALES} WHERE country_code IS NOT NULL",
        )
    )
    cutoff = date(2024, 6, 1)
    expected = [
        (
            code,
            cutoff + timedelta(n),
            sales[code, cutoff + timedelta(n)],
            sales[code, cutoff + timedelta(n % 7 - 7)],
        )
        for code in {code for code, day in sales if day < cutoff}
        for n in range(28)
    ]
    assert_rows_equal([row[:4] for row in forecasts], expected)
    assert all(0 <= forecast < math.inf for *_, forecast in forecasts)
    squared_error = sum(
        (forecast - actual) ** 2 for *_, actual, _, forecast in forecasts
    )
    assert squared_error <= 0.9 * sum(
        (naive - actual) ** 2 for *_, actual, naive, _ in forecasts
    )


def test_single_batch_assigns_same_timestamp_to_all_body_types(spark, data_dir):
    start = utc_now()
    rows = collect_rows(car_statistics.car_body_price_run_once(spark, data_dir))

    assert_rows_equal(
        [row[:2] for row in rows],
        fetch_sql_rows(data_dir, "SELECT body, avg(price) FROM car_ads GROUP BY 1"),
    )
    assert [rank(row[1]) for row in rows] == sorted(rank(row[1]) for row in rows)
    (timestamp,) = {row[2] for row in rows}
    assert start <= timestamp <= utc_now()


def test_quartiles_are_observed_prices_within_rank_tolerance(
    spark, data_dir, any_batching
):
    makes = collect_rows(car_statistics.car_make_price_quantiles(spark, data_dir))

    statement = "SELECT car, list(price) FROM car_ads WHERE price > 0 AND isfinite(price) GROUP BY 1"
    prices_by_make = dict(fetch_sql_rows(data_dir, statement))
    assert_rows_equal(
        [make[:2] for make in makes],
        [(car, len(prices)) for car, prices in prices_by_make.items()],
    )
    for car, count, *quartiles in makes:
        assert quartiles == sorted(quartiles)
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert estimate in prices_by_make[car]
            assert (
                sum(price < estimate for price in prices_by_make[car])
                <= (quantile + 0.01) * count + 1
            )
            assert (
                sum(price <= estimate for price in prices_by_make[car])
                >= (quantile - 0.01) * count - 1
            )


def test_price_model_beats_median_baseline_on_holdout(spark, sample_dir):
    predictions = collect_rows(car_pricing.car_price_estimates(spark, sample_dir))

    ((median,),) = fetch_sql_rows(
        sample_dir, "SELECT median(price) FROM car_ads WHERE price > 0 AND drop_no < 6"
    )
    labeled = [
        (price, estimate)
        for *_, price, estimate in predictions
        if price and 0 < price < math.inf
    ]
    error = statistics.median(
        abs(math.log(estimate / price)) for price, estimate in labeled
    )
    assert error <= 0.6 * statistics.median(
        abs(math.log(median / price)) for price, _ in labeled
    )


def test_edge_case_adverts_get_positive_finite_estimates(spark, data_dir):
    predictions = collect_rows(car_pricing.car_price_estimates(spark, data_dir))

    statement = f"SELECT car, model, model_year, mileage, price FROM car_ads WHERE drop_no = {LATE_DELIVERY[0]}"
    assert_rows_equal(
        [row[:5] for row in predictions], fetch_sql_rows(data_dir, statement)
    )
    assert all(0 < estimate < math.inf for *_, estimate in predictions)


def test_price_model_trains_only_on_earlier_drops(spark, record):
    def make_advert(price, delivery):
        return "Make", price, *[None] * 8, *delivery

    holdout = [make_advert(0.0, LATE_DELIVERY), make_advert(1e9, LATE_DELIVERY)]

    untrained_df = car_pricing.car_price_estimates(
        spark, record(car_ads=[make_advert(0.0, EARLY_DELIVERY), *holdout])
    )
    trained_df = car_pricing.car_price_estimates(
        spark, record(car_ads=[make_advert(500.0, EARLY_DELIVERY), *holdout])
    )

    assert_rows_equal(untrained_df.select("estimated_price"), [(None,), (None,)])
    assert_rows_equal(trained_df.select("estimated_price"), [(500.0,), (500.0,)])


def test_price_model_learns_rare_categories_at_high_cardinality(spark, record):
    def make_advert(model, price, delivery):
        return "Make", price, *[None] * 6, model, None, *delivery

    common = [make_advert(f"common {n}", 1_000.0, EARLY_DELIVERY) for n in range(4_200)]
    rare = [make_advert(f"rare {n}", 9_000.0, EARLY_DELIVERY) for n in range(300)]

    scored_df = car_pricing.car_price_estimates(
        spark,
        record(
            car_ads=2 * common + rare + [make_advert("rare 7", None, LATE_DELIVERY)]
        ),
    )

    assert scored_df.first().estimated_price > 2_000


def test_single_run_reports_row_and_group_counts(spark, data_dir, record):
    (batch,) = collect_rows(stock_means.ticker_run_once_progress(spark, data_dir))

    ((num_rows, num_groups),) = fetch_sql_rows(
        data_dir, "SELECT count(*), count(DISTINCT [ticker]) FROM stock_prices"
    )
    query_id, run_id, duration = batch[4:]
    assert batch[:4] == ("aggregations", 0, num_rows, num_groups)
    assert query_id and run_id and query_id != run_id and duration >= 0
    assert stock_means.ticker_run_once_progress(spark, record()).isEmpty()


def test_progress_log_records_every_batch(spark, data_dir):
    batches = collect_rows(stock_means.ticker_batch_progress_log(spark, data_dir))

    expected_sql = """
        SELECT row_number() OVER (ORDER BY drop_no) - 1, count(*), count(DISTINCT [ticker]),
            (SELECT count(DISTINCT [ticker]) FROM stock_prices WHERE drop_no <= bars.drop_no)
        FROM stock_prices AS bars GROUP BY drop_no
    """
    assert_rows_equal(
        [batch[:4] for batch in batches], fetch_sql_rows(data_dir, expected_sql)
    )
    assert all(duration >= 0 and rate >= 0 for *_, duration, rate in batches)


def test_ingestion_time_is_constant_per_drop_and_monotonic(spark, data_dir):
    start = utc_now()
    invoices = collect_rows(invoice_intake.invoice_ingest_time(spark, data_dir))

    expected = fetch_sql_rows(
        data_dir, "SELECT invoice_id, drop_no FROM supermarket_invoices"
    )
    assert_rows_equal([invoice[:2] for invoice in invoices], expected)
    timestamps = [
        timestamp for _, timestamp in sorted({invoice[1:] for invoice in invoices})
    ]
    assert len(timestamps) == len({drop_no for _, drop_no in expected})
    assert (
        timestamps == sorted(timestamps)
        and start <= timestamps[0]
        and timestamps[-1] <= utc_now()
    )


def test_processing_time_assigns_batch_to_two_sliding_windows(spark, record):
    def make_invoice(city, rating):
        return None, "K1", city, *[None] * 13, rating, *EARLY_DELIVERY

    start = utc_now()
    invoices = [
        make_invoice("A", 9.0),
        make_invoice("A", 6.0),
        make_invoice(None, 2.0),
        make_invoice("B", None),
    ]
    windows = collect_rows(
        invoice_ratings.branch_rating_processing_time_windows(
            spark, record(supermarket_invoices=invoices)
        )
    )

    expected_ascending = (
        2 * [("B", "K1", None)] + 2 * [(None, "K1", 2.0)] + 2 * [("A", "K1", 7.5)]
    )
    assert [window[2:] for window in windows] == expected_ascending
    first, second = sorted({window[:2] for window in windows})
    assert second[0] - first[0] == first[1] - second[0] == timedelta(seconds=30)
    assert start < first[1] and second[0] <= utc_now()


def test_longer_trigger_interval_increases_latency(spark, sample_dir):
    batches_by_trigger = defaultdict(list)
    for batch in operations.trigger_cadence_report(
        spark, sample_dir, intervals=[0, 12]
    ).collect():
        batches_by_trigger[batch.trigger].append(batch)

    ((num_rows,),) = fetch_sql_rows(sample_dir, "SELECT count(*) FROM car_ads")
    fast = batches_by_trigger["immediate"]
    slow = batches_by_trigger["every-12-seconds"]
    fast_wait, slow_wait = (
        sum(batch.mean_wait_ms * batch.input_rows for batch in batches[1:])
        for batches in (fast, slow)
    )
    assert all(
        sum(batch.input_rows for batch in batches) == num_rows
        for batches in batches_by_trigger.values()
    )
    assert 2 <= len(slow) <= len(fast) and slow_wait > fast_wait
    assert all(batch.overrun_ms == 0 for batch in fast)
    assert all(batch.overrun_ms == max(0, batch.duration_ms - 12_000) for batch in slow)
