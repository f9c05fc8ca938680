"""Recovery tests: results must be unaffected by restarts or a crash between a batch's writes and its commit."""

from dataclasses import replace
from functools import partial

import pytest

from dropwise import read_output
from dropwise.jobs import (
    car_statistics,
    country_lookups,
    country_matching,
    invoice_intake,
    invoice_ratings,
    sales_archive,
    sales_insights,
    sales_routing,
    stock_lateness,
    stock_means,
    stock_quotes,
)
from dropwise.plans.car_statistics import YEAR_MAKE_PRICES_SQL
from dropwise.plans.country_lookups import STATUS_SUMMARY_SQL
from dropwise.plans.country_matching import (
    INTERVAL_JOIN_SQL,
    THREE_WAY_JOIN_SQL,
    STREAM_JOIN_SQL,
)
from dropwise.plans.invoice_intake import DISTINCT_INVOICES_SQL, INVALID_INVOICES_SQL
from dropwise.plans.invoice_ratings import SCORECARD_SQL
from dropwise.plans.replay import Replay
from dropwise.plans.sales_insights import SALES_SESSIONS_SQL, TOP_ARTICLES_SQL
from dropwise.plans.sales_routing import (
    COUNT_HISTORY_SQL,
    LISTED_COUNTRY_SALES_SQL,
    RECONCILED_COUNTS_SQL,
)
from dropwise.plans.stock_lateness import (
    FINALIZED_WEEKS_SQL,
    LATENESS_AUDIT_SQL,
    ON_TIME_HIGHS_SQL,
)
from dropwise.plans.stock_means import MEAN_CLOSES_WITH_COUNTS_SQL
from dropwise.plans.stock_quotes import (
    CURRENT_BARS_SQL,
    LATEST_QUOTES_SQL,
    RECORD_HIGHS_SQL,
    WEEKLY_BARS_SQL,
)
from dropwise.sources.feeds import (
    ARTICLE_SALES,
    CAR_ADS,
    GDP_POPULATION,
    INVOICES,
    LIFE_EXPECTANCY,
    STOCK_PRICES,
)
from dropwise.streaming.clock import END_OF_INPUT, advance_clock
from dropwise.streaming.run import await_termination
from dropwise.streaming.tables import EpochTable
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    run_sql,
    fetch_sql_rows,
)

ARCHIVE_SQL = """
    SELECT sale_date AS Date, article_id AS Article_ID, country_code AS Country_Code, sold_units AS Sold_Units
    FROM article_sales
"""

BATCH_INDEPENDENT_CASES = [
    (sales_archive.archive_sales, ARTICLE_SALES, "", ARCHIVE_SQL),
    (sales_routing.fan_out_sales, ARTICLE_SALES, "", LISTED_COUNTRY_SALES_SQL),
    (sales_insights.find_selling_spells, ARTICLE_SALES, "", SALES_SESSIONS_SQL),
    (sales_insights.rank_articles, ARTICLE_SALES, "", TOP_ARTICLES_SQL),
    (car_statistics.average_year_make_prices, CAR_ADS, "", YEAR_MAKE_PRICES_SQL),
    (stock_means.resume_average_closes, STOCK_PRICES, "", MEAN_CLOSES_WITH_COUNTS_SQL),
    (stock_quotes.upsert_quotes, STOCK_PRICES, "quotes", CURRENT_BARS_SQL),
    (stock_quotes.store_latest_quotes, STOCK_PRICES, "", LATEST_QUOTES_SQL),
    (stock_quotes.roll_up_weeks, STOCK_PRICES, "weekly", WEEKLY_BARS_SQL),
    (invoice_ratings.score_branches, INVOICES, "", SCORECARD_SQL),
    (invoice_intake.drop_resent_invoices, INVOICES, "", DISTINCT_INVOICES_SQL),
    (invoice_intake.validate_invoices, INVOICES, "quarantine", INVALID_INVOICES_SQL),
]

ONE_DROP_PER_BATCH_CASES = [
    (stock_lateness.update_window_highs, "", ON_TIME_HIGHS_SQL),
    (stock_lateness.publish_weekly_closes, "", FINALIZED_WEEKS_SQL),
    (stock_lateness.audit_late_bars, "audit", LATENESS_AUDIT_SQL),
    (stock_quotes.alert_record_highs, "alerts", RECORD_HIGHS_SQL),
]

# The flag is True if the GDP side is also a stream, and False if it is a static table loaded up front.
JOIN_CASES = [
    (country_lookups.summarize_by_status, False, STATUS_SUMMARY_SQL),
    (country_matching.match_years_with_status, False, THREE_WAY_JOIN_SQL),
    (country_matching.match_streams, True, STREAM_JOIN_SQL),
]


def make_params(cases):
    return [pytest.param(*case, id=case[0].__name__) for case in cases]


@pytest.fixture
def replay(spark, data_dir):
    with Replay(spark, data_dir) as active_replay:
        yield active_replay


def assert_output_matches_sql(bench, output_subdir, data_dir, statement):
    columns, expected = run_sql(data_dir, statement)
    assert_rows_equal(
        read_output(bench.spark, f"{bench.output}/{output_subdir}").select(
            *dict(columns)
        ),
        expected,
    )


def run_with_crash(bench, job, staged_feeds, stops):
    """Run a job up to each drop number in `stops`, deleting the second run's last commit to simulate a crash."""
    for index, drop_no in enumerate(stops):
        await_termination(
            job(
                bench.spark,
                *(drops.land(drop_no) for drops in staged_feeds),
                bench.output,
                bench.run,
            )
        )
        if index == 1:
            bench.lose_last_commit()


@pytest.mark.parametrize(
    "job, feed, result, statement", make_params(BATCH_INDEPENDENT_CASES)
)
def test_result_is_unaffected_by_restarts_and_replays(
    bench, replay, data_dir, job, feed, result, statement
):
    run_with_crash(bench, job, [replay.hold(feed, stamped=True)], stops=[1, 3, 9])

    assert_output_matches_sql(bench, result, data_dir, statement)


@pytest.mark.parametrize(
    "job, result, statement", make_params(ONE_DROP_PER_BATCH_CASES)
)
def test_watermarks_and_record_highs_survive_restarts(
    bench, replay, data_dir, job, result, statement
):
    drops = replay.hold(STOCK_PRICES, stamped=True)

    run_with_crash(bench, job, [drops], drops.numbers)

    assert_output_matches_sql(bench, result, data_dir, statement)


@pytest.mark.parametrize("job, gdp_is_stream, statement", make_params(JOIN_CASES))
def test_joins_match_across_restarts(
    bench, replay, data_dir, job, gdp_is_stream, statement
):
    life_drops = replay.hold(LIFE_EXPECTANCY)
    gdp_drops = replay.hold(GDP_POPULATION)
    if not gdp_is_stream:
        gdp_drops.land()

    run_with_crash(bench, job, [life_drops, gdp_drops], stops=[1, 3, 9])

    assert_output_matches_sql(bench, "", data_dir, statement)


def test_interval_join_matches_across_restarts_and_evicts_state(
    spark, bench, sample_dir
):
    clock_dir = str(bench.root / "clock")
    job = partial(country_matching.match_streams_within, clock=clock_dir)
    with Replay(spark, sample_dir) as replay:
        life_drops, gdp_drops = (
            replay.hold(feed, stamped=True)
            for feed in (LIFE_EXPECTANCY, GDP_POPULATION)
        )
        run_with_crash(bench, job, [life_drops, gdp_drops], stops=[1, 3, 9])
        advance_clock(spark, clock_dir, END_OF_INPUT)

        query = await_termination(
            job(spark, life_drops.folder, gdp_drops.folder, bench.output, bench.run)
        )

    num_input_rows = len(
        fetch_sql_rows(
            sample_dir,
            "SELECT 1 FROM gdp_population UNION ALL SELECT 1 FROM life_expectancy",
        )
    )
    state_row_counts = [
        progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
    ]
    assert_output_matches_sql(bench, "", sample_dir, INTERVAL_JOIN_SQL)
    assert (
        0 < state_row_counts[0] / 4 < num_input_rows / 2 and state_row_counts[-1] == 0
    )


def test_three_sinks_are_consistent_after_replay(bench, replay, data_dir):
    run_with_crash(
        bench,
        sales_routing.distribute_sales,
        [replay.hold(ARTICLE_SALES)],
        stops=[1, 3, 9],
    )

    assert_matches_sql(
        sales_routing.reconcile_sales(bench.spark, bench.output),
        data_dir,
        RECONCILED_COUNTS_SQL,
    )


def test_epochs_continue_after_restart_with_one_file_each(bench, replay, data_dir):
    drops = replay.hold(ARTICLE_SALES)

    run_with_crash(bench, sales_routing.log_country_counts, [drops], drops.numbers)

    assert_matches_sql(
        EpochTable(bench.spark, bench.output).read_history(),
        data_dir,
        COUNT_HISTORY_SQL,
    )
    assert [path.parent.name for path in bench.files("*/*")] == [
        f"epoch={n}" for n in range(len(drops.numbers))
    ]


@pytest.mark.parametrize(
    "job", [sales_archive.archive_sales, sales_routing.log_country_counts]
)
def test_new_checkpoint_is_rejected_for_existing_output(bench, job):
    bench.drop(ARTICLE_SALES, [("20240101", "1", "FR", 1)])
    bench.finish(job, ARTICLE_SALES)
    bench.run = replace(bench.run, checkpoint=str(bench.root / "another"))

    with pytest.raises(ValueError, match="another checkpoint"):
        bench.finish(job, ARTICLE_SALES)
