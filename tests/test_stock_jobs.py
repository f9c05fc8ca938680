from datetime import datetime

from dropwise.jobs import stock_lateness, stock_means, stock_quotes
from dropwise.plans.replay import Replay
from dropwise.plans.stock_lateness import FINALIZED_WEEKS_SQL
from dropwise.sources.drop_folder import read_table
from dropwise.sources.feeds import STOCK_PRICES
from dropwise.sources.recorded import read_recorded_rows
from dropwise.streaming.monitoring import build_progress_table
from tests.comparison import assert_matches_sql, assert_rows_equal, collect_rows

JANUARY = datetime(2020, 1, 2)
MARCH = datetime(2020, 3, 5)
NEXT_DAY = datetime(2020, 3, 6)


def make_bar(quoted_at, price, ticker="T", drop_no=1):
    prices = dict.fromkeys(
        ["open_price", "high_price", "low_price", "close_price", "volume"], price
    )
    delivery_metadata = {"drop_no": drop_no, "arrived_at": datetime(2021, 1, drop_no)}
    return {"ticker": ticker, "quoted_at": quoted_at} | prices | delivery_metadata


def run_with_late_arriving_bar(bench, job, **options):
    """Run a job after each of three file drops. The last contains a January bar that arrives after March data."""
    for drop_no, bars in enumerate(
        [[(JANUARY, 1.0)], [(MARCH, 2.0)], [(NEXT_DAY, 4.0), (JANUARY, 9.0)]], start=1
    ):
        bench.drop(
            STOCK_PRICES,
            [make_bar(ts, price, drop_no=drop_no) for ts, price in bars],
            stamped=True,
        )
        query = bench.finish(job, STOCK_PRICES, **options)
    return query


def test_each_bar_falls_in_two_or_three_sliding_windows(bench):
    bench.drop(
        STOCK_PRICES,
        [make_bar(datetime(2020, 1, day), 1.0, ticker=day) for day in (2, 3, 4)],
    )

    bench.finish(stock_means.average_window_closes, STOCK_PRICES, slide="3 days")

    assert sorted(row[2] for row in bench.rows()) == ["2", "2", "3", "3", "3", "4", "4"]


def test_complete_mode_includes_late_bars_after_watermark_advances(spark, bench):
    query = run_with_late_arriving_bar(
        bench, stock_means.average_window_highs, slide="7 days"
    )

    assert_rows_equal(
        [(row[0], row[3]) for row in bench.rows()], [(JANUARY, 5.0), (MARCH, 3.0)]
    )
    assert collect_rows(build_progress_table(spark, query).select("watermark_at")) == [
        (datetime(2020, 3, 4, 23, 50),)
    ]


def test_finalized_window_drops_late_bars_and_is_evicted_from_state(spark, bench):
    query = run_with_late_arriving_bar(
        bench, stock_lateness.update_window_highs, slide="7 days"
    )

    assert_rows_equal(
        [(row[0], row[4]) for row in bench.rows()], [(JANUARY, 1.0), (MARCH, 3.0)]
    )
    assert collect_rows(
        build_progress_table(spark, query).select(
            "state_rows", "released_groups", "late_groups"
        )
    ) == [(1, 1, 1)]


def test_restatement_is_idempotent_and_preserves_unaffected_weeks(spark, bench):
    bench.drop(
        STOCK_PRICES,
        [make_bar(datetime(2020, 2, 6), 7.0), make_bar(JANUARY, 7.0, ticker="U")],
        stamped=True,
    )
    query = run_with_late_arriving_bar(bench, stock_lateness.publish_weekly_closes)
    assert_rows_equal(
        [row[2:] for row in bench.rows()], [("T", 1, 1.0), ("T", 1, 7.0), ("U", 1, 7.0)]
    )
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1
    bench.drop(
        STOCK_PRICES, [make_bar(JANUARY, 3.0, ticker=None, drop_no=4)], stamped=True
    )
    bars_df = read_table(spark, bench.folder(STOCK_PRICES), STOCK_PRICES, delivery=True)

    for _ in range(2):
        changes_df = stock_lateness.restate_weekly_closes(bars_df, bench.output)

        assert_rows_equal(
            changes_df, [(JANUARY, "T", 1, 1.0, 5.0), (JANUARY, None, 1, None, 3.0)]
        )
        assert_rows_equal(
            [row[2:] for row in bench.rows()],
            [("T", 2, 5.0), (None, 1, 3.0), ("T", 1, 7.0), ("U", 1, 7.0)],
        )


def test_bars_without_drop_number_are_treated_as_earliest_arrivals(spark, bench):
    bench.drop(STOCK_PRICES, [make_bar(JANUARY, 1.0), make_bar(MARCH, 2.0)])
    bench.drop_text(STOCK_PRICES, "drop=1/late.csv", "header\n2020-01-02,9,9,9,9,9,9,T")
    bars_df = read_table(spark, bench.folder(STOCK_PRICES), STOCK_PRICES, delivery=True)

    assert_rows_equal(
        stock_lateness.restate_weekly_closes(bars_df, bench.output),
        [(JANUARY, "T", 1, 1.0, 5.0)],
    )


def test_backfill_matches_streaming_output(spark, data_dir):
    with Replay(spark, data_dir) as replay:
        stock_lateness.WeeklyCloses(
            read_recorded_rows(spark, data_dir, STOCK_PRICES)
        ).backfill(replay.output)

        assert_matches_sql(replay.read(), data_dir, FINALIZED_WEEKS_SQL)


def test_only_bars_strictly_before_watermark_are_routed_to_late_output(bench):
    at_watermark = datetime(2020, 3, 4, 23, 50)
    before_watermark = datetime(2020, 3, 4, 23, 49, 58, 500_000)
    for drop_no, event_times in enumerate(
        [[None], [MARCH], [], [at_watermark, before_watermark, None]], start=1
    ):
        bench.drop(
            STOCK_PRICES,
            [make_bar(ts, 1.0, drop_no=drop_no) for ts in event_times],
            stamped=True,
        )
        bench.finish(stock_lateness.audit_late_bars, STOCK_PRICES)

    assert [row[0] for row in bench.rows("late")] == [before_watermark]
    assert (4, at_watermark, 3, 1, 1, 1, MARCH) in bench.rows("audit")


def test_bars_with_null_keys_are_quarantined_with_all_columns(bench):
    bench.drop(
        STOCK_PRICES,
        [make_bar(MARCH, 1.0), make_bar(None, 2.0), make_bar(MARCH, 3.0, ticker=None)],
        stamped=True,
    )

    bench.finish(stock_quotes.upsert_quotes, STOCK_PRICES)

    assert [row[:3] for row in bench.rows("quotes")] == [("T", MARCH, 1.0)]
    null_key_rows = [
        (None, 2.0, 2.0, 2.0, 2.0, None, 2.0, "T"),
        (MARCH, 3.0, 3.0, 3.0, 3.0, None, 3.0, None),
    ]
    assert_rows_equal([row[:8] for row in bench.rows("quarantine")], null_key_rows)


def test_correction_lowers_weekly_high_regardless_of_batch_order(bench):
    for bars in [
        [make_bar(MARCH, 99.0), make_bar(NEXT_DAY, 4.0)],
        [make_bar(MARCH, 2.0, drop_no=3)],
        [make_bar(MARCH, 50.0, drop_no=2)],
    ]:
        bench.drop(STOCK_PRICES, bars, stamped=True)
        bench.finish(stock_quotes.roll_up_weeks, STOCK_PRICES)

    assert bench.rows("weekly") == [(MARCH, "T", 2.0, 4.0, 2.0, 4.0, 6.0, 2)]
