"""Tests for triggers, output modes, previews, monitoring and query supervision."""

import gzip
import json
from dataclasses import replace
from types import SimpleNamespace

import pytest

from dropwise import DropFolder, storage
from dropwise.jobs import car_listings, car_statistics, stock_means
from dropwise.jobs.operations import report_deliveries
from dropwise.session import settings
from dropwise.sources.feeds import CAR_ADS, FEEDS, STOCK_PRICES
from dropwise.streaming.monitoring import (
    ProgressLog,
    build_progress_table,
    read_progress,
)
from dropwise.streaming.run import (
    ONCE,
    StreamsFailedError,
    await_termination,
    drain_and_stop,
    running,
)
from dropwise.streaming.tables import EpochTable
from tests.comparison import assert_rows_equal, collect_rows


def write_car_drops(bench, *makes_per_file):
    for makes in makes_per_file:
        bench.drop(CAR_ADS, [{"car": make, "mileage": 1.0} for make in makes])


def write_ticker_drop(bench, tickers):
    bench.drop(
        STOCK_PRICES, [{"ticker": ticker, "close_price": 1.0} for ticker in tickers]
    )


def parse_console_rows(text):
    return [line.replace(" ", "") for line in text.splitlines() if line.startswith("|")]


def test_once_trigger_processes_backlog_in_one_batch_despite_file_limit(spark, bench):
    write_car_drops(bench, "a", "b", "c")
    bench.run = bench.with_trigger(ONCE)

    query = bench.finish(car_listings.list_adverts, CAR_ADS)

    assert collect_rows(
        build_progress_table(spark, query).select("batch_id", "input_rows")
    ) == [(0, 3)]


def test_default_trigger_keeps_running_and_picks_up_new_files(spark, bench):
    run = bench.with_trigger(None)
    with running(
        car_statistics.count_makes(spark, bench.folder(CAR_ADS), bench.output, run)
    ) as query:
        for makes, expected in [
            ("ab", [("a", 1), ("b", 1)]),
            ("a", [("a", 2), ("b", 1)]),
        ]:
            write_car_drops(bench, makes)
            query.processAllAvailable()
            assert_rows_equal(bench.rows(), expected)
        assert query.isActive


def test_processing_time_batches_start_in_separate_intervals(spark, bench):
    write_car_drops(bench, "a", "b", "c")
    run = bench.with_trigger("1500 milliseconds")

    query = drain_and_stop(
        car_statistics.average_make_mileage(spark, bench.folder(CAR_ADS), None, run)
    )

    intervals = collect_rows(
        build_progress_table(spark, query).selectExpr(
            "unix_millis(started_at) div 1500"
        )
    )
    assert len(set(intervals)) == 3


def test_mileage_job_defaults_to_one_minute_trigger(spark, bench):
    run = bench.with_trigger(None)

    with running(
        car_statistics.average_make_mileage(spark, bench.folder(CAR_ADS), None, run)
    ) as query:
        assert query._jsq.streamingQuery().trigger().intervalMs() == 60_000


def test_progress_table_rejects_truncated_progress_history(spark, bench):
    write_car_drops(bench, "a", "b", "c")

    with settings(spark, {"spark.sql.streaming.numRecentProgressUpdates": 3}):
        query = bench.finish(car_listings.list_adverts, CAR_ADS)
        with pytest.raises(ValueError, match="ProgressLog"):
            build_progress_table(spark, query)


def test_update_mode_emits_only_changed_rows(spark, bench):
    write_car_drops(bench, "aab", "a")
    bench.finish(car_statistics.log_make_counts, CAR_ADS)
    write_car_drops(bench, "b")

    bench.finish(car_statistics.log_make_counts, CAR_ADS)

    history_df = EpochTable(spark, bench.output).read_history().drop("drop_no")
    assert_rows_equal(history_df, [(0, "a", 2), (0, "b", 1), (1, "a", 3), (2, "b", 2)])


@pytest.mark.parametrize("stored", [True, False])
def test_preview_shows_first_rows_of_sorted_result(spark, bench, capsys, stored):
    bench.drop(CAR_ADS, [{"model_year": year} for year in range(2000, 2025)])
    bench.drop(CAR_ADS, [{"model_year": 2024}])
    output = bench.output if stored else None

    await_termination(
        car_statistics.count_model_years(
            spark, bench.folder(CAR_ADS), output, bench.run, max_files=1
        )
    )

    last_batch = capsys.readouterr().out.split("Batch: 1")[1]
    assert parse_console_rows(last_batch)[1:] == [
        "|2024|2|",
        *(f"|{year}|1|" for year in range(2023, 2014, -1)),
    ]
    assert not stored or len(bench.rows()) == 25


def test_restart_preserves_query_id_and_reads_only_new_files(spark, bench, capsys):
    progress_dir = str(bench.root / "progress")
    for tickers in ("aab", "c", ""):
        if tickers:
            write_ticker_drop(bench, tickers)
        with ProgressLog(spark, progress_dir):
            bench.finish(stock_means.resume_average_closes, STOCK_PRICES)

    start_events = [
        json.loads(line)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("{")
    ]
    assert [event["name"] for event in start_events] == 3 * ["aggregations"]
    assert (
        len({event["query_id"] for event in start_events}) == 1
        and len({event["run_id"] for event in start_events}) == 3
    )
    progress_df = read_progress(spark, progress_dir).select(
        "batch_id", "input_rows", "updated_groups", "state_rows"
    )
    assert_rows_equal(progress_df, [(0, 3, 2, 2), (1, 1, 1, 3)])


def test_single_run_reports_status_and_rerun_reads_nothing(spark, bench, capsys):
    write_ticker_drop(bench, "ab")

    first_df, second_df = (
        stock_means.average_closes_once(
            spark, bench.folder(STOCK_PRICES), None, bench.run
        )
        for _ in "12"
    )

    assert (first_df.count(), second_df.count()) == (1, 0)
    stdout = capsys.readouterr().out
    assert all(
        f'"{key}"' in stdout for key in ("status", "recent_progress", "last_progress")
    )


def test_query_config_does_not_leak_into_session(spark, bench):
    write_ticker_drop(bench, "a")
    bench.run = replace(bench.run, partitions=3).with_large_state()
    original_conf = spark.conf.getAll

    query = bench.finish(stock_means.average_closes, STOCK_PRICES)

    (state,) = query.lastProgress.stateOperators
    assert state.numShufflePartitions == 3 and any(
        name.startswith("rocksdb") for name in state.customMetrics
    )
    assert spark.conf.getAll == original_conf


def test_failed_feeds_are_reported_and_all_resume_after_fix(spark, bench):
    for feed in FEEDS:
        bench.drop_text(feed, "drop=1/a.csv", "header\nx")
    # Simulate a corrupt file: plain text with a .gz extension.
    corrupt_file = bench.drop_text(CAR_ADS, "drop=2/b.csv.gz", "header\nx")
    sources = {feed.name: bench.folder(feed) for feed in FEEDS}
    missing_sources = {"stock_prices": DropFolder(str(bench.root / "missing"))}

    with pytest.raises(StreamsFailedError, match="car_ads, stock_prices$"):
        report_deliveries(spark, sources | missing_sources, bench.output, bench.run)
    assert [row[:3] for row in bench.rows("article_sales")] == [("article_sales", 1, 1)]

    corrupt_file.write_bytes(gzip.compress(b"header\nx\ny"))
    report_df = report_deliveries(spark, sources, bench.output, bench.run).select(
        "feed", "drop_no", "row_count"
    )
    assert_rows_equal(
        report_df, [("car_ads", 2, 2), *((feed.name, 1, 1) for feed in FEEDS)]
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_fake_session(master, conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert (
        storage.get_shared_folder(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(make_fake_session("yarn", {}))
