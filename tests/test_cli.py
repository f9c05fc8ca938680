import inspect
import pkgutil
from importlib import import_module
from pathlib import Path

import pytest

from dropwise import Run, jobs
from dropwise.cli import COMMANDS, build_parser, find_plans, parse_command, run_command
from dropwise.sources.feeds import ARTICLE_SALES, CAR_ADS, FEEDS, INVOICES, STOCK_PRICES
from tests.comparison import assert_rows_equal


@pytest.fixture
def command(spark):
    return lambda *args: run_command(spark, parse_command([str(arg) for arg in args]))


@pytest.fixture
def stream_command(command, bench):
    run_args = [
        "--checkpoint",
        bench.run.checkpoint,
        "--trigger",
        "available_now",
        "--partitions",
        2,
    ]
    return lambda *args: command(*args, "--output", bench.output, *run_args)


def test_every_streaming_job_is_registered_as_command():
    for module in pkgutil.iter_modules(jobs.__path__, "dropwise.jobs."):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            is_job = (
                function.__module__ == module.name
                and function.__annotations__.get("run") is Run
            )
            assert not is_job or name.startswith("_") or function in COMMANDS
    assert "archive-sales" in build_parser().format_help()


def test_readme_lists_every_command_and_plan():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text()

    names = [*(job.__name__.replace("_", "-") for job in COMMANDS), *find_plans()]
    assert [name for name in names if f"`{name}`" not in readme] == []


def test_output_requires_checkpoint(capsys):
    with pytest.raises(SystemExit):
        parse_command(["archive-sales", "--source", "in", "--output", "out"])

    assert "needs a --checkpoint" in capsys.readouterr().err


def test_preview_runs_without_output_or_checkpoint(command, bench, capsys):
    bench.drop(ARTICLE_SALES, [("20240104", "007", "FR", 2)])

    command(
        "preview-sales",
        "--source",
        bench.folder(ARTICLE_SALES).path,
        "--trigger",
        "once",
    )

    assert "|20240104|007|FR|2|" in capsys.readouterr().out.replace(" ", "")


def test_run_sql_executes_statement_and_logs_progress(
    command, stream_command, bench, capsys
):
    bench.drop(
        STOCK_PRICES,
        [{"ticker": "T", "close_price": 2.0}, {"ticker": "T", "close_price": 4.0}],
    )
    source = bench.folder(STOCK_PRICES).path
    progress_dir = bench.root / "progress"
    statement = "SELECT ticker, avg(close_price), max(close_price) * 1.5 FROM feed GROUP BY ticker"

    query_args = (
        "--schema",
        "stock_prices",
        "--mode",
        "complete",
        "--statement",
        statement,
    )
    stream_command(
        "run-sql",
        "--source",
        source,
        *query_args,
        "--name",
        "mine",
        "--progress",
        progress_dir,
    )
    command("read-progress", "--folder", progress_dir)

    assert bench.rows() == [("T", 3.0, 6.0)]
    assert "|mine" in capsys.readouterr().out


def test_run_sql_supports_original_header_names(stream_command, bench):
    bench.drop(INVOICES, [{"invoice_id": "1", "tax": 0.5, "rating": 8.0}])
    source = bench.folder(INVOICES).path
    statement = "SELECT `Invoice ID`, `Tax 5%`, label_rating(Rating) FROM feed"

    stream_command(
        "run-sql",
        "--source",
        source,
        "--schema",
        INVOICES.name,
        "--statement",
        statement,
        "--own-headings",
    )

    assert bench.rows() == [("1", 0.5, "Good")]


def test_custom_function_is_loaded_from_import_path(stream_command, bench):
    bench.drop(INVOICES, [{"rating": 7.5}])

    labeller_args = "--labeller", "builtins:str", "--takes", "value"
    stream_command(
        "label-invoices", "--source", bench.folder(INVOICES).path, *labeller_args
    )

    assert bench.rows() == [(None, None, None, 7.5, "7.5")]


def test_discovers_all_feeds_under_root_directory(stream_command, bench):
    for feed in FEEDS:
        bench.drop(feed, [{}])

    stream_command(
        "report-deliveries",
        "--sources",
        bench.root / "input",
        "--save",
        f"{bench.output}/report",
    )

    assert_rows_equal(
        [row[:4] for row in bench.rows("report")],
        [(feed.name, None, 1, 1) for feed in FEEDS],
    )


def test_batch_job_reads_drop_folder(command, bench):
    bench.drop(
        CAR_ADS,
        [
            {"car": "A", "model": "M", "model_year": 2010, "price": price}
            for price in (1.0, 3.0, 0.0)
        ],
    )

    command(
        "store-market-prices",
        "--adverts",
        bench.folder(CAR_ADS).path,
        "--output",
        bench.output,
    )

    assert bench.rows() == [("A", "M", 2010, 2.0, 2)]


def test_replay_runs_plan_by_name(command, bench, sample_dir):
    command(
        "replay",
        "--plan",
        "csv_header_check",
        "--data-dir",
        sample_dir,
        "--save",
        bench.output,
    )

    assert "ok" in {row[4] for row in bench.rows()}
    with pytest.raises(SystemExit, match="csv_header_check"):
        command("replay", "--plan", "unknown", "--data-dir", sample_dir)
