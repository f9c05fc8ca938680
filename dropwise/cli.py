"""Command-line interface. Each job is exposed as a subcommand, with options derived from its signature."""

import argparse
import inspect
import pkgutil
import signal
import threading
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from datetime import date, datetime
from importlib import import_module
from types import NoneType, UnionType
from typing import Union, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dropwise import plans, storage
from dropwise.jobs import (
    car_listings,
    car_pricing,
    car_statistics,
    country_lookups,
    country_matching,
    file_checks,
    inbox,
    invoice_intake,
    invoice_ratings,
    operations,
    own_logic,
    raw_files,
    sales_archive,
    sales_insights,
    sales_recall,
    sales_routing,
    stock_lateness,
    stock_means,
    stock_quotes,
)
from dropwise.session import build_session
from dropwise.sources import feeds
from dropwise.sources.drop_folder import MAX_CELLS, DropFolder, read_files, read_table
from dropwise.streaming.clock import advance_clock
from dropwise.streaming.monitoring import ProgressLog, read_progress, read_state
from dropwise.streaming.run import Run, await_termination
from dropwise.streaming.tables import SnapshotTable, list_leftovers, read_output


def find_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the functions in `dropwise.plans` that require exactly `spark` and `data_dir`, keyed by name."""
    plans_by_name = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            parameters = inspect.signature(function).parameters.values()
            required = [
                parameter.name
                for parameter in parameters
                if parameter.default is parameter.empty
            ]
            if function.__module__ == module.name and required == ["spark", "data_dir"]:
                plans_by_name[name] = function
    return plans_by_name


def replay(spark: SparkSession, plan: str, data_dir: str) -> DataFrame:
    """Run a plan over the recorded deliveries in a data directory."""
    plans_by_name = find_plans()
    if plan not in plans_by_name:
        raise SystemExit(
            f"There is no plan {plan}. The plans are: {', '.join(sorted(plans_by_name))}"
        )
    return plans_by_name[plan](spark, data_dir)


COMMANDS = (
    sales_archive.preview_sales,
    sales_archive.archive_sales,
    sales_archive.export_sales,
    sales_archive.total_weekly_units,
    sales_archive.catch_up_sales,
    sales_archive.compact_archive,
    sales_recall.load_recallable_sales,
    sales_recall.recall_files,
    sales_routing.store_country_counts,
    sales_routing.log_country_counts,
    sales_routing.fan_out_sales,
    sales_routing.route_sales,
    sales_routing.distribute_sales,
    sales_routing.reconcile_sales,
    sales_insights.find_selling_spells,
    sales_insights.rank_articles,
    sales_insights.count_weekly_articles,
    sales_insights.find_frequent_articles,
    sales_insights.forecast_demand,
    car_listings.list_adverts,
    car_listings.list_recent_adverts,
    car_listings.list_price_tiers,
    car_listings.filter_adverts,
    car_statistics.log_make_counts,
    car_statistics.count_makes,
    car_statistics.count_model_years,
    car_statistics.average_year_make_prices,
    car_statistics.average_body_prices,
    car_statistics.average_body_prices_once,
    car_statistics.average_make_mileage,
    car_statistics.estimate_price_quartiles,
    car_pricing.store_market_prices,
    car_pricing.compare_with_market,
    car_pricing.clip_make_prices,
    car_pricing.train_price_model,
    car_pricing.estimate_prices,
    stock_means.average_closes,
    stock_means.resume_average_closes,
    stock_means.average_closes_once,
    stock_means.average_window_closes,
    stock_means.average_window_highs,
    stock_means.smooth_daily_closes,
    stock_lateness.update_window_highs,
    stock_lateness.publish_weekly_closes,
    stock_lateness.audit_late_bars,
    stock_lateness.restate_weekly_closes,
    stock_lateness.compare_lateness,
    stock_quotes.upsert_quotes,
    stock_quotes.store_latest_quotes,
    stock_quotes.alert_record_highs,
    stock_quotes.roll_up_weeks,
    invoice_ratings.label_invoices,
    invoice_ratings.average_daily_prices,
    invoice_ratings.average_recent_ratings,
    invoice_ratings.score_branches,
    invoice_intake.stamp_invoices,
    invoice_intake.drop_resent_invoices,
    invoice_intake.validate_invoices,
    country_lookups.pair_with_all_gdp_years,
    country_lookups.add_gdp,
    country_lookups.join_gdp_on,
    country_lookups.add_gdp_from_checked_files,
    country_lookups.add_gdp_known_at_the_time,
    country_lookups.explain_missing_gdp,
    country_lookups.summarize_by_status,
    country_lookups.fit_life_on_gdp,
    country_matching.match_streams,
    country_matching.match_years_with_status,
    country_matching.match_streams_within,
    raw_files.preview_gdp_table,
    raw_files.preview_life_reports,
    raw_files.ingest_bars,
    raw_files.ingest_invoices,
    raw_files.ingest_adverts,
    inbox.load_inbox,
    file_checks.check_headers,
    file_checks.find_redeliveries,
    file_checks.count_line_faults,
    own_logic.run_sql,
    own_logic.hand_over_sales,
    operations.report_deliveries,
    operations.compare_triggers,
    advance_clock,
    list_leftovers,
    read_output,
    read_progress,
    read_state,
    replay,
)

# DataFrame arguments are loaded from a drop folder. The parameter name determines which feed to read.
_FEEDS_BY_PARAMETER = {
    "sales": feeds.ARTICLE_SALES,
    "adverts": feeds.CAR_ADS,
    "bars": feeds.STOCK_PRICES,
    "reports": feeds.LIFE_EXPECTANCY,
    "gdp": feeds.GDP_POPULATION,
}

_FEED_FOLDERS = Mapping[str, DropFolder]
_FOLDER_TYPES = (DropFolder, DataFrame, _FEED_FOLDERS)

_CONVERTERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="dropwise", description="Spark jobs for CSV feeds in drop folders."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in COMMANDS:
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job, progress=None, save=None)
        _add_options(subparser, inspect.signature(job))
    return parser


def _add_options(parser: argparse.ArgumentParser, signature: inspect.Signature) -> None:
    for parameter in signature.parameters.values():
        if parameter.annotation is Run:
            parser.add_argument(
                "--checkpoint",
                help="the folder that a restart goes on from; needed with --output",
            )
            parser.add_argument(
                "--trigger",
                help="immediate, once, available_now, or an interval like '5 seconds'",
            )
            parser.add_argument("--name", help="the query's name")
            parser.add_argument(
                "--partitions",
                type=int,
                help="state partitions; fixed by the first start",
            )
            parser.add_argument(
                "--progress", help="a folder to log every batch's progress in"
            )
        elif parameter.annotation is not SparkSession:
            parser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                **_build_option_kwargs(parameter),
            )
    if any(
        parameter.annotation in _FOLDER_TYPES
        for parameter in signature.parameters.values()
    ):
        parser.add_argument(
            "--stamped",
            action="store_true",
            help="lines end with drop_no and arrived_at",
        )
        parser.add_argument(
            "--exported",
            action="store_true",
            help='written from typed values: "" is empty text',
        )
        parser.add_argument(
            "--multiline", action="store_true", help="quoted cells may hold line breaks"
        )
        parser.add_argument(
            "--max-cells",
            type=int,
            default=MAX_CELLS,
            help="the most cells in one line",
        )
    if signature.return_annotation is DataFrame:
        parser.add_argument("--save", help="a folder to store the whole result in")


def _build_option_kwargs(parameter: inspect.Parameter) -> dict:
    if parameter.annotation is bool:
        return {"action": argparse.BooleanOptionalAction, "default": parameter.default}
    is_union = get_origin(parameter.annotation) in (Union, UnionType)
    arg_types = get_args(parameter.annotation) if is_union else (parameter.annotation,)
    if parameter.default is parameter.empty:
        kwargs = {"required": NoneType not in arg_types}
    else:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if any(get_origin(arg_type) is Callable for arg_type in arg_types):
        return kwargs | {
            "type": pkgutil.resolve_name,
            "metavar": "MODULE:FUNCTION",
            "help": "your own function",
        }
    if get_origin(arg_types[0]) is Sequence:
        return kwargs | {"type": get_args(arg_types[0])[0], "nargs": "+"}
    return kwargs | {"type": _CONVERTERS.get(arg_types[0], str)}


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, options: argparse.Namespace
) -> object:
    def build_drop_folder(path: str) -> DropFolder:
        return DropFolder(
            path,
            options.stamped,
            options.exported,
            options.multiline,
            options.max_cells,
        )

    if parameter.annotation is SparkSession:
        return spark
    if parameter.annotation is Run:
        checkpoint = (
            options.checkpoint or storage.create_work_folder(spark, "preview").path
        )
        return Run(checkpoint, options.trigger, options.name, options.partitions)
    value = getattr(options, parameter.name)
    if parameter.annotation is DropFolder:
        return build_drop_folder(value)
    if parameter.annotation == _FEED_FOLDERS:
        return {
            feed.name: build_drop_folder(f"{value}/{feed.name}") for feed in feeds.FEEDS
        }
    if parameter.annotation is DataFrame and parameter.name == "files":
        return read_files(spark, value)
    if parameter.annotation is DataFrame:
        return read_table(
            spark,
            build_drop_folder(value),
            _FEEDS_BY_PARAMETER[parameter.name],
            "*",
            delivery=True,
        )
    return value


def parse_command(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = build_parser()
    options = parser.parse_args(argv)
    if (
        "checkpoint" in options
        and vars(options).get("output")
        and not options.checkpoint
    ):
        parser.error("a job with an --output needs a --checkpoint")
    return options


def run_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a parsed command. For streaming jobs, block until the query terminates or is interrupted."""
    parameters = inspect.signature(options.job).parameters
    with ProgressLog(spark, options.progress) if options.progress else nullcontext():
        result = options.job(
            **{
                name: _resolve_argument(spark, parameter, options)
                for name, parameter in parameters.items()
            }
        )
        if isinstance(result, StreamingQuery):
            await_termination(result)
        elif isinstance(result, DataFrame):
            (
                SnapshotTable.store(options.save, result) if options.save else result
            ).show(truncate=False)
        elif isinstance(result, list):
            for line in result:
                print(line)
        elif result is not None:
            print(result)


def _stop_on_signals(spark: SparkSession) -> None:
    """Register SIGINT and SIGTERM handlers that stop streaming queries cleanly and cancel remaining Spark jobs."""

    def shutdown() -> None:
        for query in spark.streams.active:
            query.stop()
        spark.sparkContext.cancelAllJobs()

    for signum in signal.SIGINT, signal.SIGTERM:
        # Use a separate thread: the main thread is blocked in a JVM call and cannot make another.
        signal.signal(signum, lambda *_: threading.Thread(target=shutdown).start())


def main(argv: Sequence[str] | None = None) -> None:
    options = parse_command(argv)
    spark = build_session(f"dropwise {options.job.__name__}", options.master)
    _stop_on_signals(spark)
    run_command(spark, options)
