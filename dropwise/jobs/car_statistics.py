"""Streaming aggregations over car adverts."""

from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count
from pyspark.sql.streaming import StreamingQuery

from dropwise.functions.numbers import is_positive
from dropwise.functions.times import batch_time
from dropwise.operators.aggregates import aggregate, count_by
from dropwise.operators.relational import Order, filter_rows, project
from dropwise.operators.sketches import quantile_estimates
from dropwise.sources.drop_folder import DropFolder, read_stream
from dropwise.sources.feeds import CAR_ADS
from dropwise.streaming.monitoring import observe_wait_times
from dropwise.streaming.run import ONCE, Run
from dropwise.streaming.sinks import Preview, to_epoch_folders, to_snapshot

QUARTILES = {"price_p25": 0.25, "price_p50": 0.5, "price_p75": 0.75}


def log_make_counts(
    spark: SparkSession,
    source: DropFolder,
    output: str | None,
    run: Run,
    *,
    max_files: int | None = 1,
) -> StreamingQuery:
    """Emit the running advert count and latest `drop_no` for each make updated by a micro-batch."""
    adverts = read_stream(spark, source, CAR_ADS, max_files=max_files, delivery=True)
    counts = aggregate(adverts, ["car"], drop_no=F.max("drop_no"), car_count=count("*"))
    updates = counts.select("drop_no", "car", "car_count")
    return to_epoch_folders(updates, output, run, mode="update", preview=Preview(20))


def count_makes(
    spark: SparkSession,
    source: DropFolder,
    output: str | None,
    run: Run,
    *,
    max_files: int = 10,
) -> StreamingQuery:
    """Maintain a snapshot of advert counts per make."""
    counts = count_by(
        read_stream(spark, source, CAR_ADS, max_files=max_files), ["car"], "car_count"
    )
    return to_snapshot(counts, output, run, preview=Preview(10))


def count_model_years(
    spark: SparkSession,
    source: DropFolder,
    output: str | None,
    run: Run,
    *,
    max_files: int = 10,
) -> StreamingQuery:
    """Maintain a snapshot of advert counts per model year, newest first."""
    counts = count_by(
        read_stream(spark, source, CAR_ADS, max_files=max_files),
        ["model_year"],
        "car_count",
    )
    return to_snapshot(
        counts,
        output,
        run,
        preview=Preview(10),
        order=Order("model_year", descending=True),
    )


def average_year_make_prices(
    spark: SparkSession, source: DropFolder, output: str | None, run: Run
) -> StreamingQuery:
    """Maintain the mean asking price per model year and make, sorted by both keys in descending order."""
    group_keys = ["model_year", "car"]
    avg_prices = aggregate(
        read_stream(spark, source, CAR_ADS), group_keys, average_price=avg("price")
    )
    return to_snapshot(
        avg_prices,
        output,
        run,
        preview=Preview(10),
        order=Order(*group_keys, descending=True),
    )


def average_body_prices(
    spark: SparkSession,
    source: DropFolder,
    output: str | None,
    run: Run,
    *,
    clock: str | None = None,
    max_files: int | None = 1,
) -> StreamingQuery:
    """Maintain the mean price and last-seen timestamp per body type, sorted by ascending price.

    `clock` names the ingestion timestamp column, such as `arrived_at`. If omitted, the micro-batch processing
    time is used.
    """
    adverts = read_stream(spark, source, CAR_ADS, max_files=max_files, delivery=True)
    timestamped = project(
        adverts,
        "body",
        "price",
        "arrived_at",
        seen_at=col(clock) if clock else batch_time(),
    )
    avg_prices = aggregate(
        observe_wait_times(timestamped),
        ["body"],
        avg_price=avg("price"),
        max_timestamp=F.max("seen_at"),
    )
    return to_snapshot(
        avg_prices,
        output,
        run,
        preview=Preview(15, truncate=False),
        order=Order("avg_price"),
    )


def average_body_prices_once(
    spark: SparkSession, source: DropFolder, output: str | None, run: Run
) -> StreamingQuery:
    """Process the entire backlog in one batch, report mean price and processing time per body type, and stop."""
    return average_body_prices(
        spark, source, output, replace(run, trigger=ONCE), max_files=None
    )


def average_make_mileage(
    spark: SparkSession,
    source: DropFolder,
    output: str | None,
    run: Run,
    *,
    max_files: int = 1,
) -> StreamingQuery:
    """Maintain the mean mileage per make, refreshed every 60 seconds unless `run` specifies a trigger."""
    adverts = read_stream(spark, source, CAR_ADS, max_files=max_files)
    avg_mileage = aggregate(adverts, ["car"], average_mileage=avg("mileage"))
    return to_snapshot(
        avg_mileage, output, run.by_default(trigger="60 seconds"), preview=Preview(20)
    )


def estimate_price_quartiles(
    spark: SparkSession, source: DropFolder, output: str | None, run: Run
) -> StreamingQuery:
    """Maintain approximate price quartiles per make. Unlike means, they are robust to placeholder prices."""
    priced_ads = filter_rows(read_stream(spark, source, CAR_ADS), is_positive("price"))
    price_stats = aggregate(
        priced_ads,
        ["car"],
        ad_count=count("*"),
        quartiles=quantile_estimates("price", list(QUARTILES.values())),
    )
    quartile_columns = {
        name: col("quartiles")[index] for index, name in enumerate(QUARTILES)
    }
    return to_snapshot(
        project(price_stats, "car", "ad_count", **quartile_columns), output, run
    )
