"""Customer rating and spending metrics from the point-of-sale invoice stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from dropwise.functions.labels import RATING_LABELS, rating_label
from dropwise.functions.numbers import finite_or_null
from dropwise.functions.times import batch_time, to_utc_date, parse_event_time
from dropwise.functions.udfs import column_function
from dropwise.operators.aggregates import aggregate
from dropwise.operators.relational import Order, all_not_null, project
from dropwise.operators.windows import aggregate_by_window
from dropwise.sources.drop_folder import DropFolder, read_stream
from dropwise.sources.feeds import INVOICES
from dropwise.streaming.run import Run
from dropwise.streaming.sinks import Preview, to_epoch_folders, to_snapshot, to_upserts
from dropwise.streaming.tables import partition_by_date_weeks

_PREVIEW = Preview(20, truncate=False)


def with_sale_time(invoices: DataFrame) -> DataFrame:
    """Add a `sold_at` timestamp parsed from the date and time strings, or null if they are invalid."""
    return invoices.withColumn(
        "sold_at", parse_event_time(col("sale_date"), col("sale_time"))
    )


def label_invoices(
    spark: SparkSession,
    source: DropFolder,
    output: str | None,
    run: Run,
    *,
    labeller: Callable[..., object] = rating_label,
    takes: str = "column",
) -> StreamingQuery:
    """Map each invoice's rating to a label using the default scale or a custom `labeller`.

    `takes` specifies the labeller's input type: a `column` (fastest), a pandas `series`, or a scalar `value`.
    """
    label_fn = column_function(labeller, takes)
    invoices = read_stream(spark, source, INVOICES)
    labelled = project(
        invoices,
        "branch",
        "city",
        "product_line",
        "rating",
        rating_label=label_fn(col("rating")),
    )
    return to_epoch_folders(labelled, output, run, preview=_PREVIEW)


def average_daily_prices(
    spark: SparkSession, source: DropFolder, output: str | None, run: Run
) -> StreamingQuery:
    """Maintain the mean unit price per sale date and product line, excluding invoices without a valid timestamp."""
    invoices = with_sale_time(read_stream(spark, source, INVOICES))
    avg_prices = aggregate_by_window(
        invoices, "sold_at", "1 day", ["product_line"], avg_unit_price=avg("unit_price")
    )
    return to_snapshot(
        avg_prices,
        output,
        run,
        preview=_PREVIEW,
        order=Order("window_start", "product_line"),
    )


def average_recent_ratings(
    spark: SparkSession,
    source: DropFolder,
    output: str | None,
    run: Run,
    *,
    clock: str | None = None,
    size: str = "1 minute",
    slide: str = "30 seconds",
    lateness: str = "1 minute",
) -> StreamingQuery:
    """Maintain the mean rating per branch over sliding ingestion-time windows, sorted by lowest rating first.

    `clock` names the ingestion timestamp column, such as `arrived_at`. If it is omitted, the batch timestamp
    is used.
    """
    invoices = read_stream(spark, source, INVOICES, delivery=True)
    timestamped = invoices.withColumn(
        "ingested_at", col(clock) if clock else batch_time()
    )
    avg_ratings = aggregate_by_window(
        timestamped,
        "ingested_at",
        size,
        ["city", "branch"],
        slide=slide,
        lateness=lateness,
        avg_rating=avg("rating"),
    )
    return to_snapshot(
        avg_ratings,
        output,
        run.with_large_state(),
        preview=_PREVIEW,
        order=Order("avg_rating", "city"),
    )


def score_branches(
    spark: SparkSession, source: DropFolder, output: str, run: Run
) -> StreamingQuery:
    """Upsert a daily scorecard per branch: invoice count, revenue, mean rating and a count for each rating label."""
    invoices = with_sale_time(read_stream(spark, source, INVOICES)).where(
        all_not_null("sold_at")
    )
    labelled = invoices.withColumns(
        {"sale_day": to_utc_date(col("sold_at")), "label": rating_label(col("rating"))}
    )
    keys = ["sale_day", "city", "branch"]
    scorecard = aggregate(
        labelled,
        keys,
        invoice_count=count("*"),
        revenue=F.round(F.sum(finite_or_null("total")), 2),
        avg_rating=avg(finite_or_null("rating")),
        **{
            f"{label.lower()}_count": count_if(col("label") == label)
            for label in RATING_LABELS
        },
    )
    return to_upserts(
        scorecard,
        output,
        run.with_large_state(),
        keys=keys,
        part=partition_by_date_weeks("sale_day"),
    )
