"""Sales analytics by article, country and time period."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    desc,
    lit,
)
from pyspark.sql.streaming import StreamingQuery

from dropwise.functions.times import parse_compact_date, start_of_week
from dropwise.operators.aggregates import aggregate, count_by, top_per_group
from dropwise.operators.forecasting import HALF_LIFE_WEEKS, forecast_counts
from dropwise.operators.relational import all_not_null, project
from dropwise.operators.sketches import SKETCH_TUNING, FrequentItems, distinct_estimate
from dropwise.operators.windows import merge_date_ranges
from dropwise.session import settings, get_shuffle_config
from dropwise.sources.drop_folder import DropFolder, read_stream
from dropwise.sources.feeds import ARTICLE_SALES
from dropwise.storage import materialize, spilled
from dropwise.streaming.run import Run
from dropwise.streaming.sinks import for_each_batch, to_report, to_upserts
from dropwise.streaming.tables import ChangeLog, SnapshotTable, partition_by_date_weeks


def filter_dated_sales(sales: DataFrame) -> DataFrame:
    """Parse `sale_date` into a `day` column and drop rows without a valid date."""
    return sales.withColumn("day", parse_compact_date(col("sale_date"))).where(
        all_not_null("day")
    )


def find_selling_spells(
    spark: SparkSession, source: DropFolder, output: str, run: Run, *, gap_days: int = 7
) -> StreamingQuery:
    """Sessionize sales by article and country. A session ends after more than `gap_days` without a sale.

    A late sale can reopen any session, so a session window could never evict its state. The stored sessions serve
    as the state instead, and each batch rewrites only those within `gap_days` of one of its sale dates.
    """
    keys = ["article_id", "country_code"]
    sales = filter_dated_sales(
        read_stream(spark, source, ARTICLE_SALES).where(all_not_null(*keys))
    ).drop("sale_date")

    def to_daily_ranges(df: DataFrame) -> DataFrame:
        daily = aggregate(
            df, [*keys, "day"], sale_count=count("*"), total_units=F.sum("sold_units")
        )
        return project(
            daily,
            *keys,
            first_day="day",
            last_day="day",
            sale_count="sale_count",
            total_units="total_units",
        )

    sessions = ChangeLog.declare(
        output, to_daily_ranges(sales), keys=keys, unique=[*keys, "first_day"]
    )
    merge_bounds = date_sub("stored.first_day", gap_days), date_add(
        "stored.last_day", gap_days
    )

    def write_batch(batch: DataFrame, epoch: int) -> None:
        with settings(batch.sparkSession, get_shuffle_config(batch)), spilled(
            to_daily_ranges(batch)
        ) as daily:
            reopened = sessions.matching(
                daily, epoch, col("new.first_day").between(*merge_bounds)
            )
            sessions.append(
                merge_date_ranges(daily.unionByName(reopened), keys, gap_days),
                epoch,
                withdrawn=reopened,
            )

    return for_each_batch(sales, write_batch, run, outputs=[sessions])


def rank_articles(
    spark: SparkSession, source: DropFolder, output: str, run: Run, *, places: int = 10
) -> StreamingQuery:
    """Maintain a leaderboard of the top articles by units sold in each country.

    Returns can move any article back into the top N, so the totals of all articles are kept as state. Each batch
    ranks only the updated totals and the stored leaders. It reads a country's other totals only when returns
    have decreased the total of one of its leaders.
    """
    sales = read_stream(spark, source, ARTICLE_SALES).where(
        all_not_null("country_code", "article_id", "sold_units")
    )
    keys = ["country_code", "article_id"]
    totals = aggregate(sales, keys, total_units=F.sum("sold_units"))

    def rank_top_n(df: DataFrame) -> DataFrame:
        ranked = top_per_group(
            df, ["country_code"], [desc("total_units"), asc("article_id")], places
        )
        return ranked.select("country_code", "place", "article_id", "total_units")

    totals_log = ChangeLog.declare(
        f"{run.checkpoint}/totals", totals, keys=["country_code"], unique=keys
    )
    leaderboard = SnapshotTable.declare(output, rank_top_n(totals))

    def write_batch(batch: DataFrame, epoch: int) -> None:
        totals_log.append(batch, epoch)
        updated = totals_log.read_epoch(epoch)
        leaders = leaderboard.read().drop("place")
        decreased = leaders.join(
            project(updated, *keys, new_units="total_units"), keys
        ).where("new_units < total_units")
        candidates = leaders.unionByName(totals_log.near(decreased, epoch)).distinct()
        leaderboard.replace(
            rank_top_n(
                updated.unionByName(candidates.join(updated, keys, "left_anti"))
            ),
            epoch,
        )

    return for_each_batch(
        totals,
        write_batch,
        run.with_large_state(),
        mode="update",
        outputs=[leaderboard],
    )


def count_weekly_articles(
    spark: SparkSession, source: DropFolder, output: str, run: Run
) -> StreamingQuery:
    """Estimate the number of distinct articles sold per country and week, using a small sketch per group."""
    sales = filter_dated_sales(
        read_stream(spark, source, ARTICLE_SALES).where(all_not_null("article_id"))
    )
    keys = ["week_start", "country_code"]
    weekly = aggregate(
        sales.withColumn("week_start", start_of_week(col("day"))),
        keys,
        sale_count=count("*"),
        distinct_articles=distinct_estimate("article_id"),
    )
    return to_upserts(
        weekly,
        output,
        run.with_options(SKETCH_TUNING),
        keys=keys,
        part=partition_by_date_weeks("week_start"),
    )


def find_frequent_articles(
    spark: SparkSession,
    source: DropFolder,
    output: str,
    run: Run,
    *,
    share: float = 0.005,
    tolerance: float = 0.001,
) -> StreamingQuery:
    """List the articles with at least `share` of all sales, without keeping a count for every article."""
    sketch = FrequentItems("article_id", share, tolerance)
    return to_report(
        sketch.summarize(read_stream(spark, source, ARTICLE_SALES)),
        sketch.report,
        output,
        run,
    )


def forecast_demand(
    sales: DataFrame,
    output: str,
    *,
    first_day: date,
    days: int = 28,
    half_life_weeks: float = HALF_LIFE_WEEKS,
) -> DataFrame:
    """Forecast each country's daily sale count from the history before `first_day`, and store the result.

    Each row also includes a naive baseline and the actual sales so far, for evaluating the forecast.
    """
    # Aggregate by the raw date string first, so each date is parsed once per country instead of once per sale.
    counts = count_by(
        sales.where(all_not_null("country_code")),
        ["country_code", "sale_date"],
        "count",
    )
    daily = filter_dated_sales(materialize(counts, "demand")).drop("sale_date")
    predictions = forecast_counts(
        daily, "country_code", first_day, days, half_life_weeks
    )
    forecasts = project(
        predictions.join(daily, ["country_code", "day"], "left"),
        "country_code",
        sale_day="day",
        actual_sales=coalesce("count", lit(0)),
        naive_sales="naive",
        forecast_sales="forecast",
    )
    return SnapshotTable.store(output, forecasts)
