"""Plans for routing article sales to downstream sinks by country."""

from contextlib import suppress

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from dropwise.jobs import sales_routing as jobs
from dropwise.operators.aggregates import aggregate
from dropwise.operators.relational import project
from dropwise.plans.replay import Replay, over_backlog
from dropwise.sources.feeds import ARTICLE_SALES
from dropwise.streaming.run import IMMEDIATE, await_termination
from dropwise.streaming.sinks import read_record_store
from dropwise.streaming.tables import EpochTable

COUNT_RECORDS_SQL = """
    SELECT country_code, count(*) AS sale_count, concat(country_code, ', ', count(*)) AS record_text
    FROM article_sales GROUP BY country_code
"""


def country_count_keyed_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each country's sale count to the record store and read the records back."""
    with Replay(spark, data_dir) as replay:
        await_termination(
            jobs.store_country_counts(
                spark, replay.backlog(ARTICLE_SALES), replay.output, replay.run()
            )
        )
    records_df = read_record_store(spark, replay.output)
    return project(
        records_df,
        country_code="key",
        sale_count=col("value").cast("bigint"),
        record_text="record_text",
    )


COUNT_HISTORY_SQL = """
    SELECT dense_rank() OVER (ORDER BY drop_no) - 1 AS epoch, country_code,
        (sum(count(*)) OVER (PARTITION BY country_code ORDER BY drop_no))::BIGINT AS sale_count
    FROM article_sales GROUP BY drop_no, country_code
"""


def country_count_epoch_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running sale counts of the countries updated in each epoch, with one epoch per drop."""
    with Replay(spark, data_dir) as replay:
        drops = replay.hold(ARTICLE_SALES)
        drops.feed_in_turn(
            jobs.log_country_counts(
                spark, drops.folder, replay.output, replay.run(IMMEDIATE)
            )
        )
    return EpochTable(spark, replay.output).read_history()


LISTED_COUNTRY_SALES_SQL = """
    SELECT country_code AS route, sale_date, country_code, sold_units
    FROM article_sales WHERE country_code IN ('AT', 'AI', 'FR', 'SE')
"""


def article_sales_country_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out sales to the configured countries' folders and return each sale with the route it was read from."""
    return over_backlog(spark, data_dir, ARTICLE_SALES, jobs.fan_out_sales).select(
        "route", *jobs.ROUTED_COLUMNS
    )


COUNTRY_TOTALS_SQL = """
    SELECT country_code, count(*) AS row_count, sum(sold_units)::BIGINT AS total_units FROM article_sales GROUP BY ALL
"""


def article_sales_route_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route sales to one folder per country code, then read back row counts and total units per country."""
    routed_df = over_backlog(spark, data_dir, ARTICLE_SALES, jobs.route_sales)
    return aggregate(
        routed_df,
        ["country_code"],
        row_count=count("*"),
        total_units=F.sum("sold_units"),
    )


RECONCILED_COUNTS_SQL = """
    SELECT country_code, count(*) AS archived_rows, count(*) AS stored_count,
        count(*) FILTER (country_code IN ('AT', 'AI', 'FR', 'SE')) AS routed_rows
    FROM article_sales GROUP BY country_code
"""


def article_sales_multi_sink_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery: fail a batch after it writes to two of its three sinks, restart, and reconcile all three."""

    def inject_failure(batch_df: DataFrame, epoch: int) -> None:
        raise InterruptedError(f"Recovery drill: batch {epoch} is halted on purpose")

    with Replay(spark, data_dir) as replay:
        drops = replay.hold(ARTICLE_SALES)
        source = drops.land(min(drops.numbers, default=0))
        # Any failure other than the injected one recurs in the second run and is raised there.
        with suppress(StreamingQueryException):
            await_termination(
                jobs.distribute_sales(
                    spark,
                    source,
                    replay.output,
                    replay.run(),
                    before_routing=inject_failure,
                )
            )
        drops.land()
        await_termination(
            jobs.distribute_sales(spark, source, replay.output, replay.run())
        )
    return jobs.reconcile_sales(spark, replay.output)
