"""Plans for streaming aggregations over car adverts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dropwise.jobs import car_statistics as jobs
from dropwise.jobs.own_logic import run_sql
from dropwise.plans.replay import Replay, replay_drops, over_backlog
from dropwise.sources.feeds import CAR_ADS
from dropwise.streaming.run import drain_and_stop

MAKE_COUNT_HISTORY_SQL = """
    SELECT drop_no, car, (sum(count(*)) OVER (PARTITION BY car ORDER BY drop_no))::BIGINT AS car_count
    FROM car_ads GROUP BY drop_no, car
"""


def car_make_count_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running advert count for the makes updated by each drop."""
    return replay_drops(
        spark,
        data_dir,
        CAR_ADS,
        partial(jobs.log_make_counts, max_files=None),
        stamped=True,
    )


MAKE_COUNTS_SQL = "SELECT car, count(*) AS car_count FROM car_ads GROUP BY car"


def car_make_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count adverts per make."""
    return over_backlog(spark, data_dir, CAR_ADS, jobs.count_makes)


YEAR_COUNTS_SQL = "SELECT model_year, count(*) AS car_count FROM car_ads GROUP BY ALL ORDER BY 1 DESC NULLS LAST"


def car_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count adverts per model year, newest first."""
    return over_backlog(spark, data_dir, CAR_ADS, jobs.count_model_years)


YEAR_MAKE_PRICES_SQL = """
    SELECT model_year, car, avg(price) AS average_price
    FROM car_ads GROUP BY ALL ORDER BY model_year DESC NULLS LAST, car DESC NULLS LAST
"""


def car_year_make_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean asking price per model year and make, sorted descending by both."""
    return over_backlog(spark, data_dir, CAR_ADS, jobs.average_year_make_prices)


PRICE_RANGES_SQL = """
    SELECT car AS make, avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
    FROM car_ads WHERE price <> 0 AND model_year > 2013 GROUP BY car
"""


def car_make_price_range_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, min and max price per make for priced cars newer than 2013 using streaming SQL."""
    statement = """
        SELECT car AS make, avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
        FROM priced_adverts WHERE model_year > 2013 GROUP BY make
    """
    base_job = partial(
        run_sql,
        schema=CAR_ADS.name,
        view="priced_adverts",
        condition="price != 0",
        preview_rows=10,
    )
    return over_backlog(
        spark,
        data_dir,
        CAR_ADS,
        partial(base_job, statement=statement, mode="complete"),
    )


BODY_PRICE_STATS_SQL = """
    SELECT body, avg(price) AS avg_price, max(arrived_at) AS max_timestamp
    FROM car_ads GROUP BY body ORDER BY avg_price NULLS FIRST
"""


def car_body_price_last_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price and latest arrival time per body type, cheapest first."""
    return over_backlog(
        spark,
        data_dir,
        CAR_ADS,
        partial(jobs.average_body_prices, clock="arrived_at"),
        stamped=True,
    )


def car_body_price_run_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price per body type in a single batch, with the batch timestamp, cheapest first."""
    return over_backlog(spark, data_dir, CAR_ADS, jobs.average_body_prices_once)


MAKE_MILEAGE_SQL = (
    "SELECT car, avg(mileage) AS average_mileage FROM car_ads GROUP BY car"
)


def car_make_mileage_processing_time(
    spark: SparkSession, data_dir: str, *, interval: str = "100 milliseconds"
) -> DataFrame:
    """Compute the mean mileage per make, reading one file per trigger.

    The default trigger interval is short because the recorded drops are already available.
    """
    with Replay(spark, data_dir) as replay:
        drain_and_stop(
            jobs.average_make_mileage(
                spark, replay.backlog(CAR_ADS), replay.output, replay.run(interval)
            )
        )
        return replay.read()


def car_make_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quartiles per make."""
    return over_backlog(spark, data_dir, CAR_ADS, jobs.estimate_price_quartiles)
