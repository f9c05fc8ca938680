"""Plans for filtering and projecting car adverts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dropwise.jobs import car_listings as jobs
from dropwise.jobs.own_logic import run_sql
from dropwise.plans.replay import over_backlog
from dropwise.sources.feeds import CAR_ADS

LISTING_SQL = "SELECT car, model, price, mileage, model_year FROM car_ads"


def car_ads_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the make, model, price, mileage and year of every advert."""
    return over_backlog(spark, data_dir, CAR_ADS, jobs.list_adverts)


RECENT_ADVERTS_SQL = """
    SELECT car AS make, model, price, mileage AS miles, model_year FROM car_ads WHERE model_year > 2014
"""


def car_ads_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return adverts for cars newer than 2014, with columns renamed for the downstream consumer."""
    return over_backlog(spark, data_dir, CAR_ADS, jobs.list_recent_adverts)


PRICE_TIERS_SQL = """
    SELECT car, model, price, mileage, model_year, if(price > 70000, 'premium', 'regular') AS price_tier
    FROM car_ads WHERE model_year > 2014 AND price <> 0
"""


def car_ads_price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify priced adverts for cars newer than 2014 as premium or regular."""
    return over_backlog(spark, data_dir, CAR_ADS, jobs.list_price_tiers)


FULL_DRIVE_SQL = """
    SELECT car AS make, model, price, model_year, drive
    FROM car_ads WHERE model_year > 2013 AND price > 0 AND drive = 'full'
"""


def car_ads_full_drive_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select priced adverts for four-wheel drives newer than 2013 using streaming SQL."""
    statement = """
        SELECT car AS make, model, price, model_year, drive
        FROM adverts WHERE model_year > 2013 AND price > 0 AND drive = 'full'
    """
    job = partial(
        run_sql,
        schema=CAR_ADS.name,
        view="adverts",
        statement=statement,
        max_files=1,
        preview_rows=10,
    )
    return over_backlog(spark, data_dir, CAR_ADS, job)


LISTING_OF_YEAR_SQL = (
    "SELECT car, price, mileage, model_year, model FROM car_ads WHERE model_year = 2010"
)


def car_ads_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 2010 models using a SQL filter expression."""
    return over_backlog(
        spark,
        data_dir,
        CAR_ADS,
        partial(jobs.filter_adverts, condition="model_year = 2010"),
    )


ADVERTS_OF_YEAR_SQL = (
    "SELECT * EXCLUDE (drop_no, arrived_at) FROM car_ads WHERE model_year = 2010"
)


def car_ads_of_year_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select all advert columns for 2010 models using streaming SQL, with two files per micro-batch."""
    statement = "SELECT * FROM adverts WHERE model_year = 2010"
    job = partial(
        run_sql,
        schema=CAR_ADS.name,
        view="adverts",
        statement=statement,
        max_files=2,
        preview_rows=20,
    )
    return over_backlog(spark, data_dir, CAR_ADS, job)
