"""Filters and projections on the car advert stream. Each selected advert is emitted once, with its values unchanged."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from dropwise.functions.labels import PREMIUM_PRICE, price_tier
from dropwise.operators.relational import filter_rows, project
from dropwise.sources.drop_folder import DropFolder, read_stream
from dropwise.sources.feeds import CAR_ADS
from dropwise.streaming.run import Run
from dropwise.streaming.sinks import Preview, to_epoch_folders

LISTING_COLUMNS = ("car", "model", "price", "mileage", "model_year")


def list_adverts(
    spark: SparkSession,
    source: DropFolder,
    output: str | None,
    run: Run,
    *,
    max_files: int = 1,
) -> StreamingQuery:
    """Emit the make, model, price, mileage and model year of every advert."""
    adverts = read_stream(spark, source, CAR_ADS, max_files=max_files)
    return to_epoch_folders(
        project(adverts, *LISTING_COLUMNS), output, run, preview=Preview(10)
    )


def list_recent_adverts(
    spark: SparkSession,
    source: DropFolder,
    output: str | None,
    run: Run,
    *,
    after_year: int = 2014,
    max_files: int = 1,
) -> StreamingQuery:
    """Emit adverts for recent cars, using the downstream consumer's column names `make` and `miles`."""
    recent_ads = filter_rows(
        read_stream(spark, source, CAR_ADS, max_files=max_files),
        col("model_year") > after_year,
    )
    listings = project(recent_ads, *LISTING_COLUMNS).withColumnsRenamed(
        {"car": "make", "mileage": "miles"}
    )
    return to_epoch_folders(listings, output, run, preview=Preview(10))


def list_price_tiers(
    spark: SparkSession,
    source: DropFolder,
    output: str | None,
    run: Run,
    *,
    after_year: int = 2014,
    premium_price: float = PREMIUM_PRICE,
    max_files: int = 1,
) -> StreamingQuery:
    """Label adverts for recent cars as premium or regular, excluding those priced at 0 (price on request)."""
    adverts = read_stream(spark, source, CAR_ADS, max_files=max_files)
    priced_ads = filter_rows(adverts, col("model_year") > after_year, "price != 0")
    listings = project(
        priced_ads, *LISTING_COLUMNS, price_tier=price_tier(col("price"), premium_price)
    )
    return to_epoch_folders(listings, output, run, preview=Preview(10))


def filter_adverts(
    spark: SparkSession,
    source: DropFolder,
    output: str | None,
    run: Run,
    *,
    condition: str,
) -> StreamingQuery:
    """Emit adverts that match a SQL predicate, such as `model_year = 2010`."""
    matching_ads = filter_rows(read_stream(spark, source, CAR_ADS), condition)
    listings = project(matching_ads, "car", "price", "mileage", "model_year", "model")
    return to_epoch_folders(listings, output, run, preview=Preview(20))
