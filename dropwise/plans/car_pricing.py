"""Plans for car price comparison and estimation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from dropwise.jobs import car_pricing as jobs
from dropwise.plans.replay import Replay
from dropwise.sources.feeds import CAR_ADS
from dropwise.sources.recorded import read_recorded_rows
from dropwise.streaming.run import await_termination

MARKET_COMPARISON_SQL = """
    WITH priced AS (SELECT car, model, model_year, price FROM car_ads WHERE price > 0 AND isfinite(price))
    SELECT car, model, model_year, price, if(price > 70000, 'premium', 'regular') AS price_tier,
        market_price, market_ads, price / market_price AS price_ratio
    FROM priced LEFT JOIN (
        SELECT car, model, model_year, avg(price) AS market_price, count(*) AS market_ads FROM priced GROUP BY ALL
    ) USING (car, model, model_year)
"""


def car_ads_against_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each priced advert with its price tier and the mean price for its make, model and year."""
    with Replay(spark, data_dir) as replay:
        market_path = replay.path("market")
        jobs.store_market_prices(
            read_recorded_rows(spark, data_dir, CAR_ADS), market_path
        )
        await_termination(
            jobs.compare_with_market(
                spark,
                replay.backlog(CAR_ADS),
                replay.output,
                replay.run(),
                market=market_path,
            )
        )
        return replay.read()


CLIPPED_MEANS_SQL = """
    WITH RECURSIVE kept AS (
        SELECT 0 AS pass, car, price FROM car_ads WHERE car IS NOT NULL AND price > 0 AND isfinite(price)
        UNION ALL
        SELECT pass + 1, car, price FROM kept WHERE pass < 10
        WINDOW make AS (PARTITION BY car)
        QUALIFY abs(ln(price) - avg(ln(price)) OVER make) <= 3 * coalesce(stddev_samp(ln(price)) OVER make, 0) + 1e-9
    )
    SELECT car, max(n) AS ad_count, min(n) AS kept_count, arg_max(mean, pass) AS clipped_mean,
        (count(DISTINCT n) - 1)::INTEGER AS rounds
    FROM (SELECT car, pass, count(*) AS n, avg(price) AS mean FROM kept GROUP BY ALL) GROUP BY car
"""


def car_price_clipped_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price per make, excluding outliers."""
    return jobs.clip_make_prices(read_recorded_rows(spark, data_dir, CAR_ADS))


def car_price_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict prices for the adverts in the latest drop, using a model trained on all earlier drops."""
    adverts_df = read_recorded_rows(spark, data_dir, CAR_ADS)
    is_latest_drop = col("drop_no") == lit(adverts_df.agg(F.max("drop_no")).first()[0])
    with Replay(spark, data_dir) as replay:
        model_path = replay.path("model")
        source = replay.backlog(CAR_ADS, where=is_latest_drop)
        jobs.train_price_model(adverts_df.where(~is_latest_drop), model_path)
        await_termination(
            jobs.estimate_prices(
                spark, source, replay.output, replay.run(), model=model_path
            )
        )
        return replay.read()
