"""Plans for sales analytics by article, country and time period."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dropwise.jobs import sales_insights as jobs
from dropwise.plans.replay import Replay, over_backlog
from dropwise.plans.sql_parts import DATED_SALES
from dropwise.sources.feeds import ARTICLE_SALES
from dropwise.sources.recorded import read_recorded_rows

SALES_SESSIONS_SQL = f"""
    WITH days AS (
        SELECT article_id, country_code, day, count(*) AS sales, sum(sold_units) AS units,
            day - lag(day) OVER (PARTITION BY article_id, country_code ORDER BY day) AS gap
        FROM {DATED_SALES} WHERE article_id IS NOT NULL AND country_code IS NOT NULL
        GROUP BY article_id, country_code, day
    ), numbered AS (
        SELECT *, count(*) FILTER (gap > 7) OVER (PARTITION BY article_id, country_code ORDER BY day) AS spell
        FROM days
    )
    SELECT article_id, country_code, min(day) AS first_day, max(day) AS last_day,
        sum(sales)::BIGINT AS sale_count, sum(units)::BIGINT AS total_units
    FROM numbered GROUP BY article_id, country_code, spell
"""


def article_sales_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize sales by article and country. A session ends after more than a week without a sale."""
    return over_backlog(spark, data_dir, ARTICLE_SALES, jobs.find_selling_spells)


TOP_ARTICLES_SQL = """
    SELECT country_code,
        (row_number() OVER (PARTITION BY country_code ORDER BY sum(sold_units) DESC, article_id))::INTEGER AS place,
        article_id, sum(sold_units)::BIGINT AS total_units
    FROM article_sales WHERE country_code IS NOT NULL AND article_id IS NOT NULL AND sold_units IS NOT NULL
    GROUP BY country_code, article_id QUALIFY place <= 10
"""


def country_top_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten articles by units sold in each country."""
    return over_backlog(spark, data_dir, ARTICLE_SALES, jobs.rank_articles)


def country_weekly_distinct_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale count and approximate distinct article count per week and country."""
    return over_backlog(spark, data_dir, ARTICLE_SALES, jobs.count_weekly_articles)


def frequent_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent articles, including all with at least 0.5% of sales and none with less than 0.4%."""
    return over_backlog(spark, data_dir, ARTICLE_SALES, jobs.find_frequent_articles)


def country_demand_forecast(
    spark: SparkSession, data_dir: str, *, first_day: date = date(2024, 6, 1)
) -> DataFrame:
    """Forecast four weeks of sale counts per country, alongside actuals and a naive baseline."""
    with Replay(spark, data_dir) as replay:
        return jobs.forecast_demand(
            read_recorded_rows(spark, data_dir, ARTICLE_SALES),
            replay.output,
            first_day=first_day,
        )
