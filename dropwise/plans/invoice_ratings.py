"""Plans for customer rating and sales metrics."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when

from dropwise.functions.labels import RATING_LABEL_FUNCTION, bucket
from dropwise.jobs import invoice_ratings as jobs
from dropwise.jobs.own_logic import run_sql
from dropwise.plans.replay import replay_drops, over_backlog
from dropwise.plans.sql_parts import (
    RATING_LABEL,
    TIMESTAMPED_INVOICES,
    assign_windows_sql,
)
from dropwise.sources.feeds import INVOICES

BRANCH_LABELS_SQL = f"""
    SELECT branch, city, product_line, rating, {RATING_LABEL} AS rating_label FROM supermarket_invoices
"""


def invoice_rating_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice's rating label with its branch, city and product line."""
    return over_backlog(spark, data_dir, INVOICES, jobs.label_invoices)


INVOICE_LABELS_SQL = f"SELECT invoice_id, rating, {RATING_LABEL} AS rating_label FROM supermarket_invoices"


def invoice_rating_labels_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each invoice's rating using a registered SQL function."""
    statement = (
        "SELECT invoice_id, rating, label_rating(rating) AS rating_label FROM invoices"
    )
    base_job = partial(run_sql, schema=INVOICES.name, view="invoices", truncate=False)
    job = partial(
        base_job,
        statement=statement,
        function_name="label_rating",
        function=RATING_LABEL_FUNCTION,
    )
    return over_backlog(spark, data_dir, INVOICES, job)


PROMOTER_LABELS_SQL = """
    SELECT branch, city, product_line, rating, CASE
        WHEN rating NOT BETWEEN 1 AND 10 THEN 'Invalid' WHEN rating >= 9 THEN 'Promoter'
        WHEN rating >= 7 THEN 'Passive' WHEN rating >= 1 THEN 'Detractor'
    END AS rating_label
    FROM supermarket_invoices
"""


def invoice_promoter_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each invoice's customer as promoter, passive or detractor using a custom labelling function."""

    def classify_rating(rating: Column) -> Column:
        nps_category = bucket(rating, {"Promoter": 9, "Passive": 7}, "Detractor")
        return when(~rating.between(1, 10), "Invalid").otherwise(nps_category)

    return over_backlog(
        spark,
        data_dir,
        INVOICES,
        partial(jobs.label_invoices, labeller=classify_rating),
    )


DAILY_PRICES_SQL = f"""
    SELECT sold_at::DATE::TIMESTAMP AS window_start, (sold_at::DATE + 1)::TIMESTAMP AS window_end, product_line,
        avg(unit_price) AS avg_unit_price
    FROM {TIMESTAMPED_INVOICES} WHERE sold_at IS NOT NULL GROUP BY ALL ORDER BY window_start, product_line NULLS FIRST
"""


def product_line_daily_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean unit price per sale date and product line, in chronological order."""
    return over_backlog(spark, data_dir, INVOICES, jobs.average_daily_prices)


ARRIVAL_RATINGS_SQL = f"""
    SELECT window_start, window_end, city, branch, avg(rating) AS avg_rating
    FROM {assign_windows_sql("supermarket_invoices", "arrived_at", 60, 30)}
    GROUP BY ALL ORDER BY avg_rating NULLS FIRST, city NULLS FIRST
"""


def branch_rating_arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating per branch in one-minute sliding windows of recorded arrival time, lowest first."""
    job = partial(jobs.average_recent_ratings, clock="arrived_at")
    return over_backlog(spark, data_dir, INVOICES, job, stamped=True)


def branch_rating_processing_time_windows(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute the mean rating per branch in one-minute sliding processing-time windows, replaying drops in order."""
    return replay_drops(spark, data_dir, INVOICES, jobs.average_recent_ratings)


SCORECARD_SQL = f"""
    SELECT sold_at::DATE AS sale_day, city, branch, count(*) AS invoice_count,
        round(sum(total) FILTER (isfinite(total)), 2) AS revenue, avg(rating) FILTER (isfinite(rating)) AS avg_rating,
        count(*) FILTER (label = 'Amazing') AS amazing_count, count(*) FILTER (label = 'Good') AS good_count,
        count(*) FILTER (label = 'Average') AS average_count, count(*) FILTER (label = 'Bad') AS bad_count
    FROM (SELECT *, {RATING_LABEL} AS label FROM {TIMESTAMPED_INVOICES}) WHERE sold_at IS NOT NULL GROUP BY 1, 2, 3
"""


def branch_daily_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize invoice count, revenue and customer ratings per branch and day."""
    return over_backlog(spark, data_dir, INVOICES, jobs.score_branches)
