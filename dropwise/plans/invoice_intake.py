"""Plans for ingesting point-of-sale invoices."""

from pyspark.sql import DataFrame, SparkSession

from dropwise.jobs import invoice_intake as jobs
from dropwise.plans.replay import replay_drops, over_backlog
from dropwise.plans.sql_parts import TIMESTAMPED_INVOICES
from dropwise.sources.feeds import INVOICES


def invoice_ingest_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice's drop number and the timestamp of the micro-batch that ingested it."""
    ingested_df = replay_drops(
        spark, data_dir, INVOICES, jobs.stamp_invoices, stamped=True
    )
    return ingested_df.select("invoice_id", "drop_no", "ingestion_timestamp")


DISTINCT_INVOICES_SQL = (
    "SELECT DISTINCT * EXCLUDE (drop_no, arrived_at) FROM supermarket_invoices"
)


def invoice_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate invoices that were delivered more than once."""
    return over_backlog(spark, data_dir, INVOICES, jobs.drop_resent_invoices)


INVALID_INVOICES_SQL = f"""
    SELECT invoice_id, sale_date, sale_time, total, rating, CASE
        WHEN invoice_id IS NULL THEN 'missing_id'
        WHEN sold_at IS NULL THEN 'bad_time'
        WHEN quantity IS NULL OR (isfinite(unit_price) AND isfinite(tax) AND isfinite(total)) IS NOT TRUE
            THEN 'missing_amount'
        WHEN abs(tax - unit_price * quantity * 0.05) > 0.025 THEN 'tax_mismatch'
        WHEN abs(total - (unit_price * quantity + tax)) > 0.025 THEN 'total_mismatch'
        WHEN isnan(rating) OR rating < 1 OR rating > 10 THEN 'bad_rating'
    END AS reason
    FROM {TIMESTAMPED_INVOICES} WHERE reason IS NOT NULL
"""


def invoice_validation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined invoices, each with the first validation rule it failed."""
    quarantine_df = over_backlog(
        spark, data_dir, INVOICES, jobs.validate_invoices, result="quarantine"
    )
    return quarantine_df.select(
        "invoice_id", "sale_date", "sale_time", "total", "rating", "reason"
    )
