"""Point-of-sale (POS) invoice ingestion: timestamping, deduplication and validation."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from dropwise.functions.labels import first_failed_rule
from dropwise.functions.numbers import finite_or_null
from dropwise.functions.times import batch_time
from dropwise.jobs.invoice_ratings import with_sale_time
from dropwise.operators.aggregates import deduplicate_stream
from dropwise.sources.drop_folder import DropFolder, read_stream
from dropwise.sources.feeds import INVOICES
from dropwise.streaming.run import Run
from dropwise.streaming.sinks import to_epoch_folders, to_files, to_table_or_quarantine

TAX_RATE = 0.05

# Allowed difference between actual and expected amounts, since POS terminals report only whole cents.
AMOUNT_TOLERANCE = 0.025


def stamp_invoices(
    spark: SparkSession, source: DropFolder, output: str, run: Run
) -> StreamingQuery:
    """Append every invoice to a table, with its batch timestamp as `ingestion_timestamp`."""
    invoices = read_stream(spark, source, INVOICES, delivery=True)
    return to_files(
        invoices.withColumn("ingestion_timestamp", batch_time()), output, run
    )


def drop_resent_invoices(
    spark: SparkSession, source: DropFolder, output: str, run: Run
) -> StreamingQuery:
    """Deduplicate invoices on all columns and append each first occurrence. An amended invoice counts as new.

    A POS terminal may resend an invoice at any time, so deduplication state never expires.
    """
    deduplicated = deduplicate_stream(read_stream(spark, source, INVOICES))
    return to_epoch_folders(deduplicated, output, run.with_large_state(), mode="update")


def invoice_validation_error() -> Column:
    """Return the first rule an invoice fails, or null if it is valid. Requires `sold_at`. Refunds are valid."""
    net_amount = col("unit_price") * col("quantity")
    has_amounts = reduce(
        and_,
        (
            finite_or_null(name).isNotNull()
            for name in ("unit_price", "quantity", "tax", "total")
        ),
    )
    return first_failed_rule(
        missing_id=col("invoice_id").isNull(),
        bad_time=col("sold_at").isNull(),
        missing_amount=~has_amounts,
        tax_mismatch=F.abs(col("tax") - TAX_RATE * net_amount) > AMOUNT_TOLERANCE,
        total_mismatch=F.abs(col("total") - (net_amount + col("tax")))
        > AMOUNT_TOLERANCE,
        bad_rating=~col("rating").between(1, 10),
    )


def validate_invoices(
    spark: SparkSession, source: DropFolder, output: str, run: Run
) -> StreamingQuery:
    """Append valid invoices with `sold_at` to `output/accepted`, and invalid ones to `output/quarantine`."""
    validated = with_sale_time(read_stream(spark, source, INVOICES)).withColumn(
        "reason", invoice_validation_error()
    )
    return to_table_or_quarantine(
        validated,
        output,
        run,
        accepted=[*INVOICES.columns, "sold_at"],
        quarantined=INVOICES.columns,
    )
