"""Jobs that route the article sales feed by country, writing running counts, per-country folders, or both."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import StreamingQuery

from dropwise.operators.aggregates import aggregate, count_by
from dropwise.session import cached
from dropwise.sources.drop_folder import DropFolder, read_stream
from dropwise.sources.feeds import ARTICLE_SALES
from dropwise.streaming.run import Run
from dropwise.streaming.sinks import (
    BatchWriter,
    Preview,
    for_each_batch,
    to_epoch_folders,
    to_record_store,
    to_routed_folders,
    with_route,
)
from dropwise.streaming.tables import (
    EpochTable,
    KeyedTable,
    RoutedTable,
    partition_by_hash,
    read_output,
)

# Country codes that get their own output folder unless the caller overrides `routes`.
DEFAULT_ROUTES = ("AT", "AI", "FR", "SE")

ROUTED_COLUMNS = ("sale_date", "country_code", "sold_units")


def count_sales_by_country(sales: DataFrame) -> DataFrame:
    return count_by(sales, ["country_code"], "sale_count")


def store_country_counts(
    spark: SparkSession, source: DropFolder, output: str, run: Run
) -> StreamingQuery:
    """Maintain one text file per country with its running sale count, e.g. `FR, 12`."""
    counts = count_sales_by_country(read_stream(spark, source, ARTICLE_SALES))
    return to_record_store(counts, "country_code", "sale_count", output, run)


def log_country_counts(
    spark: SparkSession, source: DropFolder, output: str | None, run: Run
) -> StreamingQuery:
    """Write the running counts updated by each batch to a single CSV file in that epoch's folder."""
    counts = count_sales_by_country(read_stream(spark, source, ARTICLE_SALES))
    return to_epoch_folders(
        counts,
        output,
        run,
        mode="update",
        preview=Preview(),
        format="csv",
        single_file=True,
    )


def fan_out_sales(
    spark: SparkSession,
    source: DropFolder,
    output: str,
    run: Run,
    *,
    routes: Sequence[str] = DEFAULT_ROUTES,
) -> StreamingQuery:
    """Append the sales of each country in `routes` to its own CSV folder, and drop all other rows."""
    sales = read_stream(spark, source, ARTICLE_SALES).select(*ROUTED_COLUMNS)
    return to_routed_folders(sales, "country_code", output, run, routes=routes)


def route_sales(
    spark: SparkSession, source: DropFolder, output: str, run: Run
) -> StreamingQuery:
    """Append every sale to a CSV folder derived from its country code, so no country is omitted."""
    sales = read_stream(spark, source, ARTICLE_SALES).select(*ROUTED_COLUMNS)
    return to_routed_folders(sales, "country_code", output, run)


def distribute_sales(
    spark: SparkSession,
    source: DropFolder,
    output: str,
    run: Run,
    *,
    routes: Sequence[str] = DEFAULT_ROUTES,
    before_routing: BatchWriter | None = None,
) -> StreamingQuery:
    """Read each batch once and write to three sinks: `output/archive`, `output/counts` and `output/routes`.

    Each sink tracks its committed batches, so a restart completes a partially written batch without duplicates.
    The `before_routing` hook is called with each batch before it is routed, and can stop the job by raising.
    """
    sales = read_stream(spark, source, ARTICLE_SALES)

    def assign_routes(df: DataFrame) -> DataFrame:
        return with_route(df.select(*ROUTED_COLUMNS), "country_code", routes)

    def sum_counts(df: DataFrame) -> DataFrame:
        return aggregate(df, ["country_code"], sale_count=F.sum("sale_count"))

    archive_table = EpochTable.declare(f"{output}/archive", sales, "json")
    counts_table = KeyedTable.declare(
        f"{output}/counts",
        count_sales_by_country(sales),
        part=partition_by_hash(["country_code"]),
    )
    routed_table = RoutedTable.declare(f"{output}/routes", assign_routes(sales), "csv")

    def write_batch(batch: DataFrame, epoch: int) -> None:
        with cached(batch):
            archive_table.append(batch, epoch)
            counts_table.fold(count_sales_by_country(batch), sum_counts, epoch)
            if before_routing:
                before_routing(batch, epoch)
            routed_table.append(assign_routes(batch), epoch)

    return for_each_batch(
        sales, write_batch, run, outputs=[archive_table, counts_table, routed_table]
    )


def reconcile_sales(spark: SparkSession, distributed: str) -> DataFrame:
    """Return the sale count per country from each of the three outputs of `distribute_sales`."""
    archived = count_by(
        read_output(spark, f"{distributed}/archive"), ["country_code"], "archived_rows"
    )
    stored = read_output(spark, f"{distributed}/counts").withColumnRenamed(
        "sale_count", "stored_count"
    )
    routed = count_by(
        read_output(spark, f"{distributed}/routes"), ["country_code"], "routed_rows"
    )
    all_counts = archived.unionByName(stored, allowMissingColumns=True).unionByName(
        routed, allowMissingColumns=True
    )
    sum_exprs = {name: coalesce(F.sum(name), lit(0)) for name in all_counts.columns[1:]}
    return aggregate(all_counts, ["country_code"], **sum_exprs)
