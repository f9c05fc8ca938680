"""Intermediate tables on shared storage, and running totals over tables of any size."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sha2, spark_partition_id, unhex

from dropwise import storage
from dropwise.session import settings

# Once a table is written, its upstream shuffle files are never read again.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Workspace:
    """A temporary directory of tables under the session's checkpoint directory, removed when the application ends.

    Materialising a table truncates lineage in a way that survives executor loss, and freezes any values that depend
    on partitioning. It also helps with skewed keys: Spark splits them in a join with a materialised aggregate, but
    not in a join with an aggregate computed in the same query.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = storage.create_work_folder(spark, label)
        self._numbers = count()

    def new_path(self) -> str:
        return f"{self._folder.path}/{next(self._numbers)}"

    def store(self, df: DataFrame) -> DataFrame:
        path = self.new_path()
        with shuffle_cleanup(self._spark):
            df.write.parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        self._folder.remove()


@contextmanager
def scratch(spark: SparkSession, label: str) -> Iterator[Workspace]:
    """Yield a temporary workspace that is removed when the context exits."""
    workspace = Workspace(spark, label)
    try:
        yield workspace
    finally:
        workspace.remove()


def shuffle_cleanup(spark: SparkSession):
    """Return a context manager in which each action's shuffle files are deleted as soon as it finishes."""
    return settings(spark, _SHUFFLE_CLEANUP_CONF)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialise a DataFrame for the lifetime of the application."""
    return Workspace(df.sparkSession, label).store(df)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select the `doc_id` and `text` columns used by the operators, dropping rows with a null id."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string")).where(
        col("doc_id").isNotNull()
    )


def text_digest() -> Column:
    """Return the SHA-256 digest of the `text` column, treating null as an empty string."""
    return unhex(sha2(coalesce(col("text").cast("string"), lit("")), 256))


def unused_column_name(df: DataFrame, suffix: str) -> str:
    """Return a temporary column name that is longer than any existing one, so it cannot collide."""
    return "_" * max(map(len, df.columns)) + suffix


def deduplicate_by_id(df: DataFrame, order_by: Column) -> DataFrame:
    """Keep the first row per `doc_id`, sorted by `order_by`. Spark drops most duplicates before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy(order_by))
    row_number_col = unused_column_name(df, "place")
    return (
        df.withColumn(row_number_col, row_number)
        .where(col(row_number_col) == 1)
        .drop(row_number_col)
    )


def with_unique_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null id and deduplicate by id, keeping the row with the smallest text digest.

    The duplicate check reads only the ids, which avoids shuffling the text when ids are already unique.
    """
    docs = docs.where(col("doc_id").isNotNull())
    max_rows_per_id = docs.groupBy("doc_id").count().agg(F.max("count")).first()[0]
    return (
        deduplicate_by_id(docs, text_digest())
        if max_rows_per_id and max_rows_per_id > 1
        else docs
    )


def with_running_total(
    df: DataFrame,
    output_col: str,
    amount: Column,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of `amount` over all preceding rows, grouped by `group_cols` and ordered by `order_cols`.

    A plain window would send each group to a single task. Instead, rows are range-partitioned and summed within each
    partition, and only one subtotal per partition and group is accumulated across tasks.
    """
    partitioned = stored(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_range", spark_partition_id()
        ),
        "ranges",
    )

    def sum_preceding(
        value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(value).over(window), lit(0))

    keys = [*group_cols, "_range"]
    subtotals = partitioned.groupBy(*keys).agg(F.sum(amount).alias("_total"))
    partition_offsets = subtotals.select(
        *keys, sum_preceding(col("_total"), group_cols, ["_range"]).alias("_base")
    )
    local_sums = partitioned.withColumn(
        output_col, sum_preceding(amount, keys, order_cols)
    )
    return local_sums.join(partition_offsets, keys).select(
        *df.columns, (col(output_col) + col("_base")).alias(output_col)
    )
