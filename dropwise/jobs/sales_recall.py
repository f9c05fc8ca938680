"""Article sales ingestion with support for recalling source files, which retracts their rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from dropwise import storage
from dropwise.operators.aggregates import aggregate
from dropwise.operators.relational import project
from dropwise.session import cached
from dropwise.sources.drop_folder import (
    DropFolder,
    file_path,
    build_stream_reader,
    read_stream,
)
from dropwise.sources.feeds import ARTICLE_SALES
from dropwise.streaming.run import Run
from dropwise.streaming.sinks import for_each_batch
from dropwise.streaming.tables import ChangeLog, SnapshotTable

_FILE_KEYS = ["file_path"]


def load_recallable_sales(
    spark: SparkSession, source: DropFolder, output: str, run: Run
) -> StreamingQuery:
    """Load sales with their source file path into `output/sales`, and counts per country into `output/counts`.

    Both exclude recalled files. Requests from `recall_files` are part of the stream, so they are applied exactly
    once, while the job runs or at its next start. Only the stored rows of the recalled files are looked up.
    """
    storage.make_folder(spark, f"{output}/requests")
    requests = (
        build_stream_reader(spark)
        .schema("file_path string")
        .parquet(f"{output}/requests")
    )
    sales = read_stream(spark, source, ARTICLE_SALES).withColumn(
        "file_path", file_path()
    )
    events = sales.withColumn("is_sale", lit(True)).unionByName(
        requests, allowMissingColumns=True
    )

    def with_row_id(df: DataFrame) -> DataFrame:
        return df.select(sales.columns).withColumn(
            "row_id", monotonically_increasing_id()
        )

    def to_count_deltas(df: DataFrame, sign: int) -> DataFrame:
        return project(df, "country_code", sale_count=lit(sign).cast("long"))

    recall_log = ChangeLog.declare(
        f"{output}/recalled", requests, keys=_FILE_KEYS, unique=_FILE_KEYS
    )
    sales_log = ChangeLog.declare(
        f"{output}/sales",
        with_row_id(sales),
        keys=_FILE_KEYS,
        unique=[*_FILE_KEYS, "row_id"],
    )
    counts = SnapshotTable.declare(f"{output}/counts", to_count_deltas(sales, 1))

    def write_batch(batch: DataFrame, epoch: int) -> None:
        with cached(batch):
            recall_log.append(
                batch.where("is_sale IS NULL").select(_FILE_KEYS).distinct(), epoch
            )
            retracted = sales_log.matching(recall_log.read_epoch(epoch), epoch)
            new_sales = batch.where("is_sale")
            sales_log.append(
                with_row_id(new_sales).join(
                    recall_log.near(new_sales, epoch + 1), _FILE_KEYS, "left_anti"
                ),
                epoch,
                retracted,
            )
        partial_counts = (
            counts.read()
            .union(to_count_deltas(sales_log.read_epoch(epoch), 1))
            .union(to_count_deltas(retracted, -1))
        )
        counts.replace(
            aggregate(partial_counts, ["country_code"], sale_count=F.sum("sale_count")),
            epoch,
        )

    return for_each_batch(
        events, write_batch, run, outputs=[recall_log, sales_log, counts]
    )


def recall_files(
    spark: SparkSession, loaded: str, paths: Sequence[str] | DataFrame
) -> None:
    """Request that the job writing to `loaded` retract the rows of the given files. Recalls are idempotent.

    `paths` is either the original source file paths or a DataFrame of the `file_path` values stored with their rows.
    """
    if not isinstance(paths, DataFrame):
        paths = spark.createDataFrame(
            [(storage.qualify_path(spark, path),) for path in paths], "file_path string"
        )
    staging_dir = storage.OwnFolder(spark, f"{loaded}/requests", "_request")
    paths.select(_FILE_KEYS).write.parquet(staging_dir.path)
    staging_dir.publish(f"{loaded}/requests/{staging_dir.path.rpartition('/_')[2]}")
