"""Jobs that run user-supplied logic: SQL on any feed, or a per-row function."""

from collections.abc import Callable

from pyspark.sql import Row, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dropwise.functions.labels import RATING_LABEL_FUNCTION
from dropwise.functions.udfs import SqlFunction, register
from dropwise.jobs.sales_routing import count_sales_by_country
from dropwise.operators.relational import filter_rows, sql
from dropwise.sources.drop_folder import DropFolder, read_stream
from dropwise.sources.feeds import ARTICLE_SALES, resolve_feed
from dropwise.streaming.run import Run
from dropwise.streaming.sinks import (
    Preview,
    for_each_row,
    to_epoch_folders,
    to_snapshot,
)


def run_sql(
    spark: SparkSession,
    source: DropFolder,
    output: str | None,
    run: Run,
    *,
    schema: str,
    statement: str,
    view: str = "feed",
    mode: str = "append",
    condition: str = "true",
    own_headings: bool = False,
    function_name: str = "label_rating",
    function: SqlFunction | Callable[..., str] = RATING_LABEL_FUNCTION,
    max_files: int | None = None,
    preview_rows: int = 20,
    truncate: bool = True,
) -> StreamingQuery:
    """Run a SQL statement on any drop folder, and emit new rows, updated groups or the complete result.

    `schema` is a feed name or a DDL string such as `id BIGINT, note STRING`. Rows matching `condition` are exposed as
    `view`, using the source header names if `own_headings` is set. `function` is registered for the statement as
    `function_name`. `mode` is the output mode: `append`, `update` or `complete`.
    """
    feed = resolve_feed(schema).as_headed() if own_headings else resolve_feed(schema)
    register(spark, function_name, function)
    result = sql(
        spark,
        statement,
        **{
            view: filter_rows(
                read_stream(spark, source, feed, max_files=max_files), condition
            )
        },
    )
    preview = Preview(preview_rows, truncate)
    if mode == "complete":
        return to_snapshot(result, output, run, preview=preview)
    return to_epoch_folders(result, output, run, mode=mode, preview=preview)


def hand_over_sales(
    spark: SparkSession,
    source: DropFolder,
    run: Run,
    *,
    writer: Callable[[Row], None],
    mode: str = "append",
    condition: str = "true",
) -> StreamingQuery:
    """Call `writer` on the executors for each sale, or for each country's running sales count.

    Sales are filtered by `condition`. Mode `append` emits each sale, `update` the counts that changed in a batch,
    and `complete` all counts after every batch. `writer` may also be an object with `open`, `process` and `close`.
    A writer failure stops the job, and a restart replays the uncommitted batch.
    """
    sales = filter_rows(read_stream(spark, source, ARTICLE_SALES), condition)
    return for_each_row(
        sales if mode == "append" else count_sales_by_country(sales),
        writer,
        run,
        mode=mode,
    )
