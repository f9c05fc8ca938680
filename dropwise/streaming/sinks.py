"""Streaming sinks. Every sink is checkpointed, and none collects a full micro-batch to the driver."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    regexp_extract,
    regexp_replace,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from dropwise import storage
from dropwise.functions.names import NULL_KEY_NAME, safe_name
from dropwise.operators.joins import join_incrementally
from dropwise.operators.relational import Order, all_not_null
from dropwise.session import cached, settings
from dropwise.streaming.run import Run
from dropwise.streaming.tables import (
    WRITE_OPTIONS,
    ChangeLog,
    EpochTable,
    KeyedTable,
    Output,
    SnapshotTable,
    force_evaluation,
)
from dropwise.task_files import NamedFileWriter

BatchWriter = Callable[[DataFrame, int], None]

# Delimiter between the key and value of a stored record, e.g. "FR, 12".
RECORD_SEPARATOR = ", "


@dataclass(frozen=True)
class Preview:
    """Console preview of the first rows of each batch. Does not limit the rows written."""

    rows: int = 20
    truncate: bool = True

    def show(self, batch_df: DataFrame, epoch: int) -> None:
        print(f"Batch: {epoch}")
        batch_df.show(self.rows, self.truncate)


def for_each_batch(
    stream: DataFrame,
    write_batch: BatchWriter,
    run: Run,
    *,
    mode: str = "append",
    outputs: Sequence[Output] = (),
) -> StreamingQuery:
    """Call `write_batch` with each micro-batch and its epoch ID. `outputs` lists the tables it writes to."""

    def write_with_aqe(batch_df: DataFrame, epoch: int) -> None:
        # Spark disables AQE for stateful streams. Re-enable it downstream of the state to split skewed joins.
        with settings(batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            write_batch(batch_df, epoch)

    _validate_checkpoint_matches_outputs(run, outputs)
    return run.start(
        stream.sparkSession,
        stream.writeStream.outputMode(mode).foreachBatch(write_with_aqe),
    )


def for_each_row(
    stream: DataFrame, writer: object, run: Run, *, mode: str = "append"
) -> StreamingQuery:
    """Process each row on the executors with a function or an object that has a `process` method.

    Delivery is at-least-once, so the writer must be idempotent.
    """
    return run.start(
        stream.sparkSession, stream.writeStream.outputMode(mode).foreach(writer)
    )


def to_console(
    stream: DataFrame,
    run: Run,
    *,
    mode: str = "append",
    preview: Preview = Preview(),
    order: Order = Order(),
) -> StreamingQuery:
    """Preview each batch, fetching only the displayed rows. Spark's console sink collects the whole batch."""

    def show_batch(batch_df: DataFrame, epoch: int) -> None:
        with cached(batch_df):
            force_evaluation(batch_df)
            preview.show(order.sort(batch_df), epoch)

    return for_each_batch(stream, show_batch, run, mode=mode)


def to_epoch_folders(
    stream: DataFrame,
    output: str | None,
    run: Run,
    *,
    mode: str = "append",
    preview: Preview | None = None,
    format: str = "parquet",
    single_file: bool = False,
) -> StreamingQuery:
    """Write each batch's new rows or updated groups to a separate directory.

    `single_file` repartitions each batch to one partition, so use it only for small aggregates.
    If `output` is None, the rows are only previewed.
    """
    if output is None:
        return to_console(stream, run, mode=mode, preview=preview or Preview())
    table = EpochTable.declare(output, stream, format)

    def write_batch(batch_df: DataFrame, epoch: int) -> None:
        table.append(batch_df.repartition(1) if single_file else batch_df, epoch)
        if preview:
            preview.show(table.read_epoch(epoch), epoch)

    return for_each_batch(stream, write_batch, run, mode=mode, outputs=[table])


def to_snapshot(
    stream: DataFrame,
    output: str | None,
    run: Run,
    *,
    preview: Preview | None = None,
    order: Order = Order(),
) -> StreamingQuery:
    """Overwrite the output with the complete aggregation result after each batch, sorted by `order`.

    If `output` is None, the result is only previewed.
    """
    if output is None:
        return to_console(
            stream, run, mode="complete", preview=preview or Preview(), order=order
        )
    table = SnapshotTable.declare(output, stream, order=order)

    def write_batch(batch_df: DataFrame, epoch: int) -> None:
        table.replace(batch_df, epoch)
        if preview:
            preview.show(table.read(), epoch)

    return for_each_batch(stream, write_batch, run, mode="complete", outputs=[table])


def to_report(
    stream: DataFrame,
    build_report: Callable[[DataFrame], DataFrame],
    output: str,
    run: Run,
) -> StreamingQuery:
    """Apply `build_report` to the complete result after each batch and overwrite the output with it.

    Use this for final transformations that streaming does not support, such as ranking.
    """
    table = SnapshotTable.declare(output, build_report(stream))
    return for_each_batch(
        stream,
        lambda df, epoch: table.replace(build_report(df), epoch),
        run,
        mode="complete",
        outputs=[table],
    )


def to_upserts(
    stream: DataFrame, output: str, run: Run, *, keys: Sequence[str], part: str
) -> StreamingQuery:
    """Upsert the groups updated by each batch into a `KeyedTable`."""
    table = KeyedTable.declare(output, stream, part=part)
    return for_each_batch(
        stream,
        lambda df, epoch: table.upsert(df, keys, epoch),
        run,
        mode="update",
        outputs=[table],
    )


def to_incremental_join(
    stream: DataFrame,
    split_sides: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
    keys: Sequence[str],
    output: str | None,
    run: Run,
    *,
    preview: Preview = Preview(),
) -> StreamingQuery:
    """Incrementally join the two sides returned by `split_sides` across all batches, writing each match once.

    Join state is kept without expiry in a table under the checkpoint directory. Each batch runs a regular join against
    the stored rows for its keys, so AQE can split skewed keys. Spark's state store would pin each key to one task.
    """
    left, right = split_sides(stream)

    def union_sides(left: DataFrame, right: DataFrame) -> DataFrame:
        df = left.withColumn("_is_left", lit(True)).unionByName(
            right.withColumn("_is_left", lit(False)), True
        )
        return df.where(all_not_null(*keys))

    def split_state(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return df.where("_is_left").select(left.columns), df.where(
            "NOT _is_left"
        ).select(right.columns)

    join_state = ChangeLog.declare(
        f"{run.checkpoint}/waiting", union_sides(left, right), keys=list(keys)
    )
    output_table = output and EpochTable.declare(output, left.join(right, list(keys)))

    def write_batch(batch_df: DataFrame, epoch: int) -> None:
        with cached(batch_df):
            join_state.append(union_sides(*split_sides(batch_df)), epoch)
        new_df = join_state.read_epoch(epoch)
        joined_df = join_incrementally(
            split_state(new_df), split_state(join_state.near(new_df, epoch)), keys
        )
        if output_table:
            output_table.append(joined_df, epoch)
        preview.show(
            output_table.read_epoch(epoch) if output_table else joined_df, epoch
        )

    return for_each_batch(
        stream, write_batch, run, outputs=[output_table] if output_table else []
    )


def to_table_or_quarantine(
    stream: DataFrame,
    output: str,
    run: Run,
    *,
    accepted: Sequence[str],
    quarantined: Sequence[str],
) -> StreamingQuery:
    """Append each row to either the accepted or the quarantine table, selecting the columns given for that table.

    Rows with a null `reason` go to `output/accepted`. The rest go to `output/quarantine`, along with the reason.
    """
    is_valid = col("reason").isNull()
    accepted_table = EpochTable.declare(f"{output}/accepted", stream.select(*accepted))
    quarantine_table = EpochTable.declare(
        f"{output}/quarantine", stream.select(*quarantined, "reason")
    )

    def write_batch(batch_df: DataFrame, epoch: int) -> None:
        with cached(batch_df):
            accepted_table.append(batch_df.where(is_valid).select(*accepted), epoch)
            quarantine_table.append(
                batch_df.where(~is_valid).select(*quarantined, "reason"), epoch
            )

    return for_each_batch(
        stream, write_batch, run, outputs=[accepted_table, quarantine_table]
    )


def to_files(
    stream: DataFrame,
    output: str,
    run: Run,
    *,
    format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append rows exactly once using Spark's file sink. Spark reads only the files committed to its metadata log.

    CSV columns are read back by position, so for CSV the `partition_by` columns must come last.
    """
    _validate_checkpoint_matches_outputs(run, [Output.declare(output, stream, format)])
    writer = stream.writeStream.format(format).options(
        path=output, **WRITE_OPTIONS.get(format, {})
    )
    return run.start(stream.sparkSession, writer.partitionBy(*partition_by))


def with_route(
    df: DataFrame, key: str, routes: Sequence[str] | None = None
) -> DataFrame:
    """Add a `route` column with each row's directory name. If `routes` is given, keep only rows with those keys."""
    if routes is not None:
        df = df.where(col(key).isin(*routes))
    return df.withColumn("route", safe_name(col(key)))


def to_routed_folders(
    stream: DataFrame,
    key: str,
    output: str,
    run: Run,
    *,
    routes: Sequence[str] | None = None,
) -> StreamingQuery:
    """Append headerless CSV files, partitioned by the value of `key`.

    All routes are written in a single pass with no shuffle, so a skewed key does not cause straggler tasks.
    """
    return to_files(
        with_route(stream, key, routes),
        output,
        run,
        format="csv",
        partition_by=["route"],
    )


def to_record_store(
    stream: DataFrame, key: str, value: str, output: str, run: Run
) -> StreamingQuery:
    """Write one small text file per aggregation key, overwriting all of them after each batch."""
    spark = stream.sparkSession
    storage.make_folder(spark, output)
    text = concat_ws("", col(key), lit(RECORD_SEPARATOR), col(value), lit("\n"))
    records_df = stream.select(safe_name(col(key)).alias("name"), text.alias("text"))
    return for_each_row(
        records_df, NamedFileWriter(storage.to_uri(spark, output)), run, mode="complete"
    )


def read_record_store(spark: SparkSession, output: str) -> DataFrame:
    """Read the records written by `to_record_store` as string columns `key`, `value` and `record_text`."""
    text = regexp_replace("value", r"\n\z", "")
    records_df = spark.read.text(output, wholetext=True).select(
        "_metadata.file_name", text.alias("record_text")
    )
    pattern = rf"(?s)\A(.*){RECORD_SEPARATOR}(.*)\z"
    return records_df.select(
        when(
            col("file_name") != NULL_KEY_NAME, regexp_extract("record_text", pattern, 1)
        ).alias("key"),
        regexp_extract("record_text", pattern, 2).alias("value"),
        "record_text",
    )


def _validate_checkpoint_matches_outputs(run: Run, outputs: Sequence[Output]) -> None:
    """Reject a new checkpoint if any output already has data.

    A new checkpoint restarts epoch IDs at 0, so the output would skip new batches as replays.
    """
    for output in outputs:
        if not output.is_empty() and not run.has_begun(output.spark):
            raise ValueError(
                f"{output.root} was written under another checkpoint than {run.checkpoint}"
            )
