"""Watermark heartbeats. Spark only advances a watermark when rows arrive, so an idle feed would stall it."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dropwise import storage
from dropwise.functions.times import WATERMARK_OFFSET_MICROS, shift_timestamp
from dropwise.sources.drop_folder import DropFolder, read_stream
from dropwise.sources.feeds import TIME, Feed, Field

END_OF_INPUT = datetime.max.replace(tzinfo=UTC)

_HEARTBEAT_FEED = Feed("clock", (Field("complete_until", "complete_until", TIME),))


def advance_clock(spark: SparkSession, clock: str, complete_until: datetime) -> None:
    """Write a heartbeat to the `clock` folder, signaling that all data up to `complete_until` has been delivered."""
    timestamp = (
        complete_until.astimezone(UTC).replace(tzinfo=None).isoformat(" ", "seconds")
    )
    storage.write_text(
        spark,
        f"{clock}/{uuid.uuid4().hex}.csv",
        f"{_HEARTBEAT_FEED.headers[0]}\n{timestamp}\n",
    )


def with_heartbeat_watermark(
    df: DataFrame, time_col: str, delay: str, clock: str
) -> DataFrame:
    """Set a watermark driven by both the event time in `time_col` and the heartbeats in the `clock` folder.

    `time_col` is shifted forward by `WATERMARK_OFFSET_MICROS` and must be shifted back after the stateful operator.
    """
    spark = df.sparkSession
    storage.make_folder(spark, clock)
    heartbeats_df = (
        read_stream(spark, DropFolder(clock), _HEARTBEAT_FEED)
        .toDF(time_col)
        .withColumn("_tick", lit(True))
    )
    # Spark pushes filters below a watermark unless they reference its column, so the heartbeat filter references it.
    # Heartbeats also carry placeholder strings to pass the null checks on join keys.
    # The placeholders must be nullable, or Spark would read stored nulls as strings in a heartbeat-only batch.
    placeholders = {
        name: col(time_col).cast("string")
        for name, data_type in df.dtypes
        if data_type == "string"
    }
    combined_df = df.unionByName(
        heartbeats_df.withColumns(placeholders), allowMissingColumns=True
    )
    watermarked_df = combined_df.withColumn(
        time_col, shift_timestamp(time_col, WATERMARK_OFFSET_MICROS)
    ).withWatermark(time_col, delay)
    return watermarked_df.where(col("_tick").isNull() | col(time_col).isNull()).drop(
        "_tick"
    )
