"""Stream-stream joins that buffer reports until matching rows arrive."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from dropwise import storage
from dropwise.functions.times import WATERMARK_OFFSET_MICROS, shift_timestamp
from dropwise.jobs.country_lookups import REPORT_KEYS, load_gdp
from dropwise.operators.joins import TimeBoundedJoin
from dropwise.operators.relational import all_not_null, project
from dropwise.operators.windows import report_watermark_offset
from dropwise.sources.drop_folder import DropFolder, read_stream
from dropwise.sources.feeds import GDP_POPULATION, LIFE_EXPECTANCY, Feed
from dropwise.streaming.clock import with_heartbeat_watermark
from dropwise.streaming.run import Run
from dropwise.streaming.sinks import Preview, for_each_batch, to_incremental_join
from dropwise.streaming.tables import EpochTable


def match_streams(
    spark: SparkSession,
    source: DropFolder,
    gdp_source: DropFolder,
    output: str | None,
    run: Run,
) -> StreamingQuery:
    """Join the life expectancy and GDP streams on country and year, with no time bound."""
    gdp_stream = read_stream(spark, gdp_source, GDP_POPULATION)
    reports = read_stream(spark, source, LIFE_EXPECTANCY)
    gdp_stream = project(gdp_stream, *REPORT_KEYS, value="gdp", is_gdp=lit(True))
    reports = project(reports, *REPORT_KEYS, value="life_years", is_gdp=lit(False))

    def split_join_sides(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        gdp = df.where("is_gdp")
        life = df.where("NOT is_gdp")
        return project(gdp, *REPORT_KEYS, gdp="value"), project(
            life, *REPORT_KEYS, life_years="value"
        )

    return to_incremental_join(
        gdp_stream.union(reports),
        split_join_sides,
        REPORT_KEYS,
        output,
        run,
        preview=Preview(20),
    )


def match_years_with_status(
    spark: SparkSession,
    source: DropFolder,
    lookup: DropFolder,
    output: str | None,
    run: Run,
) -> StreamingQuery:
    """Join the GDP table with two projections of the report stream: life expectancy and development status.

    Each value joins to every status ever reported for its country and year, so revisions cause join fan-out.
    """
    gdp = load_gdp(spark, lookup).select(*REPORT_KEYS, "gdp")

    def split_join_sides(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
        enriched = reports.join(gdp, REPORT_KEYS).select(
            *REPORT_KEYS, "gdp", "life_years"
        )
        return enriched, reports.select(*REPORT_KEYS, "dev_status")

    return to_incremental_join(
        read_stream(spark, source, LIFE_EXPECTANCY),
        split_join_sides,
        REPORT_KEYS,
        output,
        run,
        preview=Preview(20),
    )


def match_streams_within(
    spark: SparkSession,
    source: DropFolder,
    gdp_source: DropFolder,
    output: str,
    run: Run,
    *,
    clock: str,
    wait_days: int = 70,
    lateness: str = "1 hour",
    cells: int = 4,
) -> StreamingQuery:
    """Left join reports to GDP rows that arrive within `wait_days` of them, emitting unmatched reports on timeout.

    State holds rows for one join window only, and reports with a null key or timestamp are emitted immediately. Rows
    may arrive out of order by less than `lateness`. When a feed is idle or the input has ended, call `advance_clock`
    on the `clock` folder to advance the watermark and expire buffered rows. Each key's rows are distributed across
    up to `cells` squared tasks, limited by the checkpoint's partition count.
    """
    run.pin(spark, "cells", cells)
    # An existing checkpoint with no recorded partition count has its state in the full grid and must keep that layout.
    num_partitions = int(
        run.remember(
            spark,
            "partitions",
            0 if run.has_begun(spark) else run.first_partitions(spark),
        )
    )
    max_wait = timedelta(days=wait_days)
    join = TimeBoundedJoin(
        REPORT_KEYS,
        "life_arrived_at",
        "gdp_arrived_at",
        max_wait,
        cells,
        num_partitions or None,
    )

    def read_join_side(
        folder: DropFolder, feed: Feed, value_column: str, time_column: str
    ) -> DataFrame:
        return project(
            read_stream(spark, folder, feed, delivery=True),
            *REPORT_KEYS,
            value_column,
            **{time_column: "arrived_at"},
        )

    def filter_and_watermark(df: DataFrame, time_column: str) -> DataFrame:
        return with_heartbeat_watermark(
            df.where(all_not_null(*REPORT_KEYS, time_column)),
            time_column,
            lateness,
            clock,
        )

    reports = read_join_side(source, LIFE_EXPECTANCY, "life_years", join.left_time)
    gdp_stream = read_join_side(gdp_source, GDP_POPULATION, "gdp", join.right_time)
    joined = join.start(
        filter_and_watermark(reports, join.left_time),
        filter_and_watermark(gdp_stream, join.right_time),
    )
    original_times = {
        name: shift_timestamp(name, -WATERMARK_OFFSET_MICROS)
        for name in (join.left_time, join.right_time)
    }
    unjoinable_reports = reports.where(~all_not_null(*REPORT_KEYS, join.left_time))
    results = joined.withColumns(original_times).unionByName(
        unjoinable_reports, allowMissingColumns=True
    )
    table = EpochTable.declare(output, join.settle(results))

    def write_batch(batch: DataFrame, epoch: int) -> None:
        # Spill the batch because `settle` reads it twice and the join must run only once.
        with storage.spilled(batch) as spilled_batch:
            table.append(join.settle(spilled_batch), epoch)

    results = report_watermark_offset(results, lit(WATERMARK_OFFSET_MICROS))
    return for_each_batch(results, write_batch, run.with_large_state(), outputs=[table])
