"""Spark session creation and configuration."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Target on-disk or shuffle bytes per sort or aggregation task. Narrow rows take about 20x as much in memory.
TASK_BYTES = 8 * 2**20


def build_session(
    app_name: str = "dropwise",
    master: str | None = None,
    options: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a UTC session tuned for drop folders. The library also works with any other classic Spark session."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Query plans are rebuilt for every batch, so cache their generated code and disable call site capture.
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    spark = builder.config(map={**defaults, **(options or {})}).getOrCreate()
    for key, value in filter_unset_config(spark, get_small_file_config(spark)).items():
        spark.conf.set(key, str(value))
    return spark


def get_small_file_config(spark: SparkSession) -> dict[str, object]:
    """Return config for reading many small files. File sources read it from the session, not from the query."""
    return {
        # Avoid one listing task per file in a batch. Keep a minimum, as a cluster may start small and scale up.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": max(
            16, spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": 512 * 2**10,
    }


def get_shuffle_config(batch_df: DataFrame) -> dict[str, object]:
    """Return config that scales task count, rather than task size, with the size of a batch of files.

    The initial shuffle partition count assumes full input splits; adaptive execution coalesces small partitions.
    """
    conf = batch_df.sparkSession._jsparkSession.sessionState().conf()
    split_bytes = conf.filesMaxPartitionBytes()
    num_partitions = math.ceil(
        batch_df.rdd.getNumPartitions() * split_bytes / TASK_BYTES
    )
    return {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": max(
            num_partitions, conf.numShufflePartitions()
        ),
        "spark.sql.files.maxPartitionBytes": min(split_bytes, TASK_BYTES),
        **filter_unset_config(
            batch_df.sparkSession,
            {"spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES},
        ),
    }


def filter_unset_config(
    spark: SparkSession, values: Mapping[str, object]
) -> dict[str, object]:
    """Return the entries of `values` whose keys are not already set on the session."""
    return {
        key: value for key, value in values.items() if spark.conf.get(key, None) is None
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark SQL config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a `with` block. Lineage is kept, so losing an executor only causes recomputation.

    Spark misses the cache for a stateful batch that occurs twice in one plan; use `storage.spilled` in that case.
    """
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
