from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from dropwise.operators.aggregates import aggregate
from dropwise.operators.relational import Order
from dropwise.session import settings
from dropwise.streaming.tables import (
    ChangeLog,
    EpochTable,
    KeyedTable,
    RoutedTable,
    SnapshotTable,
    partition_by_hash,
    list_leftovers,
)
from tests.comparison import assert_rows_equal, collect_rows
from tests.odd_rows import LINE_BREAKS, TEXTS


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(rows, "key string, n bigint").coalesce(2)


def add_up(rows):
    return aggregate(rows, ["key"], n=F.sum("n"))


@pytest.mark.parametrize("format", ["parquet", "json", "csv"])
def test_epoch_append_is_idempotent_and_round_trips_values(bench, pairs, format):
    rows = [(text, 1) for text in LINE_BREAKS + TEXTS] + [(None, None)]
    table = EpochTable.declare(bench.output, pairs(), format)
    assert bench.rows() == []

    table.append(pairs(*rows), 0)
    table.append(pairs(("replayed", 1)), 0)

    assert_rows_equal(bench.rows(), rows)


def test_failed_write_is_not_visible_and_can_be_retried(bench, pairs):
    table = EpochTable.declare(bench.output, pairs())
    with pytest.raises(PySparkException):
        table.append(pairs(("a", 1), ("b", 0)).withColumn("n", expr("1 div n")), 0)
    assert bench.rows() == []

    table.append(pairs(("a", 1)), 0)

    assert bench.rows() == [("a", 1)]


def test_redeclaring_table_with_different_partitioning_raises(bench, pairs):
    KeyedTable.declare(bench.output, pairs(), part=partition_by_hash(["key"], 4))

    KeyedTable.declare(bench.output, pairs(), part=partition_by_hash(["key"], 4))
    with pytest.raises(ValueError, match="different"):
        KeyedTable.declare(bench.output, pairs(), part=partition_by_hash(["key"], 8))


def test_snapshot_cleanup_preserves_versions_from_previous_runs(bench, pairs):
    SnapshotTable.store(bench.output, pairs(("earlier run", 0)))
    table = SnapshotTable.declare(bench.output, pairs())

    for epoch in (0, 1, 2, 3, 3):
        table.replace(pairs(("a", epoch)), epoch)

    assert bench.rows() == [("a", 3)]
    assert [path.name for path in bench.files("*")] == [
        "0000000000",
        "0000000003-2",
        "0000000004-3",
    ]


def test_snapshot_versioning_ignores_unrelated_files(bench, pairs):
    SnapshotTable.store(bench.output, pairs(("a", 1)))
    Path(bench.output, "notes.txt").write_text("left here by someone")

    assert collect_rows(SnapshotTable.store(bench.output, pairs(("a", 2)))) == [
        ("a", 2)
    ]


def test_failed_validation_preserves_previous_snapshot(bench, pairs):
    def fail_validation(staged_df):
        raise OSError(f"{staged_df.count()} rows")

    table = SnapshotTable.declare(bench.output, pairs())
    table.replace(pairs(("a", 1)))

    with pytest.raises(OSError, match="2 rows"):
        table.replace(pairs(("b", 1), ("c", 1)), check=fail_validation)

    assert bench.rows() == [("a", 1)]


def test_ordered_snapshot_is_sorted_across_its_files(spark, bench, pairs):
    table = SnapshotTable.declare(
        bench.output, pairs(), order=Order("n", descending=True)
    )

    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        table.replace(pairs(("a", None), *(("a", n * 7 % 40) for n in range(40))))

    files = bench.files("*/*.parquet")
    assert len(files) > 1
    assert [
        n for path in files for _, n in collect_rows(spark.read.parquet(str(path)))
    ] == [*range(39, -1, -1), None]


def test_upsert_rewrites_only_affected_partitions(bench, pairs):
    table = KeyedTable.declare(bench.output, pairs(), part="coalesce(length(key), 1)")
    table.upsert(pairs(("a", 1), (None, 1), ("long", 1)), ["key"], 0)
    unaffected_files = bench.files("*/part=4/*")

    for epoch in (1, 2, 3):
        table.upsert(pairs((None, epoch), ("b", epoch)), ["key"], epoch)
    table.upsert(pairs(), ["key"], 4)

    assert_rows_equal(bench.rows(), [("a", 1), (None, 3), ("b", 3), ("long", 1)])
    assert bench.files("*/part=4/*") == unaffected_files
    assert len(bench.files("*/part=1")) == 2


def test_replayed_fold_is_idempotent_after_out_of_band_upsert(bench, pairs):
    def open_table():
        return KeyedTable.declare(
            bench.output, pairs(), part=partition_by_hash(["key"])
        )

    open_table().fold(pairs(("a", 1), ("a", 1)), add_up, 0)
    open_table().fold(pairs(("a", 10)), add_up, 1)
    open_table().upsert(pairs(("b", 5)), ["key"])

    open_table().fold(pairs(("a", 10)), add_up, 1)

    assert_rows_equal(bench.rows(), [("a", 12), ("b", 5)])


def test_stale_directories_from_previous_runs_are_listed_but_not_deleted(
    spark, bench, pairs
):
    for rows in [("a", 1), ("long", 1)], [("a", 2)], [("a", 3)]:
        KeyedTable.declare(bench.output, pairs(), part="length(key)").upsert(
            pairs(*rows), ["key"]
        )
    Path(bench.output, "_draft-abandoned").mkdir()

    stale_dirs = list_leftovers(spark, bench.output)

    assert stale_dirs == [
        f"{bench.output}/{name}"
        for name in ("0000000000/part=1", "0000000001", "_draft-abandoned")
    ]
    assert all(Path(directory).exists() for directory in stale_dirs)


def test_csv_round_trip_preserves_leading_byte_order_mark(bench, pairs):
    EpochTable.declare(bench.output, pairs(), "csv").append(pairs(("\ufeffFR", 1)), 0)

    assert bench.rows() == [("\ufeffFR", 1)]


def test_change_log_compaction_preserves_updates_and_deletes(
    spark, bench, pairs, monkeypatch
):
    def open_change_log():
        return ChangeLog.declare(bench.output, pairs(), keys=["key"], unique=["key"])

    monkeypatch.setattr("dropwise.streaming.tables._FOLDERS_PER_MERGE", 2)
    open_change_log().append(pairs(("gone", 0), ("kept", 0)), 0)
    log = open_change_log()

    for epoch in (1, 2, 3, 4, 4, 5, 6, 6):
        log.append(
            pairs(("a", epoch)),
            epoch,
            withdrawn=pairs(("gone", 0), ("a", 4)) if epoch == 5 else None,
        )

    assert [path.name for path in bench.files("*")] == [
        "epochs-0-0",
        "epochs-0-3",
        "epochs-4-5",
        "epochs-6-6",
    ]
    assert list_leftovers(spark, bench.output) == [f"{bench.output}/epochs-0-0"]
    assert_rows_equal(bench.rows(), [("a", 6), ("kept", 0)])
    assert_rows_equal(
        log.matching(pairs(("a", None), ("gone", None)), before=6), [("a", 5)]
    )


def test_change_log_read_partitions_scale_with_data_size(bench, pairs, monkeypatch):
    monkeypatch.setattr("dropwise.streaming.tables.TASK_BYTES", 2**11, raising=False)
    log = ChangeLog.declare(bench.output, pairs(), keys=["key"], unique=["key"])
    log.append(pairs(*((str(n), n) for n in range(4000))), 0)
    log.append(pairs(("1", -1)), 1, withdrawn=pairs(("0", 0), ("1", 1)))

    rows_per_partition = [
        row_count
        for _, row_count in log.read().groupBy(spark_partition_id()).count().collect()
    ]

    assert max(rows_per_partition) < 300
    assert_rows_equal(log.read(), [("1", -1), *((str(n), n) for n in range(2, 4000))])


def test_retry_completes_partially_routed_batch(bench, pairs):
    rows = pairs(("AT", 1), ("FR", 2)).withColumn("route", col("key"))
    table = RoutedTable.declare(bench.output, rows, "csv")
    table.append(rows.where("key = 'AT'"), 0)

    table.append(rows, 0)

    assert_rows_equal(bench.rows(), [("AT", 1, "AT"), ("FR", 2, "FR")])
