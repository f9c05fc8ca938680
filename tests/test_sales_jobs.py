import json
import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Observation

from dropwise.jobs import sales_archive, sales_insights, sales_recall, sales_routing
from dropwise.sources.feeds import ARTICLE_SALES
from dropwise.streaming.run import IMMEDIATE, await_termination, running
from dropwise.streaming.tables import ChangeLog, SnapshotTable
from tests.comparison import assert_rows_equal


def write_sales_drop(bench, *country_codes):
    bench.drop(ARTICLE_SALES, [("20240104", "007", code, 2) for code in country_codes])


def read_sorted_lines(paths):
    return sorted(line for path in paths for line in path.read_text().splitlines())


@pytest.mark.parametrize(
    "job, expected",
    [
        (
            sales_archive.archive_sales,
            {
                "Date": "20240104",
                "Article_ID": "007",
                "Country_Code": "FR",
                "Sold_Units": 2,
            },
        ),
        (
            sales_archive.export_sales,
            {"date": "20240104", "countryCode": "FR", "soldUnits": 2},
        ),
    ],
)
def test_json_lines_have_expected_fields(bench, job, expected):
    write_sales_drop(bench, "FR")

    bench.finish(job, ARTICLE_SALES)

    assert [json.loads(line) for line in read_sorted_lines(bench.files("*.json"))] == [
        expected
    ]


def test_downstream_query_reads_only_committed_files(spark, bench):
    source = bench.folder(ARTICLE_SALES)
    archive = bench.root / "archive"
    run = bench.with_trigger(IMMEDIATE)
    with (
        running(
            sales_archive.archive_sales(spark, source, str(archive), run.branch("a"))
        ) as upstream,
        running(
            sales_archive.total_weekly_units(
                spark, str(archive), bench.output, run.branch("b")
            )
        ) as downstream,
    ):
        (archive / "part-uncommitted.json").write_text(
            '{"Date": "20240104", "Sold_Units": 100}'
        )
        for day in ("20240104", "20240110"):
            bench.drop(ARTICLE_SALES, [(day, "1", "FR", 2), ("soon", "1", "FR", 5)])
            upstream.processAllAvailable()
            downstream.processAllAvailable()

    assert bench.rows("weekly") == [(date(2024, 1, 4), "FR", 2, 4)]
    assert bench.rows("quarantine") == 2 * [("soon", "1", "FR", 5)]


def test_compaction_overwrites_table_and_skips_uncommitted_files(spark, bench):
    archive = bench.root / "archive"
    for num_runs in (1, 2):
        bench.drop(ARTICLE_SALES, [("20240104", "1", "FR", 2), (None, "1", "FR", None)])
        await_termination(
            sales_archive.archive_sales(
                spark, bench.folder(ARTICLE_SALES), str(archive), bench.run
            )
        )
        (archive / "part-uncommitted.json").write_text('{"Date": "20240104"}')

        summary_df = sales_archive.compact_archive(spark, str(archive), bench.output)

        assert_rows_equal(
            summary_df,
            [("202401", num_runs, 2 * num_runs, 1), ("invalid", num_runs, None, 1)],
        )
    assert {path.name for path in bench.files("*/*")} == {
        "sale_month=202401",
        "sale_month=invalid",
    }


def build_archive(bench, rows):
    archive = str(bench.root / "archive")
    if rows is not None:
        bench.drop(ARTICLE_SALES, rows)
    await_termination(
        sales_archive.archive_sales(
            bench.spark, bench.folder(ARTICLE_SALES), archive, bench.run
        )
    )
    return archive


def get_scanned_formats(spark, folder):
    """Return the sorted formats of all scans in the session's executed plans that reference `folder`."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    plans = (
        execution.physicalPlanDescription()
        for execution in as_java(status_store.executionsList())
    )
    scans = (
        re.findall(r"^\(\d+\) Scan (\w+)", plan, re.MULTILINE)
        for plan in plans
        if str(folder) in plan
    )
    return sorted(fmt for formats in scans for fmt in formats)


def test_compaction_scans_archive_and_table_once_each(spark, bench):
    valid_date_rows = [("20240104", "1", "FR", 2), ("20240131", None, None, -3)]
    invalid_date_rows = [("20240230", "1", "FR", None), (None, "1", "", None)]
    archive = build_archive(bench, 2 * (valid_date_rows + invalid_date_rows))

    summary_df = sales_archive.compact_archive(spark, archive, bench.output)

    assert_rows_equal(summary_df, [("202401", 4, -2, 1), ("invalid", 4, None, 1)])
    assert [fmt for fmt in get_scanned_formats(spark, bench.root) if fmt != "csv"] == [
        "json",
        "parquet",
    ]


@pytest.mark.parametrize("rows", [None, []], ids=["no files", "no rows"])
def test_compaction_handles_empty_archive(spark, bench, rows):
    summary_df = sales_archive.compact_archive(
        spark, build_archive(bench, rows), bench.output
    )

    assert summary_df.collect() == bench.rows() == []
    assert [data_type for _, data_type in summary_df.dtypes] == [
        "string",
        "bigint",
        "bigint",
        "bigint",
    ]


@pytest.mark.parametrize("kept", [0, 1])
def test_compaction_keeps_previous_snapshot_on_row_loss(
    spark, bench, monkeypatch, kept
):
    archive = build_archive(
        bench, [("20240104", "1", "FR", 0), ("20240204", "1", "FR", 1)]
    )
    sales_archive.compact_archive(spark, archive, bench.output)
    original_draft = SnapshotTable._draft

    def write_partial_draft(table, df, *partition_by):
        return original_draft(table, df.where(df.sold_units < kept), *partition_by)

    monkeypatch.setattr(SnapshotTable, "_draft", write_partial_draft)

    with pytest.raises(OSError, match=f"has 2 rows, but {kept} were written"):
        sales_archive.compact_archive(spark, archive, bench.output)
    assert len(bench.rows()) == 2


def test_compaction_tolerates_double_counting_from_stage_retry(
    spark, bench, monkeypatch
):
    archive = build_archive(bench, [("20240104", "1", "FR", 2)])
    monkeypatch.setattr(Observation, "get", {"rows": 2})

    assert_rows_equal(
        sales_archive.compact_archive(spark, archive, bench.output),
        [("202401", 1, 2, 1)],
    )


def test_scheduled_load_reads_two_files_per_batch_and_rerun_reads_nothing(spark, bench):
    for _ in range(5):
        write_sales_drop(bench, "FR", "AT")

    reports = [
        sales_archive.catch_up_sales(
            spark, bench.folder(ARTICLE_SALES), bench.output, bench.run
        )
        for _ in "12"
    ]

    assert reports == [(10, 10, 5, 3), (0, 10, 0, 0)]


def test_count_records_are_overwritten_in_place(bench):
    write_sales_drop(bench, "FR", "FR", "../x", None)
    bench.finish(sales_routing.store_country_counts, ARTICLE_SALES)
    bench.lose_last_commit()
    write_sales_drop(bench, "FR")

    bench.finish(sales_routing.store_country_counts, ARTICLE_SALES)

    assert Path(bench.output, "FR").read_text() == "FR, 3\n"
    assert read_sorted_lines(bench.files("*")) == [", 1", "../x, 1", "FR, 3"]


def test_fan_out_writes_headerless_files_for_configured_routes(bench):
    write_sales_drop(bench, "FI", "FI", "fi", "FR", None)

    bench.finish(sales_routing.fan_out_sales, ARTICLE_SALES, routes=["FI", "SE"])

    assert [path.name for path in bench.files("*")] == ["route=FI"]
    assert read_sorted_lines(bench.files("route=FI/*")) == 2 * ["20240104,FI,2"]


def test_routing_prevents_path_traversal_via_country_code(bench):
    codes = ["FR", "fr", "..", "../../escape", "/root", "x" * 500, None]
    write_sales_drop(bench, *codes)

    bench.finish(sales_routing.route_sales, ARTICLE_SALES)

    assert {path.name for path in bench.root.iterdir()} == {
        "input",
        "checkpoint",
        "output",
    }
    assert (
        len(bench.files("route=*"))
        == len(bench.files("**/*.csv"))
        == len(bench.files("*/*.csv"))
        == len(codes)
    )
    assert_rows_equal([row[1:2] for row in bench.rows()], [(code,) for code in codes])


def test_restart_completes_partially_written_batch(spark, bench):
    def simulate_outage(batch_df, epoch):
        raise OSError("made-up outage")

    write_sales_drop(bench, "FR", "FR", "DE")
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        bench.finish(
            sales_routing.distribute_sales,
            ARTICLE_SALES,
            before_routing=simulate_outage,
        )
    assert_rows_equal(
        sales_routing.reconcile_sales(spark, bench.output),
        [("FR", 2, 2, 0), ("DE", 1, 1, 0)],
    )

    bench.finish(sales_routing.distribute_sales, ARTICLE_SALES)

    assert_rows_equal(
        sales_routing.reconcile_sales(spark, bench.output),
        [("FR", 2, 2, 2), ("DE", 1, 1, 0)],
    )


def test_recalled_files_stay_excluded_across_repeated_recalls_replays_and_restarts(
    spark, bench
):
    write_sales_drop(bench, "FR")
    bad_file = bench.drop_text(
        ARTICLE_SALES, "by mistake 5%.csv", "header\n,,FR,\n,,AT,\n,,AT,"
    )
    bench.finish(sales_recall.load_recallable_sales, ARTICLE_SALES)
    pending_file = bench.drop(ARTICLE_SALES, [{"country_code": "SE"}])

    for _ in range(2):
        sales_recall.recall_files(
            spark, bench.output, [str(bad_file), str(pending_file)]
        )
        write_sales_drop(bench, "FR")
        bench.finish(sales_recall.load_recallable_sales, ARTICLE_SALES)
        bench.lose_last_commit()

    assert [row[2] for row in bench.rows("sales")] == 3 * ["FR"]
    assert_rows_equal(bench.rows("counts"), [("FR", 3), ("AT", 0)])


def test_late_sale_merges_two_sessions(bench):
    units_by_day = {"20240101": 1, "20240115": None, "20240123": None}
    bench.drop(
        ARTICLE_SALES, [(day, "1", "FR", units) for day, units in units_by_day.items()]
    )
    bench.finish(sales_insights.find_selling_spells, ARTICLE_SALES)
    assert len(bench.rows()) == 3
    bench.drop(ARTICLE_SALES, [("20240108", "1", "FR", -3)])

    bench.finish(sales_insights.find_selling_spells, ARTICLE_SALES)

    expected = [
        (date(2024, 1, 1), date(2024, 1, 15), 3, -2),
        (date(2024, 1, 23), date(2024, 1, 23), 1, None),
    ]
    assert_rows_equal([session[2:] for session in bench.rows()], expected)


def test_small_batch_rewrites_only_affected_sessions(bench):
    days = [f"2024{month:02}10" for month in range(1, 13)]
    for sales in [(day, str(n), "FR", 1) for n in range(50) for day in days], [
        ("20240305", "7", "FR", 1)
    ]:
        bench.drop(ARTICLE_SALES, sales)
        bench.finish(sales_insights.find_selling_spells, ARTICLE_SALES)

    assert bench.rows_per_folder() == [600, 2]
    assert (
        len(bench.rows()) == 600
        and ("7", "FR", date(2024, 3, 5), date(2024, 3, 10), 2, 2) in bench.rows()
    )


def test_session_merge_scales_up_parallelism_for_large_batch(bench, monkeypatch):
    monkeypatch.setattr("dropwise.session.TASK_BYTES", 2**14, raising=False)
    bench.run = bench.run.with_options(
        {
            "spark.sql.files.maxPartitionBytes": "1m",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )
    bench.drop(
        ARTICLE_SALES,
        [
            (day, str(n), "FR", 1)
            for day in ("20240101", "20240108")
            for n in range(10_000)
        ],
    )

    bench.finish(sales_insights.find_selling_spells, ARTICLE_SALES)

    rows_per_task = [
        pq.read_metadata(path).num_rows for path in bench.files("*/*.parquet")
    ]
    assert max(rows_per_task) < 2_000
    assert_rows_equal(
        bench.rows(),
        [
            (str(n), "FR", date(2024, 1, 1), date(2024, 1, 8), 2, 2)
            for n in range(10_000)
        ],
    )


def test_ranking_rereads_totals_only_when_returns_reduce_a_top_article(
    bench, monkeypatch
):
    original_near, reread_counts = ChangeLog.near, []
    monkeypatch.setattr(
        ChangeLog,
        "near",
        lambda *args: reread_counts.append(original_near(*args).count())
        or original_near(*args),
    )
    initial_sales = [(str(n), code, n) for n in range(100) for code in ("FR", "AT")]

    for sales in initial_sales, [("1", "AT", 200)], [("99", "FR", -90)]:
        bench.drop(ARTICLE_SALES, [(None, *sale) for sale in sales])
        bench.finish(sales_insights.rank_articles, ARTICLE_SALES, places=2)

    assert reread_counts == [0, 0, 100]
    assert_rows_equal(
        bench.rows(),
        [
            ("AT", 1, "1", 201),
            ("AT", 2, "99", 99),
            ("FR", 1, "98", 98),
            ("FR", 2, "97", 97),
        ],
    )
