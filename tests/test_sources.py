"""Tests for reading drop folders. The malformed files are synthetic."""

import itertools
import os
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, explode, lit, struct, substring_index, to_json

from dropwise.jobs.file_checks import check_headers, find_redeliveries
from dropwise.jobs.inbox import load_inbox
from dropwise.jobs.raw_files import ingest_adverts, ingest_invoices
from dropwise.plans.replay import Replay
from dropwise.plans.sales_archive import article_sales_scheduled_catch_up
from dropwise.session import settings
from dropwise.sources.drop_folder import (
    build_batch_reader,
    read_files,
    read_stream,
    read_table,
)
from dropwise.sources.feeds import (
    ARTICLE_SALES,
    CAR_ADS,
    FEEDS,
    GDP_POPULATION,
    INVOICES,
    LIFE_EXPECTANCY,
)
from dropwise.sources.headers import (
    parse_valid_files,
    validate_file_headers,
    extract_header_lines,
    read_all_lines,
    read_bundled_lines,
)
from dropwise.sources.recorded import read_recorded_rows
from dropwise.sources.strict import parse_strictly
from dropwise.streaming.monitoring import get_completed_batches
from dropwise.streaming.sinks import to_epoch_folders
from tests.comparison import assert_rows_equal, collect_rows
from tests.odd_rows import EARLY_DELIVERY

SAMPLE_SALE_ROW = ("20240101", "1", "FR", 2)


def copy_sales(spark, source, output, run, **options):
    return to_epoch_folders(
        read_stream(spark, source, ARTICLE_SALES, **options), output, run
    )


def test_fields_map_by_position_and_malformed_field_does_not_affect_others(bench):
    text = '\ufeff\r\n \t\nnot,a,header\r\n2024, 07 ,"FR,BE",+3\rshort\n\na,b,c,many,extra\nDate,,"",Sold_Units'
    bench.drop_text(ARTICLE_SALES, "sales.bak", text)

    bench.finish(copy_sales, ARTICLE_SALES)

    expected = [
        ("2024", " 07 ", "FR,BE", 3),
        ("short", *[None] * 3),
        ("a", "b", "c", None),
        ("Date", *[None] * 3),
    ]
    assert_rows_equal(bench.rows(), expected)


def test_all_readers_parse_numbers_consistently(spark, bench):
    expected = {"1e3": 1000.0, "-.5": -0.5, "+7.": 7.0} | dict.fromkeys(
        ["Inf", "-Infinity", "0x1p3", "12d", " 1"]
    )
    lines = [f"{raw_value},2015,{raw_value},2" for raw_value in expected]
    bench.drop_text(
        GDP_POPULATION, "gdp.csv", "\n".join([GDP_POPULATION.headers[0], *lines])
    )
    folder = bench.folder(GDP_POPULATION)
    lines_df = read_all_lines(build_batch_reader(spark), folder)

    lenient_df = read_table(spark, folder, GDP_POPULATION, delivery=True)
    validated_df = parse_valid_files(
        lines_df, validate_file_headers(lines_df, GDP_POPULATION), GDP_POPULATION
    )
    strict_df = parse_strictly(
        spark.range(1).select(explode(lit(lines)).alias("line_text")), GDP_POPULATION
    )

    for df in lenient_df, validated_df, strict_df:
        assert_rows_equal(
            df.select("country", "gdp", "population"),
            [(*pair, 2.0) for pair in expected.items()],
        )


def test_hidden_files_are_ignored_and_glob_is_case_sensitive(spark, bench):
    for name in (
        "a.csv",
        "b.CSV",
        "c.csv.bak",
        ".d.csv",
        "_e.csv",
        "_f=1.csv",
        "_metadata.csv",
    ):
        bench.drop_text(ARTICLE_SALES, name, f"header\n{name}")
    folder = bench.folder(ARTICLE_SALES)

    bench.finish(copy_sales, ARTICLE_SALES)

    assert sorted(row[0] for row in bench.rows()) == ["a.csv", "b.CSV", "c.csv.bak"]
    assert_rows_equal(
        read_table(spark, folder, ARTICLE_SALES).select("sale_date"), [("a.csv",)]
    )


def test_max_files_splits_backlog_into_batches(bench):
    for _ in range(5):
        bench.drop(ARTICLE_SALES, [SAMPLE_SALE_ROW])

    query = bench.finish(copy_sales, ARTICLE_SALES, max_files=2)

    assert [batch["numInputRows"] for batch in get_completed_batches(query)] == [
        2,
        2,
        1,
    ]


def test_late_file_with_old_mtime_is_read_with_delivery_metadata(bench):
    bench.drop(ARTICLE_SALES, [SAMPLE_SALE_ROW])
    bench.finish(copy_sales, ARTICLE_SALES, delivery=True)
    os.utime(
        bench.drop_text(ARTICLE_SALES, "drop=7/old.csv", "header\nold"),
        (86_400, 86_400),
    )

    bench.finish(copy_sales, ARTICLE_SALES, delivery=True)

    on_time_row, late_row = sorted(bench.rows())
    assert on_time_row[:5] == (*SAMPLE_SALE_ROW, None)
    assert late_row == ("old", None, None, None, 7, datetime(1970, 1, 2))


def test_scan_applies_column_pruning_and_predicate_pushdown(spark, bench, capsys):
    bench.drop(CAR_ADS, [{"car": "A"}])

    read_table(spark, bench.folder(CAR_ADS), CAR_ADS).where("model_year > 2014").select(
        "car"
    ).explain("formatted")

    plan = capsys.readouterr().out
    assert (
        "ReadSchema: struct<car:string,year:int>" in plan
        and "GreaterThan(year,2014)" in plan
    )


def test_pruned_quoted_fields_do_not_shift_other_columns(spark, bench):
    bench.drop_text(ARTICLE_SALES, "quoted.csv", 'header\n"","1,2",FR,3')

    sales_df = read_table(spark, bench.folder(ARTICLE_SALES), ARTICLE_SALES)

    assert collect_rows(sales_df.select("country_code", "sold_units")) == [("FR", 3)]


def test_header_is_detected_in_file_split_across_partitions(spark, bench):
    header = GDP_POPULATION.headers[0]
    bench.drop_text(
        GDP_POPULATION,
        "sound.csv",
        "\n" * 300 + f"{header}\n" + f"A,2015,1,2\n{header}\n" * 50,
    )
    bench.drop_text(GDP_POPULATION, "headless.csv", f"B,2015,1,2\n{header}\n" * 50)

    with settings(spark, {"spark.sql.files.maxPartitionBytes": 200}):
        lines_df = read_all_lines(
            build_batch_reader(spark), bench.folder(GDP_POPULATION)
        )
        headers_df = validate_file_headers(lines_df, GDP_POPULATION)
        assert lines_df.rdd.getNumPartitions() > 10
        assert_rows_equal(headers_df.select("verdict"), [("ok",), ("mismatch",)])
        expected = 50 * [("A", "2015", 1.0, 2.0), ("Country", "Year", None, None)]
        assert_rows_equal(
            parse_valid_files(lines_df, headers_df, GDP_POPULATION), expected
        )


def test_every_advert_line_is_loaded_or_quarantined_once(bench):
    valid_line = 'A,1e3,van,,"1,6",,,2010,"M, ""x""",full'
    bench.drop_text(
        CAR_ADS,
        "ads.csv",
        "\r\n".join(["header", valid_line, " A,cheap,,,,,,,, ", "A,1"]),
    )
    bench.finish(ingest_adverts, CAR_ADS)
    bench.lose_last_commit()

    bench.finish(ingest_adverts, CAR_ADS)

    assert bench.rows("accepted") == [
        ("A", 1000.0, "van", None, "1,6", None, None, 2010, 'M, "x"', "full")
    ]
    assert_rows_equal(
        bench.rows("quarantine"),
        [("ads.csv", " A,cheap,,,,,,,, ", "price"), ("ads.csv", "A,1", "cell_count")],
    )


def test_inbox_maps_columns_by_name_and_loads_each_file_once(bench, capsys):
    bench.drop_text(
        CAR_ADS,
        "swapped.csv",
        '\ufeffGDP,"year",Country,population\n1.5,2015,"A, B"\nx,2016,C,2,extra',
    )
    bench.drop_text(CAR_ADS, "unknown.csv", "Country,Year\nA,2015")
    bench.finish(load_inbox, CAR_ADS)
    bench.lose_last_commit()

    bench.finish(load_inbox, CAR_ADS)

    expected = [("A, B", "2015", 1.5, None), ("C", "2016", None, 2.0)]
    assert_rows_equal([row[1:] for row in bench.rows(GDP_POPULATION.name)], expected)
    assert bench.rows(CAR_ADS.name) == [] and "unknown.csv" in capsys.readouterr().out


def test_bundled_inbox_loads_each_file_once_across_restarts(bench, capsys):
    def write_bundle(name, *files):
        rows = [
            {"file_name": file_name, "file_text": text} for file_name, text in files
        ]
        pq.write_table(
            pa.Table.from_pylist(rows), f"{bench.folder(CAR_ADS).path}/{name}"
        )

    standard_csv = "Country,Year,GDP,Population\nC,2016,x,2"
    reordered_csv = '\ufeff \r\nGDP,"year",Country,population\r1.5,2015,"A, B"\r\n\ufeffGDP,"year",Country,population'
    write_bundle(
        "first",
        ("a.csv", standard_csv),
        ("a.csv", reordered_csv),
        ("_upload.csv", standard_csv),
        ("blank.csv", ""),
    )
    bench.finish(load_inbox, CAR_ADS, bundled=True)
    bench.lose_last_commit()
    write_bundle("second", ("unknown.csv", "Country,Year\nA,2015"))

    for _ in range(2):
        bench.finish(load_inbox, CAR_ADS, bundled=True)

    expected = [("A, B", "2015", 1.5, None), ("C", "2016", None, 2.0)]
    assert_rows_equal([row[1:] for row in bench.rows(GDP_POPULATION.name)], expected)
    assert_rows_equal(
        [row[2:3] for row in bench.rows("files")],
        [(GDP_POPULATION.name,), (GDP_POPULATION.name,), (None,)],
    )
    assert "unknown.csv" in capsys.readouterr().out
    with pytest.raises(ValueError, match="bundled=True"):
        bench.finish(load_inbox, CAR_ADS)


def test_bundling_reduces_file_count_and_preserves_lines(spark, data_dir):
    def collect_with_basenames(df):
        return collect_rows(
            df.withColumn("file_path", substring_index("file_path", "/", -1)).drop(
                "split"
            )
        )

    with Replay(spark, data_dir) as replay:
        unbundled_df = read_all_lines(build_batch_reader(spark), replay.raw_files(None))
        bundled_df = read_bundled_lines(
            build_batch_reader(spark), replay.bundled_files()
        )

        assert 10 * len(bundled_df.inputFiles()) < len(unbundled_df.inputFiles())
        assert_rows_equal(
            collect_with_basenames(bundled_df), collect_with_basenames(unbundled_df)
        )
        assert_rows_equal(
            collect_with_basenames(extract_header_lines(bundled_df)),
            collect_with_basenames(extract_header_lines(unbundled_df)),
        )


def test_raw_invoice_column_names_are_queryable_in_sql(spark, bench):
    bench.drop(INVOICES, [{"invoice_id": "1", "tax": 0.5}])

    bench.finish(ingest_invoices, INVOICES)

    taxes_df = spark.sql("SELECT `Invoice ID`, `Tax 5%` FROM till_exports")
    assert taxes_df.isStreaming and taxes_df.dtypes == [
        ("Invoice ID", "string"),
        ("Tax 5%", "double"),
    ]


def test_file_checks_run_on_real_folders(spark, bench):
    for feed, name in [
        (GDP_POPULATION, "a b+5%.csv"),
        (GDP_POPULATION, "drop=2/copy.csv"),
        (LIFE_EXPECTANCY, "c.csv"),
    ]:
        bench.drop_text(feed, name, "Country,Year,GDP,Population\nA,2015,1,2")

    files_df = read_files(spark, str(bench.root / "input"))

    expected = [
        ("gdp_population", "a b+5%.csv", "ok"),
        ("gdp_population", "copy.csv", "ok"),
        ("life_expectancy", "c.csv", "misfiled"),
    ]
    assert_rows_equal(
        check_headers(files_df).select("folder", "file_name", "verdict"), expected
    )
    assert collect_rows(
        find_redeliveries(files_df).select("file_name", "copy_count")
    ) == [("copy.csv", 2)]


def test_replay_round_trips_recorded_rows_exactly(spark, data_dir):
    def collect_sorted_json(df):
        return sorted(
            collect_rows(
                df.select(to_json(struct(*(col(c).cast("string") for c in df.columns))))
            )
        )

    with Replay(spark, data_dir) as replay:
        for feed, folder in zip(FEEDS, replay.backlogs(*FEEDS, stamped=True)):
            replayed_df = read_table(spark, folder, feed, delivery=True)
            assert collect_sorted_json(replayed_df) == collect_sorted_json(
                read_recorded_rows(spark, data_dir, feed)
            )


def test_large_drops_are_staged_as_multiple_files(spark, record, monkeypatch):
    monkeypatch.setattr("dropwise.plans.replay.ROWS_PER_FILE", 10)

    runs_df = article_sales_scheduled_catch_up(
        spark, record(article_sales=45 * [(*SAMPLE_SALE_ROW, *EARLY_DELIVERY)])
    )

    assert collect_rows(runs_df) == [(EARLY_DELIVERY[0], 45, 45, 5, 3)]


def test_single_partition_drop_is_staged_by_multiple_tasks(spark, record, monkeypatch):
    monkeypatch.setattr("dropwise.plans.replay._ROWS_PER_SLICE", 10, raising=False)
    sales = [("20240101", str(n), "FR", n) for n in range(400)]
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

    with settings(spark, no_coalesce_conf), Replay(
        spark, record(article_sales=[(*sale, *EARLY_DELIVERY) for sale in sales])
    ) as replay:
        replayed_df = read_table(spark, replay.backlog(ARTICLE_SALES), ARTICLE_SALES)

        assert len(replayed_df.inputFiles()) > 4
        assert_rows_equal(replayed_df, sales)


@pytest.mark.parametrize("line_breaks", ["", "\r\n"])
def test_replay_round_trips_special_character_combinations(spark, record, line_breaks):
    values = [
        None,
        *(
            "".join(chars)
            for n in range(3)
            for chars in itertools.product('",\\ \0a' + line_breaks, repeat=n)
        ),
    ]
    sales = [
        (first, second, first, n)
        for n, (first, second) in enumerate(itertools.product(values, repeat=2))
    ]

    with Replay(
        spark, record(article_sales=[(*sale, *EARLY_DELIVERY) for sale in sales])
    ) as replay:
        replayed_df = read_table(spark, replay.backlog(ARTICLE_SALES), ARTICLE_SALES)

        assert_rows_equal(replayed_df, sales)
        assert_rows_equal(
            replayed_df.select("country_code", "sold_units"),
            [sale[2:] for sale in sales],
        )
