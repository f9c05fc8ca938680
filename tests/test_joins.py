import random
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from dropwise.jobs import country_lookups, country_matching
from dropwise.operators.joins import TimeBoundedJoin, enrich
from dropwise.operators.skew import grid_cell_salt, choose_grid_size
from dropwise.plans.country_matching import life_gdp_streams_timeout
from dropwise.sources.feeds import GDP_POPULATION, LIFE_EXPECTANCY
from dropwise.streaming.clock import END_OF_INPUT, advance_clock
from dropwise.streaming.run import Run
from dropwise.streaming.tables import EpochTable
from tests.comparison import assert_rows_equal

COUNTRY_FEEDS = (LIFE_EXPECTANCY, GDP_POPULATION)
START = datetime(2024, 1, 1)
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}
LOW_SKEW_THRESHOLDS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
}


def life(country, years=70.0, day=0):
    return country, "2015", "Emerging", years, 1, START + timedelta(day)


def gdp(country, figure=1.0, day=0):
    return country, "2015", figure, None, 1, START + timedelta(day)


def test_enrich_suffixes_conflicting_columns_and_requires_join_keys(spark):
    df = spark.createDataFrame([("a", 1), (None, 2)], "key string, year int")

    joined_df = enrich(df, df, ["key"], "left")

    assert joined_df.columns == ["key", "year", "year_lookup"]
    assert_rows_equal(joined_df, [("a", 1, 1), (None, 2, None)])
    with pytest.raises(ValueError, match="at least one"):
        enrich(df, df, [])
    with pytest.raises(ValueError, match="equality"):
        enrich(df, df, [expr("stream.year < lookup.year"), expr("stream.key = 'a'")])


def test_join_on_conditions_keeps_keys_from_both_sides(bench):
    bench.drop(LIFE_EXPECTANCY, [("a", "2016", None, 70.0)])
    bench.drop(GDP_POPULATION, [("A", "2015", 1.0, None), ("A", "2016", 2.0, None)])

    bench.finish(
        country_lookups.join_gdp_on,
        *COUNTRY_FEEDS,
        conditions=[
            "upper(stream.country) = lookup.country",
            "lookup.report_year < stream.report_year",
        ],
        columns=[
            "stream.country",
            "lookup.country AS gdp_country",
            "lookup.report_year",
            "gdp",
        ],
    )

    assert bench.rows() == [("a", "A", "2015", 1.0)]


def test_aqe_splits_hot_key_when_lookup_is_not_broadcast(bench, capsys):
    countries = [f"C{n}" for n in range(200)]
    bench.drop(
        LIFE_EXPECTANCY,
        [life(c, n / 7)[:4] for n, c in enumerate(countries + 3000 * ["C0"])],
    )
    bench.drop(LIFE_EXPECTANCY, [life("C0", n / 7)[:4] for n in range(3000)])
    bench.drop(GDP_POPULATION, [gdp(country)[:4] for country in countries])
    bench.run = replace(bench.run, partitions=8).with_options(
        NO_BROADCAST | LOW_SKEW_THRESHOLDS
    )

    query = bench.finish(country_lookups.add_gdp, *COUNTRY_FEEDS, how="left")

    query.explain()
    assert "skew=true" in capsys.readouterr().out
    assert len(bench.rows()) == 6200


@pytest.mark.parametrize(
    "job", [country_matching.match_streams, country_matching.match_years_with_status]
)
def test_key_skewed_after_startup_is_split_across_tasks(spark, bench, job):
    countries = [f"C{n}" for n in range(60)]
    bench.run = replace(bench.run, partitions=8).with_options(
        NO_BROADCAST | LOW_SKEW_THRESHOLDS
    )
    bench.finish(job, *COUNTRY_FEEDS)
    bench.drop(GDP_POPULATION, [gdp(country)[:4] for country in ["hot", *countries]])
    bench.drop(LIFE_EXPECTANCY, [life(country)[:4] for country in countries])
    bench.finish(job, *COUNTRY_FEEDS)
    for part in range(4):
        hot_key_rows = [life("hot", (100 * part + n) / 7)[:4] for n in range(100)]
        bench.drop(
            LIFE_EXPECTANCY,
            hot_key_rows + [life(f"new {part} {country}")[:4] for country in countries],
        )

    bench.finish(job, *COUNTRY_FEEDS)

    joined_df = EpochTable(spark, bench.output).read_epoch(1)
    rows_per_task = [
        count for _, count in joined_df.groupBy("_metadata.file_name").count().collect()
    ]
    matches_per_row = 400 if job is country_matching.match_years_with_status else 1
    assert_rows_equal(
        joined_df.groupBy("life_years").count(),
        [(n / 7, matches_per_row) for n in range(400)],
    )
    assert max(rows_per_task) <= sum(rows_per_task) / 2


def test_key_skewed_after_startup_is_split_across_time_bounded_join_state_partitions(
    spark, bench
):
    clock_dir = str(bench.root / "clock")
    bench.run = replace(bench.run, partitions=8)
    bench.finish(country_matching.match_streams_within, *COUNTRY_FEEDS, clock=clock_dir)
    bench.drop(
        LIFE_EXPECTANCY, [life("hot", float(n)) for n in range(800)], stamped=True
    )
    bench.drop(GDP_POPULATION, [gdp("hot")], stamped=True)

    bench.finish(country_matching.match_streams_within, *COUNTRY_FEEDS, clock=clock_dir)

    state_df = (
        spark.read.format("statestore")
        .option("joinSide", "left")
        .load(bench.run.checkpoint)
    )
    rows_per_partition = [
        count for _, count in state_df.groupBy("partition_id").count().collect()
    ]
    assert sorted(row[2] for row in bench.rows()) == list(range(800))
    assert max(rows_per_partition) < sum(rows_per_partition) / 2
    with pytest.raises(ValueError, match="cells=4"):
        bench.finish(
            country_matching.match_streams_within,
            *COUNTRY_FEEDS,
            clock=clock_dir,
            cells=5,
        )


@pytest.mark.parametrize(
    "most, partitions, expected",
    [
        (4, 1, 2),
        (4, 35, 2),
        (4, 36, 3),
        (4, 64, 4),
        (4, 2000, 4),
        (9, 2000, 9),
        (1, 8, 1),
    ],
)
def test_grid_size_scales_with_partition_count(most, partitions, expected):
    assert choose_grid_size(most, partitions) == expected


@pytest.mark.parametrize("cells, partitions", [(1, 3), (2, 2), (2, 7), (4, 64)])
def test_salt_is_first_match_and_likely_candidates_are_checked_before_aggregate(
    spark, cells, partitions
):
    keys = [None, "", "A", "A", *map(str, range(100))]
    num_buckets = min(cells**2, partitions)
    df = spark.createDataFrame(
        list(product(keys, range(cells), range(cells))), "key string, x int, y int"
    )

    salted_df = df.withColumn(
        "salt", grid_cell_salt(["key"], "x", "y", cells, partitions)
    )

    partition_offset_sql = (
        f"pmod(hash(key, x, y, salt) - pmod(xxhash64(key), {partitions}), {partitions})"
    )
    valid_salts_sql = f"filter(sequence(1, {16 * num_buckets}), salt -> {partition_offset_sql} % {num_buckets} = (x * {cells} + y) % {num_buckets})"
    assert (
        salted_df.collect()
        == df.selectExpr("*", f"coalesce(get({valid_salts_sql}, 0), 0)").collect()
    )
    plan_before_aggregate = (
        salted_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .partition("aggregate(")[0]
    )
    assert plan_before_aggregate.count("CASE WHEN") >= num_buckets


def test_grid_cells_of_each_key_map_to_distinct_partitions_on_both_sides(spark, bench):
    countries = [f"C{n}" for n in range(30)]
    bench.run = replace(bench.run, partitions=5)
    bench.drop(
        LIFE_EXPECTANCY,
        [life(country, float(n)) for country in countries for n in range(30)],
        stamped=True,
    )
    bench.drop(
        GDP_POPULATION,
        [gdp(country, float(n)) for country in countries for n in range(30)],
        stamped=True,
    )

    bench.finish(
        country_matching.match_streams_within,
        *COUNTRY_FEEDS,
        clock=str(bench.root / "clock"),
    )

    for side in ("left", "right"):
        state_df = (
            spark.read.format("statestore")
            .option("joinSide", side)
            .load(bench.run.checkpoint)
        )
        key_partitions = set(state_df.select("value.country", "partition_id").collect())
        assert len(key_partitions) == 4 * len(countries)
        assert {partition for _, partition in key_partitions} == set(range(5))


def test_time_bounded_join_on_few_partitions_keeps_replication_factor_two_after_restart(
    spark, bench
):
    clock_dir = str(bench.root / "clock")
    life_rows = [
        *(life("A", float(n)) for n in range(8)),
        *2 * [life("A", None), life("alone", None)],
    ]
    bench.drop(LIFE_EXPECTANCY, [*life_rows, life(None), life(None)], stamped=True)
    first_query = bench.finish(
        country_matching.match_streams_within, *COUNTRY_FEEDS, clock=clock_dir
    )

    bench.run = replace(bench.run, partitions=64)
    gdp_rows = [*(gdp("A", float(n)) for n in range(8)), *2 * [gdp("A", None)]]
    bench.drop(GDP_POPULATION, [*gdp_rows, gdp(None)], stamped=True)
    advance_clock(spark, clock_dir, END_OF_INPUT)
    bench.finish(country_matching.match_streams_within, *COUNTRY_FEEDS, clock=clock_dir)

    matched = [
        (*left[:2], left[3], START, right[2], START)
        for left in life_rows
        for right in gdp_rows
        if left[0] == "A"
    ]
    unmatched = [
        ("alone", "2015", None, START, None, None),
        (None, "2015", 70.0, START, None, None),
    ]
    assert first_query.lastProgress.stateOperators[0].numRowsTotal == 2 * len(life_rows)
    assert_rows_equal(bench.rows(), matched + 2 * unmatched)


def test_checkpoint_without_pinned_partition_count_resumes_with_full_grid(
    spark, bench, monkeypatch
):
    clock_dir = str(bench.root / "clock")
    bench.drop(
        LIFE_EXPECTANCY,
        [life("alone"), *(life("A", float(n)) for n in range(20))],
        stamped=True,
    )
    with monkeypatch.context() as patch:
        patch.setattr(Run, "first_partitions", lambda run, spark: 0)
        bench.finish(
            country_matching.match_streams_within, *COUNTRY_FEEDS, clock=clock_dir
        )
    Path(bench.run.checkpoint, "pinned", "partitions").unlink()

    bench.drop(GDP_POPULATION, [gdp("A")], stamped=True)
    advance_clock(spark, clock_dir, END_OF_INPUT)
    bench.finish(country_matching.match_streams_within, *COUNTRY_FEEDS, clock=clock_dir)

    matched = [("A", "2015", float(n), START, 1.0, START) for n in range(20)]
    assert_rows_equal(
        bench.rows(), [*matched, ("alone", "2015", 70.0, START, None, None)]
    )


def test_match_is_emitted_when_both_sides_have_arrived(spark, bench):
    for feed, row in [
        (LIFE_EXPECTANCY, life("A")),
        (GDP_POPULATION, gdp("B")),
        (GDP_POPULATION, gdp("A")),
    ]:
        bench.drop(feed, [row[:4]])
        bench.finish(country_matching.match_streams, *COUNTRY_FEEDS)

    assert_rows_equal(
        EpochTable(spark, bench.output).read_history(), [(2, "A", "2015", 1.0, 70.0)]
    )


@pytest.fixture
def skewed_reports():
    """Return two drops per feed, with hot keys on the left, the right and both sides of the join."""
    rng = random.Random(5)

    def make_rows(row_factory, countries, first_day):
        return [
            row_factory(
                country, float(rng.randrange(2)), first_day + rng.randrange(0, 40, 8)
            )
            for country in countries
        ]

    life_countries = (
        ["left"] * 9 + ["both"] * 6 + [None] * 4 + ["right", "right", "plain", "alone"]
    )
    gdp_countries = ["right"] * 7 + ["both"] * 3 + [None] * 4 + ["left", "plain"]
    return [
        (make_rows(life, life_countries, 0), make_rows(gdp, gdp_countries, 0)),
        (
            make_rows(life, life_countries, 40) + 3 * [life("right", day=200)],
            make_rows(gdp, gdp_countries, 40),
        ),
    ]


def run_job_on_drops(bench, job, drops, **options):
    for life_rows, gdp_rows in drops:
        bench.drop(LIFE_EXPECTANCY, life_rows, stamped=True)
        bench.drop(GDP_POPULATION, gdp_rows, stamped=True)
        bench.finish(job, *COUNTRY_FEEDS, **options)
    return [[row for drop in side for row in drop] for side in zip(*drops)]


def test_skewed_stream_join_emits_each_match_once(bench, skewed_reports):
    life_rows, gdp_rows = run_job_on_drops(
        bench, country_matching.match_streams, skewed_reports
    )

    assert_rows_equal(
        bench.rows(),
        [
            (*left[:2], right[2], left[3])
            for left in life_rows
            for right in gdp_rows
            if left[0] and left[0] == right[0]
        ],
    )


def test_skewed_three_way_join_emits_each_match_once(bench, skewed_reports):
    (first_life, first_gdp), (second_life, _) = skewed_reports

    life_rows, gdp_rows = run_job_on_drops(
        bench,
        country_matching.match_years_with_status,
        [(first_life, first_gdp), (second_life, [])],
    )

    expected = [
        (*left[:2], right[2], left[3], status_row[2])
        for left in life_rows
        for status_row in life_rows
        for right in gdp_rows
        if left[0] and left[0] == status_row[0] == right[0]
    ]
    assert_rows_equal(bench.rows(), expected)


def test_skewed_stream_join_emits_each_unmatched_row_once(spark, bench, skewed_reports):
    options = {"clock": str(bench.root / "clock"), "wait_days": 8}
    life_rows, gdp_rows = run_job_on_drops(
        bench, country_matching.match_streams_within, skewed_reports, **options
    )

    advance_clock(spark, options["clock"], END_OF_INPUT)
    query = bench.finish(
        country_matching.match_streams_within, *COUNTRY_FEEDS, **options
    )

    def find_matches(left):
        return [
            (right[2], right[5])
            for right in gdp_rows
            if left[0]
            and left[0] == right[0]
            and abs(left[5] - right[5]) <= timedelta(8)
        ]

    assert_rows_equal(
        bench.rows(),
        [
            (*left[:2], left[3], left[5], *right)
            for left in life_rows
            for right in find_matches(left) or [(None, None)]
        ],
    )
    assert query.lastProgress.stateOperators[0].numRowsTotal == 0


def test_unmatched_replicas_are_deduplicated_in_one_shuffle(spark):
    replica_cells = {
        ("alone", 1.0): [0, 1, 2],
        ("twice", None): 2 * [0, 1, 2],
        ("", 1.0): [0, 1, 2],
        ("paired", 1.0): [0, 2],
    }
    unmatched_rows = [
        (*row, 5, None, 0, cell)
        for row, cells in replica_cells.items()
        for cell in cells
    ]
    passthrough_rows = [
        ("paired", 1.0, 5, 6, 0, 1),
        *2 * [(None, 1.0, 5, None, None, None)],
    ]
    schema = "key string, value double, sent int, answered int, _left_cell int, _right_cell int"
    batch_df = spark.createDataFrame(unmatched_rows + passthrough_rows, schema)
    join = TimeBoundedJoin(["key"], "sent", "answered", timedelta(1), cells=3)

    result_df = join.settle(batch_df)

    assert (
        result_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    expected_once = [("alone", 1.0, 5, None), ("", 1.0, 5, None), ("paired", 1.0, 5, 6)]
    assert_rows_equal(
        result_df, expected_once + 2 * [("twice", None, 5, None), (None, 1.0, 5, None)]
    )
    assert join.settle(batch_df.limit(0)).collect() == []


def test_clock_times_out_unmatched_rows_while_feeds_are_idle(spark, bench):
    clock_dir = str(bench.root / "clock")
    bench.drop(LIFE_EXPECTANCY, [life("A")], stamped=True)

    for days, expected in [(70, []), (71, [("A", "2015", 70.0, START, None, None)])]:
        advance_clock(spark, clock_dir, START.replace(tzinfo=UTC) + timedelta(days))
        bench.finish(
            country_matching.match_streams_within, *COUNTRY_FEEDS, clock=clock_dir
        )
        assert bench.rows() == expected


def test_replayed_time_bounded_join_runs_one_batch_per_delivery(spark, record):
    life_rows = [life("A", day=day) for day in (0, 130, 400)]
    gdp_rows = [gdp("A", day=day) for day in (65, 260)]

    result_df = life_gdp_streams_timeout(
        spark, record(life_expectancy=life_rows, gdp_population=gdp_rows)
    )

    expected_matches = [(1.0, gdp_rows[0][5]), (1.0, gdp_rows[0][5]), (None, None)]
    assert_rows_equal(
        result_df,
        [
            (*left[:2], left[3], left[5], *right)
            for left, right in zip(life_rows, expected_matches)
        ],
    )
    # Five deliveries plus two final clock ticks, which the two join sides may read in different micro-batches.
    assert (
        5 + 2
        <= len({path.split("/")[-2] for path in result_df.inputFiles()})
        <= 5 + 2 * 2
    )


def test_null_key_row_is_emitted_immediately_and_retained_after_tick_only_batch(
    spark, bench
):
    clock_dir = str(bench.root / "clock")
    bench.drop(LIFE_EXPECTANCY, [life(None)], stamped=True)
    bench.drop(GDP_POPULATION, [gdp("A")], stamped=True)
    bench.finish(country_matching.match_streams_within, *COUNTRY_FEEDS, clock=clock_dir)
    emitted = bench.rows()

    advance_clock(spark, clock_dir, END_OF_INPUT)
    bench.finish(country_matching.match_streams_within, *COUNTRY_FEEDS, clock=clock_dir)

    assert bench.rows() == emitted == [(None, "2015", 70.0, START, None, None)]


def test_small_batch_upserts_only_affected_lookup_keys(spark, bench):
    for gdp_rows in [gdp(f"C{n}", day=5) for n in range(500)], [
        gdp("C1", 2.0, day=9),
        gdp("C2", 3.0, day=1),
    ]:
        bench.drop(GDP_POPULATION, gdp_rows, stamped=True)
        bench.finish(country_lookups.add_gdp_known_at_the_time, *COUNTRY_FEEDS)

    assert bench.rows_per_folder("lookup") == [500, 2]
    assert_rows_equal(
        [(row[0], row[-1]) for row in bench.rows("lookup")],
        [(f"C{n}", 1.0 + (n == 1)) for n in range(500)],
    )


def test_replayed_batch_preserves_point_in_time_gdp(bench):
    for drop_number in (1, 2):
        bench.drop(
            GDP_POPULATION,
            [("A", "2015", 10.0 * drop_number, None, drop_number, START)],
            stamped=True,
        )
        bench.drop(
            LIFE_EXPECTANCY,
            [("A", "2015", None, 70.0, drop_number, START)],
            stamped=True,
        )
        bench.finish(country_lookups.add_gdp_known_at_the_time, *COUNTRY_FEEDS)
        bench.lose_last_commit()

    assert_rows_equal(
        bench.rows("enriched"),
        [("A", "2015", 70.0, 1, 10.0, 1), ("A", "2015", 70.0, 2, 20.0, 2)],
    )


def test_misfiled_file_is_reported_without_failing_job(bench, capsys):
    bench.drop(GDP_POPULATION, [gdp("A")[:4]])
    bench.drop(LIFE_EXPECTANCY, [life("A")[:4]])
    bench.drop_text(
        LIFE_EXPECTANCY, "misfiled.csv", "Country,Year,GDP,Population\nA,2015,1,5000000"
    )

    bench.finish(country_lookups.add_gdp_from_checked_files, *COUNTRY_FEEDS)

    assert bench.rows("pairs") == [("A", "2015", 1.0, 70.0)]
    validation_results = [row[-2:] for row in bench.rows("life_files")]
    assert_rows_equal(
        validation_results, [("ok", "life_expectancy"), ("misfiled", "gdp_population")]
    )
    assert "misfiled.csv" in capsys.readouterr().out
