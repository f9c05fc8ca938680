"""Life expectancy reports enriched from a GDP lookup table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    expr,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_replace,
    regr_intercept,
    regr_slope,
    trim,
    try_divide,
    var_pop,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from dropwise.functions.labels import first_failed_rule
from dropwise.functions.numbers import is_positive, positive_or_null
from dropwise.operators.aggregates import aggregate, count_by, max_row_per_key
from dropwise.operators.joins import enrich
from dropwise.operators.relational import filter_rows, all_not_null, project
from dropwise.session import cached
from dropwise.sources.drop_folder import (
    DropFolder,
    build_batch_reader,
    build_stream_reader,
    read_stream,
    read_table,
)
from dropwise.sources.feeds import GDP_POPULATION, LIFE_EXPECTANCY
from dropwise.sources.headers import (
    parse_valid_files,
    validate_file_headers,
    read_all_lines,
)
from dropwise.storage import materialize, spilled
from dropwise.streaming.run import Run
from dropwise.streaming.sinks import Preview, for_each_batch, to_epoch_folders
from dropwise.streaming.tables import ChangeLog, EpochTable, SnapshotTable

REPORT_KEYS = ["country", "report_year"]
JOINED_COLUMNS = (*REPORT_KEYS, "gdp", "life_years")


def load_gdp(spark: SparkSession, lookup: DropFolder) -> DataFrame:
    """Load the GDP files as a static table, materialized to avoid parsing them again in every micro-batch."""
    return materialize(read_table(spark, lookup, GDP_POPULATION), "gdp")


def pair_with_all_gdp_years(
    spark: SparkSession,
    source: DropFolder,
    lookup: DropFolder,
    output: str | None,
    run: Run,
) -> StreamingQuery:
    """Join reports to GDP on country only, so each report matches all of its country's GDP years."""
    joined = enrich(
        read_stream(spark, source, LIFE_EXPECTANCY),
        load_gdp(spark, lookup),
        ["country"],
    )
    renamed = joined.withColumnsRenamed(
        {"report_year_lookup": "gdp_year", "report_year": "life_year"}
    )
    result = renamed.select(
        "country",
        "gdp_year",
        "gdp",
        "population",
        "life_year",
        "dev_status",
        "life_years",
    )
    return to_epoch_folders(result, output, run, preview=Preview(20))


def add_gdp(
    spark: SparkSession,
    source: DropFolder,
    lookup: DropFolder,
    output: str | None,
    run: Run,
    *,
    how: str = "inner",
    mode: str = "append",
) -> StreamingQuery:
    """Enrich each report with the GDP for its country and year. `how="left"` keeps unmatched reports.

    Joined rows are never updated, so `mode="update"` emits the same rows as append mode.
    """
    joined = enrich(
        read_stream(spark, source, LIFE_EXPECTANCY),
        load_gdp(spark, lookup),
        REPORT_KEYS,
        how,
    )
    return to_epoch_folders(
        joined.select(*JOINED_COLUMNS), output, run, mode=mode, preview=Preview(20)
    )


def join_gdp_on(
    spark: SparkSession,
    source: DropFolder,
    lookup: DropFolder,
    output: str | None,
    run: Run,
    *,
    conditions: Sequence[str],
    columns: Sequence[str],
) -> StreamingQuery:
    """Join reports (alias `stream`) to GDP (alias `lookup`). `conditions` and `columns` are SQL expressions."""
    reports = read_stream(spark, source, LIFE_EXPECTANCY)
    joined = enrich(
        reports, load_gdp(spark, lookup), [expr(condition) for condition in conditions]
    )
    return to_epoch_folders(
        joined.selectExpr(*columns), output, run, preview=Preview(20)
    )


def add_gdp_from_checked_files(
    spark: SparkSession,
    source: DropFolder,
    lookup: DropFolder,
    output: str,
    run: Run,
    *,
    mode: str = "append",
) -> StreamingQuery:
    """Join rows from files whose header matches their feed, and append the result to `output/pairs`.

    The validation result for each non-blank file is stored in `output/gdp_files` or `output/life_files`. Rejected
    files are printed to the console and do not fail the job. Rows are never updated, so `mode="update"` emits the
    same rows as append mode.
    """

    def show_rejected_files(headers: DataFrame) -> None:
        headers.where(col("verdict") != "ok").select(
            "file_path", "verdict", "matched_feed"
        ).show(truncate=False)

    with cached(
        read_all_lines(build_batch_reader(spark, "*.csv"), lookup)
    ) as gdp_lines:
        gdp_headers = SnapshotTable.store(
            f"{output}/gdp_files", validate_file_headers(gdp_lines, GDP_POPULATION)
        )
        gdp = materialize(
            parse_valid_files(gdp_lines, gdp_headers, GDP_POPULATION), "gdp"
        )
    show_rejected_files(gdp_headers)

    def parse_and_enrich(lines: DataFrame, headers: DataFrame) -> DataFrame:
        return enrich(
            parse_valid_files(lines, headers, LIFE_EXPECTANCY), gdp, REPORT_KEYS
        ).select(*JOINED_COLUMNS)

    life_lines = read_all_lines(build_stream_reader(spark), source)
    life_files_table = EpochTable.declare(f"{output}/life_files", gdp_headers)
    pairs_table = EpochTable.declare(
        f"{output}/pairs", parse_and_enrich(life_lines, gdp_headers)
    )

    def write_batch(lines: DataFrame, epoch: int) -> None:
        with cached(lines):
            life_files_table.append(
                validate_file_headers(lines, LIFE_EXPECTANCY), epoch
            )
            headers = life_files_table.read_epoch(epoch)
            show_rejected_files(headers)
            pairs_table.append(parse_and_enrich(lines, headers), epoch)

    return for_each_batch(
        life_lines, write_batch, run, mode=mode, outputs=[life_files_table, pairs_table]
    )


def add_gdp_known_at_the_time(
    spark: SparkSession,
    source: DropFolder,
    revisions: DropFolder,
    output: str,
    run: Run,
) -> StreamingQuery:
    """Left join each report to the latest GDP value in `output/lookup` and append it to `output/enriched`.

    A single query reads both folders and applies each batch's revisions before enriching its reports. The checkpoint
    therefore determines the point-in-time lookup state, and a replayed batch sees the same values. Each batch writes
    lookup rows only for the keys it revises.
    """
    reports = read_stream(spark, source, LIFE_EXPECTANCY, delivery=True).select(
        *REPORT_KEYS, "life_years", "drop_no"
    )
    order_columns = ["drop_no", "arrived_at", "gdp"]
    gdp_updates = read_stream(spark, revisions, GDP_POPULATION, delivery=True).select(
        *REPORT_KEYS, *order_columns
    )
    tagged_updates = gdp_updates.where(all_not_null(*REPORT_KEYS)).withColumn(
        "is_revision", lit(True)
    )
    combined = reports.withColumn("is_revision", lit(False)).unionByName(
        tagged_updates, allowMissingColumns=True
    )

    def get_latest_records(df: DataFrame) -> DataFrame:
        return max_row_per_key(df, REPORT_KEYS, order_columns)

    def with_gdp(df: DataFrame, gdp: DataFrame) -> DataFrame:
        return enrich(
            df,
            project(gdp, *REPORT_KEYS, "gdp", gdp_drop_no="drop_no"),
            REPORT_KEYS,
            "left",
        )

    lookup_table = ChangeLog.declare(
        f"{output}/lookup", gdp_updates, keys=REPORT_KEYS, unique=REPORT_KEYS
    )
    enriched_table = EpochTable.declare(
        f"{output}/enriched", with_gdp(reports, gdp_updates)
    )

    def write_batch(batch: DataFrame, epoch: int) -> None:
        with cached(batch):
            updates = get_latest_records(batch.where("is_revision"))
            lookup_table.append(
                get_latest_records(
                    updates.unionByName(lookup_table.matching(updates, epoch))
                ),
                epoch,
            )
            new_reports = batch.where("NOT is_revision").select(*reports.columns)
            # Spill first: Spark does not split a skewed key in a join that directly follows an aggregation on that key.
            with spilled(
                lookup_table.matching(
                    new_reports.select(*REPORT_KEYS).distinct(), epoch + 1
                )
            ) as current_gdp:
                enriched_table.append(with_gdp(new_reports, current_gdp), epoch)

    return for_each_batch(
        combined, write_batch, run, outputs=[lookup_table, enriched_table]
    )


def explain_missing_gdp(reports: DataFrame, gdp: DataFrame) -> DataFrame:
    """Return the country and year of reports with no GDP match, along with the reason.

    The reason is `no_key` if a join key is null, `spelling` if the keys match after normalizing case, padding and a
    year's trailing `.0`, `year_missing` if only the country matches, or `country_missing`. Both sides are reduced to
    distinct keys before the join.
    """

    def with_normalized_keys(df: DataFrame) -> DataFrame:
        normalized_year = regexp_replace(trim("report_year"), r"\.0\z", "")
        return df.withColumns(
            {"plain_country": lower(trim("country")), "plain_year": normalized_year}
        )

    gdp_keys = with_normalized_keys(
        gdp.where(all_not_null(*REPORT_KEYS)).select(*REPORT_KEYS).distinct()
    )
    unmatched = with_normalized_keys(
        count_by(reports, REPORT_KEYS, "report_count").join(
            gdp_keys, REPORT_KEYS, "left_anti"
        )
    )
    for flag, keys in {
        "has_year": ["plain_country", "plain_year"],
        "has_country": ["plain_country"],
    }.items():
        unmatched = unmatched.join(
            gdp_keys.select(*keys).distinct().withColumn(flag, lit(True)), keys, "left"
        )
    reason = first_failed_rule(
        no_key=col("country").isNull() | col("report_year").isNull(),
        spelling=col("has_year"),
        year_missing=col("has_country"),
        country_missing=lit(True),
    )
    return project(unmatched, *REPORT_KEYS, "report_count", reason=reason)


def average_valid_values(reports: DataFrame, value_column: str) -> DataFrame:
    """Average `value_column` per country and year, excluding non-positive placeholder values."""
    valid_rows = filter_rows(reports, is_positive(value_column)).where(
        all_not_null(*REPORT_KEYS)
    )
    # Clamp to [min, max] so that the mean of identical values has no floating-point error.
    mean = least(greatest(avg(value_column), F.min(value_column)), F.max(value_column))
    return aggregate(valid_rows, REPORT_KEYS, **{value_column: mean})


def summarize_by_status(
    spark: SparkSession, source: DropFolder, lookup: DropFolder, output: str, run: Run
) -> StreamingQuery:
    """Maintain mean life expectancy, mean GDP and GDP coverage per development status and year.

    Each batch is pre-aggregated by country, year and status to avoid skew in the lookup join. The summary stores
    sums alongside the means so that it can be updated incrementally.
    """
    gdp = materialize(
        average_valid_values(read_table(spark, lookup, GDP_POPULATION), "gdp"), "gdp"
    )
    reports = read_stream(spark, source, LIFE_EXPECTANCY)
    keys = ["dev_status", "report_year"]
    sum_columns = ["report_count", "matched_count", "life_count", "life_sum", "gdp_sum"]

    def compute_partial_sums(df: DataFrame) -> DataFrame:
        life = positive_or_null("life_years")
        pre_aggregated = aggregate(
            df,
            ["country", *keys],
            report_count=count("*"),
            life_count=count(life),
            life_sum=F.sum(life),
        )
        matched = when(col("gdp").isNotNull(), col("report_count")).otherwise(0)
        joined = enrich(pre_aggregated, gdp, REPORT_KEYS, "left")
        return joined.withColumns(
            {"matched_count": matched, "gdp_sum": matched * col("gdp")}
        ).select(*keys, *sum_columns)

    def summarize(partial_sums: DataFrame) -> DataFrame:
        return aggregate(
            partial_sums,
            keys,
            **{name: F.sum(name) for name in sum_columns},
            avg_life_years=_ratio_of_sums("life_sum", "life_count"),
            avg_gdp=_ratio_of_sums("gdp_sum", "matched_count"),
        )

    summary = SnapshotTable.declare(output, summarize(compute_partial_sums(reports)))

    def write_batch(batch: DataFrame, epoch: int) -> None:
        summary.replace(
            summarize(
                compute_partial_sums(batch).unionByName(
                    summary.read().select(*keys, *sum_columns)
                )
            ),
            epoch,
        )

    return for_each_batch(reports, write_batch, run, outputs=[summary])


def _ratio_of_sums(numerator: str, denominator: str) -> Column:
    return try_divide(F.sum(numerator), F.sum(denominator))


def fit_life_on_gdp(reports: DataFrame, gdp: DataFrame) -> DataFrame:
    """Fit a least-squares regression of life expectancy on log GDP per year, with one data point per country.

    Years with fewer than three points or no variance in GDP are excluded because the fit would not be meaningful.
    """
    points = average_valid_values(reports, "life_years").join(
        average_valid_values(gdp, "gdp"), REPORT_KEYS
    )
    x, y = log("gdp"), col("life_years")
    fits = aggregate(
        points,
        ["report_year"],
        point_count=count("*"),
        slope=regr_slope(y, x),
        intercept=regr_intercept(y, x),
        r_squared=when(
            F.min(y) < F.max(y),
            try_divide(covar_pop(y, x) ** 2, var_pop(x) * var_pop(y)),
        ),
        spreads=F.min(x) < F.max(x),
    )
    return filter_rows(fits, "spreads", col("point_count") >= 3).drop("spreads")
