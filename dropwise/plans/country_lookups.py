"""Plans for enriching life expectancy reports from the GDP lookup table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dropwise.jobs import country_lookups as jobs
from dropwise.plans.replay import Replay
from dropwise.plans.sql_parts import parse_files_sql
from dropwise.sources.feeds import GDP_POPULATION, LIFE_EXPECTANCY
from dropwise.sources.recorded import read_recorded_rows
from dropwise.streaming.run import await_termination


def run_on_country_feeds(
    spark: SparkSession, data_dir: str, job: Callable[..., StreamingQuery]
) -> DataFrame:
    """Run a job over the full life expectancy and GDP backlogs and return its output."""
    with Replay(spark, data_dir) as replay:
        life_source, gdp_source = replay.backlogs(LIFE_EXPECTANCY, GDP_POPULATION)
        await_termination(
            job(spark, life_source, gdp_source, replay.output, replay.run())
        )
        return replay.read()


COUNTRY_JOIN_SQL = """
    SELECT country, g.report_year AS gdp_year, gdp, population, l.report_year AS life_year, dev_status, life_years
    FROM life_expectancy l JOIN gdp_population g USING (country)
"""


def life_gdp_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each life expectancy report to its country's GDP records for all years."""
    return run_on_country_feeds(spark, data_dir, jobs.pair_with_all_gdp_years)


COUNTRY_YEAR_JOIN_SQL = """
    SELECT country, report_year, gdp, life_years FROM life_expectancy JOIN gdp_population USING (country, report_year)
"""


def life_gdp_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join life expectancy reports to GDP on country and year."""
    return run_on_country_feeds(spark, data_dir, jobs.add_gdp)


def life_gdp_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join reports to GDP using explicit join conditions and qualified column names."""
    job = partial(
        jobs.join_gdp_on,
        conditions=[
            "lookup.country = stream.country",
            "lookup.report_year = stream.report_year",
        ],
        columns=[
            "lookup.country",
            "stream.report_year",
            "lookup.gdp",
            "stream.life_years",
        ],
    )
    return run_on_country_feeds(spark, data_dir, job)


LIFE_GDP_LEFT_JOIN_SQL = """
    SELECT country, report_year, gdp, life_years
    FROM life_expectancy LEFT JOIN gdp_population USING (country, report_year)
"""


def life_gdp_left_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join life expectancy reports to GDP on country and year."""
    return run_on_country_feeds(spark, data_dir, partial(jobs.add_gdp, how="left"))


_NORMALIZED_COUNTRY = "lower(trim(country, ' '))"
_NORMALIZED_YEAR = r"regexp_replace(trim(report_year, ' '), '\.0$', '')"

MISSING_GDP_SQL = f"""
    WITH known AS (
        SELECT {_NORMALIZED_COUNTRY} AS plain_country, {_NORMALIZED_YEAR} AS plain_year
        FROM gdp_population WHERE country IS NOT NULL AND report_year IS NOT NULL
    )
    SELECT country, report_year, count(*) AS report_count, CASE
        WHEN country IS NULL OR report_year IS NULL THEN 'no_key'
        WHEN ({_NORMALIZED_COUNTRY}, {_NORMALIZED_YEAR}) IN (FROM known) THEN 'spelling'
        WHEN {_NORMALIZED_COUNTRY} IN (SELECT plain_country FROM known) THEN 'year_missing'
        ELSE 'country_missing'
    END AS reason
    FROM life_expectancy ANTI JOIN gdp_population USING (country, report_year) GROUP BY country, report_year
"""


def life_gdp_unmatched_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reported country and year that has no matching GDP record, with the reason."""
    life_df, gdp_df = (
        read_recorded_rows(spark, data_dir, feed)
        for feed in (LIFE_EXPECTANCY, GDP_POPULATION)
    )
    return jobs.explain_missing_gdp(life_df, gdp_df)


_VALIDATED_LIFE = parse_files_sql(
    LIFE_EXPECTANCY, "lower(header_line) = 'country,year,status,lifeexpectancy'"
)
_VALIDATED_GDP = parse_files_sql(
    GDP_POPULATION,
    "lower(header_line) = 'country,year,gdp,population' AND file_name LIKE '%.csv'",
)

VALIDATED_JOIN_SQL = f"""
    SELECT country, report_year, gdp, life_years
    FROM ({_VALIDATED_LIFE}) JOIN ({_VALIDATED_GDP}) USING (country, report_year)
"""


def life_gdp_csv_validated_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join reports to GDP, using only raw files whose header matches their folder's feed."""
    with Replay(spark, data_dir) as replay:
        life_source = replay.raw_files(LIFE_EXPECTANCY)
        gdp_source = replay.raw_files(GDP_POPULATION)
        await_termination(
            jobs.add_gdp_from_checked_files(
                spark,
                life_source,
                gdp_source,
                replay.output,
                replay.run(),
                mode="update",
            )
        )
        return replay.read("pairs")


POINT_IN_TIME_GDP_SQL = """
    WITH revisions AS (
        SELECT * FROM gdp_population
        QUALIFY 1 = row_number() OVER (PARTITION BY country, report_year, drop_no ORDER BY arrived_at DESC, gdp DESC)
    )
    SELECT l.country, l.report_year, life_years, l.drop_no, gdp, g.drop_no AS gdp_drop_no
    FROM life_expectancy l ASOF LEFT JOIN revisions g
        ON l.country = g.country AND l.report_year = g.report_year AND l.drop_no >= g.drop_no
"""


def life_gdp_refreshed_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each report with the latest GDP value as of its drop (a point-in-time join)."""
    with Replay(spark, data_dir) as replay:
        life_drops = replay.hold(LIFE_EXPECTANCY, stamped=True)
        gdp_drops = replay.hold(GDP_POPULATION, stamped=True)
        for drop_no in life_drops.numbers or [0]:
            # Delivery to two folders is not atomic, so run the job only after both drops have landed.
            folders = life_drops.land(drop_no), gdp_drops.land(drop_no)
            await_termination(
                jobs.add_gdp_known_at_the_time(
                    spark, *folders, replay.output, replay.run()
                )
            )
        return replay.read("enriched")


STATUS_SUMMARY_SQL = """
    SELECT dev_status, report_year, count(*) AS report_count, count(gdp) AS matched_count,
        avg(life_years) FILTER (life_years > 0 AND isfinite(life_years)) AS avg_life_years, avg(gdp) AS avg_gdp
    FROM life_expectancy LEFT JOIN (
        SELECT country, report_year, avg(gdp) AS gdp FROM gdp_population WHERE gdp > 0 AND isfinite(gdp) GROUP BY ALL
    ) USING (country, report_year)
    GROUP BY dev_status, report_year
"""


def status_year_life_gdp_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean life expectancy, mean GDP and GDP coverage per development status and year."""
    return run_on_country_feeds(spark, data_dir, jobs.summarize_by_status).drop(
        "life_count", "life_sum", "gdp_sum"
    )


TREND_LINES_SQL = """
    SELECT report_year, count(*) AS point_count, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
        CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
    FROM (
        SELECT country, report_year, ln(avg(gdp)) AS x FROM gdp_population WHERE gdp > 0 AND isfinite(gdp) GROUP BY ALL
    ) JOIN (
        SELECT country, report_year, avg(life_years) AS y
        FROM life_expectancy WHERE life_years > 0 AND isfinite(life_years) GROUP BY ALL
    ) USING (country, report_year)
    GROUP BY report_year HAVING count(*) >= 3 AND min(x) < max(x)
"""


def life_gdp_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of life expectancy on log GDP for each year."""
    life_df, gdp_df = (
        read_recorded_rows(spark, data_dir, feed)
        for feed in (LIFE_EXPECTANCY, GDP_POPULATION)
    )
    return jobs.fit_life_on_gdp(life_df, gdp_df)
