"""Plans for stream-stream joins of life expectancy and GDP reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, unix_seconds

from dropwise.functions.times import SECONDS_PER_DAY
from dropwise.jobs import country_matching as jobs
from dropwise.plans.country_lookups import COUNTRY_YEAR_JOIN_SQL, run_on_country_feeds
from dropwise.plans.replay import Replay
from dropwise.sources.feeds import GDP_POPULATION, LIFE_EXPECTANCY
from dropwise.streaming.clock import END_OF_INPUT, advance_clock
from dropwise.streaming.run import IMMEDIATE, running

_PERIOD_DAYS = 60

# Join state never expires, so the stream-stream join returns the same rows as the stream-static join.
STREAM_JOIN_SQL = COUNTRY_YEAR_JOIN_SQL


def life_gdp_stream_stream_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the life expectancy and GDP streams on country and year."""
    return run_on_country_feeds(spark, data_dir, jobs.match_streams)


THREE_WAY_JOIN_SQL = """
    SELECT country, report_year, gdp, years.life_years, statuses.dev_status
    FROM gdp_population
    JOIN life_expectancy AS years USING (country, report_year)
    JOIN life_expectancy AS statuses USING (country, report_year)
"""


def life_gdp_status_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join GDP, life expectancy and development status on country and year, returning every combination."""
    return run_on_country_feeds(spark, data_dir, jobs.match_years_with_status)


INTERVAL_JOIN_SQL = """
    SELECT l.country, l.report_year, life_years, l.arrived_at AS life_arrived_at, gdp, g.arrived_at AS gdp_arrived_at
    FROM life_expectancy l LEFT JOIN gdp_population g
        ON l.country = g.country AND l.report_year = g.report_year
        AND g.arrived_at BETWEEN l.arrived_at - INTERVAL 70 DAYS AND l.arrived_at + INTERVAL 70 DAYS
"""


def life_gdp_streams_timeout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each report to GDP records that arrived within 70 days of it, emitting unmatched reports on timeout."""
    with Replay(spark, data_dir) as replay:
        # The feeds must be replayed in arrival order, which may differ from drop number order.
        arrival_period = floor(
            unix_seconds("arrived_at") / (_PERIOD_DAYS * SECONDS_PER_DAY)
        )
        life_drops, gdp_drops = (
            replay.hold(feed, stamped=True, by=arrival_period)
            for feed in (LIFE_EXPECTANCY, GDP_POPULATION)
        )
        clock_path = replay.path("clock")
        run = replay.run(IMMEDIATE).with_less_state_upkeep()
        query = jobs.match_streams_within(
            spark,
            life_drops.folder,
            gdp_drops.folder,
            replay.output,
            run,
            clock=clock_path,
        )
        with running(query):
            for period in sorted({*life_drops.numbers, *gdp_drops.numbers}):
                life_drops.land(period)
                gdp_drops.land(period)
                query.processAllAvailable()
            # The first tick advances the watermark; the second triggers a batch that emits the remaining unmatched rows.
            for _ in range(2):
                advance_clock(spark, clock_path, END_OF_INPUT)
                query.processAllAvailable()
        return replay.read()
