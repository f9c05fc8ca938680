"""Plans for the jobs that run user-supplied SQL or row callbacks."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dropwise import storage
from dropwise.jobs import own_logic as jobs
from dropwise.plans.replay import Replay, over_backlog
from dropwise.sources.feeds import ARTICLE_SALES, LIFE_EXPECTANCY, resolve_feed
from dropwise.streaming.run import IMMEDIATE
from dropwise.streaming.tables import EpochTable
from dropwise.task_files import RowRecorder

EVENT_COLUMNS = "event_id BIGINT, ts TIMESTAMP, user_id BIGINT, event_type STRING, value DOUBLE, props STRING"


def _union_by_output_mode(**results: DataFrame) -> DataFrame:
    """Tag each result with its output mode and union them by name, filling missing columns with null."""
    tagged_dfs = (
        df.select(lit(mode).alias("output_mode"), "*") for mode, df in results.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


OUTPUT_MODES_SQL = """
    SELECT 'append' AS output_mode, event_id, ts, value, props FROM events WHERE event_type = 'purchase'
    UNION ALL BY NAME
    SELECT 'update' AS output_mode, drop_no, article_id,
        (sum(sum(sold_units)) OVER (PARTITION BY article_id ORDER BY drop_no))::BIGINT AS total_units
    FROM article_sales GROUP BY drop_no, article_id
    UNION ALL BY NAME
    SELECT 'complete' AS output_mode, country, avg(life_years) AS avg_life_years FROM life_expectancy GROUP BY country
"""


def any_feed_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL job for purchase events (append), article totals per drop (update) and country means (complete)."""
    statement = (
        "SELECT event_id, ts, value, props FROM feed WHERE event_type = 'purchase'"
    )
    job = partial(
        jobs.run_sql, schema=EVENT_COLUMNS, statement=statement, mode="append"
    )
    purchases_df = over_backlog(
        spark, data_dir, resolve_feed(EVENT_COLUMNS, "events"), job
    )

    statement = "SELECT article_id, sum(sold_units) AS total_units FROM feed GROUP BY article_id"
    job = partial(
        jobs.run_sql, schema=ARTICLE_SALES.name, statement=statement, mode="update"
    )
    with Replay(spark, data_dir) as replay:
        drops = replay.hold(ARTICLE_SALES)
        drops.feed_in_turn(
            job(
                spark,
                drops.folder,
                replay.output,
                replay.run(IMMEDIATE).with_large_state(),
            )
        )
    drop_no = lit(drops.numbers).cast("array<int>")[col("epoch")].alias("drop_no")
    totals_df = (
        EpochTable(spark, replay.output)
        .read_history()
        .select(drop_no, "article_id", "total_units")
    )

    statement = (
        "SELECT country, avg(life_years) AS avg_life_years FROM feed GROUP BY country"
    )
    job = partial(
        jobs.run_sql, schema=LIFE_EXPECTANCY.name, statement=statement, mode="complete"
    )
    return _union_by_output_mode(
        append=purchases_df,
        update=totals_df,
        complete=over_backlog(spark, data_dir, LIFE_EXPECTANCY, job),
    )


CALLBACK_ROWS_SQL = """
    SELECT 'complete' AS output_mode, country_code, count(*) AS sale_count
    FROM article_sales JOIN (SELECT DISTINCT drop_no AS batch FROM article_sales) ON drop_no <= batch
    GROUP BY batch, country_code
    UNION ALL BY NAME
    SELECT 'append' AS output_mode, sale_date, article_id, country_code, sold_units
    FROM article_sales WHERE sold_units < 0
"""


def article_sales_row_callback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture a row callback's input in two runs: all country counts after each drop, then all product returns."""

    def capture_callback_rows(schema: str, **options: str) -> DataFrame:
        with Replay(spark, data_dir) as replay:
            storage.make_folder(spark, replay.output)
            drops = replay.hold(ARTICLE_SALES)
            writer = RowRecorder(storage.to_uri(spark, replay.output))
            query = jobs.hand_over_sales(
                spark, drops.folder, replay.run(IMMEDIATE), writer=writer, **options
            )
            drops.feed_in_turn(query)
        return spark.read.schema(schema).json(replay.output)

    return _union_by_output_mode(
        complete=capture_callback_rows(
            "country_code STRING, sale_count BIGINT", mode="complete"
        ),
        append=capture_callback_rows(
            ARTICLE_SALES.schema.toDDL(), mode="append", condition="sold_units < 0"
        ),
    )
