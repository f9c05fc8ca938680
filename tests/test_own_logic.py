from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from dropwise.jobs.own_logic import hand_over_sales, run_sql
from dropwise.sources.feeds import ARTICLE_SALES, resolve_feed
from dropwise.streaming.run import await_termination
from tests.comparison import assert_rows_equal

READINGS_SCHEMA = "`sensor no.` STRING, taken_at TIMESTAMP, level BIGINT"
NOON = datetime(2024, 3, 10, 12)
TOTALS_SQL = "SELECT `sensor no.` AS sensor, sum(level) AS total FROM feed GROUP BY 1"


@pytest.mark.parametrize(
    "mode, statement, expected",
    [
        (
            "append",
            "SELECT taken_at, level FROM feed WHERE level > 1",
            [(NOON, 2), (None, 4)],
        ),
        ("update", TOTALS_SQL, [("a", 1), ("b", 2), ("a", 5)]),
        ("complete", TOTALS_SQL, [("a", 5), ("b", 2)]),
    ],
)
def test_run_sql_supports_custom_schema_in_every_output_mode(
    bench, mode, statement, expected
):
    feed = resolve_feed(READINGS_SCHEMA)
    bench.drop(feed, [("a", NOON, 1), ("b", NOON, 2)])
    bench.drop(feed, [("a", None, 4)])

    bench.finish(
        run_sql,
        feed,
        schema=READINGS_SCHEMA,
        statement=statement,
        mode=mode,
        max_files=1,
    )

    assert_rows_equal(bench.rows(), expected)


def test_row_writer_failure_stops_job_and_batch_is_retried_on_restart(spark, bench):
    output_dir = bench.root / "outbox"

    def write_row(row):
        (output_dir / row.article_id).write_text(str(row["sold_units"]))

    def run_job():
        source = bench.folder(ARTICLE_SALES)
        await_termination(
            hand_over_sales(
                spark, source, bench.run, writer=write_row, condition="sold_units < 0"
            )
        )

    bench.drop(
        ARTICLE_SALES,
        [(None, "1", "FR", -2), (None, "2", "FR", 5), (None, "3", None, -1)],
    )
    with pytest.raises(StreamingQueryException, match="FileNotFoundError"):
        run_job()
    output_dir.mkdir()

    run_job()

    assert {path.name: path.read_text() for path in output_dir.iterdir()} == {
        "1": "-2",
        "3": "-1",
    }
