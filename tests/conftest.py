import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dropwise.session import build_session
from tests.odd_rows import EDGE_CASE_ROWS
from tests.workbench import JobTestHarness


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving time to verify that results do not depend on the session time zone.
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
    }
    session = build_session("dropwise-tests", "local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def no_query_left_running(request):
    yield
    if "spark" in request.fixturenames:
        active_queries = request.getfixturevalue("spark").streams.active
        for query in active_queries:
            query.stop()
        assert not active_queries


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def record(sample_dir, tmp_path_factory):
    """Return a factory that writes per-table rows to a new data directory, optionally adding the sample data."""

    def build_data_dir(with_sample: bool = False, **rows_by_table: list[tuple]) -> str:
        folder = tmp_path_factory.mktemp("recorded")
        for name in EDGE_CASE_ROWS:
            sample = pq.read_table(Path(sample_dir, f"{name}.parquet"))
            records = [
                dict(zip(sample.column_names, row, strict=True))
                for row in rows_by_table.get(name, [])
            ]
            table = pa.Table.from_pylist(records, sample.schema)
            pq.write_table(
                pa.concat_tables([table, sample]) if with_sample else table,
                folder / f"{name}.parquet",
            )
        return str(folder)

    return build_data_dir


@pytest.fixture(scope="session")
def data_dir(record) -> str:
    """Return a data directory containing the sample data and the edge-case rows."""
    return record(with_sample=True, **EDGE_CASE_ROWS)


@pytest.fixture
def bench(spark, tmp_path) -> JobTestHarness:
    return JobTestHarness(spark, tmp_path)
