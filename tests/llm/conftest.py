import pytest

from dropwise.session import settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions_and_no_chance_broadcasts(spark):
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": 3, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        yield
