import os

import pytest

from candlewick.session import build_session
from candlewick.sources.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession with a large, fractional-hour UTC offset to expose any dependence on the session time zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "2m",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"), whole_layers=True)


@pytest.fixture
def monthly_lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "monthly_lake"), grain="month")
