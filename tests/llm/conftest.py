import pyarrow.parquet as pq
import pytest

from candlewick.sources.folders import get_shared_folder


@pytest.fixture(scope="session")
def spark(spark):
    """Return the shared SparkSession with a checkpoint directory set, so tests can checkpoint their inputs."""
    get_shared_folder(spark)
    return spark


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    columns = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns["text"], strict=True))
