from datetime import date

import pyarrow.parquet as pq
import pytest

from candlewick import schemas
from candlewick.sources.inputs import read_external_parquet
from tests.building import make_closes, table


def test_rejects_external_parquet_missing_schema_columns(spark, tmp_path):
    make_closes(spark, A=[1.0]).write.parquet(str(tmp_path / "bars"))
    with pytest.raises(ValueError, match="open, high, low, volume, vwap, source"):
        read_external_parquet(spark, str(tmp_path / "bars"), schemas.RAW_BAR)
