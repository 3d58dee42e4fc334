"""Landing zones: the file sources for the streaming jobs."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Landing:
    """A folder of incoming Parquet files, with the trigger interval and rate limit for streaming them.

    Without an ``interval``, such as "1 minute", the stream stops once it has processed all available files.
    """

    folder: str
    interval: str | None = None
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the folder as a streaming DataFrame."""
        reader = spark.readStream.schema(schema)
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.folder)

    def trigger(self) -> dict[str, str | bool]:
        """Return the keyword arguments for ``DataStreamWriter.trigger``."""
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )


def replay(
    history_df: DataFrame, arrival_col: str, folder: str, num_batches: int = 3
) -> Iterator[int]:
    """Write historical rows to ``folder`` in arrival order, in roughly equal batches, yielding each batch's index.

    This lets a new streaming job backfill history the same way it will process live data.
    """
    arrival_micros = F.unix_micros(arrival_col)
    quantiles = [index / num_batches for index in range(1, num_batches)]
    boundaries = (
        history_df.agg(F.percentile_approx(arrival_micros, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    for batch_index, (lower_bound, upper_bound) in enumerate(
        pairwise([None, *sorted(set(boundaries or ())), None])
    ):
        batch_df = history_df
        if lower_bound is not None:
            batch_df = batch_df.filter(
                F.col(arrival_col) > F.timestamp_micros(F.lit(lower_bound))
            )
        if upper_bound is not None:
            batch_df = batch_df.filter(
                F.col(arrival_col) <= F.timestamp_micros(F.lit(upper_bound))
            )
        batch_df.write.parquet(folder, "append")
        yield batch_index
