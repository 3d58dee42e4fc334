"""Time series specification and the window and partitioning helpers built on it.

Series operators require one row per key and time, which cleaning guarantees. This also prevents data
skew: however many raw rows a symbol has, its series has at most one per calendar day (about 250 a
year), so tables grow in the number of series rather than in series size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlewick.sources.folders import get_input_bytes


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True)
class SeriesSpec:
    """The key columns and ordering column of a time series. Periods are measured in rows, not days.

    ``bytes_per_task`` is the target input file size per task; the default is about 350,000 raw bars.
    ``ranged`` enables range partitioning, so each task gets few distinct values of the first key.
    ``tasks`` overrides the size-based partition count, so data already split into that many buckets is not reshuffled.
    """

    keys: tuple[str, ...] = ("symbol",)
    time: str = "date"
    bytes_per_task: int = 8 << 20
    ranged: bool = False
    tasks: int = 0

    @property
    def window(self) -> WindowSpec:
        """The window partitioned by the series keys and ordered by time."""
        return Window.partitionBy(*self.keys).orderBy(self.time)

    @property
    def so_far(self) -> WindowSpec:
        """The cumulative window from the start of the series through the current row."""
        return self.window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @property
    def keys_sql(self) -> str:
        """The key columns as a comma-separated SQL list."""
        return ", ".join(map(quoted, self.keys))

    def over(self, frame: str = "") -> str:
        """Return the SQL ``OVER`` clause for the series, with an optional window frame."""
        return (
            f"OVER (PARTITION BY {self.keys_sql} ORDER BY {quoted(self.time)} {frame})"
        )


DAILY = SeriesSpec()


def repartition_by_series(df: DataFrame, series: SeriesSpec = DAILY) -> DataFrame:
    """Repartition by the series keys, scaling the partition count with the input file size.

    A close takes about 15 bytes in a shuffle but several hundred in a window sort. Spark sizes tasks by shuffle bytes,
    so it only chooses the count for small inputs. Data that already has this partitioning is not shuffled again.
    """
    num_partitions = estimate_num_partitions(df, series)
    keys = map(quoted, series.keys)
    repartition = df.repartitionByRange if series.ranged else df.repartition
    return (
        repartition(num_partitions, *keys)
        if series.tasks or num_partitions > _default_num_partitions(df)
        else repartition(*keys)
    )


def estimate_num_partitions(df: DataFrame, series: SeriesSpec = DAILY) -> int:
    """Estimate the partition count for ``df`` from its input file size, unless ``series.tasks`` is set."""
    return series.tasks or max(
        get_input_bytes(df) // series.bytes_per_task, _default_num_partitions(df)
    )


def with_run_start(
    df: DataFrame, label_column: str, series: SeriesSpec = DAILY
) -> DataFrame:
    """Add ``run_start``: the start time of the current run of consecutive equal ``label_column`` values."""
    label_changed = ~F.col(label_column).eqNullSafe(
        F.lag(label_column).over(series.window)
    )
    run_starts = df.withColumn("run_start", F.when(label_changed, F.col(series.time)))
    return run_starts.withColumn("run_start", F.max("run_start").over(series.so_far))


def get_last_rows(
    df: DataFrame, count: int = 1, series: SeriesSpec = DAILY
) -> DataFrame:
    """Return the last ``count`` rows of each series. Spark also applies the limit before the shuffle."""
    latest_first_window = Window.partitionBy(*series.keys).orderBy(F.desc(series.time))
    return (
        df.withColumn("_age", F.row_number().over(latest_first_window))
        .filter(f"_age <= {count}")
        .drop("_age")
    )


def _default_num_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
