"""Apply NumPy functions to ordered series, for the few calculations that window functions cannot express."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from candlewick.operators.series import repartition_by_series
from candlewick.tasks import register_pickle_by_value

# Takes a table of complete, contiguous series and their boundaries: each start offset, then the final end offset.
ScanFn = Callable[[pa.Table, np.ndarray], pa.Table]

register_pickle_by_value(__name__)


def scan_series(bars: DataFrame, scan_fn: ScanFn, schema: str) -> DataFrame:
    """Apply ``scan_fn`` to each symbol's bars in date order.

    Unlike a grouped map, this makes one call per Arrow batch rather than one per symbol. Worker memory is bounded
    by one batch plus any series spanning its boundaries, and a series has at most one bar per calendar day.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_symbol(batches):
            yield from scan_fn(
                table, _series_boundaries(table["symbol"].combine_chunks())
            ).to_batches()

    return (
        repartition_by_series(bars)
        .sortWithinPartitions("symbol", "date")
        .mapInArrow(scan_partition, schema)
    )


def rebatch_by_symbol(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by symbol so that no symbol is split between two tables."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_series_start = int(_series_boundaries(batch["symbol"])[-2])
        if last_series_start or (
            buffered and buffered[-1]["symbol"][0] != batch["symbol"][0]
        ):
            yield pa.Table.from_batches([*buffered, batch.slice(0, last_series_start)])
            buffered = []
        buffered.append(batch.slice(last_series_start))
    if buffered:
        yield pa.Table.from_batches(buffered)


def _series_boundaries(symbols: pa.Array) -> np.ndarray:
    symbol_changed = pc.not_equal(symbols[1:], symbols[:-1]).to_numpy(
        zero_copy_only=False
    )
    return np.concatenate([[0], np.flatnonzero(symbol_changed) + 1, [len(symbols)]])
