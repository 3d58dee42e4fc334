"""Find symbol pairs with correlated returns, using locality-sensitive hashing (LSH) to avoid a cross join.

Once return vectors are centred and L2-normalised, their correlation equals their cosine similarity,
and a random hyperplane separates two vectors with probability angle / pi (Charikar, 2002).
Symbols on the same side of every hyperplane in a band hash to the same bucket, and exact correlations
are computed only within buckets. The number of hyperplanes per band grows with the number of symbols
to keep buckets small, and the number of bands is chosen to meet the target recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.research.jumps import compute_log_returns
from candlewick.sources.folders import materialize
from candlewick.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_BITS, MAX_BITS = 5, 30
# Target bucket size, assuming symbols are evenly distributed.
SYMBOLS_PER_BUCKET = 512
# Centred returns with a smaller norm are constant apart from floating-point noise, so correlation is undefined.
MIN_NORM = 1e-13


def find_correlated_pairs(
    closes_df: DataFrame,
    start: date,
    end: date,
    threshold: float = 0.8,
    recall: float = 0.995,
    min_nonzero_returns: int = 30,
    tile_symbols: int = 2_048,
    seed: int = 1,
) -> DataFrame:
    """Find pairs whose daily log returns from ``start`` to ``end`` have a correlation of at least ``threshold``.

    A pair exactly at the threshold is found with probability ``recall``; more correlated pairs are more likely found.
    Missing days count as zero returns, and symbols with fewer than ``min_nonzero_returns`` non-zero returns are
    excluded. Buckets with more than ``tile_symbols`` symbols are split into tiles, which are compared pairwise.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    # Safe to collect to the driver: there is at most one entry per day in the range.
    epoch_days = sorted(
        closes_df.filter(F.col("date").between(start, end))
        .selectExpr("collect_set(unix_date(date))")
        .first()[0]
    )
    vectors_df = materialize(
        _build_unit_vectors(closes_df, start, end, epoch_days, min_nonzero_returns)
    )

    num_bits, num_bands = choose_lsh_params(vectors_df.count(), threshold, recall)
    planes = np.random.default_rng(seed).standard_normal(
        (num_bands, len(epoch_days), num_bits)
    )
    signatures_df = vectors_df.mapInArrow(
        partial(_compute_lsh_signatures, planes=planes),
        f"{vectors_df.schema.toDDL()}, buckets array<int>",
    )

    def compare_tiles(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        *_, low_tile, high_tile = (part.as_py() for part in key)
        return _find_tile_matches(group, low_tile, high_tile, threshold)

    grouped_by_tile_pair = _explode_tile_pairs(
        materialize(signatures_df), tile_symbols
    ).groupBy("band", "bucket", "low_tile", "high_tile")
    pairs_df = grouped_by_tile_pair.applyInArrow(
        compare_tiles, "one string, other string, correlation double"
    )
    grouped_by_symbol_pair = pairs_df.groupBy(
        F.least("one", "other").alias("symbol_a"),
        F.greatest("one", "other").alias("symbol_b"),
    )
    return grouped_by_symbol_pair.agg(F.max("correlation").alias("correlation"))


def choose_lsh_params(
    num_symbols: int, threshold: float, recall: float
) -> tuple[int, int]:
    """Return the number of hyperplanes per band and the number of bands."""
    num_bits = min(
        MAX_BITS,
        max(MIN_BITS, math.ceil(math.log2(max(num_symbols, 1) / SYMBOLS_PER_BUCKET))),
    )
    collision_prob = (1 - math.acos(threshold) / math.pi) ** num_bits
    return num_bits, math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))


def _build_unit_vectors(
    closes_df: DataFrame,
    start: date,
    end: date,
    epoch_days: list[int],
    min_nonzero_returns: int,
) -> DataFrame:
    prior_close_df = (
        closes_df.filter(F.col("date") < start)
        .groupBy("symbol")
        .agg(F.max("date"), F.max_by("close", "date"))
    )
    prices_df = (
        closes_df.filter(F.col("date").between(start, end))
        .select("symbol", "date", "close")
        .union(prior_close_df)
    )
    returns_df = (
        compute_log_returns(prices_df)
        .filter(F.col("date") >= start)
        .filter("log_return != 0")
    )
    return (
        returns_df.groupBy("symbol")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(unix_date(date), log_return))) AS moves"
            )
        )
        .filter(F.size("moves") >= min_nonzero_returns)
        .withColumn(
            "raw",
            F.expr(
                f"transform(CAST(array({str(epoch_days)[1:-1]}) AS array<int>), d -> nvl(moves[d], 0D))"
            ),
        )
        .withColumn(
            "mean",
            F.expr(
                "try_divide(aggregate(raw, 0D, (total, x) -> total + x), size(raw))"
            ),
        )
        .withColumn(
            "length",
            F.expr(
                "sqrt(aggregate(raw, 0D, (total, x) -> total + (x - mean) * (x - mean)))"
            ),
        )
        .selectExpr("symbol", "inline(array(struct(raw, mean, length)))")
        .filter(F.col("length").between(MIN_NORM, 1 / MIN_NORM))
        .selectExpr("symbol", "transform(raw, x -> (x - mean) / length) AS vector")
    )


def _explode_tile_pairs(signatures_df: DataFrame, tile_symbols: int) -> DataFrame:
    """Explode each symbol into one row per band and per tile pair that includes its tile."""
    bucketed_df = signatures_df.select(
        "symbol", "vector", F.posexplode("buckets").alias("band", "bucket")
    )
    tile_counts_df = bucketed_df.groupBy("band", "bucket").agg(
        F.expr(f"int(ceil(count(*) / {tile_symbols})) AS tiles")
    )
    return (
        bucketed_df.join(tile_counts_df.filter("tiles > 1"), ["band", "bucket"], "left")
        .withColumn("tile", F.expr("pmod(hash(symbol), coalesce(tiles, 1))"))
        .withColumn("partner", F.expr("explode(sequence(0, coalesce(tiles, 1) - 1))"))
        .withColumns(
            {
                "low_tile": F.least("tile", "partner"),
                "high_tile": F.greatest("tile", "partner"),
            }
        )
        .drop("tiles", "partner")
    )


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    list_array = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _compute_lsh_signatures(
    batches: Iterator[pa.RecordBatch], planes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    num_bands, _, num_bits = planes.shape
    for batch in filter(len, batches):
        vectors = _to_matrix(batch["vector"])
        buckets = np.column_stack(
            [
                (vectors @ band_planes > 0) @ (1 << np.arange(num_bits))
                for band_planes in planes
            ]
        )
        offsets = np.arange(0, buckets.size + 1, num_bands, dtype=np.int32)
        yield batch.append_column(
            "buckets",
            pa.ListArray.from_arrays(offsets, buckets.ravel().astype(np.int32)),
        )


def _find_tile_matches(
    group: pa.Table, low_tile: int, high_tile: int, threshold: float
) -> pa.Table:
    """Return the symbol pairs across two tiles whose correlation is at least ``threshold``."""
    vectors = _to_matrix(group["vector"])
    tile_ids = group["tile"].to_numpy()
    low_indices = np.flatnonzero(tile_ids == low_tile)
    high_indices = np.flatnonzero(tile_ids == high_tile)
    similarities = vectors[low_indices] @ vectors[high_indices].T
    rows, columns = np.nonzero(
        np.triu(similarities >= threshold, 1)
        if low_tile == high_tile
        else similarities >= threshold
    )
    return pa.table(
        {
            "one": group["symbol"].take(low_indices[rows]),
            "other": group["symbol"].take(high_indices[columns]),
            "correlation": np.minimum(similarities[rows, columns], 1.0),
        }
    )
