"""K-means clustering of symbols with similar behaviour, so that thresholds can be set per cluster."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.numbers import finite_or_null, log_ratio
from candlewick.functions.rules import NEUTRAL
from candlewick.operators.series import DAILY
from candlewick.sources.folders import materialize

CLUSTER_FEATURES = ("mean_move", "mean_rsi", "active_share")
# A feature with a smaller standard deviation is constant apart from floating-point noise.
MIN_STDDEV = 1e-12
MAX_ATTEMPTS = 10


def compute_symbol_features(signals_df: DataFrame, min_bars: int = 30) -> DataFrame:
    """Compute each symbol's mean absolute log return, mean RSI, and fraction of bars with a non-neutral signal."""
    return (
        signals_df.withColumn(
            "move", F.abs(log_ratio(F.lag("close").over(DAILY.window), "close"))
        )
        .groupBy("symbol")
        .agg(
            F.expr("count(*) AS bars"),
            F.expr("avg(move) AS mean_move"),
            F.expr("coalesce(avg(rsi_14), 50D) AS mean_rsi"),
            F.expr(
                f"count_if(composite_signal != '{NEUTRAL}') / count(*) AS active_share"
            ),
        )
        .filter(F.col("bars") >= min_bars)
        .drop("bars")
    )


def cluster_symbols(
    features_df: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Add ``cluster_id`` by running k-means on the standardised features. No cluster is empty.

    If there are at most ``num_clusters`` distinct points, each gets its own cluster.
    """
    features_df = materialize(features_df)
    points_df = features_df.withColumn("point", _standardise_features(features_df))
    centroids = sorted(
        row.point
        for row in points_df.select("point")
        .distinct()
        .limit(num_clusters + 1)
        .collect()
    )
    if len(centroids) > num_clusters:
        centroids = _fit_k_means(points_df, num_clusters, seed)
    if not centroids:
        return features_df.withColumn("cluster_id", F.lit(0))
    return points_df.select(
        *features_df.columns,
        _nearest_centroid(F.col("point"), centroids).alias("cluster_id"),
    )


def _nearest_centroid(point: Column, centroids: list[list[float]]) -> Column:
    """Return the index of the centroid closest to ``point``."""

    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (point[dim] - coordinate) ** 2 for dim, coordinate in enumerate(centroid)
        )

    distance_structs = (
        F.struct(
            squared_distance(centroid).alias("distance"), F.lit(index).alias("number")
        )
        for index, centroid in enumerate(centroids)
    )
    return F.array_min(F.array(*distance_structs))["number"]


def _standardise_features(features_df: DataFrame) -> Column:
    feature_cols = [finite_or_null(F.col(name)) for name in CLUSTER_FEATURES]
    stats = features_df.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in feature_cols)
    ).first()
    z_scores = [
        (
            F.coalesce((feature - mean) / stddev, F.lit(0.0))
            if (stddev or 0) > MIN_STDDEV
            else F.lit(0.0)
        )
        for feature, (mean, stddev) in zip(feature_cols, stats, strict=True)
    ]
    return F.array(*z_scores)


def _fit_k_means(
    points_df: DataFrame, num_clusters: int, seed: int
) -> list[list[float]]:
    """Return sorted k-means centroids, retrying with a new seed and more init steps if a cluster is empty."""
    vectors_df = points_df.select(array_to_vector("point").alias("features"))
    for attempt in range(MAX_ATTEMPTS):
        model = KMeans(
            k=num_clusters,
            maxIter=300,
            tol=1e-3,
            initSteps=2 + attempt,
            seed=seed + attempt,
        ).fit(vectors_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return sorted(centroid.tolist() for centroid in model.clusterCenters())
    raise RuntimeError(
        f"k-means found no {num_clusters} non-empty groups in {MAX_ATTEMPTS} attempts"
    )
