"""Cluster symbols by price behaviour."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame

from barlane.functions.prices import RELATIVE_RANGE
from barlane.functions.sql import with_columns, comma_separated, to_aliased_columns
from barlane.learning.linear import build_feature_vector
from barlane.operators.bars import with_returns
from barlane.schemas import MIN_RETURNS
from barlane.workspace import materialize

_FEATURES = ("typical_move", "typical_range")


def cluster_by_behaviour(
    bars: DataFrame,
    num_clusters: int = 4,
    min_returns: int = MIN_RETURNS,
    seed: int = 0,
) -> DataFrame:
    """Return each symbol's median absolute return, median relative range and k-means `cluster`.

    Clusters are fitted on those two features and numbered by increasing volatility, so their
    alert thresholds remain valid after retraining.
    """
    profiles = materialize(
        with_returns(bars)
        .groupBy("symbol")
        .agg(
            *to_aliased_columns(
                typical_move="median(abs(day_return))",
                typical_range=f"median({RELATIVE_RANGE})",
                returns="count(day_return)",
            )
        )
        .filter(f"returns >= {min_returns}")
        .drop("returns")
    )
    distances = comma_separated(
        f"struct(hypot(typical_move - {centroid_move!r}D, typical_range - {centroid_range!r}D), {cluster_id} AS cluster)"
        for cluster_id, (centroid_move, centroid_range) in enumerate(
            sorted(_fit_centroids(profiles, num_clusters, seed), key=sum)
        )
    )
    return with_columns(profiles, cluster=f"array_min(array({distances})).cluster")


def _fit_centroids(
    profiles: DataFrame, num_clusters: int, seed: int
) -> list[Sequence[float]]:
    """Return the k-means centroids, or the distinct points if there are at most `num_clusters`."""
    distinct_points = profiles.selectExpr(*_FEATURES).distinct().take(num_clusters + 1)
    if len(distinct_points) <= num_clusters:
        return distinct_points or [(0.0, 0.0)]
    training_data = profiles.select(build_feature_vector(_FEATURES))
    model = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=1e-5).fit(training_data)
    return [centroid.tolist() for centroid in model.clusterCenters()]
