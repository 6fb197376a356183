"""K-means clustering of products by price-change behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketline.models.training import repartition_deterministically
from basketline.scratch import materialize

FEATURES = ("change_share", "change_size")

_MAX_ATTEMPTS = 8


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Add a k-means ``cluster_no`` to price-change profiles, numbered from least to most volatile.

    Each feature is scaled by its standard deviation; constant features are ignored.
    """
    profiles = materialize(profiles)
    stddev_exprs = (
        F.when(F.min(name) < F.max(name), F.stddev_pop(name)) for name in FEATURES
    )
    row_count, distinct_count, *stddevs = profiles.agg(
        F.count("*"), F.count_distinct(*FEATURES), *stddev_exprs
    ).first()
    # Round the scale to remove floating-point noise from distributed summation, which could change the fit.
    scaled_features = [
        F.col(name) / float(f"{stddev:.9g}")
        for name, stddev in zip(FEATURES, stddevs)
        if stddev
    ]
    if not scaled_features:
        return profiles.withColumn("cluster_no", F.lit(0))

    if distinct_count <= num_clusters:
        centres = [
            list(row) for row in profiles.select(*scaled_features).distinct().collect()
        ]
    else:
        points = repartition_deterministically(
            profiles, row_count, "product_id"
        ).select(array_to_vector(F.array(*scaled_features)).alias("features"))
        centres = _fit_centres(points, num_clusters, seed)
    distances = F.array(
        *(
            sum(
                (feature - coord) ** 2
                for feature, coord in zip(scaled_features, centre)
            )
            for centre in sorted(centres, key=_volatility)
        )
    )
    return profiles.withColumn(
        "cluster_no",
        F.array_position(distances, F.array_min(distances)).cast("int") - 1,
    )


def _volatility(centre: list[float]) -> tuple[float, ...]:
    return (sum(centre), *centre)


def _fit_centres(points: DataFrame, num_clusters: int, seed: int) -> list[list[float]]:
    """Fit k-means and return the centres, retrying with the next seed if a poor initialization leaves a cluster empty."""
    for attempt in range(_MAX_ATTEMPTS):
        model = KMeans(
            k=num_clusters,
            seed=seed + attempt,
            initSteps=2 + attempt,
            maxIter=100,
            tol=1e-3,
        ).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return [centre.tolist() for centre in model.clusterCenters()]
    raise RuntimeError(
        f"k-means left a cluster empty in each of {_MAX_ATTEMPTS} attempts"
    )
