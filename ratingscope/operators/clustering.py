"""K-means clustering of facts by rating and release year."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingscope.operators.sampling import SEED, sample_rows
from ratingscope.sources.scratch import checkpoint

_FEATURE_COLUMNS = ("rating", "release_year")


@dataclass(frozen=True)
class ClusterSettings:
    """K-means settings. Without `standardize`, release year dominates due to its wider range."""

    clusters: int = 5
    sample_fraction: float = 0.05
    standardize: bool = False
    seed: int = 1
    sample_seed: int = SEED


def cluster_facts(
    facts: DataFrame, settings: ClusterSettings = ClusterSettings()
) -> DataFrame:
    """Fit k-means on a sample of the facts, then assign every row its `cluster` and centroid."""
    scales = _feature_stddevs(facts) if settings.standardize else (1.0, 1.0)
    features = [F.col(name) / scale for name, scale in zip(_FEATURE_COLUMNS, scales)]
    centres = _fit_centres(facts, features, settings)

    def squared_distance(centre: Sequence[float]) -> Column:
        return sum(
            (feature - coord) * (feature - coord)
            for feature, coord in zip(features, centre)
        )

    def get_centre_coordinate(axis: int) -> Column:
        return F.lit([centre[axis] * scales[axis] for centre in centres])[
            F.col("cluster")
        ]

    nearest = (
        F.coalesce(F.array_position("distances", F.array_min("distances")), F.lit(1))
        - 1
    )
    return (
        facts.withColumn("distances", F.array(*map(squared_distance, centres)))
        .select(*facts.columns, nearest.cast("int").alias("cluster"))
        .withColumns(
            {
                "centre_rating": get_centre_coordinate(0),
                "centre_year": get_centre_coordinate(1),
            }
        )
    )


def cluster_summary(clustered: DataFrame) -> DataFrame:
    """Return each cluster's row count, mean rating and mean release year, sorted by mean year."""
    summary = clustered.groupBy("cluster").agg(
        F.count("*").alias("cluster_facts"),
        F.avg("rating").alias("cluster_avg_rating"),
        F.avg("release_year").alias("cluster_avg_year"),
    )
    return summary.orderBy("cluster_avg_year", "cluster")


def _fit_centres(
    facts: DataFrame, features: Sequence[Column], settings: ClusterSettings
) -> list[list[float]]:
    """Fit centroids on count-weighted distinct points, whose number does not grow with the data."""
    sample = sample_rows(facts, settings.sample_fraction, seed=settings.sample_seed)
    for df in (
        sample,
        facts,
    ):  # Fall back to all rows if a small input yields an empty sample.
        counts = df.groupBy(*_FEATURE_COLUMNS).count()
        # Sort for reproducibility: seeded initialization picks points by position.
        points = checkpoint(
            counts.orderBy(*_FEATURE_COLUMNS).select(
                F.array(*features).alias("point"), "count"
            )
        )
        first_points = points.take(settings.clusters + 1)
        if first_points:
            break
    if len(first_points) <= settings.clusters:
        return [row.point for row in first_points] or [[0.0, 0.0]]
    kmeans = KMeans(k=settings.clusters, seed=settings.seed, weightCol="count")
    model = kmeans.fit(points.withColumn("features", array_to_vector(F.col("point"))))
    return [centre.tolist() for centre in model.clusterCenters()]


def _feature_stddevs(facts: DataFrame) -> tuple[float, ...]:
    return tuple(
        stddev or 1.0 for stddev in facts.agg(*map(F.stddev, _FEATURE_COLUMNS)).first()
    )
