"""K-means customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guildmart.functions.columns import alias_columns
from guildmart.session import run_concurrently

RFM_COLUMNS = ("recency_days", "frequency", "money")
# K-means converges to a local optimum, so fit with several seeds and keep the lowest-cost model.
KMEANS_SEEDS = (1, 2, 3)

Point = Sequence[float]


def with_features(totals: DataFrame) -> DataFrame:
    """Add ``features``: the log-transformed RFM metrics, standardised over all customers."""
    log_columns = [
        F.expr(f"log1p(greatest(double({metric}), 0))") for metric in RFM_COLUMNS
    ]
    stats = totals.agg(
        *(
            F.array(F.avg(col), F.stddev_pop(col), F.max(col) - F.min(col))
            for col in log_columns
        )
    ).first()
    scaled = [
        (col - mean) / stddev if value_range else F.lit(0.0)
        for col, (mean, stddev, value_range) in zip(log_columns, stats, strict=True)
    ]
    return totals.withColumn("features", F.array(*scaled))


def with_segments(points: DataFrame, num_segments: int) -> DataFrame:
    """Add ``segment``, the index of the nearest centroid. No segment is empty, given enough distinct points."""
    if points.isEmpty():
        return points.withColumn("segment", F.lit(0))
    vectors = points.select(array_to_vector("features").alias("features"))
    # The default block solver fails when it finds fewer than k distinct initial centroids.
    fit_tasks = (
        partial(KMeans(k=num_segments, seed=seed, tol=0.01, solver="row").fit, vectors)
        for seed in KMEANS_SEEDS
    )
    best_model = min(
        run_concurrently(points.sparkSession, *fit_tasks),
        key=lambda model: round(model.summary.trainingCost, 6),
    )
    centroids = _reseed_empty_clusters(
        points,
        [centroid.tolist() for centroid in best_model.clusterCenters()],
        num_segments,
    )
    return points.withColumn("segment", _nearest_centroid(sorted(centroids))["segment"])


def segment_centres(segmented: DataFrame) -> DataFrame:
    """Return each segment's size, its centroid in feature space and the means of its raw RFM metrics."""
    centroid_exprs = {
        f"{metric}_feature": f"avg(features[{axis}])"
        for axis, metric in enumerate(RFM_COLUMNS)
    }
    mean_exprs = {f"mean_{metric}": f"avg(double({metric}))" for metric in RFM_COLUMNS}
    return segmented.groupBy("segment").agg(
        *alias_columns(customers="count(*)", **centroid_exprs, **mean_exprs)
    )


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    def build_distance_struct(segment: int, centroid: Point) -> str:
        squared_diffs = (
            f"pow(features[{axis}] - {value!r}D, 2)"
            for axis, value in enumerate(centroid)
        )
        return f"struct({' + '.join(squared_diffs)} AS distance, {segment} AS segment)"

    return F.expr(
        f"array_min(array({', '.join(build_distance_struct(*item) for item in enumerate(centroids))}))"
    )


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[Point], num_segments: int
) -> list[Point]:
    """Reseed empty or missing clusters with the points farthest from their nearest centroid."""
    while True:
        assigned = points.select(
            "features", _nearest_centroid(centroids).alias("nearest")
        ).select("features", "nearest.*")
        farthest_points = (
            assigned.groupBy("segment")
            .agg(*alias_columns(farthest="max(struct(distance, features))"))
            .collect()
        )
        centroids = [centroids[row.segment] for row in farthest_points]
        distance, features = max(row.farthest for row in farthest_points)
        if len(centroids) == num_segments or distance == 0:
            return centroids
        centroids.append(features)
