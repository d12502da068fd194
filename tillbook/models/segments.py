"""K-means client segmentation, as an alternative to fixed RFM tertiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.analytics.rfm import client_metrics
from tillbook.functions.calendar import date_literal
from tillbook.scratch import checkpoint, checkpoint_with_metrics

FEATURE_COLUMNS = ("recency_days", "frequency", "monetary")


def cluster_clients(
    purchases: DataFrame, segment_count: int = 5, seed: int = 7
) -> DataFrame:
    """Return each client's RFM features and `segment`; segment 1 has the highest average spend.

    Features are log-transformed and standardised before clustering. Fewer than `segment_count`
    segments are returned only if there are fewer distinct feature vectors.
    """
    if segment_count < 2:
        raise ValueError("clustering needs at least two segments")
    rfm, metrics = checkpoint_with_metrics(
        client_metrics(purchases), last=F.max("last_order_date")
    )
    recency = F.datediff(date_literal(metrics["last"]), "last_order_date")
    clients = rfm.withColumn("recency_days", recency).select(
        "client_id", *FEATURE_COLUMNS
    )
    if metrics["last"] is None:
        return clients.withColumn("segment", F.lit(1))

    points = checkpoint(_with_scaled_features(clients))
    vectors = points.select(array_to_vector("point").alias("features"))
    # The default solver fails if there are fewer distinct points than centroids.
    model = KMeans(k=segment_count, seed=seed, maxIter=50, tol=0.01, solver="row").fit(
        vectors
    )
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    while True:
        assignments = _assign_clusters(points, centroids)
        clusters = assignments.groupBy("cluster").agg(
            F.avg("monetary").alias("spending"), F.max("distance").alias("radius")
        )
        clusters = sorted(
            clusters.collect(), key=lambda cluster: (-cluster.spending, cluster.cluster)
        )
        if len(clusters) == segment_count or not any(
            cluster.radius for cluster in clusters
        ):
            break
        # K-means can produce an empty cluster. Reseed it with the client farthest from its own centroid.
        outlier = assignments.orderBy(F.desc("distance"), "client_id").first()
        centroids = [
            *(centroids[cluster.cluster] for cluster in clusters),
            outlier.point,
        ]

    segment = F.array_position(
        F.lit([cluster.cluster for cluster in clusters]), F.col("cluster")
    )
    return assignments.select(*clients.columns, segment.cast("int").alias("segment"))


def _with_scaled_features(clients: DataFrame) -> DataFrame:
    """Add `point`, an array of log-transformed, standardised features; a constant feature becomes 0."""
    log_features = [F.log1p(name) for name in FEATURE_COLUMNS]
    stats = clients.agg(
        *(
            F.struct(F.avg(x), F.stddev_pop(x), F.min(x) < F.max(x))
            for x in log_features
        )
    ).first()
    scaled = [
        (x - mean) / stddev if has_variance else F.lit(0.0)
        for x, (mean, stddev, has_variance) in zip(log_features, stats)
    ]
    return clients.withColumn("point", F.array(*scaled))


def _assign_clusters(
    points: DataFrame, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    """Add `cluster`, the index of the nearest centroid, and the squared `distance` to it."""
    distances = [
        " + ".join(f"pow(point[{axis}] - {x!r}D, 2)" for axis, x in enumerate(centroid))
        for centroid in centroids
    ]
    return points.withColumn(
        "distances", F.expr(f"array({', '.join(distances)})")
    ).selectExpr(
        "*",
        "array_min(distances) AS distance",
        "INT(array_position(distances, array_min(distances))) - 1 AS cluster",
    )
