"""Station segmentation by size and fuel mix."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    lit,
    stddev_pop,
    zeroifnull,
)

from forecourt.functions.aggregates import total_nozzles
from forecourt.layers.sightings import stations
from forecourt.sources.storage import cached, materialize
from forecourt.sources.tables import read_table

_FEATURES = ("products", "nozzles", "diesel_share")
# There are far fewer distinct feature vectors than stations, and their count barely grows at scale.
_FIT_PARTITIONS = 8


def segment_stations(
    silver: DataFrame, num_segments: int = 6, num_runs: int = 6
) -> DataFrame:
    """Cluster stations on their standardised fuel count, nozzle count and diesel share.

    K-means is fitted on the distinct feature vectors, weighted by station count, and the best of
    `num_runs` seeded runs is kept. Segments are numbered in ascending order of nozzle count.
    """
    features = stations(
        silver,
        products=count("*"),
        nozzles=zeroifnull(total_nozzles()),
        diesel_share=count_if(col("produto_nome").contains("DIESEL")) / count("*"),
    )
    features = materialize(features.select("cnpj", *_FEATURES))
    feature_counts = features.groupBy(*_FEATURES).count()
    if feature_counts.count() < 2:
        return features.withColumn("segment", lit(0))

    # Fixed partitioning and sort order make the seeded runs reproducible.
    ordered = feature_counts.repartition(
        _FIT_PARTITIONS, *_FEATURES
    ).sortWithinPartitions(*_FEATURES)
    scaled_features = _standardise_features(features)
    points = ordered.select(
        array_to_vector(array(*scaled_features)).alias("features"), "count"
    )
    centroids = _fit_best_kmeans(points, num_segments, num_runs).clusterCenters()
    centroids.sort(
        key=lambda centroid: (centroid[_FEATURES.index("nozzles")], *centroid)
    )
    return features.withColumn("segment", _nearest_centroid(scaled_features, centroids))


def _fit_best_kmeans(
    points: DataFrame, num_segments: int, num_runs: int
) -> KMeansModel:
    """Fit one model per seed in parallel and return the one with the lowest training cost.

    Costs are rounded so that floating-point noise does not break ties.
    """

    @inheritable_thread_target(points.sparkSession)
    def fit(seed: int) -> KMeansModel:
        return KMeans(k=num_segments, weightCol="count", seed=seed, maxIter=100).fit(
            points
        )

    with cached(points), ThreadPoolExecutor(num_runs) as pool:
        models = list(pool.map(fit, range(num_runs)))
    return min(models, key=lambda model: float(f"{model.summary.trainingCost:.9g}"))


def _nearest_centroid(
    features: Sequence[Column], centroids: Sequence[Sequence[float]]
) -> Column:
    """Return the zero-based index of the centroid nearest to a row's features."""

    def squared_distance(centroid: Sequence[float]) -> Column:
        return sum(
            (value - float(mean)) ** 2 for value, mean in zip(features, centroid)
        )

    distances = array(*map(squared_distance, centroids))
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _standardise_features(features: DataFrame) -> list[Column]:
    """Scale the features to zero mean and unit variance. Constant features become 0."""
    stats = features.agg(
        *(array(avg(name), stddev_pop(name)) for name in _FEATURES)
    ).first()
    return [
        (col(name) - round(mean, 9)) / round(stddev, 9) if stddev > 1e-9 else lit(0.0)
        for name, (mean, stddev) in zip(_FEATURES, stats)
    ]


def query_station_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver table and cluster its stations into six segments."""
    return segment_stations(read_table(spark, data_dir, "station_products"))
