"""Test that nearest-neighbour shuffle size per point stays bounded as point density grows."""

from forecourt.operators.proximity import find_nearest_neighbours
from tests.support import settings, measure_shuffle_bytes


def test_shuffle_bytes_per_point_less_than_double_at_50x_density(spark):
    def measure_bytes_per_point(num_points: int) -> float:
        points_df = spark.range(num_points).selectExpr(
            "id",
            "id % 5 AS team",
            "pmod(xxhash64(id, 1), 1000000) / 1e6 - 23 AS latitude",
            "pmod(xxhash64(id, 2), 1000000) / 1e6 - 46 AS longitude",
        )
        return (
            measure_shuffle_bytes(
                spark,
                lambda: find_nearest_neighbours(points_df, points_df, 25.0).collect(),
            )
            / num_points
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        sparse_bytes = measure_bytes_per_point(600)
        dense_bytes = measure_bytes_per_point(30_000)
    assert dense_bytes / sparse_bytes < 2
