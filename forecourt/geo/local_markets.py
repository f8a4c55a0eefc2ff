"""Competition between nearby stations, regardless of their registered city or state.

Two stations are competitors unless they share a brand. Only geolocated stations are included.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    floor,
    lit,
    log10,
    struct,
    when,
    zeroifnull,
)

from forecourt.functions.aggregates import total_capacity
from forecourt.functions.brands import brand
from forecourt.functions.cleaning import is_finite
from forecourt.layers.sightings import geolocated_stations
from forecourt.operators.keyed import null_safe_join
from forecourt.operators.proximity import (
    POSITION,
    sum_within_radius,
    find_nearest_neighbours,
    with_cluster,
)
from forecourt.sources.storage import materialize, tidy
from forecourt.sources.tables import read_table


@tidy
def nearest_competitor(silver: DataFrame, reach_km: float = 25.0) -> DataFrame:
    """Find each station's nearest competitor and distance; both null if none within `reach_km`."""
    group_key = coalesce(
        concat(lit("brand "), brand()), concat(lit("station "), "cnpj")
    )
    geolocated = geolocated_stations(silver, "distribuidora")
    points = materialize(
        geolocated.select(col("cnpj").alias("id"), group_key.alias("team"), *POSITION)
    )
    nearest = points.select("id").join(
        find_nearest_neighbours(points, points, reach_km), "id", "left"
    )
    return nearest.toDF("cnpj", "rival_cnpj", "distance_km")


@tidy
def competitors_within_radius(silver: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """Count each station's neighbours and competitors within `radius_km`; sum competitor capacity.

    Stations with the same brand and coordinates share their neighbours, so they are grouped into
    one site for the radius search. Unbranded stations are grouped the same way, then count the
    other stations at their own site as competitors.
    """
    capacity = col("capacity")
    group_key = struct(
        brand().alias("brand"), _magnitude_bucket(capacity).alias("size_class")
    )
    geolocated = geolocated_stations(
        silver, "distribuidora", capacity=zeroifnull(total_capacity())
    )
    geolocated = materialize(
        geolocated.select("cnpj", group_key.alias("team"), capacity, *POSITION)
    )
    site_key = [*POSITION, "team"]
    sites = geolocated.groupBy(site_key).agg(
        count("*").alias("stations"), F.sum(capacity).alias("volume")
    )

    is_same_site = expr(" AND ".join(f"query.{name} <=> {name}" for name in site_key))
    is_competitor = expr("(team.brand = query.team.brand) IS NOT TRUE") & ~is_same_site
    nearby_totals = (
        sum_within_radius(sites, sites, radius_km)
        .groupBy("query")
        .agg(
            F.sum("stations").alias("all_stations"),
            F.sum(when(is_competitor, col("stations")).otherwise(0)).alias("rivals"),
            F.sum(when(is_competitor, col("volume")).otherwise(0)).alias(
                "rival_capacity"
            ),
        )
    )

    def same_site_adjustment(amount: Column) -> Column:
        return when(expr("team.brand IS NULL AND stations > 1"), amount).otherwise(0)

    colocated_capacity = when(is_finite(capacity), col("volume") - capacity).otherwise(
        capacity
    )
    return null_safe_join(
        geolocated, nearby_totals.select("query.*", "*").drop("query"), site_key
    ).select(
        "cnpj",
        (col("all_stations") - 1).alias("neighbours"),
        (col("rivals") + same_site_adjustment(col("stations") - 1)).alias("rivals"),
        (col("rival_capacity") + same_site_adjustment(colocated_capacity)).alias(
            "rival_capacity"
        ),
    )


def _magnitude_bucket(amount: Column) -> Column:
    """Bucket amounts by magnitude to limit precision loss when subtracting one from their sum."""
    return when(is_finite(amount), floor(log10(F.abs(amount) + 1) / 5)).otherwise(
        amount
    )


@tidy
def station_clusters(silver: DataFrame, link_km: float = 0.5) -> DataFrame:
    """Cluster stations by single linkage within `link_km`; `cluster_id` is the smallest tax ID."""
    members = with_cluster(
        materialize(geolocated_stations(silver).select("cnpj", *POSITION)), link_km
    )
    clusters = members.groupBy("component").agg(
        F.min("cnpj").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return null_safe_join(
        members.select("cnpj", "component"), clusters, ["component"]
    ).drop("component")


def query_nearest_competitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest competitor of each station in the silver table."""
    return nearest_competitor(read_table(spark, data_dir, "station_products"))


def query_competitors_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the competition within 1 km of each station in the silver table."""
    return competitors_within_radius(read_table(spark, data_dir, "station_products"))


def query_station_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each station in the silver table to a local market cluster."""
    return station_clusters(read_table(spark, data_dir, "station_products"))
