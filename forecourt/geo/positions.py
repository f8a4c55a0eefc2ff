"""Validate station coordinates, impute missing ones, and aggregate stations by grid cell."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    floor,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from forecourt.functions.aggregates import total_capacity
from forecourt.layers.sightings import geolocated_stations, stations, with_coordinates
from forecourt.operators.keyed import first_per_key, null_safe_join
from forecourt.operators.ordered import exact_quantiles
from forecourt.operators.proximity import POSITION
from forecourt.schemas import CITY_KEY, RAW_COORDINATE_COLUMNS
from forecourt.sources.storage import materialize
from forecourt.sources.tables import read_table


def in_state_bounds(latitude: Column, longitude: Column) -> Column:
    """Return whether a point is within the state bounding box joined to the row (inclusive)."""
    latitude_in_bounds = latitude.between(col("lat_min"), col("lat_max"))
    return latitude_in_bounds & longitude.between(col("lon_min"), col("lon_max"))


def median_positions(geolocated: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the `stations` count and exact median `latitude` and `longitude` for each group."""
    unpivoted = geolocated.unpivot(list(keys), list(POSITION), "axis", "degrees")
    medians = exact_quantiles(unpivoted, [*keys, "axis"], "degrees", {"median": 0.5})
    return medians.groupBy(*keys).agg(
        F.max("row_count").alias("stations"),
        *(
            F.max(when(col("axis") == axis, col("median"))).alias(axis)
            for axis in POSITION
        ),
    )


def with_corrected_coordinates(df: DataFrame, state_bounds: DataFrame) -> DataFrame:
    """Join the state bounds and add `fit`, the first candidate coordinate pair within them.

    Candidates are the original, swapped and sign-flipped coordinates, in that order. `fit` is a
    struct of `verdict`, `latitude` and `longitude`, or null if no candidate is in bounds.
    """

    def check_candidate(verdict: str, latitude: Column, longitude: Column) -> Column:
        point = latitude.alias("latitude"), longitude.alias("longitude")
        return when(
            in_state_bounds(latitude, longitude),
            struct(lit(verdict).alias("verdict"), *point),
        )

    lat, lon = col("latitude"), col("longitude")
    first_match = coalesce(
        check_candidate("inside", lat, lon),
        check_candidate("swapped", lon, lat),
        *(
            check_candidate("sign_flipped", *point)
            for point in ((-lat, lon), (lat, -lon), (-lat, -lon))
        ),
    )
    return df.join(state_bounds, "uf", "left").withColumn("fit", first_match)


def coordinate_plausibility(silver: DataFrame, state_bounds: DataFrame) -> DataFrame:
    """Validate station coordinates against state bounds, fixing swapped axes and flipped signs."""
    verdict = (
        when(isnull("latitude") | isnull("longitude"), "unreadable")
        .when(isnull("lat_min"), "unknown_state")
        .otherwise(coalesce("fit.verdict", lit("outside")))
    )
    corrected = with_corrected_coordinates(
        with_coordinates(stations(silver, "uf", *RAW_COORDINATE_COLUMNS)), state_bounds
    )
    return corrected.select(
        "cnpj", "uf", verdict.alias("verdict"), "fit.latitude", "fit.longitude"
    )


def coordinate_imputation(silver: DataFrame) -> DataFrame:
    """Impute missing or invalid coordinates from the district median, falling back to the city."""
    all_stations = with_coordinates(
        stations(silver, *CITY_KEY, "bairro", *RAW_COORDINATE_COLUMNS)
    )
    return impute_positions(materialize(all_stations))


def impute_positions(all_stations: DataFrame) -> DataFrame:
    """Return imputed median coordinates and their `basis` for stations that are not `located`."""
    # Each station belongs to two areas: its district, and its whole city (an empty `bairro`).
    area_key = [*CITY_KEY, "bairro"]
    districts = expr("array_distinct(array(coalesce(bairro, ''), ''))")
    areas = all_stations.withColumn("bairro", explode(districts))
    medians = median_positions(
        areas.filter("located AND uf <> '' AND municipio <> ''"), area_key
    )
    basis = (
        when(isnull("stations"), "none")
        .when(col("bairro") == "", "municipio")
        .otherwise("bairro")
    )

    candidates = null_safe_join(
        areas.filter("NOT located").select("cnpj", *area_key), medians, area_key, "left"
    )
    imputed = first_per_key(candidates, ["cnpj"], isnull("stations"), desc("bairro"))
    donor_count = zeroifnull("stations").alias("donors")
    return imputed.select("cnpj", basis.alias("basis"), donor_count, *POSITION)


def map_grid_density(
    silver: DataFrame, zoom_levels: Sequence[int] = (1, 8, 64)
) -> DataFrame:
    """Aggregate stations, brands and capacity by non-empty cell at each zoom (cells per degree)."""
    geolocated = geolocated_stations(silver, "distribuidora", capacity=total_capacity())
    zoom = col("cells_per_degree")
    return (
        geolocated.withColumn("cells_per_degree", explode(lit(list(zoom_levels))))
        .groupBy(
            zoom,
            floor(col("latitude") * zoom).cast("int").alias("cell_lat"),
            floor(col("longitude") * zoom).cast("int").alias("cell_lon"),
        )
        .agg(
            count("*").alias("stations"),
            count_distinct("distribuidora").alias("brands"),
            F.sum("capacity").alias("capacity"),
        )
    )


def query_coordinate_plausibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each station in the silver table is within its state's bounding box."""
    return coordinate_plausibility(
        read_table(spark, data_dir, "station_products"),
        read_table(spark, data_dir, "state_bounds"),
    )


def query_coordinate_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid coordinates for stations in the silver table."""
    return coordinate_imputation(read_table(spark, data_dir, "station_products"))


def query_map_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the silver table onto a map grid at three zoom levels."""
    return map_grid_density(read_table(spark, data_dir, "station_products"))
