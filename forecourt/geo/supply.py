"""Supply logistics: each city's nearest fuel supplier, and optimal depot locations."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    lit,
    log2,
    percentile_approx,
)

from forecourt.functions import sphere
from forecourt.functions.brands import brand
from forecourt.geo.positions import in_state_bounds, median_positions
from forecourt.layers.sightings import geolocated_stations, stations, with_coordinates
from forecourt.operators.cell_tree import AXES, with_unit_vector
from forecourt.operators.keyed import null_safe_join, repartition_full_width
from forecourt.operators.proximity import POSITION, find_nearest_neighbours
from forecourt.schemas import CITY_KEY, RAW_COORDINATE_COLUMNS
from forecourt.sources.storage import materialize, tidy
from forecourt.sources.tables import read_table

_NETWORK_KEY = ("uf", "distribuidora")
_CELLS_PER_OCTAVE = 256
_INNER_RING_KM = 0.25


@tidy
def nearest_supply(silver: DataFrame, fuel: str = "GNV") -> DataFrame:
    """Find the station selling `fuel` nearest to each city's median position, at any distance."""
    sells_fuel = bool_or(col("produto_nome").eqNullSafe(fuel))
    geolocated = materialize(
        geolocated_stations(silver, *CITY_KEY, supplier=sells_fuel)
    )
    city_stations = geolocated.dropna(subset=list(CITY_KEY))
    supplier_counts = city_stations.groupBy(*CITY_KEY).agg(
        count_if("supplier").alias("local_suppliers")
    )
    cities = materialize(
        median_positions(city_stations, CITY_KEY)
        .drop("stations")
        .join(supplier_counts, list(CITY_KEY))
    )
    nearest = find_nearest_neighbours(
        cities.selectExpr("struct(uf, municipio) AS id", "'city' AS team", *POSITION),
        geolocated.where("supplier").selectExpr(
            "cnpj AS id", "'supplier' AS team", *POSITION
        ),
        # There are few cities, so scanning larger leaves is cheaper than traversing a deeper tree.
        leaf_size=1024,
    )
    return cities.join(
        nearest.selectExpr("id.*", "target_id AS supplier_cnpj", "distance_km"),
        list(CITY_KEY),
        "left",
    )


@tidy
def depot_locations(
    silver: DataFrame, states: DataFrame, max_steps: int = 20_000
) -> DataFrame:
    """Find the point that minimizes the mean distance to each brand's stations in each state.

    The mean distance is within 1 percent or 10 metres of the optimum. The solver runs on a coreset
    of bounded size, so the stations are scanned three times regardless of the iteration count. If a
    network does not converge to that tolerance within `max_steps`, the job fails and reports it.
    """
    with_bounds = with_coordinates(
        stations(silver, *_NETWORK_KEY, *RAW_COORDINATE_COLUMNS)
    ).join(states, "uf")
    eligible = with_bounds.where(
        brand().isNotNull() & in_state_bounds(*map(col, POSITION))
    )
    eligible = materialize(eligible.select(*_NETWORK_KEY, *POSITION))
    depots = materialize(
        _geometric_medians(_build_coreset(with_unit_vector(eligible)), max_steps)
    )
    distance = sphere.distance_km("station_lat", "station_lon", *POSITION)
    return (
        null_safe_join(
            eligible.toDF(*_NETWORK_KEY, "station_lat", "station_lon"),
            depots,
            _NETWORK_KEY,
        )
        .groupBy(*_NETWORK_KEY, *POSITION)
        .agg(count("*").alias("stations"), avg(distance).alias("mean_distance_km"))
        .select(*_NETWORK_KEY, "stations", *POSITION, "mean_distance_km")
    )


def _build_coreset(points: DataFrame) -> DataFrame:
    """Aggregate each network's points on a grid that gets coarser with distance from its centre.

    This is the exponential grid of Har-Peled and Mazumdar (2004). A point moves by at most a small
    fixed fraction of that distance, and the cell count is bounded regardless of the point count.
    """
    centres = points.groupBy(*_NETWORK_KEY).agg(
        *(percentile_approx(axis, 0.5).alias(f"mid_{axis}") for axis in AXES)
    )
    offset = greatest(
        *(expr(f"abs({axis} - mid_{axis})") for axis in AXES),
        lit(sphere.chord_length(_INNER_RING_KM)),
    )
    return (
        null_safe_join(points, centres, _NETWORK_KEY)
        .withColumn("side", F.pow(lit(2), floor(log2(offset))) / _CELLS_PER_OCTAVE)
        .groupBy(
            *_NETWORK_KEY, "side", *(expr(f"floor({axis} / side)") for axis in AXES)
        )
        .agg(count("*").alias("weight"), *(avg(axis).alias(axis) for axis in AXES))
        .select(*_NETWORK_KEY, "weight", *AXES)
    )


def _geometric_medians(coreset: DataFrame, max_steps: int) -> DataFrame:
    """Run Weiszfeld's algorithm on the sphere for each network's weighted coreset."""

    def compute_median(network: pd.DataFrame) -> pd.DataFrame:
        network = network.sort_values(list(AXES))
        points = network[list(AXES)].to_numpy()
        points = points / np.linalg.norm(points, axis=1, keepdims=True)
        weights = network["weight"].to_numpy() / network["weight"].sum()
        depot = weights @ points
        for _ in range(max_steps):
            depot /= np.linalg.norm(depot)
            tangents = points - np.outer(points @ depot, depot)
            # An epsilon of about 60 cm avoids division by zero when the depot is at a station.
            inv_dist_weights = weights / np.sqrt((tangents**2).sum(axis=1) + 1e-14)
            neg_gradient = inv_dist_weights @ tangents
            # The relative error of the mean distance is at most twice the gradient norm.
            if np.linalg.norm(neg_gradient) < 5e-4:
                break
            depot = depot + neg_gradient / inv_dist_weights.sum()
        else:
            name = " in ".join(network.iloc[0, 1::-1])
            raise ArithmeticError(
                f"The depot of {name} did not converge in {max_steps} steps."
            )
        x, y, z = depot
        position = np.degrees([np.arctan2(z, np.hypot(x, y)), np.arctan2(y, x)])
        return pd.DataFrame([(*network.iloc[0, :2], *position)])

    schema = "uf string, distribuidora string, latitude double, longitude double"
    return (
        repartition_full_width(coreset, *_NETWORK_KEY)
        .groupBy(*_NETWORK_KEY)
        .applyInPandas(compute_median, schema)
    )


def query_nearest_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest natural gas supplier and its distance for each city in the silver table."""
    return nearest_supply(read_table(spark, data_dir, "station_products"))


def query_depot_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the optimal depot location for each state and brand in the silver table."""
    return depot_locations(
        read_table(spark, data_dir, "station_products"),
        read_table(spark, data_dir, "state_bounds"),
    )
