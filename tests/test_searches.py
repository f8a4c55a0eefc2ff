"""Test spatial, fuzzy-matching and graph queries against brute-force pairwise comparisons."""

import re
from itertools import combinations
from statistics import median

import numpy as np
import pytest
from pyspark.errors import PythonException

from forecourt import schemas
from forecourt.geo import local_markets, supply
from forecourt.market.owners import query_operator_groups
from forecourt.quality.identity_checks import query_duplicate_station_candidates
from forecourt.sources.tables import read_table
from tests import brute_force
from tests.brute_force import distances_km, group_rows, position
from tests.support import (
    assert_rows_equal,
    collect_dicts,
    make_df,
    run_sql,
    make_silver_df,
    run_reference_sql,
)


@pytest.fixture(scope="module")
def stations(tables) -> list[dict]:
    return sorted(
        run_reference_sql(tables, "latest_sightings").to_pylist(),
        key=lambda row: row["cnpj"],
    )


@pytest.fixture(scope="module")
def located(stations) -> list[dict]:
    return [station for station in stations if station["located"]]


def find_neighbors_within_radius(located: list[dict], radius_km: float):
    """Yield each station with (distance, neighbor) pairs for all others within `radius_km`."""
    coords = list(map(position, located))
    for station, distances in zip(located, distances_km(coords, coords)):
        yield (
            station,
            [
                (km, other)
                for km, other in zip(distances, located)
                if km <= radius_km and other is not station
            ],
        )


def are_competitors(a: dict, b: dict) -> bool:
    return a["brand"] is None or a["brand"] != b["brand"]


def find_min_mean_distance(coords: list[tuple]) -> float:
    """Estimate the minimum mean distance to `coords` with a coarse-to-fine grid search."""
    offsets = np.linspace(-1, 1, 21)
    grid = np.stack(np.meshgrid(offsets, offsets), axis=-1).reshape(-1, 2)
    best_point = np.mean(coords, axis=0)
    width = np.ptp(coords, axis=0).max()
    for _ in range(30):
        candidates = best_point + width * grid
        mean_distances = distances_km(candidates, coords).mean(axis=1)
        best_point = candidates[mean_distances.argmin()]
        width = width / 2
    return mean_distances.min()


def assert_depot_near_optimal(depot: dict, coords: list[tuple]) -> None:
    min_mean_km = find_min_mean_distance(coords)
    assert depot["stations"] == len(coords)
    assert depot["mean_distance_km"] == pytest.approx(
        distances_km([position(depot)], coords).mean(), abs=1e-9
    )
    assert depot["mean_distance_km"] <= max(1.01 * min_mean_km, min_mean_km + 0.01)


def test_nearest_competitor(spark, tables, located):
    expected = []
    for station, neighbors in find_neighbors_within_radius(located, 25):
        competitors = (
            (km, other["cnpj"])
            for km, other in neighbors
            if are_competitors(station, other)
        )
        km, competitor_cnpj = min(competitors, default=(None, None))
        expected.append((station["cnpj"], competitor_cnpj, km))
    assert_rows_equal(
        local_markets.query_nearest_competitor(spark, str(tables)), expected
    )


def test_competitors_within_radius(spark, tables, located):
    expected = []
    for station, neighbors in find_neighbors_within_radius(located, 1):
        competitor_capacities = [
            other["capacity"] or 0.0
            for _, other in neighbors
            if are_competitors(station, other)
        ]
        expected.append(
            (
                station["cnpj"],
                len(neighbors),
                len(competitor_capacities),
                sum(competitor_capacities, 0.0),
            )
        )
    assert_rows_equal(
        local_markets.query_competitors_within_radius(spark, str(tables)), expected
    )


@pytest.mark.parametrize("huge", [1e20, float("inf"), float("nan")])
def test_extreme_capacity_does_not_mask_colocated_competitor_capacity(spark, huge):
    location = {
        "latitude_anp4c_original": "-9:30:0",
        "longitude_anp4c_original": "-35:40:0",
    }
    capacities = {"a": 10.0, "b": huge, "c": 5.0}
    silver_df = make_silver_df(
        spark,
        (
            location | {"cnpj": cnpj, "tancagem_volume": m3}
            for cnpj, m3 in capacities.items()
        ),
    )
    expected = [("a", 2, 2, huge), ("b", 2, 2, 15.0), ("c", 2, 2, huge)]
    assert_rows_equal(local_markets.competitors_within_radius(silver_df), expected)


def test_station_clusters(spark, tables, located):
    edges = [
        (a["cnpj"], b["cnpj"])
        for a, neighbors in find_neighbors_within_radius(located, 0.5)
        for _, b in neighbors
    ]
    clusters = brute_force.connected_components(
        (station["cnpj"] for station in located), edges
    )
    expected = [
        (cnpj, min(members), len(members)) for cnpj, members in clusters.items()
    ]
    assert_rows_equal(
        local_markets.query_station_clusters(spark, str(tables)), expected
    )


def test_nearest_supply(spark, tables, located):
    suppliers = [station for station in located if "GNV" in station["fuels"]]
    expected = []
    for city, city_stations in group_rows(located, *schemas.CITY_KEY).items():
        if None not in city:
            median_coord = tuple(map(median, zip(*map(position, city_stations))))
            (distances,) = distances_km([median_coord], list(map(position, suppliers)))
            local_supplier_count = sum(
                "GNV" in station["fuels"] for station in city_stations
            )
            expected.append(
                (
                    *city,
                    *median_coord,
                    local_supplier_count,
                    suppliers[distances.argmin()]["cnpj"],
                    distances.min(),
                )
            )
    assert_rows_equal(supply.query_nearest_supply(spark, str(tables)), expected)


def test_depot_locations(spark, tables, stations):
    bbox_by_state = {
        bbox["uf"]: bbox for bbox in run_sql(tables, "FROM state_bounds").to_pylist()
    }

    def is_branded_and_in_bounds(station: dict) -> bool:
        bbox, (latitude, longitude) = bbox_by_state.get(station["uf"]), position(
            station
        )
        return (
            None not in (bbox, station["brand"], latitude, longitude)
            and bbox["lat_min"] <= latitude <= bbox["lat_max"]
            and bbox["lon_min"] <= longitude <= bbox["lon_max"]
        )

    networks = group_rows(
        filter(is_branded_and_in_bounds, stations), "uf", "distribuidora"
    )
    depots = group_rows(
        collect_dicts(supply.query_depot_locations(spark, str(tables))),
        "uf",
        "distribuidora",
    )
    assert depots.keys() == networks.keys()
    for network, (depot,) in depots.items():
        assert_depot_near_optimal(depot, list(map(position, networks[network])))


def test_depot_search_raises_on_non_convergence(spark, odd):
    silver_df, states_df = (
        read_table(spark, str(odd), name)
        for name in ("station_products", "state_bounds")
    )
    with pytest.raises(PythonException, match="did not converge in 1 steps"):
        supply.depot_locations(silver_df, states_df, max_steps=1)


def test_depot_locations_for_degenerate_networks(spark):
    networks = {
        "single": [(-9, -35)],
        "slight majority": [(-9, -35)] * 21 + [(-20, -50)] * 20,
        "line": [(-9, -35 - offset) for offset in (0, 1, 2, 20)],
        "station at the mean": [(0, 10), (0, 13), (0, 9), (0, 9), (0, 9)],
    }
    rows = (
        {"cnpj": f"{brand} {index}", "uf": "XX", "distribuidora": brand}
        | {
            column: f"{degrees}:0:0"
            for column, degrees in zip(schemas.RAW_COORDINATE_COLUMNS, coord)
        }
        for brand, coords in networks.items()
        for index, coord in enumerate(coords)
    )
    global_bounds_df = make_df(
        spark, schemas.STATE_BOUNDS_SCHEMA, [("XX", "X", -90.0, 90.0, -180.0, 180.0)]
    )
    depots = collect_dicts(
        supply.depot_locations(make_silver_df(spark, rows), global_bounds_df)
    )
    assert len(depots) == len(networks)
    for depot in depots:
        assert_depot_near_optimal(depot, networks[depot["distribuidora"]])


def test_duplicate_station_candidates(spark, tables, stations):
    expected = []
    for blocking_key, members in group_rows(stations, *schemas.CITY_KEY, "cep").items():
        for a, b in combinations(
            [row for row in members if all(blocking_key) and row["endereco"]], 2
        ):
            if (edits := brute_force.edit_distance(a["endereco"], b["endereco"])) <= 2:
                same_site = (
                    a["codigo_simp"] is not None
                    and a["codigo_simp"] == b["codigo_simp"]
                )
                expected.append((a["cnpj"], b["cnpj"], a["cep"], edits, same_site))
    assert expected
    assert_rows_equal(query_duplicate_station_candidates(spark, str(tables)), expected)


def test_operator_groups(spark, tables):
    sql = """
        SELECT cnpj, list(DISTINCT codigo_simp) AS sites
        FROM station_products WHERE cnpj <> '' GROUP BY cnpj
    """
    site_codes = {
        row["cnpj"]: set(row["sites"]) - {None, ""}
        for row in run_sql(tables, sql).to_pylist()
    }
    cnpj_digits = {cnpj: re.sub("[^0-9]", "", cnpj) for cnpj in site_codes}
    cnpj_roots = {
        cnpj: {tax_id[:8]} if len(tax_id) == 14 else set()
        for cnpj, tax_id in cnpj_digits.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(site_codes, 2)
        if site_codes[a] & site_codes[b] or cnpj_roots[a] & cnpj_roots[b]
    ]
    expected = [
        (
            cnpj,
            min(members),
            len(members),
            len(set().union(*map(cnpj_roots.get, members))),
        )
        for cnpj, members in brute_force.connected_components(site_codes, edges).items()
    ]
    assert_rows_equal(query_operator_groups(spark, str(tables)), expected)
