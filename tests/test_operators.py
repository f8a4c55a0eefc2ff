"""Test operators against brute force, including skewed data with a third of the rows on one key."""

import math
import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.operators import ordered, proximity
from forecourt.operators.components import with_component
from forecourt.operators.markov import project_shares
from forecourt.operators.similar_texts import find_similar_pairs
from tests import brute_force
from tests.brute_force import distances_km, group_rows, position
from tests.support import assert_rows_equal, collect_dicts, make_df, settings

VALUE_COLUMNS = {"key": "string", "id": "int", "value": "double"}
POINT_COLUMNS = {
    "id": "int",
    "team": "string",
    "latitude": "double",
    "longitude": "double",
}


@pytest.fixture
def values(spark):
    """Yield skewed rows, with AQE coalescing disabled so groups span several range partitions."""
    rng = random.Random(3)
    keys = ["hot"] * 5 + [None, "", *"abcdefgh"]
    rows = [
        {"key": rng.choice(keys), "id": row_id, "value": float(rng.randrange(-20, 40))}
        for row_id in range(400)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield [*rows, {"key": "single", "id": 400, "value": 1.0}]


@pytest.fixture(scope="module")
def points() -> list[dict]:
    """Return dense, town-scale, co-located, antimeridian, polar and globally scattered points."""
    rng = random.Random(5)

    def sample_around(
        latitude: float, longitude: float, stddev: float, count: int
    ) -> list[tuple]:
        offsets = [(rng.gauss(0, stddev), rng.gauss(0, stddev)) for _ in range(count)]
        return [
            (latitude + dlat, (longitude + dlon + 180) % 360 - 180)
            for dlat, dlon in offsets
        ]

    coords = sample_around(-9.5, -35.7, 0.001, 150) + sample_around(
        -9.5, -35.7, 0.03, 150
    )
    coords += [(-9.51, -35.7)] * 40 + sample_around(10, 180, 0.01, 40)
    coords += [(90 - rng.uniform(0, 0.02), rng.uniform(-180, 180)) for _ in range(30)]
    coords += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(30)]
    rng.shuffle(coords)
    return [
        dict(zip(POINT_COLUMNS, (n, rng.choice("aaabc"), *coord)))
        for n, coord in enumerate(coords)
    ]


@pytest.fixture(scope="module")
def distances(points) -> np.ndarray:
    coords = list(map(position, points))
    return distances_km(coords, coords)


def get_components_by_node(labelled_df) -> dict[int, set]:
    components = [
        {row["id"] for row in rows}
        for rows in group_rows(collect_dicts(labelled_df), "component").values()
    ]
    assert sum(map(len, components)) == labelled_df.count()
    return {node: component for component in components for node in component}


def test_running_totals(spark, values):
    totals_df = ordered.with_running_total(
        make_df(spark, VALUE_COLUMNS, values), ["key"], ["id"], "value"
    )
    expected = [
        (
            row["id"],
            sum(other["value"] for other in rows[:index]),
            sum(other["value"] for other in rows),
        )
        for rows in group_rows(values, "key").values()
        for index, row in enumerate(rows)
    ]
    assert_rows_equal(
        totals_df.select("id", "before", "total"),
        [(row_id, float(prefix_sum), total) for row_id, prefix_sum, total in expected],
    )


def test_previous_row_per_key(spark, values):
    lagged_df = ordered.with_previous(
        make_df(spark, VALUE_COLUMNS, values), ["key"], ["id"]
    )
    id_sequences = (
        [None, *(row["id"] for row in rows)]
        for rows in group_rows(values, "key").values()
    )
    assert_rows_equal(
        lagged_df.select("previous.id", "id"),
        [pair for ids in id_sequences for pair in pairwise(ids)],
    )


def test_ranks(spark, values):
    ranked_df = ordered.with_rank(
        make_df(spark, VALUE_COLUMNS, values), "value", "rank"
    )
    expected = [
        (row["id"], 1 + sum(other["value"] > row["value"] for other in values))
        for row in values
    ]
    assert_rows_equal(ranked_df.select("id", "rank"), expected)


def test_exact_quantiles(spark, values):
    probabilities = {
        "least": 0.0,
        "q1": 0.25,
        "median": 0.5,
        "p99": 0.99,
        "greatest": 1.0,
    }
    df = make_df(spark, VALUE_COLUMNS, [*values, {"key": "hot"}, {"key": "only null"}])
    expected = [
        (
            *key,
            len(group),
            *np.quantile([row["value"] for row in group], [*probabilities.values()]),
        )
        for key, group in group_rows(values, "key").items()
    ]
    assert_rows_equal(
        ordered.exact_quantiles(df, ["key"], "value", probabilities), expected
    )


@pytest.mark.parametrize("edges_at_once", [7, 10_000])
def test_connected_components_of_path_star_and_random_graphs(spark, edges_at_once):
    rng = random.Random(2)
    edges = [*pairwise(range(150)), *((150, leaf) for leaf in range(150, 300))]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(90)]
    rng.shuffle(edges)
    nodes_df = make_df(spark, {"id": "int"}, zip(range(500)))
    edges_df = make_df(spark, {"a": "int", "b": "int"}, edges * 2)
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": edges_at_once}
    ):
        labelled_df = with_component(nodes_df, "id", edges_df, batches_at_once=1)
    assert get_components_by_node(labelled_df) == brute_force.connected_components(
        range(500), edges
    )


@pytest.mark.parametrize(
    ("reach_km", "leaf_size"), [(25.0, 8), (0.3, 256), (math.inf, 64)]
)
def test_nearest_neighbour_excludes_same_team(
    spark, points, distances, reach_km, leaf_size
):
    points_df = make_df(spark, POINT_COLUMNS, points)
    expected = []
    for point in points:
        candidate_ids = (
            other["id"] for other in points if other["team"] != point["team"]
        )
        km, neighbour_id = min(
            (distances[point["id"], neighbour_id], neighbour_id)
            for neighbour_id in candidate_ids
        )
        if km <= reach_km:
            expected.append((point["id"], neighbour_id, km))
    assert_rows_equal(
        proximity.find_nearest_neighbours(points_df, points_df, reach_km, leaf_size),
        expected,
    )


@pytest.mark.parametrize("leaf_size", [8, 512])
def test_sum_within_radius(spark, points, distances, leaf_size):
    points_df = make_df(spark, POINT_COLUMNS, points)
    targets_df = points_df.groupBy("latitude", "longitude", "team").agg(
        F.sum("id").alias("amount")
    )
    totals_df = (
        proximity.sum_within_radius(points_df, targets_df, 1.0, leaf_size)
        .groupBy("query.id")
        .sum("amount")
    )
    assert_rows_equal(
        totals_df, enumerate(((distances <= 1.0) @ np.arange(len(points))).tolist())
    )


@pytest.mark.parametrize(("link_km", "leaf_size"), [(0.5, 8), (0.02, 128)])
def test_clusters(spark, points, distances, link_km, leaf_size):
    labelled_df = proximity.with_cluster(
        make_df(spark, POINT_COLUMNS, points), link_km, leaf_size
    )
    expected = brute_force.connected_components(
        range(len(points)), np.argwhere(distances <= link_km)
    )
    assert get_components_by_node(labelled_df) == expected


@pytest.mark.parametrize("max_edits", [1, 2])
def test_similar_pairs_in_large_and_small_blocks(spark, max_edits):
    rng = random.Random(4)

    def generate_texts(count: int, stem: str, max_affix_length: int) -> list[str]:
        affixes = (
            "".join(rng.choices("aÃ🚧", k=rng.randint(0, max_affix_length)))
            for _ in range(count)
        )
        return [
            stem + affix if rng.random() < 0.7 else affix + stem for affix in affixes
        ]

    blocks = {
        "large": generate_texts(200, "", 9),
        "middling": generate_texts(30, "RUA", 7),
        "long": generate_texts(9, "AVENIDA " * 40, 3),
    }
    rows = [(block, text) for block, addresses in blocks.items() for text in addresses]
    expected = [
        (block, a, b, edits)
        for block, addresses in blocks.items()
        for a, b in combinations(sorted(set(addresses)), 2)
        if (edits := brute_force.edit_distance(a, b)) <= max_edits
    ]
    addresses_df = make_df(spark, {"block": "string", "address": "string"}, rows)
    assert_rows_equal(
        find_similar_pairs(addresses_df, ["block"], "address", max_edits), expected
    )


def test_markov_projection_equals_matrix_powers(spark):
    transition_matrix = np.array(
        [[0.0, 0.25, 0.75, 0], [0.1, 0.9, 0, 0], [0, 0, 1, 0], [0.5, 0, 0, 0.5]]
    )
    initial_shares = np.array([70.0, 30.0, 0.0, 0.0])
    transitions = [
        (a, b, rate)
        for (a, b), rate in np.ndenumerate(transition_matrix)
        if rate or a == b
    ]
    rates_df = make_df(
        spark, {"state": "int", "successor": "int", "rate": "double"}, transitions
    )
    initial_df = make_df(
        spark, {"state": "int", "share": "double"}, enumerate(initial_shares)
    )
    expected = [
        (step, state, share)
        for step in range(9)
        for state, share in enumerate(
            initial_shares @ np.linalg.matrix_power(transition_matrix, step)
        )
    ]
    assert_rows_equal(project_shares(initial_df, rates_df, 8), expected)
