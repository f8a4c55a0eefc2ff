"""The projection forest achieves high recall, and block-max search returns the exact top k."""

import math

import numpy as np
import pyarrow as pa
import pytest

from forecourt import crosscheck
from forecourt.llm import block_max, queries
from forecourt.llm.block_max import BlockMaxSearch
from forecourt.llm.projection_forest import ProjectionForest
from tests.brute_force import group_rows
from tests.support import assert_rows_equal, collect_dicts, run_sql

INVALID_VECTORS = [
    (9000, None),
    (9020, [1.0, None]),
    (9040, [math.nan]),
    (9060, [-math.inf]),
]
INVALID_VECTORS.append((None, [1.0]))


def table(spark, rows):
    ids, vectors = zip(*rows)
    columns = {
        "vec_id": pa.array(ids),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    colliding_columns = dict.fromkeys(
        "part shard block score rank query_id".split(), ["x"] * len(ids)
    )
    return spark.createDataFrame(pa.table(columns | colliding_columns)).repartition(3)


def brute_force_knn(vectors: dict[int, list], k: int) -> list[tuple]:
    neighbours = []
    for query_id in (vec_id for vec_id in vectors if vec_id % 20 == 0):
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top_k = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        neighbours += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return neighbours


def search(spark, method, rows):
    vectors_df = table(spark, rows)
    return method.search(method.index(vectors_df), vectors_df.filter("vec_id % 20 = 0"))


@pytest.mark.parametrize(
    "kind", ["uniform", "clustered", "uneven lengths", "a third are copies"]
)
def test_forest_recall(spark, kind):
    rng = np.random.default_rng(7)
    points = rng.normal(size=(3000, 24))
    if kind == "clustered":
        points = rng.normal(size=(20, 24))[rng.integers(20, size=3000)] + 0.2 * points
    elif kind == "uneven lengths":
        points *= rng.lognormal(0, 1, (3000, 1))
    elif kind == "a third are copies":
        points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    forest = ProjectionForest(trees=12, leaf_size=16, shard_rows=1100)
    results = collect_dicts(search(spark, forest, vectors.items()))

    ground_truth = {
        (query_id, vec_id) for query_id, _, vec_id, _ in brute_force_knn(vectors, 20)
    }
    assert len(results) == len(ground_truth)
    assert sum(
        (row["query_id"], row["vec_id"]) in ground_truth for row in results
    ) >= 0.9 * len(ground_truth)
    for (query_id,), rows in group_rows(results, "query_id").items():
        rows.sort(key=lambda row: (-row["score"], row["vec_id"]))
        assert [row["rank"] for row in rows] == list(range(1, 21))
        exact_scores = [points[query_id] @ points[row["vec_id"]] for row in rows]
        assert [row["score"] for row in rows] == pytest.approx(exact_scores, rel=1e-12)


def test_search_prunes_most_regions_on_clustered_data(spark):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(100, 24))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    points = centres[rng.integers(100, size=4000)] + 0.005 * rng.normal(size=(4000, 24))
    vectors = dict(enumerate(points.tolist()))
    vectors_df = table(spark, vectors.items())
    forest = ProjectionForest(trees=8, leaf_size=16, shard_rows=150, sample_rows=1000)
    index = forest.index(vectors_df)
    results = collect_dicts(forest.search(index, vectors_df.filter("vec_id % 20 = 0")))

    assert len(index.forests.shards) == 32 and index.visits <= 8
    ground_truth = {
        (query_id, vec_id) for query_id, _, vec_id, _ in brute_force_knn(vectors, 20)
    }
    assert sum(
        (row["query_id"], row["vec_id"]) in ground_truth for row in results
    ) >= 0.9 * len(ground_truth)


def test_region_skewed_by_duplicates_is_split_into_shards(spark):
    points = np.random.default_rng(10).normal(size=(3000, 8))
    points[::3] = points[0]
    forest = ProjectionForest(trees=4, leaf_size=16, shard_rows=300)
    assert (
        max(forest.index(table(spark, enumerate(points.tolist()))).forests.shards) >= 4
    )


@pytest.mark.parametrize("method", [ProjectionForest(), BlockMaxSearch()])
def test_search_returns_empty_without_vectors_or_queries(spark, method):
    valid_df = table(spark, [(0, [1.0]), (1, [2.0])])
    invalid_df = table(spark, INVALID_VECTORS)
    assert method.search(method.index(invalid_df), valid_df).isEmpty()
    assert method.search(method.index(valid_df), invalid_df).isEmpty()
    assert search(spark, method, [(0, [1.0])]).isEmpty()


def test_forest_handles_edge_case_vectors(spark):
    valid_vectors = {
        0: [1.0, 2.0],
        1: [2.0, 1.0],
        2: [2.0, 1.0],
        3: [4.0],
        20: [-1.0, 0.0, 5.0],
    }
    rows = [
        *valid_vectors.items(),
        (0, [1.0, 2.0]),
        (3, [9.0]),
        (40, [0.0, -0.0]),
        (60, []),
        *INVALID_VECTORS,
    ]
    assert_rows_equal(
        search(spark, ProjectionForest(shard_rows=2), rows),
        brute_force_knn(valid_vectors, 20),
    )


@pytest.mark.parametrize(
    "method",
    [BlockMaxSearch(shard_rows=250), BlockMaxSearch(shard_rows=120, wave_growth=2)],
    ids=["one wave", "three waves"],
)
def test_block_max_search_is_exact_with_ties_and_edge_case_vectors(spark, method):
    points = np.random.default_rng(8).integers(-3, 3, (700, 5)) / 700
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors |= {800: [], 820: [0.0], 821: [3e9, -7.5], 822: [1.0] * 9}
    rows = [*vectors.items(), (0, vectors[0]), *INVALID_VECTORS]
    impacts = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in vectors.items()
    }
    assert_rows_equal(search(spark, method, rows), brute_force_knn(impacts, 10))


def test_scores_are_exact_beyond_double_precision_and_saturate_on_overflow():
    method = BlockMaxSearch()
    impacts = np.array([[2**30 + 1], [2**62], [-(2**62)]])
    index = method.index_shard(impacts) | {"ids": np.arange(3)}
    ((_, scores),) = method.search_shard(index, np.array([9]), np.array([[2**30 + 1]]))
    assert scores.tolist() == [2**63 - 1, (2**30 + 1) ** 2, -(2**63)]


def test_blocks_below_kth_score_are_pruned(monkeypatch):
    impacts = (
        np.repeat(np.eye(50, dtype=np.int64), 80, axis=0) * np.arange(1, 4001)[:, None]
    )
    method = BlockMaxSearch()
    scored_vectors = []
    original_products = block_max._products

    def products_spy(vectors, weights):
        if len(weights) == impacts.shape[1]:
            scored_vectors.extend(map(tuple, vectors))
        return original_products(vectors, weights)

    monkeypatch.setattr(block_max, "_products", products_spy)
    index = method.index_shard(impacts) | {"ids": np.arange(4000)}
    ((rows, _),) = method.search_shard(index, np.array([0]), impacts[:1])
    assert rows.tolist() == list(range(79, 69, -1))
    assert len(set(scored_vectors)) == 16

    scored_vectors.clear()
    ((rows, _),) = method.search_shard(index, np.array([0]), impacts[:1], floors=[81])
    assert not scored_vectors and not len(rows)


def test_top_k_query_matches_reference_sql(spark, sample):
    view_sql = f"CREATE VIEW embeddings AS FROM '{sample}/embeddings.parquet';"
    expected = run_sql(sample, view_sql + crosscheck.load_statement("quantised_top_k"))
    assert_rows_equal(queries.query_exact_top_k(spark, str(sample)), expected)
