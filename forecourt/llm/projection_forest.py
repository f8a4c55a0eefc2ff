"""Approximate nearest neighbour search by inner product, using random-projection forests."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import exists, lit, pmod, xxhash64

from forecourt.llm.corpus import store
from forecourt.llm.projection_trees import (
    find_leaves,
    normalize_queries,
    max_norm_factors,
    build_tree,
    project_onto_sphere,
    traverse_forest,
)
from forecourt.llm.saving import Arrays, load_arrays, save_arrays
from forecourt.llm.vectors import (
    ShardedIndex,
    as_matrix,
    top_k_hits,
    top_k_rows,
    filter_finite_vectors,
    deduplicate_vectors,
    pad_or_truncate,
)
from forecourt.session import ship_library
from forecourt.sources.storage import release_materialized

_REGION_VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, region int"
# Minimum number of sampled vectors required to split a routing tree node.
_SAMPLES_PER_REGION = 16


@dataclass(frozen=True)
class ForestIndex:
    """A routing tree (`trunk`), regions to search per query (`visits`) and per-region `forests`."""

    trunk: Arrays
    visits: int
    forests: ShardedIndex

    def save(self, path: str) -> None:
        """Write the index to a new directory so it persists after the application exits."""
        self.forests.save(path)
        spark = self.forests.table.sparkSession
        save_arrays(spark, f"{path}/trunk", visits=self.visits, **self.trunk)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ForestIndex":
        """Load an index written by `save`."""
        router = load_arrays(spark, f"{path}/trunk")
        visits = router.pop("visits").item()
        return cls(router, visits, ShardedIndex.load(spark, path))


@dataclass(frozen=True)
class ProjectionForest:
    """Finds each query's `k` largest inner products among all other vectors.

    A routing tree, built on a seeded sample of at most `sample_rows` vectors, partitions all
    vectors into regions. Each query is routed only to its nearest regions. Within a region, each
    shard of up to about `shard_rows` vectors has `trees` balanced trees with at most `leaf_size`
    points per leaf. The query traverses all of them using one priority queue, and the candidates in
    the visited leaves are ranked exactly.

    Search budgets are calibrated against brute-force results for `probes` sample vectors. A query
    visits as many regions as were needed to reach `region_recall` over the full dataset. Likewise,
    each shard uses `probes` of its own vectors to find how many leaves are needed to reach
    `recall`. Clustered vectors need only a few regions and leaves, while uniformly random
    high-dimensional vectors need most of them.

    Rows are ignored if the id is null, or if the vector is null, zero or has a null or non-finite
    component. Duplicate ids are deduplicated, keeping the vector that sorts first. Shorter vectors
    are zero-padded. Ties go to the smaller `vec_id`. The result is empty if there are no queries or
    no vectors.
    """

    k: int = 20
    trees: int = 48
    leaf_size: int = 64
    shard_rows: int = 16_000
    sample_rows: int = 16_000
    recall: float = 0.96
    region_recall: float = 0.99
    probes: int = 128
    seed: int = 0

    def index(self, vectors: DataFrame) -> ForestIndex:
        """Build an index over all valid (vec_id, embedding) rows."""
        valid_vectors = store(_filter_valid_vectors(vectors))
        count = valid_vectors.count()
        ids, sample = self._sample(valid_vectors, count)
        router = self._trunk(sample if count else np.ones((1, 1)), count)
        assigned_vectors = store(_assign_regions(valid_vectors, router))
        release_materialized(valid_vectors)
        visits = self._visits(
            assigned_vectors, router, ids[: self.probes], sample[: self.probes]
        )
        forests = ShardedIndex.build(assigned_vectors, self.shard_rows, self._plant)
        release_materialized(assigned_vectors)
        return ForestIndex(router, visits, forests)

    def search(self, index: ForestIndex, queries: DataFrame) -> DataFrame:
        """Return (query_id, rank, vec_id, score) for (vec_id, embedding) queries.

        Self-matches are excluded.
        """
        routed = _route_queries(
            _filter_valid_vectors(queries), index.trunk, index.visits
        )
        return top_k_hits(
            index.forests.hits(routed, self._search_shard, "double"), self.k
        )

    def _sample(self, vectors: DataFrame, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and vectors of a deduplicated sample, in random order."""
        id_hash = xxhash64(lit(self.seed), "vec_id")
        subset = vectors.filter(
            pmod(id_hash, lit(max(count, 1))) < 2 * self.sample_rows + 100
        )
        sample = subset.orderBy(id_hash).limit(self.sample_rows).toArrow()
        matrix = as_matrix(sample["embedding"].combine_chunks())
        unique_indices = np.sort(np.unique(matrix, axis=0, return_index=True)[1])
        return sample["vec_id"].to_numpy()[unique_indices], matrix[unique_indices]

    def _trunk(self, sample: np.ndarray, count: int) -> Arrays:
        """Build the routing tree as a single-tree forest whose leaves are regions.

        Aims for one region per shard, limited by the sample size.
        """
        depth = min(
            count // self.shard_rows, len(sample) // _SAMPLES_PER_REGION
        ).bit_length()
        scale = max_norm_factors(sample)
        rng = np.random.default_rng(self.seed)
        normals, thresholds, _ = build_tree(
            project_onto_sphere(sample, scale), depth, rng
        )
        regions = np.arange(1 << depth).reshape(1, -1, 1)
        return {
            "normals": normals[None],
            "cuts": thresholds[None],
            "leaves": regions,
            "reach": scale,
        }

    def _visits(
        self, vectors: DataFrame, router: Arrays, ids: np.ndarray, probes: np.ndarray
    ) -> int:
        """Return the number of regions to visit to reach `region_recall` on the probe queries."""
        if not len(probes):
            return 1

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch = batch.sort_by("vec_id")
                products = (
                    probes
                    @ pad_or_truncate(as_matrix(batch["embedding"]), probes.shape[1]).T
                )
                others = map(np.flatnonzero, batch["vec_id"].to_numpy() != ids[:, None])
                top_k = (
                    top_k_rows(rows, row[rows], self.k)
                    for rows, row in zip(others, products)
                )
                rows, scores = zip(*top_k)
                query_ids = np.repeat(np.arange(len(ids)), list(map(len, rows)))
                hits = batch.select(["vec_id", "region"]).take(np.concatenate(rows))
                hits = hits.append_column("score", pa.array(np.concatenate(scores)))
                yield hits.append_column("query_id", pa.array(query_ids))

        scored = vectors.mapInArrow(
            scan, "vec_id bigint, region int, score double, query_id bigint"
        )
        ground_truth = top_k_hits(scored, self.k).toArrow()
        true_regions = (
            ground_truth["query_id"].to_numpy(),
            ground_truth["region"].to_numpy(),
        )
        for visits, visited in enumerate(traverse_forest(router, probes), 1):
            if visited[true_regions].sum() >= self.region_recall * len(ground_truth):
                break
        return visits

    def _plant(self, vectors: np.ndarray) -> Arrays:
        """Build a shard's forest and calibrate how many leaves to visit.

        Duplicate vectors share one point so they cannot crowd out other candidates.
        """
        rng = np.random.default_rng(self.seed)
        distinct, point_indices = np.unique(vectors, axis=0, return_inverse=True)
        points = project_onto_sphere(distinct, max_norm_factors(distinct))
        depth = ((len(points) - 1) // max(2, self.leaf_size)).bit_length()
        trees = zip(*(build_tree(points, depth, rng) for _ in range(self.trees)))
        forest = dict(zip(("normals", "cuts", "leaves"), map(np.stack, trees)))
        forest |= {"vectors": distinct, "point_of": point_indices}

        probes = rng.permutation(len(distinct))[: self.probes]
        products = normalize_queries(distinct[probes]) @ points.T
        products[np.arange(len(probes)), probes] = -np.inf
        top_k = np.argsort(-products, axis=1)[:, : min(self.k, len(points) - 1)]
        for visits, visited in enumerate(traverse_forest(forest, distinct[probes]), 1):
            if (
                np.take_along_axis(visited, top_k, axis=1).sum()
                >= self.recall * top_k.size
            ):
                break
        return forest | {"visits": np.array(max(visits, self.trees))}

    def _search_shard(
        self, forest: Arrays, query_ids: np.ndarray, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        vectors = forest["vectors"]
        point_indices = forest["point_of"]
        queries = pad_or_truncate(queries, vectors.shape[1])
        *_, visited = islice(traverse_forest(forest, queries), int(forest["visits"]))
        for query_id, query, is_candidate in zip(query_ids, queries, visited):
            rows = np.flatnonzero(
                is_candidate.take(point_indices) & (forest["ids"] != query_id)
            )
            # Unlike matmul, einsum rounds equal vectors identically regardless of row position.
            scores = np.einsum(
                "ij,j->i", vectors.take(point_indices[rows], axis=0), query
            )
            yield top_k_rows(rows, scores, self.k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    ship_library(vectors.sparkSession)
    return deduplicate_vectors(
        filter_finite_vectors(vectors).filter(exists("embedding", lambda x: x != 0))
    )


def _width(router: Arrays) -> int:
    return router["normals"].shape[2] - 1


def _assign_regions(vectors: DataFrame, router: Arrays) -> DataFrame:
    """Add a `region` column with each vector's leaf in the routing tree."""

    def add_region(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = pad_or_truncate(as_matrix(batch["embedding"]), _width(router))
            points = project_onto_sphere(matrix, router["reach"])
            regions = find_leaves(router["normals"][0], router["cuts"][0], points)
            yield batch.append_column("region", pa.array(regions))

    return vectors.mapInArrow(add_region, _REGION_VECTOR_SCHEMA)


def _route_queries(queries: DataFrame, router: Arrays, visits: int) -> DataFrame:
    """Emit one row per query and `region`, for the first `visits` regions in best-first order."""

    def add_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            matrix = pad_or_truncate(as_matrix(batch["embedding"]), _width(router))
            *_, visited = islice(traverse_forest(router, matrix), visits)
            for region in np.flatnonzero(visited.any(axis=0)):
                routed = batch.filter(visited[:, region])
                yield routed.append_column(
                    "region", pa.repeat(np.int32(region), len(routed))
                )

    return queries.mapInArrow(add_regions, _REGION_VECTOR_SCHEMA)
