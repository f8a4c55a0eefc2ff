"""Exact top-k search on quantised vectors using block-max pruning.

Based on Mallia, Suel and Tonellotto, "Faster learned sparse retrieval with block-max pruning"
(2024). A term is a (component, sign) pair, and its impact is the component's magnitude.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, floor, lit, transform

from forecourt.llm.corpus import store
from forecourt.llm.saving import Arrays
from forecourt.llm.vectors import (
    ShardedIndex,
    top_k_hits,
    top_k_rows,
    filter_finite_vectors,
    deduplicate_vectors,
    pad_or_truncate,
)
from forecourt.sources.storage import release_materialized

_INT64_INFO = np.iinfo(np.int64)


@dataclass(frozen=True)
class BlockMaxSearch:
    """Exact top-`k` inner product search for each query against all other vectors.

    Each component x is quantised to floor(`scale` * x). Shards of about `shard_rows` vectors are
    split into blocks of `block_size` consecutive ids. A query computes an upper bound for each
    block from its term maxima, then scores blocks from their forward indexes in descending bound
    order until the bound falls below its kth score. Sparse or ordered vectors allow early
    termination; dense random ones require scanning most blocks.

    Shards are searched in waves, each multiplying the total searched by `wave_growth`. A query
    uses its current kth score as the threshold for the next wave, so pruning applies across the
    whole corpus and the number of shuffled hits grows only logarithmically with the shard count.

    Rows with a null id, a null vector, or a null or non-finite component are ignored. Duplicate
    ids keep the smallest vector. Shorter vectors are zero-padded. Values and scores saturate at
    the int64 limits. Ties go to the smaller `vec_id`. The result is empty if there are no queries
    or no vectors.
    """

    k: int = 10
    scale: int = 1024
    block_size: int = 8
    shard_rows: int = 16_000
    wave_growth: int = 8

    def __post_init__(self) -> None:
        if self.k < 1 or self.wave_growth < 2:
            raise ValueError("need k >= 1 and wave_growth >= 2")

    def index(self, vectors: DataFrame) -> ShardedIndex:
        """Build a sharded index over the valid (vec_id, embedding) rows."""
        return ShardedIndex.build(
            self._quantised(vectors), self.shard_rows, self.index_shard
        )

    def search(self, index: ShardedIndex, queries: DataFrame) -> DataFrame:
        """Return (query_id, rank, vec_id, score) for (vec_id, embedding) queries.

        Self-matches are excluded.
        """
        query_vectors = store(self._quantised(queries))
        wave = range(self.wave_growth)
        top_hits = store(
            top_k_hits(
                index.hits(query_vectors, self.search_shard, "bigint", wave), self.k
            )
        )
        while wave.stop < max(index.shards):
            wave = range(wave.stop, wave.stop * self.wave_growth)
            previous_hits = top_hits
            kth_scores = previous_hits.filter(col("rank") == self.k).selectExpr(
                "query_id AS vec_id", "score"
            )
            thresholds = coalesce("score", lit(_INT64_INFO.min)).alias("floors")
            wave_queries = query_vectors.join(kth_scores, "vec_id", "left").select(
                *query_vectors.columns, thresholds
            )
            new_hits = index.hits(wave_queries, self.search_shard, "bigint", wave)
            top_hits = store(
                top_k_hits(new_hits.unionByName(previous_hits.drop("rank")), self.k)
            )
            release_materialized(previous_hits)
        release_materialized(query_vectors)
        return top_hits

    def _quantised(self, vectors: DataFrame) -> DataFrame:
        """Quantise and deduplicate the valid vectors, and assign them all to one region.

        A single region is used because exact search must compute block bounds for every shard.
        """
        impacts = transform("embedding", lambda x: floor(x * self.scale))
        deduped = deduplicate_vectors(
            filter_finite_vectors(vectors).withColumn("embedding", impacts)
        )
        return deduped.withColumn("region", lit(0))

    def index_shard(self, impacts: np.ndarray) -> Arrays:
        """Build a shard's `forward` index by block and its block `maxima` by term.

        Term t + width is the negation of component t, and is used for negative query weights.
        """
        padded = np.pad(
            impacts, ((0, -len(impacts) % self.block_size), (0, 0)), mode="edge"
        )
        blocks = padded.clip(-_INT64_INFO.max).reshape(
            -1, self.block_size, impacts.shape[1]
        )
        blocks = blocks.astype(np.min_scalar_type(-int(np.abs(blocks).max()) - 1))
        maxima = np.concatenate((blocks.max(axis=1), -blocks.min(axis=1)), axis=1)
        return {"forward": blocks, "maxima": np.ascontiguousarray(maxima.T)}

    def search_shard(
        self,
        index: Arrays,
        ids: np.ndarray,
        queries: np.ndarray,
        floors: ArrayLike = _INT64_INFO.min,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each query's top-k rows in one shard, and their scores.

        `floors` gives the minimum score (inclusive) for each query.
        """
        forward = index["forward"]
        maxima = index["maxima"]
        shard_ids = index["ids"]
        max_impact = float(maxima.max())
        queries = pad_or_truncate(queries, forward.shape[2]).clip(-_INT64_INFO.max)
        for query_id, query, threshold in zip(
            ids, queries, np.broadcast_to(floors, len(ids))
        ):
            query = query.astype(
                _select_exact_dtype(np.abs(query).sum(dtype=float) * (max_impact + 1))
            )
            terms = np.flatnonzero(query)
            signed_terms = terms + len(query) * (query[terms] < 0)
            upper_bounds = _products(maxima[signed_terms].T, np.abs(query[terms]))

            rows = scores = np.empty(0, np.int64)
            pending = np.argsort(upper_bounds)[::-1]
            batch_size = 2
            while len(pending := pending[upper_bounds[pending] >= threshold]):
                blocks = pending[:batch_size]
                pending = pending[batch_size:]
                batch_size = 4 * batch_size
                candidates = (
                    self.block_size * blocks[:, None] + np.arange(self.block_size)
                ).ravel()
                is_valid = (candidates < len(shard_ids)) & (
                    shard_ids.take(candidates, mode="clip") != query_id
                )
                candidate_scores = _products(
                    forward[blocks].reshape(len(candidates), -1), query
                )
                is_hit = is_valid & (candidate_scores >= threshold)
                rows, scores = top_k_rows(
                    np.r_[rows, candidates[is_hit]],
                    np.r_[scores, candidate_scores[is_hit]],
                    self.k,
                )
                if len(scores) == self.k:
                    threshold = scores[-1]
            yield rows, scores


def _select_exact_dtype(max_sum: float) -> type:
    """Return the fastest dtype that represents integer sums up to `max_sum` exactly."""
    return np.float64 if max_sum < 2**52 else object


def _products(impacts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (
        (impacts.astype(weights.dtype) @ weights)
        .clip(_INT64_INFO.min, _INT64_INFO.max)
        .astype(np.int64)
    )
