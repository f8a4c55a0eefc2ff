"""Sharded vector search: index each shard once, then route queries to their region's shards."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    forall,
    get,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from forecourt.llm.arrays import Ragged
from forecourt.llm.corpus import frugal, store
from forecourt.llm.saving import (
    Arrays,
    load_arrays,
    pack_arrays,
    save_arrays,
    unpack_arrays,
)
from forecourt.operators.keyed import repartition_full_width
from forecourt.session import ship_library

# Takes a shard's index and a query batch as keyword arguments: `ids`, the vectors (`queries`) and
# any extra columns. Yields the matching shard row indices and their scores for each query.
Search = Callable[..., Iterator[tuple[np.ndarray, np.ndarray]]]

# Each shard is replicated once per query block, so blocks are as large as shards.
_QUERIES_PER_BLOCK = 16_000
_QUERIES_AT_ONCE = 1024
# Number of consecutive ids assigned to the same shard, to preserve any locality in the id order.
_ID_BLOCK_SIZE = 64


def filter_finite_vectors(vectors: DataFrame) -> DataFrame:
    """Select `vec_id` and `embedding` (as doubles), dropping rows with null or non-finite data."""
    typed_vectors = vectors.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    return typed_vectors.filter(isnotnull("vec_id") & is_finite)


def deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Deduplicate by `vec_id`, keeping the minimum `embedding`."""
    return vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


@dataclass(frozen=True)
class ShardedIndex:
    """A stored `table` with one (region, part, arrays) row per shard, and `shards` per region.

    Vectors and queries belong to one of a bounded number of regions and are unique by `region` and
    `vec_id`. A region's shard count scales with its size, so large regions do not cause task skew.
    """

    table: DataFrame
    shards: list[int]

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        rows_per_shard: int,
        build_index: Callable[[np.ndarray], Arrays],
    ) -> "ShardedIndex":
        """Build the index by applying `build_index` to each shard's vectors, sorted by id."""
        table, shard_counts = _pack_shards(vectors, rows_per_shard, build_index)
        return cls(store(table), shard_counts)

    def save(self, path: str) -> None:
        """Write the index to a new directory so that it persists across Spark applications."""
        self.table.write.parquet(f"{path}/shards")
        save_arrays(self.table.sparkSession, f"{path}/layout", shards=self.shards)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ShardedIndex":
        """Load an index written by `save`."""
        layout = load_arrays(spark, f"{path}/layout")
        return cls(spark.read.parquet(f"{path}/shards"), layout["shards"].tolist())

    def hits(
        self,
        queries: DataFrame,
        search: Search,
        score_type: str,
        shards: range | None = None,
    ) -> DataFrame:
        """Run `search` on the shards of each query's regions and return (query_id, vec_id, score).

        `shards` restricts the search to a range of shard numbers. Neither side is broadcast, and a
        task holds one shard and one query block at a time.
        """

        @frugal
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for packed_pair in zip(batch["index"], batch["queries"]):
                    index, block = map(unpack_arrays, packed_pair)
                    for start in range(0, len(block["ids"]), _QUERIES_AT_ONCE):
                        chunk = slice(start, start + _QUERIES_AT_ONCE)
                        yield _search_index(
                            search, index, {name: block[name][chunk] for name in block}
                        )

        packed_queries, block_counts = _pack_shards(
            queries, _QUERIES_PER_BLOCK, lambda vectors: {"queries": vectors}
        )
        index_shards = self.table.select(
            "region",
            col("part").alias("shard"),
            _explode_shards(block_counts).alias("block"),
            col("arrays").alias("index"),
        )
        query_blocks = packed_queries.select(
            "region",
            _explode_shards(self.shards).alias("shard"),
            col("part").alias("block"),
            col("arrays").alias("queries"),
        )
        if shards is not None:
            in_range = col("shard").between(shards.start, shards.stop - 1)
            index_shards = index_shards.filter(in_range)
            query_blocks = query_blocks.filter(in_range)
        join_keys = ["region", "shard", "block"]
        joined = repartition_full_width(index_shards, *join_keys).join(
            repartition_full_width(query_blocks, *join_keys).hint("merge"), join_keys
        )
        return joined.mapInArrow(
            search_partition, f"query_id bigint, vec_id bigint, score {score_type}"
        )


def top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return the top `k` hits by score per `query_id`, with `rank`. Ties go to the lower id."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    other_columns = hits.drop("query_id").columns
    return hits.select("query_id", rank.alias("rank"), *other_columns).filter(
        col("rank") <= k
    )


def top_k_rows(
    rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `k` rows and their scores, highest first. Ties go to the lower row index."""
    if len(rows) > k:
        is_candidate = scores >= np.partition(scores, -k)[-k]
        rows = rows[is_candidate]
        scores = scores[is_candidate]
    order = np.lexsort((-rows, scores))[::-1][:k]
    return rows[order], scores[order]


def as_matrix(embeddings: pa.ListArray) -> np.ndarray:
    """Stack the embeddings as matrix rows, zero-padded to the longest vector."""
    ragged = Ragged.from_lists(embeddings)
    matrix = np.zeros((len(ragged), ragged.counts.max(initial=1)), ragged.values.dtype)
    matrix[np.arange(matrix.shape[1]) < ragged.counts[:, None]] = ragged.values
    return matrix


def pad_or_truncate(vectors: np.ndarray, width: int) -> np.ndarray:
    """Zero-pad or truncate to `width`, preserving dot products with vectors of that width."""
    return np.pad(vectors[:, :width], ((0, 0), (0, max(0, width - vectors.shape[1]))))


def _search_index(search: Search, index: Arrays, query_batch: Arrays) -> pa.RecordBatch:
    rows, scores = zip(*search(index, **query_batch))
    return pa.record_batch(
        {
            "query_id": np.repeat(query_batch["ids"], list(map(len, rows))),
            "vec_id": index["ids"][np.concatenate(rows)],
            "score": np.concatenate(scores),
        }
    )


def _pack_shards(
    vectors: DataFrame,
    rows_per_shard: int,
    build_arrays: Callable[[np.ndarray], Arrays],
) -> tuple[DataFrame, list[int]]:
    """Hash-partition each region. Return one packed row per shard and shard counts per region."""
    ship_library(vectors.sparkSession)
    region_sizes = dict(vectors.groupBy("region").count().collect())
    regions = range(max(region_sizes, default=0) + 1)
    shard_counts = [
        math.ceil(region_sizes.get(region, 0) / rows_per_shard) for region in regions
    ]
    extra_columns = vectors.drop("vec_id", "embedding", "region").columns

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        vector_arrays = build_arrays(as_matrix(shard["embedding"].combine_chunks()))
        extra_arrays = {name: shard[name].to_numpy() for name in extra_columns}
        packed = pack_arrays(
            ids=shard["vec_id"].to_numpy(), **extra_arrays, **vector_arrays
        )
        return shard.select(["region", "part"])[:1].append_column("arrays", [[packed]])

    shard_id = pmod(
        xxhash64(expr(f"vec_id DIV {_ID_BLOCK_SIZE}")),
        _region_shard_count(shard_counts),
    )
    grouped = repartition_full_width(
        vectors.withColumn("part", shard_id), "region", "part"
    ).groupBy("region", "part")
    return (
        grouped.applyInArrow(pack_shard, "region int, part bigint, arrays binary"),
        shard_counts,
    )


def _region_shard_count(shard_counts: list[int]) -> Column:
    return zeroifnull(get(lit(shard_counts), col("region")))


def _explode_shards(shard_counts: list[int]) -> Column:
    """Explode to one row per shard of the row's region, dropping rows whose region has none."""
    count = _region_shard_count(shard_counts).cast("bigint")
    return explode(when(count > 0, sequence(lit(0), count - 1)))
