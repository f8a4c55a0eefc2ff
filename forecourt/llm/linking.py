"""Find connected components of near-duplicate texts without enumerating all their pairs.

1. LSH banding hashes similar texts into the same buckets. Buckets with the same minimum member (the
   pivot) form a star, so every candidate pair lies within a star.
2. Stars are partitioned into tiles of bounded size, with the pivot replicated to each. Within a
   tile, odd sketches prune most pairs. Only texts with a remaining candidate are fetched, and their
   edges are verified on the full shingle sets. Each tile emits a spanning forest, and a distributed
   union-find merges the forests.
3. A star with several tiles is now usually one component. Its unmerged members (those outside its
   largest component) are compared with all others in further tiles, so no candidate pair is missed.
4. A star with very many unmerged members is mostly caused by shared boilerplate. Its members are
   rebucketed by their rarest shingles (prefix filtering, which loses no edges) and go through steps
   2 and 3 again.

Work is therefore superlinear only among texts that consist almost entirely of common shingles yet
fall below the similarity threshold. Even then, a task holds at most one tile at a time.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from forecourt.llm.arrays import Ragged, rebatch_by_key
from forecourt.llm.corpus import digest, frugal, store
from forecourt.llm.minhash import SimilarityConfig, intersection_sizes, sketch_distances
from forecourt.llm.shared_keys import find_shared_keys
from forecourt.llm.texts import text_blocks
from forecourt.operators.components import with_component
from forecourt.operators.keyed import first_per_key, repartition_full_width
from forecourt.sources.storage import release_materialized

# A text uses one tile slot per this many shingles, with a minimum of one slot.
_SHINGLES_PER_SLOT = 1024
# Small tiles are processed together in batches of this many rows.
_ROWS_TO_SCREEN, _ROWS_TO_CONFIRM = 96, 32
# Up to this many blocks of unmerged members, pairing with all others is cheaper than rebucketing.
_UNMERGED_BLOCKS = 3


def near_duplicate_groups(
    texts: DataFrame, text_count: int, resemblance: SimilarityConfig, tile_seats: int
) -> DataFrame:
    """Return (digest, component) for texts that have a near duplicate other than an exact copy.

    `texts` has about `text_count` rows of `text`. `component` is the digest of a member.
    `tile_seats`, the number of slots per tile, bounds task memory and does not affect which
    candidates are compared.
    """
    hashed_texts = texts.select(xxhash64("text").alias("tag"), "text")
    stars = _stars(
        find_shared_keys(
            hashed_texts, resemblance.band_keys, text_count * resemblance.bands
        )
    )
    # A 64-bit hash collision would drop the second text's edges, but never create a false positive.
    distinct_texts = first_per_key(hashed_texts, ["tag"], "text")
    candidate_texts = distinct_texts.join(
        stars.select("tag").distinct().hint("merge"), "tag", "left_semi"
    )
    candidates = store(_compute_sketches(candidate_texts, resemblance))

    merger = _ComponentMerger(candidates, resemblance, tile_seats)
    if not (unresolved := merger.link(stars, _UNMERGED_BLOCKS)).isEmpty():
        merger.link(
            _stars(
                _prefix_filter_buckets(
                    candidates.join(unresolved, "tag", "semi"), resemblance
                )
            )
        )
    groups = store(
        merger.nodes.filter("digest <> node").selectExpr("digest", "node AS component")
    )
    release_materialized(candidates, *merger.tables)
    return groups


def with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Join on `digest` to add `component`, which exact and near duplicates share."""
    joined = rows.join(groups.hint("merge"), "digest", "left")
    return joined.withColumn("component", coalesce("component", "digest"))


class _ComponentMerger:
    """Merges `candidates` into components (`nodes`), each identified by the digest of a member."""

    def __init__(
        self, candidates: DataFrame, resemblance: SimilarityConfig, tile_seats: int
    ) -> None:
        self._candidates = candidates
        self._resemblance = resemblance
        self._tile_seats = tile_seats
        self.nodes = candidates.drop("text").withColumn("node", col("digest"))
        self.tables: list[DataFrame] = []

    def link(
        self, stars: DataFrame, max_unmerged_blocks: float = math.inf
    ) -> DataFrame:
        """Merge near duplicates within stars. Return the `tag`s in stars over the block limit."""
        self.tables.append(stars)
        members = stars.join(self.nodes.hint("merge"), "tag")
        n_blocks = ceil(F.sum("seats") / self._tile_seats).alias("blocks")
        large_stars = self._store(
            members.groupBy("pivot").agg(n_blocks).filter("blocks > 1")
        )
        self._merge(
            _assign_pivot_tiles(
                members.join(large_stars, "pivot", "left").fillna({"blocks": 1})
            )
        )
        if large_stars.isEmpty():
            return stars.limit(0)

        large_star_members = self._store(
            stars.join(large_stars, "pivot", "left_semi").join(self.nodes, "tag")
        )
        layouts = self._store(
            _plan_unmerged_blocks(large_star_members, self._tile_seats)
        )
        within_limit = layouts.filter(col("strays") <= max_unmerged_blocks)
        if not within_limit.isEmpty():
            self._merge(
                _assign_unmerged_tiles(large_star_members.join(within_limit, "pivot"))
            )
        return large_star_members.join(
            layouts.filter(col("strays") > max_unmerged_blocks), "pivot", "left_semi"
        )

    def _merge(self, seated: DataFrame) -> None:
        edges = _compare(seated, self._candidates, self._resemblance)
        merged = with_component(self.nodes, "node", edges)
        self.nodes = merged.drop("node").withColumnRenamed("component", "node")

    def _store(self, rows: DataFrame) -> DataFrame:
        self.tables.append(store(rows))
        return self.tables[-1]


def _stars(buckets: DataFrame) -> DataFrame:
    """Materialize the distinct (pivot, tag) pairs of the (key, tag) buckets."""
    buckets = store(buckets)
    # Materializing the pivots makes them a plain join input, so Spark can split skewed partitions.
    pivots = store(buckets.groupBy("key").agg(F.min("tag").alias("pivot")))
    stars = store(buckets.join(pivots, "key").select("pivot", "tag").distinct())
    release_materialized(buckets, pivots)
    return stars


def _prefix_filter_buckets(
    texts: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Build (key, tag) buckets such that any two near-duplicate `texts` share at least one.

    The similarity threshold bounds how many of a text's shingles a near duplicate can lack
    (`slack`). So with shingles in a global order, here rarest first, at most `slack` shingles
    precede the first shared one in either text.
    """

    @frugal
    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in text_blocks(batches):
            sets = resemblance.sets(block)
            tags = rows["tag"].to_numpy()
            slack = sets.counts * (100 - resemblance.percent) // 100
            columns = {
                "tag": tags.repeat(sets.counts),
                "slack": slack.repeat(sets.counts),
            }
            yield pa.record_batch({"key": sets.values.view(np.int64), **columns})

    schema = "key bigint, tag bigint, slack bigint"
    shingles = texts.select("tag", "text").mapInArrow(explode_shingles, schema)
    doc_frequencies = store(shingles.groupBy("key").count().filter("count > 1"))
    rarity_rank = (
        row_number().over(Window.partitionBy("tag").orderBy("count", "key")) - 1
    )
    ranked = shingles.join(doc_frequencies, "key", "left").withColumn(
        "rarer", rarity_rank
    )
    return ranked.filter("rarer <= slack AND count > 1").select("key", "tag")


def _compute_sketches(texts: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    """Add `digest`, the odd `sketch` and the slot count (`seats`). Drop texts without shingles."""

    @frugal
    def add_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in text_blocks(batches, 1 << 18):
            shingles = resemblance.shingles(block)
            has_shingles = shingles.counts > 0
            sketches = resemblance.odd_sketches(shingles)
            packed = Ragged(
                sketches.ravel(), sketches.shape[1] * np.arange(len(sketches) + 1)
            )
            slots = np.maximum(1, shingles.counts[has_shingles] / _SHINGLES_PER_SLOT)
            with_sketches = rows.filter(has_shingles).append_column(
                "sketch", packed.to_binary()
            )
            yield with_sketches.append_column("seats", pa.array(slots))

    schema = "tag bigint, text string, digest binary, sketch binary, seats double"
    return texts.withColumn("digest", digest()).mapInArrow(add_sketches, schema)


def _block(n_blocks: Column | str) -> Column:
    return pmod(xxhash64("pivot", "digest"), n_blocks)


def _block_indices(n_blocks: Column) -> Column:
    return sequence(lit(0).cast("bigint"), n_blocks - 1)


def _assign_pivot_tiles(members: DataFrame) -> DataFrame:
    """Hash each member into one of its star's `blocks` and replicate the pivot to all of them."""
    pivot_blocks = when(expr("tag = pivot"), _block_indices(col("blocks")))
    assigned = members.withColumn(
        "block", explode(pivot_blocks.otherwise(array(_block("blocks"))))
    )
    return assigned.withColumn("tile", xxhash64("pivot", "block"))


def _plan_unmerged_blocks(members: DataFrame, tile_seats: int) -> DataFrame:
    """Compute the block layout of each star that has unmerged members.

    `largest` is the star's largest component. `settled` and `strays` are the block counts for the
    members inside and outside it.
    """
    component_sizes = members.groupBy("pivot", "node").agg(
        F.sum(ceil("seats")).alias("seats")
    )
    layouts = component_sizes.groupBy("pivot").agg(
        F.max(struct("seats", "node"))["node"].alias("largest"),
        ceil(F.max("seats") / tile_seats).alias("settled"),
        ceil((F.sum("seats") - F.max("seats")) / tile_seats).alias("strays"),
    )
    return layouts.filter("strays > 0")


def _assign_unmerged_tiles(members: DataFrame) -> DataFrame:
    """Pair each block of a star's unmerged members with every other block of that star."""
    is_unmerged = expr("node <> largest")
    unmerged_blocks = col("strays")
    own_block = when(is_unmerged, _block(unmerged_blocks)).otherwise(
        unmerged_blocks + _block("settled")
    )
    partner_blocks = _block_indices(
        unmerged_blocks + when(is_unmerged, col("settled")).otherwise(0)
    )
    tile_id = xxhash64("pivot", least("own", "partner"), greatest("own", "partner"))
    return (
        repartition_full_width(members, "digest")
        .withColumn("own", own_block)
        .withColumn("partner", explode(partner_blocks))
        .filter("own <> partner")
        .withColumn("tile", tile_id)
    )


def _compare(
    seated: DataFrame, candidates: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Return a spanning forest of verified near-duplicate `node`s in each tile, as edges (a, b)."""

    @frugal
    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_key(batches, "tile", _ROWS_TO_SCREEN):
            yield from tiles.filter(
                _candidate_pair_mask(tiles, resemblance).any(axis=1)
            ).to_batches()

    @frugal
    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_key(batches, "tile", _ROWS_TO_CONFIRM):
            sets = resemblance.sets(Ragged.from_binary(tiles["text"]))
            # Jaccard test: 100 * overlap >= percent * (a + b - overlap), with overlap on one side.
            scaled_sizes = resemblance.percent * sets.counts
            scores = intersection_sizes(sets) * np.int64(100 + resemblance.percent)
            scores -= scaled_sizes[:, None]
            roots = _find_component_roots(
                _candidate_pair_mask(tiles, resemblance) & (scores >= scaled_sizes)
            )
            non_roots = np.flatnonzero(roots != np.arange(len(roots)))
            edges = {
                "a": tiles["node"].take(non_roots),
                "b": tiles["node"].take(roots[non_roots]),
            }
            yield from pa.table(edges).to_batches()

    def partition_by_tile(rows: DataFrame) -> DataFrame:
        return repartition_full_width(rows, "tile").sortWithinPartitions("tile")

    sketches = seated.select("tile", "digest", "node", "sketch")
    prefiltered = partition_by_tile(sketches).mapInArrow(
        filter_candidates, "tile bigint, digest binary, node binary, sketch binary"
    )
    with_texts = prefiltered.join(
        candidates.select("digest", "text").hint("merge"), "digest"
    )
    return partition_by_tile(with_texts.drop("digest")).mapInArrow(
        verify_candidates, "a binary, b binary"
    )


def _candidate_pair_mask(tiles: pa.Table, resemblance: SimilarityConfig) -> np.ndarray:
    """Flag row pairs in the same tile and different components within the sketch distance limit."""
    tile_ids = tiles["tile"].to_numpy()
    node_ids = tiles["node"].combine_chunks().dictionary_encode().indices.to_numpy()
    sketches = Ragged.from_binary(tiles["sketch"]).values.reshape(len(tiles), -1)
    is_similar = sketch_distances(sketches) <= resemblance.max_sketch_distance
    return (
        is_similar & (tile_ids[:, None] == tile_ids) & (node_ids[:, None] != node_ids)
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Run union-find on an adjacency matrix and return the lowest index in each row's component."""
    roots = np.arange(len(adjacency), dtype=np.min_scalar_type(len(adjacency)))
    while True:
        min_neighbor_roots = np.where(adjacency, roots, len(roots)).min(axis=1)
        if (min_neighbor_roots >= roots).all():
            return roots
        np.minimum.at(roots, roots.copy(), min_neighbor_roots)
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
