"""Pack document chunks into training sequences with an island-model grouping genetic algorithm.

Based on Falkenauer, "A hybrid grouping genetic algorithm for bin packing" (1996). Chunks are
randomly partitioned into pools, so each pool has the corpus's length distribution. Several islands
evolve packings of each pool independently. Between epochs, a shuffle migrates each island's best
packing to the next island.
"""

import math
from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from forecourt.llm.arrays import Ragged
from forecourt.llm.corpus import store
from forecourt.operators.keyed import first_per_key, repartition_full_width

_PACKING_SCHEMA = "pool bigint, island int, lengths array<int>, bins array<int>, used bigint, fullness bigint"
# sequence_id = pool * _BINS_PER_POOL + bin
_BINS_PER_POOL = 1 << 20
_INJECTED_BINS, _DISSOLVED_BINS, _SWAPS = 8, 3, 32
_UNPLACED = -1


@dataclass(frozen=True)
class IslandPacker:
    """Packs chunks into sequences of `capacity` tokens, aiming to minimize the sequence count.

    Each pool of about `pool_size` chunks has `islands` islands of `population` packings. An island
    produces `children` offspring in each of `epochs` epochs, stopping early at the lower bound on
    sequence count. The initial population includes best-fit decreasing and selection is elitist,
    so no pool does worse than that baseline.
    """

    capacity: int
    pool_size: int = 8192
    islands: int = 3
    population: int = 4
    epochs: int = 3
    children: int = 30
    seed: int = 0

    def pack(self, chunks: DataFrame) -> DataFrame:
        """Set `sequence_id` and `offset` on every row with a `length` from 1 to `capacity`.

        Other rows get nulls. Chunks are contiguous from offset 0, and duplicate rows are packed
        separately. Only lengths are shuffled to the islands.
        """
        length = when(
            col("length").between(1, self.capacity), col("length").cast("int")
        )
        item_id = monotonically_increasing_id().alias("item")
        items = store(
            chunks.select(item_id, length.alias("length"), struct("*").alias("row"))
        )
        num_pools = max(1, math.ceil(items.count() / self.pool_size))
        pool_id = pmod(xxhash64(lit(self.seed), "item"), lit(num_pools))
        pooled = items.filter("length IS NOT NULL").withColumn("pool", pool_id)

        lengths_desc = sort_array(collect_list("length"), asc=False).alias("lengths")
        packings = (
            pooled.groupBy("pool")
            .agg(lengths_desc)
            .withColumn("island", explode(sequence(lit(0), lit(self.islands - 1))))
        )
        for epoch in range(self.epochs):
            islands = repartition_full_width(packings, "pool", "island").groupBy(
                "pool", "island"
            )
            packings = islands.applyInArrow(self._epoch(epoch), _PACKING_SCHEMA)
        best = first_per_key(
            packings.drop("lengths"), ["pool"], "used", desc("fullness"), "bins"
        )
        bins = best.select("pool", posexplode("bins").alias("place", "bin"))

        pool_window = Window.partitionBy("pool").orderBy(desc("length"), "item")
        sequence_window = Window.partitionBy("pool", "bin").orderBy("place")
        assignments = (
            pooled.drop("row")
            .withColumn("place", row_number().over(pool_window) - 1)
            .join(bins.hint("merge"), ["pool", "place"])
            .select(
                "item",
                (col("pool") * _BINS_PER_POOL + col("bin")).alias("sequence_id"),
                (F.sum("length").over(sequence_window) - col("length")).alias("offset"),
            )
        )
        row = col("row")
        for name in ("sequence_id", "offset"):
            row = row.withField(name, col(name))
        packed = items.join(assignments.hint("merge"), "item", "left")
        return packed.select(row.alias("row")).select("row.*")

    def _epoch(self, epoch: int):
        def evolve_island(island: pa.Table) -> pa.Table:
            """Return the next population, plus a copy of its best packing for the next island."""
            pool_id, island_id = (
                island[name][0].as_py() for name in ("pool", "island")
            )
            lengths = island["lengths"][0].values.to_numpy()
            rng = np.random.default_rng([self.seed, pool_id, island_id, epoch])
            search = GeneticSearch(lengths, self.capacity, rng)
            if epoch:
                initial_packings = [bins.values.to_numpy() for bins in island["bins"]]
            else:
                initial_packings = search.first_packings(self.population)
            packings = search.evolve(initial_packings, self.population, self.children)
            packings.append(packings[0])
            num_bins, load_costs = np.array(list(map(search.cost, packings))).T
            targets = np.int32(
                [island_id] * (len(packings) - 1) + [(island_id + 1) % self.islands]
            )
            rows = Ragged.from_counts(
                np.concatenate(packings), [len(lengths)] * len(packings)
            )
            return pa.table(
                {
                    "pool": np.full(len(packings), pool_id),
                    "island": targets,
                    "lengths": rows.with_values(
                        np.tile(lengths, len(packings))
                    ).to_lists(),
                    "bins": rows.to_lists(),
                    "used": num_bins,
                    "fullness": -load_costs,
                }
            )

        return evolve_island


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate `ids` per `sequence_id`, and list the `doc_ids` and `offsets` of its chunks."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    ids = array_join(col("pieces.ids").cast("array<string>"), "").cast("binary")
    return (
        packed.groupBy("sequence_id")
        .agg(chunks)
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


@dataclass(frozen=True)
class GeneticSearch:
    """Genetic search for one island. A packing is an array of bin ids aligned with `lengths`."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def loads(self, bins: np.ndarray) -> np.ndarray:
        """Return the number of tokens in each bin."""
        return np.bincount(bins + 1, self.lengths)[1:].astype(np.int64)

    def cost(self, bins: np.ndarray) -> tuple[int, int]:
        """Return (bin count, negated sum of squared loads), where lower is better.

        The tiebreaker favours uneven loads because a nearly empty bin is easier to eliminate.
        """
        loads = self.loads(bins)
        return len(loads), -int(loads @ loads)

    def first_packings(self, count: int) -> list[np.ndarray]:
        """Return the best-fit decreasing packing and variants with increasingly noisy ordering."""
        unassigned = np.full(len(self.lengths), _UNPLACED, np.int32)
        return [
            self.repair(unassigned, disorder=0.02 * variant) for variant in range(count)
        ]

    def evolve(
        self, packings: list[np.ndarray], size: int, num_children: int
    ) -> list[np.ndarray]:
        """Evolve `packings` and return the best `size` with distinct costs, best first."""
        population = {
            self.cost(bins): bins for bins in sorted(packings, key=np.ndarray.tobytes)
        }
        lower_bound = max(
            math.ceil(self.lengths.sum() / self.capacity),
            (self.lengths > self.capacity / 2).sum(),
        )
        for _ in range(num_children):
            best_costs = sorted(population)[:size]
            if best_costs[0][0] <= lower_bound:
                break
            population = {cost: population[cost] for cost in best_costs}
            parent_ranks = self.random.integers(len(best_costs), size=(2, 2)).min(
                axis=1
            )
            receiver, donor = (population[best_costs[rank]] for rank in parent_ranks)
            child = self.repair(self.mutate(self.cross(receiver, donor)), swaps=_SWAPS)
            population[self.cost(child)] = child
        return [population[cost] for cost in sorted(population)[:size]]

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject bins from the donor's fuller half and clear overlapping bins."""
        loads = self.loads(donor)
        candidate_bins = np.flatnonzero(loads >= np.median(loads))
        is_injected = np.isin(donor, self.random.choice(candidate_bins, _INJECTED_BINS))
        child = np.where(np.isin(receiver, receiver[is_injected]), _UNPLACED, receiver)
        child[is_injected] = receiver.max() + 1 + donor[is_injected]
        return child

    def mutate(self, bins: np.ndarray) -> np.ndarray:
        """Unassign the items of a few random bins, weighting the sample by unused capacity."""
        loads = self.loads(bins)
        slack = np.where(loads > 0, self.capacity - loads, 0)
        sampled = np.argsort(-slack / self.random.exponential(size=len(slack)))[
            :_DISSOLVED_BINS
        ]
        return np.where(np.isin(bins, sampled), _UNPLACED, bins)

    def repair(
        self, bins: np.ndarray, swaps: int = 0, disorder: float = 0.0
    ) -> np.ndarray:
        """Assign unplaced items to bins using best-fit decreasing.

        First makes `swaps` attempts to fill a bin better by swapping an unplaced item for a shorter
        placed one.
        """
        bins, loads = bins.copy(), self.loads(bins)
        unplaced = np.flatnonzero(bins == _UNPLACED)
        # The trailing sentinel gives unplaced items (bin -1) zero slack.
        slack = np.append(self.capacity - loads, 0)
        for i in (
            self.random.integers(len(unplaced), size=swaps) if len(unplaced) else ()
        ):
            gains = self.lengths[unplaced[i]] - self.lengths
            gains[gains > slack.take(bins)] = 0
            if gains[evicted := gains.argmax()] > 0:
                slack[bins[evicted]] -= gains[evicted]
                bins[unplaced[i]], bins[evicted] = bins[evicted], _UNPLACED
                unplaced[i] = evicted

        open_ids = np.flatnonzero((slack > 0) & (slack < self.capacity))
        open_bins = sorted(zip(slack[open_ids].tolist(), open_ids.tolist()))
        next_bin = len(loads)
        priority = self.lengths[unplaced] * self.random.lognormal(
            0, disorder, len(unplaced)
        )
        unplaced = unplaced[np.argsort(-priority, kind="stable")]
        for item, length in zip(unplaced.tolist(), self.lengths[unplaced].tolist()):
            if (position := bisect_left(open_bins, (length, 0))) < len(open_bins):
                free_space, bin_id = open_bins.pop(position)
            else:
                free_space = self.capacity
                bin_id = next_bin
                next_bin = next_bin + 1
            bins[item] = bin_id
            if free_space > length:
                insort(open_bins, (free_space - length, bin_id))
        return (np.cumsum(np.bincount(bins) > 0, dtype=np.int32) - 1)[bins]
