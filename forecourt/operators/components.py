"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

import math
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from forecourt.operators.keyed import first_per_key, null_safe_join
from forecourt.sources.storage import materialize, release_materialized

# Default number of rows per Arrow batch; the session config may override it.
_BATCH_ROWS = 10_000


def build_star_edges(
    members: DataFrame, node_col: str, keys: Sequence[str]
) -> DataFrame:
    """Build edges (a, b) connecting each node to the minimum node with the same `keys`."""
    hubs = members.groupBy(*keys).agg(
        F.min(node_col).alias("b"), F.max(node_col).alias("_last")
    )
    return null_safe_join(members, hubs.where("b <> _last"), keys).select(
        col(node_col).alias("a"), "b"
    )


def with_component(
    rows: DataFrame, node_col: str, edges: DataFrame, batches_at_once: int = 100
) -> DataFrame:
    """Add `component`, the ID of each node's connected component in the graph of `edges` (a, b).

    Each iteration merges every node into the lowest-hash node it is known to be connected to. This
    shrinks any graph, including a long chain, by a constant factor, so the iteration count is
    logarithmic. A task buffers at most `batches_at_once` Arrow batches of edges from any part of
    the graph, so neither large components nor high-degree nodes cause skew.
    """
    edges = materialize(_normalise_edges(edges))
    mappings: list[DataFrame] = []
    while edge_count := edges.count():
        coalesced = edges.coalesce(
            math.ceil(edge_count / (batches_at_once * _BATCH_ROWS))
        )
        mappings.append(
            materialize(_choose_leaders(coalesced, len(mappings), batches_at_once))
        )
        contracted = materialize(
            _normalise_edges(
                _replace_with_leaders(
                    _replace_with_leaders(edges, "a", mappings[-1]), "b", mappings[-1]
                )
            )
        )
        release_materialized(edges)
        edges = contracted
    release_materialized(edges)

    labelled = rows.withColumn("component", col(node_col))
    if not mappings:
        return labelled
    # Compose the mappings in reverse, starting from the smallest, so each is joined only once.
    leaders = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        leaders = _replace_with_leaders(mapping, "leader", leaders)
    if len(mappings) > 1:
        leaders = materialize(leaders)
        release_materialized(*mappings)
    return _replace_with_leaders(labelled, "component", leaders)


def _normalise_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int, batches_at_once: int) -> DataFrame:
    """Return (member, leader) for every node, choosing the candidate with the lowest hash.

    Edges are processed in chunks. Each chunk yields one candidate per node: the lowest-hash node
    reachable using only that chunk's edges.
    """

    def find_roots(pairs: np.ndarray, node_count: int) -> np.ndarray:
        """Return the minimum node in each node's component, using union-find on 0-based indices."""
        roots = np.arange(node_count)
        while len(pairs := pairs[pairs[:, 0] != pairs[:, 1]]):
            np.minimum.at(roots, pairs.max(axis=1), pairs.min(axis=1))
            while not np.array_equal(roots, roots[roots]):
                roots = roots[roots]
            pairs = roots[pairs]
        return roots

    def find_local_leaders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        while buffered := list(islice(batches, batches_at_once)):
            chunk = pd.concat(buffered)
            endpoints, nodes = pd.factorize(chunk[["a", "b"]].to_numpy().ravel())
            hashes = np.empty(len(nodes), np.int64)
            hashes[endpoints] = chunk[["draw_a", "draw_b"]].to_numpy().ravel()
            # Rank the nodes by hash, so the lowest index has the lowest hash.
            hash_order = np.argsort(hashes)
            nodes = nodes[hash_order]
            hashes = hashes[hash_order]
            ranks = np.argsort(hash_order)
            roots = find_roots(ranks[endpoints].reshape(-1, 2), len(nodes))
            yield pd.DataFrame(
                {"member": nodes, "leader": nodes[roots], "draw": hashes[roots]}
            )

    node_type = dict(edges.dtypes)["a"]
    hashed = edges.withColumns(
        {f"draw_{endpoint}": xxhash64(lit(seed), endpoint) for endpoint in "ab"}
    )
    candidates = hashed.mapInPandas(
        find_local_leaders, f"member {node_type}, leader {node_type}, draw bigint"
    )
    return first_per_key(candidates, ["member"], "draw").drop("draw")


def _replace_with_leaders(
    rows: DataFrame, column: str, leaders: DataFrame
) -> DataFrame:
    """Replace each node in `column` with its leader, if it has one."""
    lookup = leaders.selectExpr(f"member AS `{column}`", "leader AS _leader")
    joined = null_safe_join(rows, lookup, [column], "left")
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")
