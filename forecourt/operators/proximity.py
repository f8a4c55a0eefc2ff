"""Exact geospatial searches: nearest neighbours, radius aggregation and clustering.

All inputs must have a valid `latitude` and `longitude`. Rows at the same position are merged and
then indexed in a `CellTree`, which avoids all-pairs comparisons in dense areas.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, least, lit, struct, when

from forecourt.functions import sphere
from forecourt.operators.cell_tree import (
    AXES,
    MARGIN,
    CellTree,
    cell_at,
    distance_to_query,
    with_unit_vector,
)
from forecourt.operators.components import with_component
from forecourt.operators.keyed import (
    first_per_key,
    null_safe_join,
    repartition_full_width,
)
from forecourt.sources.storage import materialize

POSITION = ("latitude", "longitude")
_QUERY_COLUMNS = ("id", "team", *POSITION)


def find_nearest_neighbours(
    queries: DataFrame,
    targets: DataFrame,
    reach_km: float = math.inf,
    leaf_size: int = 256,
) -> DataFrame:
    """Return each query's nearest target with a different `team`: (id, target_id, distance_km).

    Both inputs need an `id` and a non-null `team`. Ties are broken by the lowest `target_id`.
    Queries with no eligible target within `reach_km` are omitted.

    Each query searches its own leaf first, and the best match there bounds the tree search. This
    keeps the number of visited cells from growing with target density.
    """
    tree = CellTree(
        _prune_colocated_targets(targets),
        reach_km,
        leaf_size,
        sole_team=_single_value_or_null("team"),
    )
    bounded_queries = materialize(_compute_search_bounds(queries, tree, reach_km))
    is_within_leaf = col("bound") + MARGIN < col("clearance")

    def prune_cells(candidates: DataFrame) -> DataFrame:
        # Each remaining cell has an eligible point within `far`, which bounds the nearest distance.
        upper_bound = F.min("far").over(Window.partitionBy("lane", "query.id"))
        return (
            candidates.filter("near <= query.bound AND NOT sole_team <=> query.team")
            .withColumn("bound", least(upper_bound + MARGIN, "query.bound"))
            .filter("near <= bound")
            .withColumn("settled", lit(False))
        )

    cross_cell_queries = bounded_queries.filter(~is_within_leaf).drop(
        "cell", "clearance"
    )
    cross_cell_candidates = tree.search(cross_cell_queries, prune_cells, reach="bound")
    candidates = (
        bounded_queries.filter(is_within_leaf)
        .drop("clearance")
        .unionByName(
            cross_cell_candidates.select(
                *(f"query.{name}" for name in _QUERY_COLUMNS), "cell", "bound"
            )
        )
    )
    distance = sphere.distance_km("query.latitude", "query.longitude", *POSITION)
    return (
        _join_leaf_points(candidates, tree, "inner")
        .filter(
            (distance_to_query() <= col("bound")) & (col("team") != col("query.team"))
        )
        .groupBy("query.id")
        .agg(F.min(struct(distance.alias("distance_km"), "target_id")).alias("best"))
        .select("id", "best.target_id", "best.distance_km")
        .filter(col("distance_km") <= reach_km)
    )


def sum_within_radius(
    queries: DataFrame, targets: DataFrame, radius_km: float, leaf_size: int = 512
) -> DataFrame:
    """Return partial sums of the targets within `radius_km` of each `query`.

    `targets` has one row per position and `team`; its other columns are measures. A cell fully
    inside the radius whose bounding box excludes the query is returned as per-team totals with a
    null position. Other targets in range are returned individually. Aggregate the result before
    any shuffle.
    """
    measure_cols = [name for name in targets.columns if name not in (*POSITION, "team")]
    radius = sphere.chord_length(radius_km)
    tree = CellTree(targets, radius_km, leaf_size)
    is_contained = (col("near") > 0) & (col("far") <= radius)
    candidates = tree.search(queries, lambda df: df.withColumn("settled", is_contained))
    totals = (
        tree.memberships()
        .groupBy("cell", "team")
        .agg(*(F.sum(name).alias(name) for name in measure_cols))
    )
    points_and_totals = tree.points.withColumn("settled", lit(False)).unionByName(
        totals.withColumn("settled", lit(True)), allowMissingColumns=True
    )
    matches = null_safe_join(candidates, points_and_totals, ["cell", "settled"]).filter(
        col("settled") | (distance_to_query() <= radius)
    )
    return matches.select("query", *targets.columns)


def with_cluster(rows: DataFrame, link_km: float, leaf_size: int = 128) -> DataFrame:
    """Add `component`, a single-linkage cluster ID that links rows at most `link_km` apart.

    A level 1 cell (`patch`) is small enough that all its points are linked. The graph therefore
    has one node per patch, and the search between two patches stops once a link is found.
    """
    link_chord = sphere.chord_length(link_km)
    if link_km < 1e-6:
        raise ValueError("link_km must be at least a millimetre.")
    rows_with_patch = with_unit_vector(rows).withColumn(
        "patch", cell_at(1, link_km).cast("string")
    )
    positions = rows_with_patch.select(*POSITION, "patch").distinct()
    tree = CellTree(
        positions, link_km, leaf_size, sole_patch=_single_value_or_null("patch")
    )

    def resolve_linked_patches(candidates: DataFrame) -> DataFrame:
        pair_keys = ["own_patch", "sole_patch"]
        cross_patch = (
            candidates.withColumn("own_patch", col("query.patch"))
            .filter("NOT own_patch <=> sole_patch")
            .withColumn("settled", isnotnull("sole_patch") & (col("far") <= link_chord))
        )
        linked = first_per_key(cross_patch.filter("settled"), pair_keys)
        unresolved = null_safe_join(
            cross_patch.filter("NOT settled"),
            linked.select(pair_keys),
            pair_keys,
            "anti",
        )
        return linked.unionByName(unresolved)

    candidates = tree.search(tree.points.drop("cell"), resolve_linked_patches)
    # Only unresolved candidates are joined to the points in their cell.
    points = tree.points.withColumn("settled", lit(False))
    edges = (
        null_safe_join(candidates, points, ["cell", "settled"], "left")
        .filter(col("settled") | (distance_to_query() <= link_chord))
        .selectExpr("own_patch AS a", "coalesce(patch, sole_patch) AS b")
    )
    return with_component(rows_with_patch, "patch", edges).select(
        *rows.columns, "component"
    )


def _join_leaf_points(candidates: DataFrame, tree: CellTree, how: str) -> DataFrame:
    """Pack each query and its x, y and z into `query`, and join the points in its leaf `cell`."""
    other_cols = (name for name in candidates.columns if name not in _QUERY_COLUMNS)
    packed = with_unit_vector(candidates).select(
        struct(*_QUERY_COLUMNS, *AXES).alias("query"), *other_cols
    )
    return null_safe_join(packed, tree.points, ["cell"], how)


def _compute_search_bounds(
    queries: DataFrame, tree: CellTree, reach_km: float
) -> DataFrame:
    """Return each query's `cell`, `clearance` and an upper `bound` on its search distance."""
    located = tree.locate(
        repartition_full_width(queries.select(*_QUERY_COLUMNS), "id")
    ).select(*_QUERY_COLUMNS, "cell", "clearance")
    min_distance = F.min(when(col("team") != col("query.team"), distance_to_query()))
    return (
        _join_leaf_points(located, tree, "left")
        .groupBy(
            *(col(f"query.{name}").alias(name) for name in _QUERY_COLUMNS),
            "cell",
            "clearance",
        )
        .agg(
            (least(min_distance, lit(sphere.chord_length(reach_km))) + MARGIN).alias(
                "bound"
            )
        )
    )


def _prune_colocated_targets(targets: DataFrame) -> DataFrame:
    """Keep the two lowest IDs from distinct teams at each position.

    The second is needed only when the first belongs to the query's team.
    """
    min_ids = targets.groupBy(*POSITION, "team").agg(F.min("id").alias("target_id"))
    row_number = F.row_number().over(Window.partitionBy(*POSITION).orderBy("target_id"))
    return min_ids.withColumn("_place", row_number).filter("_place <= 2").drop("_place")


def _single_value_or_null(column: str) -> Column:
    """Return the group's only distinct value, or null if its values differ."""
    return when(F.min(column) == F.max(column), F.min(column))
