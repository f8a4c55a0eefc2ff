"""An adaptive grid index for distance joins, with smaller cubic cells in denser areas.

With a fixed grid, a dense city would put a large share of all points in one cell and cause a
quadratic join. Here, cells with too many positions are split, and a search descends the tree with
one equi-join per level. It prunes out-of-range cells and may resolve others from their aggregates,
so pairwise comparisons happen only within small leaves.

Positions are points on the unit sphere, and distances are chord lengths.
"""

import math
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    least,
    lit,
    sequence,
    sqrt,
    struct,
)

from forecourt.functions import sphere
from forecourt.operators.keyed import null_safe_join, repartition_full_width
from forecourt.sources.storage import materialize

AXES = ("x", "y", "z")
# Tolerance well above the floating-point error of distances between unit vectors.
MARGIN = 1e-12

# Number of subdivisions per axis when a cell is split.
_SPLIT_FACTOR = 4
# Coordinate strings have a resolution of about 3 cm, so cells are not split below this size.
_MIN_CELL_KM = 5e-5


def with_unit_vector(rows: DataFrame) -> DataFrame:
    """Add unit vector columns x, y and z computed from `latitude` and `longitude`."""
    return rows.withColumns(
        dict(zip(AXES, sphere.unit_vector("latitude", "longitude")))
    )


def cell_at(level: Column | int, reach_km: float) -> Column:
    """Return the cell containing x, y and z at `level`. Level 0 cells are twice `reach_km` wide."""
    scale = F.pow(lit(_SPLIT_FACTOR), lit(level))
    indices = (
        floor(_to_grid_units(axis, reach_km) * scale).alias(axis) for axis in AXES
    )
    return struct(lit(level).alias("level"), *indices)


def distance_to_query() -> Column:
    """Return the distance between a row's `query` and the point joined to it."""
    return _vector_norm(f"query.{axis} - {axis}" for axis in AXES)


class CellTree:
    """A spatial index on `latitude` and `longitude` for searches within `reach_km`.

    A leaf has at most `leaf_size` distinct positions. `points` holds the rows with their x, y, z
    and leaf `cell`. `summaries` are named aggregates computed over each cell's points.
    """

    def __init__(
        self, rows: DataFrame, reach_km: float, leaf_size: int, **summaries: Column
    ) -> None:
        self._reach_km = reach_km
        self._summaries = summaries
        points = with_unit_vector(rows)
        self._crowded = materialize(self._crowded_cells(points, leaf_size))
        self._depth = self._crowded.agg(F.max("cell.level") + 1).first()[0] or 0
        self.points = materialize(self._in_leaves(points, self._crowded))
        # A search reads the cells once per level, so materialize them for multi-level trees.
        self._cells = (
            materialize(self._describe_cells())
            if self._depth
            else self._describe_cells()
        )

    def memberships(self) -> DataFrame:
        """Return one row per point and enclosing `cell`, from level 0 down to the `leaf`."""
        exploded = self._nested(
            self.points.withColumnRenamed("cell", "own"), col("own.level")
        )
        return exploded.withColumn("leaf", F.expr("cell.level = own.level")).drop("own")

    def locate(self, rows: DataFrame) -> DataFrame:
        """Add x, y, z, the enclosing leaf `cell` and the distance to its boundary (`clearance`)."""
        located = self._in_leaves(with_unit_vector(rows), self._crowded)
        scale = F.pow(lit(_SPLIT_FACTOR), "cell.level")
        offsets = (
            _to_grid_units(a, self._reach_km) * scale - col(f"cell.{a}") for a in AXES
        )
        boundary_distance = least(*(least(offset, 1 - offset) for offset in offsets))
        return located.withColumn(
            "clearance",
            boundary_distance / scale * 2 * sphere.chord_length(self._reach_km),
        )

    def search(
        self,
        queries: DataFrame,
        visitor: Callable[[DataFrame], DataFrame],
        reach: str | None = None,
    ) -> DataFrame:
        """Traverse the tree and return query-cell pairs that reached a leaf or were resolved early.

        `visitor` receives the candidate pairs of one level and returns those to keep, with
        `settled` true where no further descent is needed. Each candidate has these columns:

        * `query`, a struct of the query row
        * `cell`, `leaf` and the cell's summaries
        * `near` and `far`, lower and upper bounds on the query's distance to the cell's points
        * `lane`, a per-query partition key; using it as a window's first key may avoid a shuffle

        `reach` names a distance column in `queries`; level 0 cells beyond it are skipped.
        """
        frontier = self._top_cells_around(queries, reach)
        results = []
        for level in range(self._depth):
            candidates = materialize(visitor(self._visit(frontier, level)))
            results.append(candidates.filter("leaf OR settled"))
            unresolved = candidates.filter("NOT (leaf OR settled)")
            frontier = repartition_full_width(
                unresolved.selectExpr("query", "lane", "cell AS within"), "lane"
            )
        deepest = visitor(self._visit(frontier, self._depth))
        return reduce(DataFrame.unionByName, results, deepest)

    def _nested(self, points: DataFrame, max_level: Column | int) -> DataFrame:
        """Explode each point into one row per level up to `max_level`, with that level's `cell`."""
        levels = points.withColumn("_level", explode(sequence(lit(0), lit(max_level))))
        return levels.withColumn("cell", cell_at(col("_level"), self._reach_km)).drop(
            "_level"
        )

    def _crowded_cells(self, points: DataFrame, leaf_size: int) -> DataFrame:
        """Return the cells to split: those with more than `leaf_size` distinct positions."""
        size_ratio = (
            2 * sphere.chord_length(self._reach_km) / sphere.chord_length(_MIN_CELL_KM)
        )
        max_level = math.floor(math.log(max(size_ratio, 1), _SPLIT_FACTOR))
        positions = repartition_full_width(points.select(*AXES).distinct())
        counts = self._nested(positions, max_level).groupBy("cell").count()
        return counts.filter(col("count") > leaf_size).select("cell")

    def _in_leaves(self, points: DataFrame, split_cells: DataFrame) -> DataFrame:
        """Assign each point to its leaf `cell`, the largest enclosing cell that is not split."""
        return (
            self._nested(points, self._depth)
            .join(split_cells, "cell", "anti")
            .join(
                split_cells.toDF("crowded_parent"),
                _parent_cell() == col("crowded_parent"),
                "left",
            )
            .filter("cell.level = 0 OR crowded_parent IS NOT NULL")
            .drop("crowded_parent")
        )

    def _describe_cells(self) -> DataFrame:
        """Compute the bounding box and summaries of each non-empty cell."""
        return (
            self.memberships()
            .groupBy("cell", "leaf")
            .agg(
                *(F.min(axis).alias(f"min_{axis}") for axis in AXES),
                *(F.max(axis).alias(f"max_{axis}") for axis in AXES),
                *(summary.alias(name) for name, summary in self._summaries.items()),
            )
        )

    def _top_cells_around(self, queries: DataFrame, reach: str | None) -> DataFrame:
        """Pair each query with the level 0 cells in range: at most eight, two per axis."""
        packed = with_unit_vector(queries).selectExpr(
            "struct(*) AS query", "xxhash64(*) AS lane"
        )
        frontier = repartition_full_width(packed, "lane")
        for axis in AXES:
            lower = floor(_to_grid_units(f"query.{axis}", self._reach_km) - 0.5)
            frontier = frontier.withColumn(axis, explode(array(lower, lower + 1)))
            if reach:
                bounds = (f"query.{axis} {sign} query.{reach}" for sign in "-+")
                first, last = (
                    floor(_to_grid_units(bound, self._reach_km)) for bound in bounds
                )
                frontier = frontier.filter(col(axis).between(first, last))
        return frontier.selectExpr(
            "query", "lane", "struct(0 AS level, x, y, z) AS within"
        )

    def _visit(self, frontier: DataFrame, level: int) -> DataFrame:
        """Join each query to the in-range cells at `level` that lie inside its `within` cell."""
        cells = self._cells.filter(col("cell.level") == level)
        cells = cells.withColumn("within", _parent_cell() if level else col("cell"))
        bounds = {
            "near": _vector_norm(
                f"greatest(min_{a} - query.{a}, query.{a} - max_{a}, 0)" for a in AXES
            ),
            "far": _vector_norm(
                f"greatest(query.{a} - min_{a}, max_{a} - query.{a})" for a in AXES
            ),
        }
        return (
            null_safe_join(frontier, cells, ["within"])
            .withColumns(bounds)
            .filter(col("near") <= sphere.chord_length(self._reach_km) + MARGIN)
            .select("query", "lane", "cell", "leaf", *self._summaries, *bounds)
        )


def _parent_cell() -> Column:
    """Return the parent of a row's `cell`."""
    parent_indices = ", ".join(
        f"cell.{axis} DIV {_SPLIT_FACTOR} AS {axis}" for axis in AXES
    )
    return F.expr(f"struct(cell.level - 1 AS level, {parent_indices})")


def _to_grid_units(coordinate: str, reach_km: float) -> Column:
    """Convert a coordinate to level 0 cell widths, shifted to be non-negative."""
    return (F.expr(coordinate) + 1) / (2 * (sphere.chord_length(reach_km) + MARGIN))


def _vector_norm(components: Iterable[str]) -> Column:
    """Return the Euclidean norm of a vector whose components are SQL expressions."""
    return sqrt(F.expr(" + ".join(f"({expr}) * ({expr})" for expr in components)))
