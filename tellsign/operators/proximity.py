"""Single-linkage clustering of geographic points without an all-pairs comparison.

Space is divided into a grid of cubes small enough that all points in a cube are within the distance
threshold of each other, so only links between neighbouring cubes need checking. A representative
point from each cube can confirm a link, and their bounding boxes can rule one out. If neither test
is conclusive, both cubes are subdivided and their subcubes are compared in the same way. Each cube
has a fixed number of neighbours and subcubes, so the cost does not depend on point density.
"""

import math
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellsign.functions.geo import EARTH_RADIUS_KM, cartesian_km, haversine_km
from tellsign.operators.graphs import connected_components
from tellsign.operators.joins import lookup_join, with_size_stats
from tellsign.operators.tables import union_all
from tellsign.sources.scratch import materialize, release

_AXES = ("x", "y", "z")
# The neighbour search joins on blocks of this many cubes along each axis.
_CUBES_PER_BLOCK = 8
# A cube is subdivided into this many subcubes along each axis.
_SUBDIVISIONS = 4
# Lengths under a micrometre are treated as floating-point error.
_TOLERANCE_KM = 1e-9


def compute_cluster_sizes(
    df: DataFrame, key: str, id_col: str, max_distance_km: float
) -> DataFrame:
    """Cluster each key's rows and return the key, lowest ID (``first_id``) and ``count`` per cluster.

    Two rows are in the same cluster if a path with hops of at most ``max_distance_km`` connects
    them. Each row must have a key, a unique ID, and a valid ``latitude`` and ``longitude``.
    """
    grid = _SpatialGrid(max_distance_km)
    agg_exprs = [F.min("first_id").alias("first_id"), F.sum("count").alias("count")]
    points = materialize(
        df.groupBy(F.col(key).alias("owner"), "latitude", "longitude")
        .agg(F.min(id_col).alias("first_id"), F.count("*").alias("count"))
        .withColumns(cartesian_km("latitude", "longitude"))
    )
    cubes = materialize(
        points.groupBy(grid.cube(0).alias("cube")).agg(
            *agg_exprs, _bounding_box().alias("box")
        )
    )
    clusters = connected_components(_build_cube_edges(points, cubes, grid)).toDF(
        "first_id", "cluster"
    )
    return (
        cubes.join(clusters, "first_id", "left")
        .groupBy(
            F.col("cube.owner").alias(key),
            F.coalesce("cluster", "first_id").alias("cluster"),
        )
        .agg(*agg_exprs)
        .drop("cluster")
    )


class _SpatialGrid:
    def __init__(self, max_distance_km: float):
        self.reach_km = max_distance_km
        chord = 2 * EARTH_RADIUS_KM * math.sin(max_distance_km / (2 * EARTH_RADIUS_KM))
        self.longest_chord = chord + _TOLERANCE_KM
        self.side = (chord - _TOLERANCE_KM) / math.sqrt(3)

    def cube(self, depth: int) -> Column:
        """Return the key of the cube that contains a point after ``depth`` subdivisions."""
        indices = [
            F.floor(F.col(axis) / self.side * _SUBDIVISIONS**depth).alias(axis)
            for axis in _AXES
        ]
        return F.struct("owner", *indices)

    def block(self, coordinate: Column) -> Column:
        return F.floor(coordinate / self.side / _CUBES_PER_BLOCK)

    def compare(self, pairs: DataFrame) -> DataFrame:
        """Compare ``box`` to ``other_box``, keeping pairs that are ``linked`` or still unresolved."""

        def norm(components: list[Column]) -> Column:
            return reduce(F.hypot, components)

        def diagonal(bounds: Column) -> Column:
            return norm(
                [bounds[f"max_{axis}"] - bounds[f"min_{axis}"] for axis in _AXES]
            )

        box, other_box = F.col("box"), F.col("other_box")
        gaps = [
            F.greatest(
                box[f"min_{axis}"] - other_box[f"max_{axis}"],
                other_box[f"min_{axis}"] - box[f"max_{axis}"],
                F.lit(0.0),
            )
            for axis in _AXES
        ]
        distance_km = haversine_km(
            box["latitude"],
            box["longitude"],
            other_box["latitude"],
            other_box["longitude"],
        )
        return (
            pairs.filter(norm(gaps) <= self.longest_chord)
            .withColumn("linked", distance_km <= self.reach_km)
            .filter(
                F.col("linked") | (diagonal(box) + diagonal(other_box) > _TOLERANCE_KM)
            )
            .select("source", "target", "cube", "other_cube", "linked")
        )


def _bounding_box() -> Column:
    """Aggregate a cube's points into a bounding box and a representative point."""
    return F.struct(
        *[F.min(axis).alias(f"min_{axis}") for axis in _AXES],
        *[F.max(axis).alias(f"max_{axis}") for axis in _AXES],
        *[F.min_by(name, "first_id").alias(name) for name in ("latitude", "longitude")],
    )


def _build_cube_edges(
    points: DataFrame, cubes: DataFrame, grid: _SpatialGrid
) -> DataFrame:
    """Return edges between the ``first_id`` of cubes with points within the distance threshold."""
    candidates = materialize(grid.compare(_find_neighbour_pairs(cubes, grid)))
    edges_by_depth = []
    for depth in count():
        edges_by_depth.append(
            materialize(
                candidates.filter("linked").select("source", "target").distinct()
            )
        )
        unresolved_pairs = lookup_join(
            candidates.filter("not linked"),
            edges_by_depth[-1],
            ["source", "target"],
            "left_anti",
        )
        if unresolved_pairs.isEmpty():
            release(candidates)
            return union_all(edges_by_depth)
        refined = materialize(
            grid.compare(_subdivide_pairs(unresolved_pairs, points, grid, depth))
        )
        release(candidates)
        candidates = refined


def _find_neighbour_pairs(cubes: DataFrame, grid: _SpatialGrid) -> DataFrame:
    """Replicate each cube to every block within range and join it to the cubes in those blocks."""
    box = F.col("box")
    source_cubes = cubes.select(
        "cube.owner", F.col("first_id").alias("source"), "cube", "box"
    )
    for axis in _AXES:
        min_block = grid.block(box[f"min_{axis}"] - grid.longest_chord)
        max_block = grid.block(box[f"max_{axis}"] + grid.longest_chord)
        source_cubes = source_cubes.withColumn(
            axis, F.explode(F.sequence(min_block, max_block))
        )
    target_cubes = cubes.select(
        "cube.owner",
        *[grid.block(box[f"min_{axis}"]).alias(axis) for axis in _AXES],
        F.col("first_id").alias("target"),
        F.col("cube").alias("other_cube"),
        box.alias("other_box"),
    )
    return source_cubes.join(target_cubes, ["owner", *_AXES]).filter(
        F.col("source") < F.col("target")
    )


def _subdivide_pairs(
    pairs: DataFrame, points: DataFrame, grid: _SpatialGrid, depth: int
) -> DataFrame:
    """Replace each pair of cubes with all pairs of their non-empty subcubes."""
    parent_cubes = pairs.select(
        F.explode(F.array("cube", "other_cube")).alias("whole")
    ).distinct()
    contained_points = lookup_join(
        points.withColumn("whole", grid.cube(depth)),
        with_size_stats(parent_cubes),
        ["whole"],
        "left_semi",
    )
    subcubes = materialize(
        contained_points.groupBy("whole", grid.cube(depth + 1).alias("cube")).agg(
            _bounding_box().alias("box")
        )
    )
    for cube_col, box_col in (("cube", "box"), ("other_cube", "other_box")):
        parent_pairs = pairs.withColumnRenamed(cube_col, "whole")
        pairs = lookup_join(
            parent_pairs, subcubes.toDF("whole", cube_col, box_col), ["whole"], "inner"
        ).drop("whole")
    return pairs
