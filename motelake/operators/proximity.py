"""Exact distance-based clustering of positions without an all-pairs comparison.

Points are assigned to a cubic grid whose cells are small enough that all points in a cell are within the
distance threshold of each other. Two neighbouring cells are connected if any pair of their points is within
the threshold. Bounding boxes prune pairs that are too far apart, and sampled points confirm connections.
Pairs of dense cells that neither check resolves are subdivided and retested until the samples cover every point.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motelake.functions.geo import to_cartesian, chord_length_m
from motelake.operators.components import with_connected_components
from motelake.operators.joins import sized_lookup
from motelake.operators.layout import with_pushdown_barrier
from motelake.session import checkpoint

_AXES = ("x", "y", "z")
# Block width in cells. The neighbour search joins on blocks, which bounds the candidate pairs per cell.
_BLOCK_CELLS = 4
# Double precision cannot distinguish positions on Earth that are closer than this.
_RESOLUTION_M = 1e-9


def cluster_by_proximity(
    positions: DataFrame,
    latitude: str,
    longitude: str,
    max_distance_m: float,
    sample_size: int = 32,
) -> DataFrame:
    """Add a ``component`` label shared by positions connected through hops of at most ``max_distance_m``.

    ``sample_size`` trades work per pair of boxes against the number of iterations; it does not affect the result.
    """
    max_chord = chord_length_m(max_distance_m)
    cell_size = max_chord / math.sqrt(len(_AXES)) * (1 - 1e-9)
    points = positions.withColumns(to_cartesian(latitude, longitude)).withColumn(
        "cell", _grid_cell(cell_size).cast("string")
    )
    edges = _find_cell_edges(
        points.select("cell", *_AXES), cell_size, max_chord, sample_size
    )
    return with_connected_components(points, "cell", edges).drop("cell", *_AXES)


def _find_cell_edges(
    points: DataFrame, box_size: float, max_chord: float, sample_size: int
) -> DataFrame:
    pairs = _find_neighbouring_cells(
        checkpoint(_compute_bounding_boxes(points, box_size, sample_size)),
        box_size,
        max_chord,
    )
    edges = None
    while True:
        classified = checkpoint(_classify_pairs(pairs, max_chord))
        new_edges = classified.filter("linked").select("a", "b")
        edges = new_edges if edges is None else edges.unionByName(new_edges)
        unresolved = classified.filter(~F.col("linked"))
        if box_size < _RESOLUTION_M or unresolved.isEmpty():
            return edges
        unresolved = unresolved.join(new_edges, ["a", "b"], "left_anti")
        boxes_to_split = unresolved.select(
            F.explode(F.array("box_a", "box_b")).alias("open_box")
        ).distinct()
        points = checkpoint(
            points.join(
                sized_lookup(boxes_to_split),
                _grid_cell(box_size) == F.col("open_box"),
                "left_semi",
            )
        )
        box_size /= 2
        pairs = _expand_child_pairs(
            unresolved,
            checkpoint(_compute_bounding_boxes(points, box_size, sample_size)),
        )


def _grid_cell(cell_size: float) -> Column:
    return _per_axis_struct(f"floor({{axis}} / {cell_size!r}D)")


def _per_axis_struct(template: str) -> Column:
    """Build a struct of ``x``, ``y`` and ``z`` by substituting each axis into the SQL ``template``."""
    return F.expr(
        f"struct({', '.join(f'{template} AS {axis}'.format(axis=axis) for axis in _AXES)})"
    )


def _compute_bounding_boxes(
    points: DataFrame, box_size: float, sample_size: int
) -> DataFrame:
    """Return the bounds, point count and sampled points (``witnesses``) of each non-empty box."""
    keys = ["cell", "box"]
    points_with_box = points.withColumn("box", _grid_cell(box_size))
    bounds = points_with_box.groupBy(*keys).agg(
        F.count("*").alias("points"),
        _per_axis_struct("min({axis})").alias("low"),
        _per_axis_struct("max({axis})").alias("high"),
    )
    samples = (
        points_with_box.withColumn(
            "draw",
            F.row_number().over(Window.partitionBy(*keys).orderBy(F.xxhash64(*_AXES))),
        )
        .filter(F.col("draw") <= sample_size)
        .groupBy(*keys)
        .agg(F.collect_list(F.struct(*_AXES)).alias("witnesses"))
    )
    return bounds.join(samples, keys)


def _find_neighbouring_cells(
    cells: DataFrame, cell_size: float, max_chord: float
) -> DataFrame:
    """Return cell pairs (``one``, ``other``) that may be within ``max_chord``, joined on the block of ``other``."""
    block_columns = [f"block_{axis}" for axis in _AXES]
    block_width = f"{cell_size * _BLOCK_CELLS!r}D"
    left = cells.select(F.struct("*").alias("one"))
    right = cells.select(F.struct("*").alias("other"))
    for block_column, axis in zip(block_columns, _AXES):
        lower_bound = f"one.low.{axis} - {max_chord!r}D"
        upper_bound = f"one.high.{axis} + {max_chord!r}D"
        block_range = f"sequence(floor(({lower_bound}) / {block_width}), floor(({upper_bound}) / {block_width}))"
        left = left.withColumn(block_column, F.explode(F.expr(block_range)))
        right = right.withColumn(
            block_column, F.expr(f"floor(other.low.{axis} / {block_width})")
        )
    return left.join(right, block_columns).filter(
        F.col("one.cell") < F.col("other.cell")
    )


def _expand_child_pairs(unresolved: DataFrame, children: DataFrame) -> DataFrame:
    """Expand each unresolved pair into pairs (``one``, ``other``) of its child boxes, at most eight per side."""
    parent = F.struct(
        *(F.shiftright(F.col(f"box.{axis}"), 1).alias(axis) for axis in _AXES)
    )
    left = children.select(parent.alias("box_a"), F.struct("*").alias("one"))
    right = children.select(parent.alias("box_b"), F.struct("*").alias("other"))
    return unresolved.join(left, "box_a").join(right, "box_b")


def _classify_pairs(pairs: DataFrame, max_chord: float) -> DataFrame:
    """Return pairs that are confirmed ``linked`` or still unresolved, dropping those known to be too far apart."""

    def within_distance_sql(offset: str) -> str:
        squares = (f"{offset} * {offset}".format(axis=axis) for axis in _AXES)
        return f"{' + '.join(squares)} <= {max_chord * max_chord!r}D"

    box_gap = "greatest(one.low.{axis} - other.high.{axis}, other.low.{axis} - one.high.{axis}, 0)"
    is_linked = f"exists(one.witnesses, p -> exists(other.witnesses, q -> {within_distance_sql('(p.{axis} - q.{axis})')}))"
    fully_sampled = (
        f"(size({box}.witnesses) = {box}.points OR {box}.low = {box}.high)"
        for box in ("one", "other")
    )
    return (
        pairs.filter(within_distance_sql(box_gap))
        .withColumn("linked", with_pushdown_barrier(F.expr(is_linked)))
        .filter(f"linked OR NOT ({' AND '.join(fully_sampled)})")
        .selectExpr(
            "one.cell AS a",
            "other.cell AS b",
            "one.box AS box_a",
            "other.box AS box_b",
            "linked",
        )
    )
