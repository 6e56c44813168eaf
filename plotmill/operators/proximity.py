"""Single-linkage clustering of points by distance, without comparing all neighbouring pairs.

Points are converted to 3D coordinates on a sphere, which avoids special cases at the poles and the
antimeridian, and binned into cubic grid cells small enough that all points in a cell are connected.
Two nearby cells are connected if *any* pair of their points is. Each box (initially a cell) is
summarized by at most 64 sub-boxes, each with a sample point and a bounding box: close samples
confirm an edge and distant bounding boxes rule one out. Only unresolved sub-boxes are subdivided
further, so the result is exact, and a million visits to one location need no more comparisons than
a hundred.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from plotmill.operators.components import connected_components
from plotmill.operators.joins import lookup, union_all
from plotmill.storage import checkpoint

EARTH_RADIUS_M = 6_371_008.8

# The distance threshold in cell widths: just over a cell's diagonal, and under two cells.
_REACH = 1.75
_CELLS_PER_BLOCK = 4
_PARTS_PER_SIDE = 4
_AXES = "uvw"


def cluster_by_distance(points: DataFrame, max_distance_m: float) -> DataFrame:
    """Add a ``cluster`` label shared by points connected through hops of at most ``max_distance_m`` metres.

    ``x`` and ``y`` are longitude and latitude in degrees. Uses great-circle distance.
    """
    radius = _REACH / (2 * math.sin(max_distance_m / (2 * EARTH_RADIUS_M)))
    # Positions are rounded to roughly double precision on this sphere. Each sub-box at the deepest level
    # then holds a single position, so that level resolves all remaining pairs.
    n_levels = math.ceil(math.log(2**52 / radius, _PARTS_PER_SIDE))
    unit_vector = (
        "cos(radians(y)) * cos(radians(x))",
        "cos(radians(y)) * sin(radians(x))",
        "sin(radians(y))",
    )
    scale = f"{_PARTS_PER_SIDE**n_levels}D"
    position_exprs = (
        f"rint({radius!r}D * {coord} * {scale}) / {scale} AS {axis}"
        for axis, coord in zip(_AXES, unit_vector)
    )
    binned_points = checkpoint(
        points.selectExpr("*", *position_exprs).selectExpr(
            "*", f"{_box_id_sql(0)} AS cell"
        )
    )

    edge_dfs = []
    active_points = binned_points
    pairs = _find_neighbouring_cells(binned_points)
    for level in range(n_levels):
        comparisons = checkpoint(
            _compare_boxes(pairs, _summarize_boxes(active_points, level))
        )
        edge_dfs.append(comparisons.where("is_linked").select("a", "b"))
        if comparisons.where("size(doubts) > 0").isEmpty():
            break
        pairs = comparisons.join(edge_dfs[-1], ["a", "b"], "left_anti").selectExpr(
            "a", "b", "inline(doubts)"
        )
        unresolved_cells = pairs.selectExpr("explode(array(a, b)) AS cell").distinct()
        active_points = lookup(binned_points, unresolved_cells, ["cell"], "left_semi")

    components = connected_components(union_all(edge_dfs)).withColumnRenamed(
        "node", "cell"
    )
    return lookup(binned_points, components, ["cell"]).selectExpr(
        *points.columns, "coalesce(component, cell) AS cluster"
    )


def _box_id_sql(level: int) -> str:
    """Return SQL for the ID of the box containing the point. Level 0 boxes are the grid cells."""
    index_exprs = ", ".join(
        f"floor({axis} * {_PARTS_PER_SIDE**level}D)" for axis in _AXES
    )
    return f"concat_ws(' ', {index_exprs})"


def _find_neighbouring_cells(binned_points: DataFrame) -> DataFrame:
    """Pair non-empty cells at most two apart on each axis, by joining on blocks of up to 64 cells."""
    cells = binned_points.selectExpr(
        "cell", *(f"floor({axis}) AS {axis}" for axis in _AXES)
    ).distinct()
    left_cells = cells.selectExpr(
        "cell AS a",
        *(f"{axis} AS a_{axis}" for axis in _AXES),
        *(f"floor({axis} / {_CELLS_PER_BLOCK}) AS block_{axis}" for axis in _AXES),
    )
    right_cells = cells.withColumnRenamed("cell", "b")
    for axis in _AXES:
        first_block, last_block = (
            f"floor(({axis} + {offset}) / {_CELLS_PER_BLOCK})" for offset in (-2, 2)
        )
        right_cells = right_cells.selectExpr(
            "*", f"explode(sequence({first_block}, {last_block})) AS block_{axis}"
        )
    return (
        left_cells.join(right_cells, [f"block_{axis}" for axis in _AXES])
        .where(
            " AND ".join(["a < b", *(f"abs({axis} - a_{axis}) <= 2" for axis in _AXES)])
        )
        .selectExpr("a", "b", "a AS box_a", "b AS box_b")
    )


def _summarize_boxes(df: DataFrame, level: int) -> DataFrame:
    bound_exprs = [
        f"{agg}({axis}) AS {agg}_{axis}" for axis in _AXES for agg in ("min", "max")
    ]
    sub_boxes = df.groupBy(
        expr(f"{_box_id_sql(level)} AS box"), expr(f"{_box_id_sql(level + 1)} AS part")
    ).agg(expr("min(struct(u, v, w)) AS sample"), *map(expr, bound_exprs))
    return sub_boxes.groupBy("box").agg(
        expr(f"collect_list(struct({', '.join(sub_boxes.columns[1:])})) AS parts")
    )


def _compare_boxes(pairs: DataFrame, boxes: DataFrame) -> DataFrame:
    """Set ``is_linked`` for box pairs with a confirmed edge; otherwise list unresolved sub-box pairs in ``doubts``."""

    def build_distance_predicate(deltas: list[str]) -> str:
        return (
            " + ".join(f"{delta} * {delta}" for delta in deltas) + f" <= {_REACH**2!r}D"
        )

    samples_in_range = build_distance_predicate(
        [f"(p.sample.{axis} - q.sample.{axis})" for axis in _AXES]
    )
    bounds_in_range = build_distance_predicate(
        [
            f"greatest(p.min_{axis} - q.max_{axis}, q.min_{axis} - p.max_{axis}, 0D)"
            for axis in _AXES
        ]
    )
    unresolved_expr = f"""flatten(transform(parts_a, p -> transform(
        filter(parts_b, q -> {bounds_in_range}), q -> named_struct('box_a', p.part, 'box_b', q.part))))"""
    return (
        pairs.join(boxes.toDF("box_a", "parts_a"), "box_a")
        .join(boxes.toDF("box_b", "parts_b"), "box_b")
        .selectExpr(
            "*",
            f"exists(parts_a, p -> exists(parts_b, q -> {samples_in_range})) AS is_linked",
        )
        .selectExpr(
            "a",
            "b",
            "is_linked",
            f"IF(is_linked, array(), {unresolved_expr}) AS doubts",
        )
    )
