"""Spatial reports on plot visits. ``visits`` holds unambiguous header rows with ``x`` and ``y`` coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from plotmill.operators.joins import lookup, union_all
from plotmill.operators.polygons import (
    PolygonGrid,
    in_layer,
    nearest_polygon,
    with_area,
)
from plotmill.operators.proximity import cluster_by_distance
from plotmill.operators.raster import Raster
from plotmill.operators.visits import KEY

_IS_PLACEHOLDER = "x = 0 AND y = 0"
_IS_VALID_COORDINATE = "abs(x) <= 180 AND abs(y) <= 90"


def diagnose_coordinates(visits: DataFrame, polygons: DataFrame) -> DataFrame:
    """Diagnose visits that fall outside every state.

    Corrected coordinates are included when negating ``x`` or swapping the axes puts the visit in a state.
    """
    state_grid = PolygonGrid.of(in_layer(polygons, "state"), ["stusps"])
    candidates_df = visits.selectExpr(
        KEY,
        f"""CASE
            WHEN x IS NULL THEN 'no_point'
            WHEN {_IS_PLACEHOLDER} THEN 'placeholder'
            WHEN {_IS_VALID_COORDINATE} THEN 'outside'
            ELSE 'out_of_range'
        END AS symptom""",
        "stack(3, 0, NULL, x, y, 1, 'sign', -x, y, 2, 'swapped', y, x) AS (rank, repair, x, y)",
    )
    located_df = state_grid.label(
        candidates_df, {"region": ("state", "polygon_id"), "state": ("state", "stusps")}
    )
    return (
        located_df.groupBy(KEY, "symptom")
        .agg(expr("min(nvl2(region, struct(rank, repair, x, y, state), NULL)) AS best"))
        .where("best IS NULL OR best.repair IS NOT NULL")
        .selectExpr(
            KEY,
            "coalesce(best.repair, symptom) AS diagnosis",
            "best.x AS fixed_x",
            "best.y AS fixed_y",
            "best.state",
        )
    )


def find_nearest_resource_area(
    visits: DataFrame, polygons: DataFrame, max_distance_deg: float = 0.5
) -> DataFrame:
    """For visits outside every land resource area, find the nearest one within ``max_distance_deg`` degrees."""
    resource_areas = in_layer(polygons, "mlra")
    located_df = PolygonGrid.of(resource_areas).locate(
        visits.where("x IS NOT NULL").select(KEY, "x", "y")
    )
    nearest_df = nearest_polygon(
        located_df.where("size(polygons) = 0"), resource_areas, KEY, max_distance_deg
    )
    return lookup(
        nearest_df, resource_areas.select("polygon_id", "mlrarsym"), ["polygon_id"]
    ).selectExpr(KEY, "polygon_id", "mlrarsym", "distance AS distance_deg")


def compute_polygon_coverage(visits: DataFrame, polygons: DataFrame) -> DataFrame:
    """Compute each polygon's area and visit counts, including visits shared with other polygons in its layer."""
    counts_df = (
        PolygonGrid.of(polygons)
        .join(visits.select("plotid", "datevisited", "x", "y"))
        .selectExpr(
            "*", "size(filter(polygons, p -> p.layer = layer)) > 1 AS is_shared"
        )
        .groupBy("polygon_id")
        .agg(
            expr("count(*) AS n_visits"),
            expr("count(DISTINCT plotid) AS n_plots"),
            expr("count_if(is_shared) AS n_shared"),
            expr("max(datevisited) AS last_visited"),
        )
    )
    polygon_areas = with_area(polygons).selectExpr(
        "polygon_id", "layer", "area AS area_deg2"
    )
    return polygon_areas.join(counts_df, "polygon_id", "left").fillna(
        0, ["n_visits", "n_plots", "n_shared"]
    )


def compute_landcover_composition(
    visits: DataFrame, polygons: DataFrame, raster: Raster
) -> DataFrame:
    """Compute the pixel count, pixel share and visit count of each land cover class in each polygon."""
    pixels = raster.classed_pixels().selectExpr("*", "true AS is_pixel")
    classified_visits = raster.sample(visits.select("x", "y")).where(
        "class_value IS NOT NULL"
    )
    points = union_all(
        [
            pixels,
            classified_visits.selectExpr("x", "y", "class_value", "false AS is_pixel"),
        ]
    )
    counts_df = (
        PolygonGrid.of(polygons)
        .join(points)
        .groupBy("polygon_id", "class_value")
        .agg(
            expr("count_if(is_pixel) AS n_pixels"),
            expr("count_if(NOT is_pixel) AS n_visits"),
        )
    )
    # Each window partition is small: one row per class in the legend.
    return lookup(counts_df, raster.classes, ["class_value"]).selectExpr(
        "polygon_id",
        "class_value",
        "class_name",
        "n_pixels",
        "try_divide(n_pixels, sum(n_pixels) OVER (PARTITION BY polygon_id)) AS pixel_share",
        "n_visits",
    )


def cluster_into_sites(visits: DataFrame, max_distance_m: float = 50) -> DataFrame:
    """Cluster visits with valid coordinates into physical sites.

    Each visit is labelled with its site's lowest visit key and number of visits.
    """
    valid_df = visits.where(
        f"{_IS_VALID_COORDINATE} AND NOT ({_IS_PLACEHOLDER})"
    ).select(KEY, "x", "y")
    clustered_df = cluster_by_distance(valid_df, max_distance_m)
    sites = clustered_df.groupBy("cluster").agg(
        expr(f"min({KEY}) AS site_key"), expr("count(*) AS site_size")
    )
    return lookup(clustered_df, sites, ["cluster"]).select(KEY, "site_key", "site_size")
