"""Sampling a classified raster that is stored as a table of square tiles."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from plotmill.operators.joins import lookup, repartition_for_expansion

# Beyond this many pixels from the origin there is no tile, and arithmetic could overflow.
_MAX_PIXEL_INDEX = 2**52


@dataclass(frozen=True)
class Raster:
    """A north-up raster and its legend.

    Attributes:
        tiles: ``tile_x``, ``tile_y`` and ``pixels``, in row-major order from the north-west corner.
        classes: ``class_value`` and ``class_name``. Pixel values may be unclassified.
        west, north: The outer corner of pixel (0, 0), in degrees.
    """

    tiles: DataFrame
    classes: DataFrame
    west: float = -125.0
    north: float = 50.0
    pixels_per_degree: float = 32
    tile_size: int = 32

    def sample(self, points: DataFrame) -> DataFrame:
        """Add the ``pixel_value``, ``class_value`` and ``class_name`` at each point, null where missing.

        A point on a pixel's west or north edge belongs to that pixel.
        """
        return self._read_pixels(self._with_pixel(points)).drop("px", "py")

    def sample_around(self, points: DataFrame, key: str, radius: int = 1) -> DataFrame:
        """Return each point's ``pixel_value`` and focal statistics for the pixels within ``radius``.

        ``n_classed`` counts the classified pixels in the square window, and ``majority_value`` is
        their mode, with ties resolved to the lowest value.
        """
        offsets_expr = f"explode(sequence({-radius}, {radius}))"
        window_pixels = (
            self._with_pixel(points)
            .selectExpr(key, "px", "py", f"{offsets_expr} AS dx")
            .selectExpr("*", f"{offsets_expr} AS dy")
            .selectExpr(
                key, "px + dx AS px", "py + dy AS py", "dx = 0 AND dy = 0 AS is_centre"
            )
        )
        return (
            self._read_pixels(window_pixels)
            .groupBy(key)
            .agg(
                expr("max(IF(is_centre, pixel_value, NULL)) AS pixel_value"),
                expr("int(count(class_value)) AS n_classed"),
                expr("int(mode(class_value, true)) AS majority_value"),
            )
        )

    def classed_pixels(self) -> DataFrame:
        """Return the centre ``x``, ``y`` and the ``class_value`` of every classified pixel."""
        size = self.tile_size
        scale = f"{self.pixels_per_degree!r}D"
        return (
            repartition_for_expansion(self.tiles, "tile_x", "tile_y")
            .selectExpr("tile_x", "tile_y", "posexplode(pixels) AS (i, value)")
            .where(f"i < {size * size}")
            .selectExpr(
                f"{self.west!r}D + (tile_x * {size}L + i % {size} + 0.5D) / {scale} AS x",
                f"{self.north!r}D - (tile_y * {size}L + i div {size} + 0.5D) / {scale} AS y",
                "bigint(value) AS class_value",
            )
            .transform(lookup, self.classes, ["class_value"], "left_semi")
        )

    def _with_pixel(self, points: DataFrame) -> DataFrame:
        def to_pixel_index(degrees: str) -> str:
            scaled_expr = f"({degrees}) * {self.pixels_per_degree!r}D"
            return f"IF(abs({scaled_expr}) < {_MAX_PIXEL_INDEX}, floor({scaled_expr}), NULL)"

        return points.selectExpr(
            "*",
            f"{to_pixel_index(f'x - ({self.west!r}D)')} AS px",
            f"{to_pixel_index(f'{self.north!r}D - y')} AS py",
        )

    def _read_pixels(self, pixels: DataFrame) -> DataFrame:
        size = self.tile_size
        tiled_pixels = pixels.selectExpr(
            "*", f"floor(px / {size}) AS tile_x", f"floor(py / {size}) AS tile_y"
        )
        offset_expr = f"int(pmod(py, {size}) * {size} + pmod(px, {size}))"
        pixel_values = (
            lookup(tiled_pixels, self.tiles, ["tile_x", "tile_y"])
            .selectExpr("*", f"int(get(pixels, {offset_expr})) AS pixel_value")
            .drop("tile_x", "tile_y", "pixels")
        )
        legend = self.classes.selectExpr(
            "class_value AS pixel_value", "class_value", "class_name"
        )
        return lookup(pixel_values, legend, ["pixel_value"])
