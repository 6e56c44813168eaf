"""Test polygon operations, raster sampling and spatial enrichment."""

import math
import random

import pytest
from plotmill.operators.raster import Raster
from plotmill.plans import geography
from plotmill.sources.dataset import SCHEMAS
from plotmill.sources.staged import HEADER, INDICATORS
from tests.support import (
    assert_rows_equal,
    build_bbox_ring,
    create_df,
    create_polygons_df,
    staged,
)


def points(spark, rows):
    return create_df(spark, "primarykey string, x double, y double", rows)


def create_small_raster(spark) -> Raster:
    tiles = create_df(
        spark,
        SCHEMAS["landcover_tiles"],
        [(0, 0, [1, 2, 2, 255]), (1, 0, [1, 0, 7]), (-1, 0, [9] * 4)],
    )
    classes = create_df(
        spark, SCHEMAS["landcover_classes"], [(1, "grass"), (2, "shrub"), (7, None)]
    )
    return Raster(tiles, classes, west=0, north=2, pixels_per_degree=1, tile_size=2)


def test_coordinate_diagnosis_uses_first_matching_rule(spark):
    states = create_polygons_df(
        spark, [(1, "state", "NM", [build_bbox_ring(-110, 30, -100, 40)])]
    )
    expected = {
        (None, None): ("no_point", None, None, None),
        (0, 0): ("placeholder", None, None, None),
        (105, 35): ("sign", -105.0, 35.0, "NM"),
        (35, -105): ("swapped", -105.0, 35.0, "NM"),
        (500_000, 35): ("out_of_range", None, None, None),
        (-110, 35): ("outside", None, None, None),
    }
    visits = points(spark, [(str(point), *point) for point in [*expected, (-105, 35)]])
    assert_rows_equal(
        geography.diagnose_coordinates(visits, states),
        [(str(key), *row) for key, row in expected.items()],
    )


def test_raster_sampling_handles_edges_missing_pixels_and_neighbourhoods(spark):
    expected = {
        (0, 2): (1, 3, 2),
        (1.5, 0.5): (255, 5, 1),
        (3.5, 0.5): (None, 2, 1),
        (-1.5, 1): (9, 0, None),
        (0.5, 0): (None, 1, 2),
        (1e300, 1): (None, 0, None),
        (None, None): (None, 0, None),
    }
    sampled_df = create_small_raster(spark).sample_around(
        points(spark, [(str(key), *key) for key in expected]), "primarykey"
    )
    assert_rows_equal(
        sampled_df, [(str(point), *row) for point, row in expected.items()]
    )
