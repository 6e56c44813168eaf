"""Tests that models learn known patterns in synthetic data, avoid label leakage and handle small training sets."""

import random
from datetime import date
from statistics import fmean

import pytest
from pyspark.sql.functions import expr

from plotmill.operators.raster import Raster
from plotmill.plans import models
from plotmill.sources.dataset import SCHEMAS
from tests.support import assert_rows_equal, create_df

CUTOFF = date(2022, 1, 1)


@pytest.fixture(scope="module")
def visits(spark):
    """Generate visits where shrub cover determines the land cover pixel and bare soil decreases with foliar cover."""
    rng, rows = random.Random(12), []
    for i in range(400):
        foliar = rng.uniform(0, 100)
        shrub = rng.uniform(0, 60)
        visit_date = rng.choice([date(2020, 6, 1), date(2020, 6, 1), CUTOFF, None])
        x = 2.5 if i % 10 == 0 else 0.5 + (shrub > 30)
        height = rng.choice([None, 40, 1e300])
        rows.append(
            (
                f"v{i}",
                visit_date,
                80 - 0.7 * foliar,
                foliar,
                shrub,
                5,
                height,
                None,
                x,
                2.5,
            )
        )
    measures_ddl = ", ".join(f"{name} double" for name in models.PLAUSIBLE_RANGES)
    return create_df(
        spark,
        f"primarykey string, datevisited date, {measures_ddl}, x double, y double",
        rows,
    )


@pytest.fixture(scope="module")
def raster(spark):
    tiles_df = create_df(spark, SCHEMAS["landcover_tiles"], [(0, 0, [10, 7, 255])])
    classes_df = create_df(
        spark, SCHEMAS["landcover_classes"], [(7, "shrub"), (10, "grass")]
    )
    return Raster(
        tiles_df, classes_df, west=0, north=3, pixels_per_degree=1, tile_size=3
    )


def test_landcover_model_learns_shrub_threshold(visits, raster):
    rows = (
        models.predict_landcover(visits, raster, CUTOFF)
        .join(visits, "primarykey")
        .collect()
    )
    assert (
        len(rows)
        == visits.where("x = 2.5 OR NOT datevisited <=> DATE '2020-06-01'").count()
    )
    assert (
        fmean(row.predicted_class == (7 if row.shrubcover > 30 else 10) for row in rows)
        > 0.9
    )


def test_bare_soil_imputation_has_no_label_leakage(visits):
    ground_truth = dict(visits.select("primarykey", "baresoilcover").collect())
    masked_df = visits.withColumn(
        "baresoilcover", expr("IF(year(datevisited) < 2022, baresoilcover, 0)")
    )
    rows = models.impute_bare_soil(masked_df, CUTOFF).collect()
    assert rows and all(
        row.estimated == pytest.approx(ground_truth[row.primarykey], abs=0.5)
        for row in rows
    )


def test_predictions_are_null_without_training_data(visits, raster):
    early_cutoff = date(1900, 1, 1)
    assert_rows_equal(
        models.predict_landcover(visits, raster, early_cutoff).select(
            "predicted_class"
        ),
        [(None,)] * 400,
    )
    assert_rows_equal(
        models.impute_bare_soil(visits, early_cutoff).select("estimated"),
        [(None,)] * 400,
    )


def test_models_train_on_single_visit(visits, raster):
    single_dated_visit_df = visits.withColumn(
        "datevisited", expr("IF(primarykey = 'v1', DATE '2020-01-01', NULL)")
    )
    assert (
        models.predict_landcover(single_dated_visit_df, raster, CUTOFF)
        .select("predicted_class")
        .distinct()
        .count()
        == 1
    )
    assert (
        models.impute_bare_soil(single_dated_visit_df, CUTOFF)
        .where("estimated BETWEEN 0 AND 100")
        .count()
        == 399
    )


def test_no_empty_clusters_when_most_visits_are_identical(spark):
    rng = random.Random(13)
    covers = [[rng.uniform(0, 100) for _ in range(4)] for _ in range(100)] + [
        [1, 2, 3, 4]
    ] * 3000
    rows = [
        (f"v{i}", *cover)
        for i, cover in enumerate([*covers, [1, 2, 3, None], [1, 2, 3, 101]])
    ]
    indicators_df = create_df(
        spark,
        f"primarykey string, {', '.join(f'{name} double' for name in models.COVER_COLUMNS)}",
        rows,
    )
    sizes = dict(
        models.cluster_vegetation_types(indicators_df)
        .select("cluster_id", "cluster_size")
        .distinct()
        .collect()
    )
    assert (
        sorted(sizes) == list(range(8))
        and sum(sizes.values()) == 3100
        and max(sizes.values()) >= 3000
    )
