"""Queries that compute estimates from sketches and machine learning models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from plotmill.operators.visits import get_unambiguous_rows
from plotmill.plans import models, sketches
from plotmill.sinks.warehouse import Warehouse
from plotmill.sources.dataset import Dataset
from plotmill.sources.staged import HEIGHT, INDICATORS, LPI

TRAIN_BEFORE = date(2022, 1, 1)


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct visits per table from stored monthly sketches."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    sketches_df = sketches.build_monthly_key_sketches(
        dataset.all_staged(), dataset.read("staged_packets")
    )
    warehouse.append(sketches.KEY_SKETCHES, sketches_df)
    return sketches.estimate_distinct_keys_by_month(
        warehouse.read(sketches.KEY_SKETCHES)
    )


def approx_height_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate height quantiles per species, for setting plausibility limits."""
    return sketches.estimate_height_quantiles(
        Dataset(spark, data_dir).staged(HEIGHT).typed("species", "height")
    )


def approx_frequent_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return species with roughly 1% or more of all plant hits, with estimated counts."""
    return sketches.find_frequent_species(
        Dataset(spark, data_dir).staged(LPI).typed("layer", "code")
    )


def approx_similar_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate packet pairs, such as a dataset resubmitted with minor corrections."""
    return sketches.find_similar_packets(
        Dataset(spark, data_dir).staged(LPI).typed(*sketches.OBSERVATION_COLUMNS)
    )


def predict_landcover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict land cover from field indicators for every visit outside the training set."""
    dataset = Dataset(spark, data_dir)
    return models.predict_landcover(
        dataset.measured_visits(), dataset.raster(), TRAIN_BEFORE
    )


def impute_bare_soil(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute bare soil cover from the other indicators for every visit outside the training set."""
    return models.impute_bare_soil(
        Dataset(spark, data_dir).measured_visits(), TRAIN_BEFORE
    )


def cluster_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster visits into eight vegetation types using their four cover indicators."""
    return models.cluster_vegetation_types(
        get_unambiguous_rows(Dataset(spark, data_dir).staged(INDICATORS).typed())
    )
