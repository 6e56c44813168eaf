"""Spatial queries that join plots to polygon layers and the land-cover raster."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plotmill.operators.cleaning import lowercase_column_names
from plotmill.operators.polygons import PolygonGrid, in_layer
from plotmill.operators.row_ids import with_monotonic_id
from plotmill.plans import enrich, geography
from plotmill.session import run_concurrently
from plotmill.sinks.warehouse import Warehouse
from plotmill.sources.dataset import Dataset
from plotmill.sources.staged import HEADER, INDICATORS, MEASURES


def point_in_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each unambiguous visit to every polygon that strictly contains it, across all layers."""
    dataset = Dataset(spark, data_dir)
    matches_df = PolygonGrid.of(dataset.read("gis_polygons")).join(dataset.visits())
    return matches_df.select("primarykey", "polygon_id", "layer")


def raster_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raster value at each unambiguous visit and the most frequent class in its 3x3 window."""
    dataset = Dataset(spark, data_dir)
    return (
        dataset.raster()
        .sample_around(dataset.visits(), "primarykey")
        .withColumnRenamed("pixel_value", "modis_val")
    )


def enrich_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load headers and indicators, then return the indicators enriched with region labels and land cover."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    header_df = dataset.header().typed()
    indicators_df = with_monotonic_id(dataset.staged(INDICATORS).typed())
    tables = {
        HEADER.name: header_df,
        INDICATORS.name: indicators_df.withColumnRenamed("serial", "rid"),
    }
    run_concurrently(
        spark, [partial(warehouse.append, name, df) for name, df in tables.items()]
    )
    enrich.enrich_warehouse(warehouse, dataset.read("gis_polygons"), dataset.raster())
    enriched_df = warehouse.read(INDICATORS.name).join(
        warehouse.read(enrich.LANDCOVER).drop("primarykey"), "rid", "left"
    )
    return lowercase_column_names(
        enriched_df.selectExpr(
            "packet_id",
            "primarykey",
            *MEASURES,
            *enrich.REGION_LABELS,
            "class_name AS landcover",
        )
    )


def landcover_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the land-cover class at each indicator row's own coordinates to a new table and return it."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    warehouse.save_new(
        enrich.LANDCOVER,
        enrich.landcover_rows(dataset.staged(INDICATORS).typed(), dataset.raster()),
    )
    return warehouse.read(enrich.LANDCOVER)


def coordinate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits outside every state, with the likely cause and a correction where possible."""
    dataset = Dataset(spark, data_dir)
    return geography.diagnose_coordinates(
        dataset.visits(), dataset.read("gis_polygons")
    )


def nearest_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """For visits outside every land resource area, find the nearest area within 0.5 degrees."""
    dataset = Dataset(spark, data_dir)
    return geography.find_nearest_resource_area(
        dataset.visits(), dataset.read("gis_polygons")
    )


def region_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sampling coverage per polygon, including polygons with no visits."""
    dataset = Dataset(spark, data_dir)
    return geography.compute_polygon_coverage(
        dataset.visits(), dataset.read("gis_polygons")
    )


def landcover_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each land resource area's land-cover composition with its visits to find undersampled classes."""
    dataset = Dataset(spark, data_dir)
    return geography.compute_landcover_composition(
        dataset.visits(),
        in_layer(dataset.read("gis_polygons"), "mlra"),
        dataset.raster(),
    )


def site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster visits into physical sites by single linkage with a 50 m threshold, regardless of plot ID."""
    return geography.cluster_into_sites(Dataset(spark, data_dir).visits())
