"""Queries for per-visit vegetation indicators and summaries by region and project."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plotmill.plans import projects, vegetation
from plotmill.sources.dataset import Dataset
from plotmill.sources.staged import GAP, HEIGHT, INDICATORS, LPI, get_packet_projects


def _read_lpi(dataset: Dataset) -> DataFrame:
    return dataset.staged(LPI).typed(
        "primarykey", "reckey", "pointnbr", "layer", "code"
    )


def plot_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute foliar and bare soil cover per visit from point observations."""
    return vegetation.plot_cover(_read_lpi(Dataset(spark, data_dir)))


def species_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cover and rank per visit and species from point observations."""
    return vegetation.species_cover(_read_lpi(Dataset(spark, data_dir)))


def gap_size_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each visit's canopy gaps by size class, after merging overlapping intervals."""
    gaps = Dataset(spark, data_dir).staged(GAP)
    return vegetation.sum_gaps_by_size_class(
        gaps.typed("primarykey", "reckey", "rectype", "gapstart", "gapend")
    )


def height_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize plant heights per visit and growth form, including the tallest species."""
    return vegetation.summarize_heights(Dataset(spark, data_dir).staged(HEIGHT).typed())


def indicator_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each project's reported foliar cover with the cover computed from its observations."""
    dataset = Dataset(spark, data_dir)
    return vegetation.crosscheck_foliar_cover(
        dataset.staged(INDICATORS).typed(), _read_lpi(dataset), dataset.project_keys()
    )


def ecoregion_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean cover at each of the four ecoregion levels and overall."""
    dataset = Dataset(spark, data_dir)
    return vegetation.rollup_cover_by_ecoregion(
        dataset.measured_visits(), dataset.read("gis_polygons")
    )


def revisit_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in cover between consecutive visits to the same plot."""
    return vegetation.compute_revisit_change(Dataset(spark, data_dir).measured_visits())


def project_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each project's packets, visits, fieldwork date range and states."""
    dataset = Dataset(spark, data_dir)
    return projects.catalog(
        get_packet_projects(dataset.read("staged_packets")),
        dataset.visits(),
        dataset.read("gis_polygons"),
    )


def resend_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group packets that share visits and should be checked or reloaded together."""
    return projects.group_packets_by_shared_keys(
        Dataset(spark, data_dir).header().keys()
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic 10% sample of each project's visits for manual review."""
    dataset = Dataset(spark, data_dir)
    return projects.draw_stratified_sample(dataset.visits(), dataset.project_keys())
