"""Queries that load packet files into warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plotmill.model import (
    CORE_TABLES,
    HEADER,
    INDICATORS,
    LOAD_TIME,
    PROJECT_KEY,
    PROJECTS,
)
from plotmill.operators.cleaning import lowercase_column_names
from plotmill.operators.points import with_wkb_geometry
from plotmill.plans import (
    audit,
    enrich,
    file_reports,
    load,
    projects,
    setup,
    staging,
    vegetation,
)
from plotmill.plans.assemble import FILE_KEY, ScanResult, assemble, scan_tables
from plotmill.queries import RUN_TIME
from plotmill.session import run_concurrently
from plotmill.sinks.warehouse import Warehouse
from plotmill.sources.dataset import Dataset
from plotmill.sources.staged import MEASURES
from plotmill.storage import ScratchSpace, checkpoint


def _run_scan_report(
    dataset: Dataset,
    table_names: Sequence[str],
    report_fn: Callable[[ScanResult], DataFrame],
) -> DataFrame:
    with ScratchSpace(dataset.spark) as scratch:
        return checkpoint(
            report_fn(
                scan_tables(
                    dataset.read("drop_files"),
                    dataset.dictionary().usable(table_names),
                    scratch,
                )
            )
        )


def _load_warehouse(dataset: Dataset, *table_names: str, **checks: bool) -> Warehouse:
    warehouse = Warehouse.fresh(dataset.spark)
    options = load.LoadOptions(table_names, RUN_TIME, **checks)
    load.load_packets(
        dataset.read("drop_files"), dataset.dictionary(), warehouse, options
    )
    return warehouse


def assemble_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Return a dictionary table's valid, typed records, deduplicated per packet, with load metadata.

    Orphan rows are kept and text is unchanged. Unreadable files and invalid records are quarantined.
    """
    dataset = Dataset(spark, data_dir)
    with ScratchSpace(spark) as scratch:
        assembly = assemble(
            dataset.read("drop_files"), dataset.dictionary().usable([name]), scratch
        )
        valid_df, _ = run_concurrently(
            spark,
            [
                lambda: checkpoint(
                    lowercase_column_names(assembly.rows(name, RUN_TIME))
                ),
                lambda: Warehouse.fresh(spark).append(
                    load.QUARANTINE, assembly.rejects()
                ),
            ],
        )
    return valid_df


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load any child table using only its dictionary definition, and return the stored rows."""
    stored_df = _load_warehouse(Dataset(spark, data_dir), name).read(name)
    return lowercase_column_names(
        stored_df.select(
            "rid", "packet_id", *stored_df.drop("rid", "packet_id").columns
        )
    )


def load_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ten core tables from every packet and count records by outcome, per packet and table."""
    ledger_df = _load_warehouse(Dataset(spark, data_dir), *CORE_TABLES).read(
        load.LEDGER
    )
    return ledger_df.select(*FILE_KEY, "readable", *load.COUNT_COLUMNS)


def reload_corrected_packet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all packets, then their corrections, and count removed and added rows per packet and table."""
    dataset = Dataset(spark, data_dir)
    warehouse = _load_warehouse(dataset, *CORE_TABLES)
    dictionary = dataset.dictionary()
    before = {name: warehouse.read(name) for name in (*CORE_TABLES, load.LEDGER)}
    ledger_df = load.load_packets(
        dataset.corrected_folder(),
        dictionary,
        warehouse,
        load.LoadOptions(load_time=RUN_TIME),
    )
    after = {name: warehouse.read(name) for name in CORE_TABLES}
    quarantined_sql = "rows_bad + rows_orphan + rows_conflict AS rows_quarantined"
    return (
        ledger_df.selectExpr(*FILE_KEY, "readable", "rows_read", quarantined_sql)
        .join(before[load.LEDGER].select(*FILE_KEY), FILE_KEY, "full")
        .join(
            audit.compare_rows(dictionary.usable(CORE_TABLES), before, after),
            FILE_KEY,
            "left",
        )
        .fillna(0)
        .fillna(False)
    )


def assemble_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble typed plot visits from the header files, with point geometry, SRID and load metadata."""
    visits_df = lowercase_column_names(
        with_wkb_geometry(assemble_table(spark, data_dir, HEADER))
    )
    metadata_cols = [PROJECT_KEY.lower(), LOAD_TIME.lower()]
    return visits_df.select(*visits_df.drop(*metadata_cols).columns, *metadata_cols)


def assemble_height(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble plant heights from files with inconsistent bit, integer and date formats."""
    return assemble_table(spark, data_dir, "dataHeight")


def assemble_soil_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble soil stability ratings from the only UTF-8 files, preserving every code point."""
    return assemble_table(spark, data_dir, "dataSoilStability")


def assemble_horizontal_flux(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble sediment flux from files that may lack the project key and establishment date."""
    return assemble_table(spark, data_dir, "dataHorizontalFlux")


def assemble_species_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the species that crews recorded when searching each plot, with their density."""
    return assemble_table(spark, data_dir, "dataSpeciesInventory")


def assemble_species_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the sender-reported cover estimate and noxious flag for each species."""
    return assemble_table(spark, data_dir, "geoSpecies")


def load_lpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load point observations: cast types, drop duplicates and orphans, sanitize and assign row IDs."""
    return load_table(spark, data_dir, "dataLPI")


def load_dust_deposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dust deposition table, which is defined only in the dictionary."""
    return load_table(spark, data_dir, "dataDustDeposition")


def load_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated projects and return each with its packet count and whether it has any plots."""
    projects_df = projects.summarize_stored_projects(
        _load_warehouse(
            Dataset(spark, data_dir), HEADER, PROJECTS, clean_keys_first=True
        )
    )
    return projects_df.select(
        "projectkey",
        "packet_id",
        "projectname",
        "curator",
        "startdate",
        "n_packets",
        "has_header",
        "dateloadedindb",
    )


def load_and_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load headers and indicators, then add region labels to indicators using points from the same packet."""
    dataset = Dataset(spark, data_dir)
    warehouse = _load_warehouse(dataset, HEADER, INDICATORS, unique_keys=False)
    enrich.enrich_warehouse(
        warehouse, dataset.read("gis_polygons"), labeller=enrich.by_own_packet
    )
    columns = [
        "packet_id",
        "primarykey",
        "projectkey",
        *MEASURES,
        *enrich.REGION_LABELS,
    ]
    return lowercase_column_names(warehouse.read(INDICATORS).select(*columns))


def rejection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the full load and count rejections by project, table and reason."""
    dataset = Dataset(spark, data_dir)
    tables = dataset.dictionary().usable(CORE_TABLES)
    with ScratchSpace(spark) as scratch:
        assembly = assemble(
            dataset.read("drop_files"),
            tables,
            scratch,
            header=tables[0],
            unique_keys=True,
        )
        return checkpoint(file_reports.count_rejections_by_project(assembly))


def audit_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every packet, then count the stored rows that violate each key, null or length constraint."""
    dataset = Dataset(spark, data_dir)
    return audit.audit_constraints(
        _load_warehouse(dataset, *CORE_TABLES), dataset.dictionary()
    )


def nonempty_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which core tables yield at least one row for each packet, before loading."""
    dataset = Dataset(spark, data_dir)
    return _run_scan_report(
        dataset,
        CORE_TABLES,
        partial(file_reports.nonempty_tables, dataset.read("drop_files")),
    )


def species_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count species across the four methods, and those missing from the inventory, per packet and visit."""
    return _run_scan_report(
        Dataset(spark, data_dir), vegetation.SPECIES_TABLES, vegetation.species_lists
    )


def setup_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the dictionary's tables, record the pending files, and return the catalog's columns."""
    dataset = Dataset(spark, data_dir)
    return setup.run_daily_setup(
        Warehouse.fresh(spark), dataset.dictionary(), dataset.read("drop_files")
    )


def stage_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every table's files as raw values, then compute per-column counts from the staged output."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    return staging.summarize_staged(
        warehouse,
        staging.stage_tables(
            dataset.read("drop_files"), dataset.dictionary(), warehouse
        ),
    )
