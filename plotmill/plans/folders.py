"""Load packets from arbitrarily named filesystem folders and report the outcome of every file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from plotmill.functions.text import literal, is_in
from plotmill.operators.joins import lookup, union_all
from plotmill.plans.assemble import FILE_KEY
from plotmill.plans.load import LEDGER, LoadOptions, load_packets
from plotmill.plans.packet_ids import packet_files, register_folders
from plotmill.sinks.warehouse import Warehouse
from plotmill.sources.dictionary import Dictionary
from plotmill.sources.drop_folder import IS_DATA_FILE, STEM_EXPR, read_folders


def load_folders(
    root: str,
    dictionary: Dictionary,
    warehouse: Warehouse,
    options: LoadOptions | None = None,
    numbered: bool = True,
) -> DataFrame:
    """Load the packets under ``root`` and return the load outcome of every file."""
    options = options or LoadOptions()
    listing = register_folders(read_folders(warehouse.spark, root), warehouse, numbered)
    load_packets(packet_files(listing), dictionary, warehouse, options)
    return summarize_file_outcomes(listing, warehouse, options.tables)


def summarize_file_outcomes(
    listing: DataFrame, warehouse: Warehouse, table_names: Sequence[str]
) -> DataFrame:
    """Return each file's ``outcome`` (nested, other, waiting, unreadable or loaded) and stored row count."""
    table_name_expr = f"IF(NOT is_nested AND {IS_DATA_FILE} AND {is_in(STEM_EXPR, table_names)}, {STEM_EXPR}, NULL)"
    stored_dfs = [
        warehouse.read(name).selectExpr("packet_id", f"{literal(name)} AS table_name")
        for name in table_names
        if warehouse.parts(name)
    ]
    file_stats_df = (
        union_all([warehouse.read(LEDGER).select(*FILE_KEY, "readable"), *stored_dfs])
        .groupBy(*FILE_KEY)
        .agg(
            expr("max(readable) AS readable"),
            expr("count_if(readable IS NULL) AS rows_stored"),
        )
    )
    outcome = """CASE
        WHEN is_nested THEN 'nested'
        WHEN table_name IS NULL THEN 'other'
        WHEN readable IS NULL THEN 'waiting'
        ELSE IF(readable, 'loaded', 'unreadable')
    END"""
    return lookup(
        listing.withColumn("table_name", expr(table_name_expr)), file_stats_df, FILE_KEY
    ).selectExpr(
        "folder",
        "file_path",
        "size_bytes",
        f"{outcome} AS outcome",
        "coalesce(rows_stored, 0) AS rows_stored",
    )
