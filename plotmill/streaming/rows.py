"""Streaming jobs for staged rows: deduplication, header matching and spatial enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from plotmill.functions.cells import as_text
from plotmill.operators.cleaning import bit_columns
from plotmill.operators.joins import union_all
from plotmill.operators.keys import drop_orphans, find_orphans
from plotmill.operators.points import with_header_point
from plotmill.operators.polygons import PolygonGrid
from plotmill.operators.raster import Raster
from plotmill.operators.visits import HAS_KEY, KEY
from plotmill.session import create_metadata_df, run_concurrently
from plotmill.sinks.warehouse import Warehouse
from plotmill.sources.staged import Staged
from plotmill.streaming import batches

LABELLED_PLOTS = "labelled_plots"
LABEL_GRID = "label_grid"

# Label columns added to each plot at ingestion, mapped to their source (map layer, attribute).
PLOT_LABELS = {
    "state": ("state", "stusps"),
    "mlrarsym": ("mlra", "mlrarsym"),
    "us_l4name": ("ecoregion", "us_l4name"),
}


def get_distinct_table_name(table: str) -> str:
    return f"{table}_distinct"


def get_released_table_name(table: str) -> str:
    return f"{table}_released"


def _get_parents_table_name(table: str) -> str:
    return f"{table}_parents"


def _get_pending_table_name(table: str) -> str:
    return f"{table}_held"


def write_deduplicated_stream(
    staged: Staged, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append a stream's typed rows to ``<table>_distinct``, dropping duplicates however late they arrive.

    Checkbox columns are stored unparsed as ``<column>_raw`` because their meaning depends on later rows.
    """
    bit_cols = bit_columns(staged.table.fields)
    other_cols = [name for name in staged.table.names if name not in bit_cols]
    stream_df = staged.judged(*other_cols).selectExpr(
        "packet_id",
        *other_cols,
        *(f"{as_text(name)} AS {name}_raw" for name in bit_cols),
    )
    distinct_table = get_distinct_table_name(staged.table.name)
    warehouse.create(distinct_table, stream_df.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batches.append_new_rows(warehouse, distinct_table, batch_df, batch_id)

    return batches.start(stream_df, process_batch, warehouse, distinct_table, interval)


def release_with_header(
    child: Staged, header: Staged, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append a child stream's raw rows to ``<table>_released`` once their packet's header row arrives.

    A stream-stream join without a watermark would keep every row in state indefinitely. This
    job retains only the header keys and the child rows still waiting for a header.
    """
    name = child.table.name
    released_table = get_released_table_name(name)
    parents_table = _get_parents_table_name(name)
    pending_table = _get_pending_table_name(name)
    header_keys_df = header.keys().where(HAS_KEY).select("packet_id", KEY)
    warehouse.create(released_table, child.raw.schema)
    warehouse.create(pending_table, child.raw.schema)
    warehouse.create(parents_table, header_keys_df.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The previous batch can no longer be replayed, so the pending rows it released are safe to delete.
        released_keys_df = batches.read_batches(
            warehouse, parents_table, range(batch_id - 1, batch_id)
        )
        warehouse.delete(pending_table, released_keys_df)
        child_df = batch_df.where("is_child").drop("is_child")
        batch_keys_df = batch_df.where("NOT is_child").select("packet_id", KEY)
        new_keys_df = batches.append_new_rows(
            warehouse, parents_table, batch_keys_df, batch_id
        )
        known_keys_df = new_keys_df.unionByName(
            batches.read_previous_rows(warehouse, parents_table, child_df, batch_id)
        )
        # A key is new in exactly one batch, so a pending row is released exactly once.
        matched_pending_df = drop_orphans(
            batches.read_previous_rows(warehouse, pending_table, new_keys_df, batch_id),
            new_keys_df,
        )
        run_concurrently(
            batch_df.sparkSession,
            [
                lambda: batches.store_batch(
                    warehouse,
                    released_table,
                    drop_orphans(child_df, known_keys_df).unionByName(
                        matched_pending_df
                    ),
                    batch_id,
                ),
                lambda: batches.store_batch(
                    warehouse,
                    pending_table,
                    find_orphans(child_df, known_keys_df),
                    batch_id,
                ),
            ],
        )

    combined_df = union_all(
        [
            child.raw.selectExpr("*", "true AS is_child"),
            header_keys_df.selectExpr("*", "false AS is_child"),
        ]
    )
    return batches.start(
        combined_df, process_batch, warehouse, released_table, interval
    )


def get_pending_rows(warehouse: Warehouse, table: str) -> DataFrame:
    """Return the rows buffered by ``release_with_header`` that still have no matching header."""
    return find_orphans(
        warehouse.read(_get_pending_table_name(table)),
        warehouse.read(_get_parents_table_name(table)),
    )


def count_released_and_pending_rows(warehouse: Warehouse, table: str) -> DataFrame:
    """Count the released and pending rows for each packet and key."""
    status_df = union_all(
        [
            warehouse.read(get_released_table_name(table)).selectExpr(
                "packet_id", KEY, "true AS is_released"
            ),
            get_pending_rows(warehouse, table).selectExpr(
                "packet_id", KEY, "false AS is_released"
            ),
        ]
    )
    return status_df.groupBy("packet_id", expr(f"{as_text(KEY)} AS {KEY}")).agg(
        expr("count_if(is_released) AS n_released"),
        expr("count_if(NOT is_released) AS n_waiting"),
    )


def label_plots(
    header: Staged,
    polygons_df: DataFrame,
    raster: Raster,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each header row, enriched with the regions and land cover at its location. The query is stateless."""
    # Build the grid once at startup and persist it to a table so it lasts for the lifetime of the stream.
    warehouse.replace(
        LABEL_GRID,
        PolygonGrid.of(
            polygons_df, [attribute for _, attribute in PLOT_LABELS.values()]
        ).cells,
    )
    grid = PolygonGrid(warehouse.read(LABEL_GRID))
    typed_df = header.typed(KEY, "longitude_nad83", "latitude_nad83")

    def add_labels(df: DataFrame) -> DataFrame:
        enriched_df = raster.sample(grid.label(with_header_point(df), PLOT_LABELS))
        return enriched_df.selectExpr(
            *df.columns, *PLOT_LABELS, "class_name AS landcover"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batches.store_batch(warehouse, LABELLED_PLOTS, add_labels(batch_df), batch_id)

    warehouse.create(
        LABELLED_PLOTS,
        add_labels(
            create_metadata_df(warehouse.spark, [], typed_df.schema.toDDL())
        ).schema,
    )
    return batches.start(typed_df, process_batch, warehouse, "label_plots", interval)
