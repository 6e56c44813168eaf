"""Maintenance jobs that apply corrections, resubmissions and deletions to stored tables.

Each job updates a table atomically and is safe to rerun after an interruption.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from plotmill.functions.cells import is_missing
from plotmill.functions.text import is_in
from plotmill.model import HEADER
from plotmill.operators import visits
from plotmill.operators.joins import lookup, broadcast_if_small
from plotmill.operators.ordered import OrderedGroups, agg_following, agg_preceding
from plotmill.operators.polygons import PolygonGrid
from plotmill.operators.row_ids import assign_ids
from plotmill.operators.visits import HAS_KEY, KEY
from plotmill.session import create_metadata_df, run_concurrently
from plotmill.sinks.warehouse import PART_NO, Part, Warehouse, cluster_by_key
from plotmill.storage import checkpoint

HEADER_QUARANTINE = "header_quarantine"
MERGED_PACKETS = "header_packets"
HEADER_HISTORY = "header_history"
REGIONS = "visit_regions"

# Header fields that describe a visit. The sender's project key is excluded because it is often stale.
VISIT_FIELDS = (
    "plotid",
    "datevisited",
    "ecologicalsiteid",
    "longitude_nad83",
    "latitude_nad83",
    "elevation",
    "notes",
)
_VISIT_STRUCT = f"struct({', '.join(VISIT_FIELDS)})"


def append_with_row_ids(warehouse: Warehouse, table: str, rows: DataFrame) -> None:
    """Append rows with a leading ``rid`` column, numbered in packet order after the last stored ID."""
    warehouse.append(table, assign_ids(rows, ["packet_id"], warehouse.last_rid(table)))


def append_with_schema_evolution(
    warehouse: Warehouse, table: str, rows: DataFrame
) -> None:
    """Add any missing columns to the table, then append rows by column name."""
    if warehouse.exists(table):
        warehouse.add_columns(table, rows.schema)
    warehouse.append(table, rows)


def upsert_headers(warehouse: Warehouse, header: DataFrame) -> DataFrame:
    """Upsert typed rows into the header table and return the ``outcome`` for each upserted key.

    For each key, the latest packet with no conflicting rows replaces the entire stored row. Rows that
    have no key or conflict with another row in their packet are quarantined. Each packet is merged
    only once, so replaying it cannot revert a later correction.
    """
    packets = header.select("packet_id").distinct()
    if warehouse.parts(MERGED_PACKETS):
        packets = broadcast_if_small(
            packets.join(warehouse.read(MERGED_PACKETS), "packet_id", "left_anti")
        )
        header = lookup(header, packets, ["packet_id"], "left_semi")
    candidates = checkpoint(
        visits.get_consistent_packet_rows(header).select(
            KEY, "packet_id", *VISIT_FIELDS
        )
    )
    rejected = lookup(
        header, candidates.select(KEY, "packet_id"), [KEY, "packet_id"], "left_anti"
    )
    rejected = rejected.selectExpr(
        "*", f"IF({HAS_KEY}, 'conflict', 'no key') AS reason"
    )
    incoming = visits.get_latest_row_per_key(candidates)

    warehouse.create(HEADER, incoming.schema)
    stored = warehouse.read(HEADER).selectExpr(KEY, f"{_VISIT_STRUCT} AS stored")
    run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.merge(HEADER_QUARANTINE, rejected, packets),
            lambda: warehouse.merge(HEADER, incoming, incoming.select(KEY)),
        ],
    )
    warehouse.append(MERGED_PACKETS, packets)
    outcome = f"IF(stored IS NULL, 'inserted', IF(stored = {_VISIT_STRUCT}, 'unchanged', 'updated'))"
    return incoming.join(stored, KEY, "left").selectExpr(KEY, f"{outcome} AS outcome")


def _submissions_table_name(table: str) -> str:
    return f"{table}_sends"


def replace_resent_rows(
    warehouse: Warehouse, table: str, typed_rows: DataFrame
) -> None:
    """Store each key's distinct rows from its latest packet, replacing those from earlier packets.

    A submissions table tracks which packets have sent each key, so replays are idempotent.
    """
    submissions = checkpoint(
        typed_rows.where(HAS_KEY).select(KEY, "packet_id").distinct()
    )
    warehouse.create(_submissions_table_name(table), submissions.schema)
    processed = warehouse.read(_submissions_table_name(table))
    newer_submissions = (
        visits.get_latest_packet_ids(submissions)
        .join(
            visits.get_latest_packet_ids(processed).toDF(KEY, "stored_packet"),
            KEY,
            "left",
        )
        .where("stored_packet IS NULL OR packet_id > stored_packet")
    )
    newer_submissions = broadcast_if_small(newer_submissions.select(KEY, "packet_id"))
    rows = lookup(
        typed_rows, newer_submissions, [KEY, "packet_id"], "left_semi"
    ).distinct()
    warehouse.merge(
        table, cluster_by_key(rows, KEY), stale=newer_submissions.select(KEY)
    )
    warehouse.append(
        _submissions_table_name(table),
        submissions.join(processed, [KEY, "packet_id"], "left_anti"),
    )


def read_with_resend_counts(warehouse: Warehouse, table: str) -> DataFrame:
    """Read a table maintained by ``replace_resent_rows``, adding each row's count of superseded packets."""
    submissions = warehouse.read(_submissions_table_name(table))
    counts = submissions.groupBy(KEY).agg(expr("count(*) - 1 AS n_superseded"))
    return lookup(warehouse.read(table), broadcast_if_small(counts), [KEY])


def build_header_history(header: DataFrame, packets: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each visit's header, using packet receipt times as validity bounds."""
    versions = lookup(
        visits.get_consistent_packet_rows(header),
        packets.select("packet_id", "received_at"),
        ["packet_id"],
        "inner",
    )
    return (
        OrderedGroups.of(
            versions.selectExpr(
                KEY, "packet_id", "received_at", f"{_VISIT_STRUCT} AS visit"
            ),
            [KEY],
            ["packet_id"],
        )
        .with_running(previous=agg_preceding("max", "struct(packet_id, visit)"))
        .where("NOT previous.visit <=> visit")
        .with_running(
            n_earlier=agg_preceding("sum", "1"),
            next=agg_following("min", "struct(packet_id, received_at)"),
        )
        .rows.selectExpr(
            KEY,
            "int(n_earlier + 1) AS version_no",
            "packet_id",
            "visit.*",
            "received_at AS valid_from",
            "next.received_at AS valid_to",
            "next IS NULL AS is_latest",
        )
    )


def refresh_regions(
    warehouse: Warehouse, points: DataFrame, grid: PolygonGrid
) -> DataFrame:
    """Sync the stored regions with a full snapshot of visit ``points`` and return the changes.

    Only new and moved points go through the spatial join. Keys without a point are deleted.
    """
    points = points.where("x IS NOT NULL").select(KEY, "x", "y")
    min_polygon_ids = "transform(layers, layer -> filter(polygons, p -> p.layer = layer)[0].polygon_id)"

    def with_regions(rows: DataFrame) -> DataFrame:
        located = grid.locate(rows).selectExpr(
            "*", "array_distinct(polygons.layer) AS layers"
        )
        return located.selectExpr(
            *rows.columns, f"map_from_arrays(layers, {min_polygon_ids}) AS regions"
        )

    warehouse.create(REGIONS, with_regions(points).schema)
    stored = warehouse.read(REGIONS).toDF(KEY, "old_x", "old_y", "old_regions")
    changed_points = points.join(stored, KEY, "full").where(
        "NOT (x <=> old_x AND y <=> old_y)"
    )
    changes = checkpoint(with_regions(changed_points))
    upserts = changes.where("x IS NOT NULL").select(KEY, "x", "y", "regions")
    warehouse.merge(REGIONS, upserts, stale=changes.select(KEY))

    layers = "array_union(map_keys(regions), coalesce(map_keys(old_regions), array()))"
    outcome = "IF(old_polygon_id IS NULL, 'added', IF(new_polygon_id IS NULL, 'removed', 'moved'))"
    return (
        changes.selectExpr("*", f"explode({layers}) AS layer")
        .selectExpr(
            KEY,
            "layer",
            "old_regions[layer] AS old_polygon_id",
            "regions[layer] AS new_polygon_id",
        )
        .where("NOT old_polygon_id <=> new_polygon_id")
        .selectExpr("*", f"{outcome} AS outcome")
    )


def delete_project(
    warehouse: Warehouse,
    project_keys: DataFrame,
    project: str | None,
    child_tables: Sequence[str],
) -> DataFrame:
    """Delete a project's packets, cascading to child rows in other packets that would be orphaned.

    Header rows are deleted last, so a rerun after an interruption can still find dependent child rows.
    Returns row counts for each table.
    """
    packets = project_keys.where(
        is_in("projectkey", [project] if project else [])
    ).selectExpr("packet_id", "true AS withdrawn")
    cascade_keys = checkpoint(
        lookup(warehouse.read(HEADER), packets, ["packet_id"])
        .groupBy(KEY)
        .agg(expr("count(withdrawn) = count(*) AS cascaded"))
        .where(f"cascaded AND NOT {is_missing(KEY)}")
    )
    packets, cascade_keys = broadcast_if_small(packets), broadcast_if_small(
        cascade_keys
    )

    def delete_rows(table: str) -> tuple:
        def read_flagged(parts: Sequence[Part] | None = None) -> DataFrame:
            return lookup(
                lookup(warehouse.read_parts(table, parts), packets, ["packet_id"]),
                cascade_keys,
                [KEY],
            )

        should_delete = "coalesce(withdrawn, cascaded, false)"
        *totals, part_numbers = (
            read_flagged()
            .selectExpr(
                "count(*)",
                "count(withdrawn)",
                "count_if(cascaded AND withdrawn IS NULL)",
                f"collect_set(IF({should_delete}, {PART_NO}, NULL))",
            )
            .first()
        )
        if affected := [
            part for part in warehouse.parts(table) if part.part_no in set(part_numbers)
        ]:
            warehouse.rewrite(
                table,
                read_flagged(affected)
                .where(f"NOT {should_delete}")
                .drop("withdrawn", "cascaded"),
                affected,
            )
        return table, project, *totals, warehouse.read(table).count()

    child_counts = run_concurrently(
        warehouse.spark, [partial(delete_rows, table) for table in child_tables]
    )
    return create_metadata_df(
        warehouse.spark,
        [*child_counts, delete_rows(HEADER)],
        """table_name string, projectkey string, rows_before bigint, rows_withdrawn bigint,
        rows_cascaded bigint, rows_after bigint""",
    )
