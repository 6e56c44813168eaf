"""Project and packet reports: catalog, resubmissions and quality control samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from plotmill.functions.text import strip_control
from plotmill.model import HEADER, PROJECTS
from plotmill.operators.components import connected_components
from plotmill.operators.joins import lookup
from plotmill.operators.ordered import OrderedGroups, agg_preceding, agg_group
from plotmill.operators.polygons import PolygonGrid, in_layer
from plotmill.operators.visits import HAS_KEY, KEY
from plotmill.plans.load import KEY_CLAIMS, LEDGER
from plotmill.sinks.warehouse import Warehouse
from plotmill.storage import checkpoint


def find_project_with_most_packets(project_keys: DataFrame) -> str | None:
    """Return the project key with the most packets, breaking ties by code point order."""
    counts = project_keys.where("projectkey IS NOT NULL").groupBy("projectkey").count()
    top_project = counts.orderBy(desc("count"), "projectkey").first()
    return top_project.projectkey if top_project else None


def summarize_stored_projects(warehouse: Warehouse) -> DataFrame:
    """Return each loaded project with its packet count and whether it has any valid header rows."""
    projects = warehouse.read(PROJECTS)
    packet_counts = (
        warehouse.read(KEY_CLAIMS)
        .where(f"table_name = '{PROJECTS}'")
        .groupBy(expr(f"{strip_control('record_key')} AS ProjectKey"))
        .agg(expr("count(DISTINCT packet_id) AS n_packets"))
    )
    header_flags = (
        warehouse.read(LEDGER)
        .where(f"table_name = '{HEADER}' AND rows_read > rows_bad")
        .selectExpr(
            f"{strip_control('projectkey')} AS projectkey", "true AS has_header"
        )
        .distinct()
    )
    return (
        projects.join(packet_counts, "ProjectKey")
        .join(header_flags, "ProjectKey", "left")
        .fillna({"has_header": False})
    )


def catalog(projects: DataFrame, visits: DataFrame, polygons: DataFrame) -> DataFrame:
    """Summarize each project's packets and the count, date range and states of its resolved visits."""
    projects = projects.where("projectkey IS NOT NULL")
    packet_stats = projects.groupBy("projectkey").agg(
        expr("count(*) AS n_packets"), expr("max(received_at) AS last_received_at")
    )
    state_grid = PolygonGrid.of(in_layer(polygons, "state"), ["stusps"])
    visits_with_state = state_grid.label(
        visits.select("packet_id", "plotid", "datevisited", "x", "y"),
        {"state": ("state", "stusps")},
    )
    visit_stats = (
        lookup(
            visits_with_state,
            projects.select("packet_id", "projectkey"),
            ["packet_id"],
            "inner",
        )
        .groupBy("projectkey")
        .agg(
            expr("count(*) AS n_visits"),
            expr("count(DISTINCT plotid) AS n_plots"),
            expr("min(datevisited) AS first_visited"),
            expr("max(datevisited) AS last_visited"),
            expr("array_join(sort_array(collect_set(state)), ',') AS states"),
        )
    )
    return packet_stats.join(visit_stats, "projectkey", "left").fillna(
        {"n_visits": 0, "n_plots": 0, "states": ""}
    )


def group_packets_by_shared_keys(header_keys: DataFrame) -> DataFrame:
    """Group packets that share visit keys, directly or transitively."""
    submissions = header_keys.select("packet_id", KEY).distinct()
    # Linking each packet to the key's first packet needs one edge per submission rather than one per pair.
    first_packets = submissions.groupBy(KEY).agg(expr("min(packet_id) AS first_sender"))
    edges = checkpoint(
        lookup(submissions, first_packets, [KEY])
        .groupBy("packet_id", "first_sender")
        .agg(expr(f"count_if({HAS_KEY} AND packet_id = first_sender) AS n_new_keys"))
    )
    components = connected_components(
        edges.selectExpr("packet_id AS a", "first_sender AS b")
    )
    packets = (
        edges.groupBy("packet_id")
        .agg(expr("sum(n_new_keys) AS n_new_keys"))
        .join(components.toDF("packet_id", "component"), "packet_id", "left")
        .withColumn("component", expr("coalesce(component, packet_id)"))
    )
    groups = packets.groupBy("component").agg(
        expr("min(packet_id) AS group_id"),
        expr("count(*) AS group_size"),
        expr("sum(n_new_keys) AS group_keys"),
    )
    return lookup(packets, groups, ["component"]).drop("component", "n_new_keys")


def draw_stratified_sample(
    visits: DataFrame, project_keys: DataFrame, one_in_n: int = 10
) -> DataFrame:
    """Sample ``1 / one_in_n`` of each project's visits, rounded up, in order of key hash.

    The sample is deterministic, and its weights sum to the total number of visits.
    """
    hashed_visits = lookup(
        visits.select(KEY, "packet_id"), project_keys, ["packet_id"]
    ).selectExpr(KEY, "projectkey", f"sha2({KEY}, 256) AS digest")
    sample_size = f"((n_visits + {one_in_n - 1}) div {one_in_n})"
    return (
        OrderedGroups.of(hashed_visits, ["projectkey"], ["digest"])
        .with_running(n_lower=agg_preceding("sum", "1"), n_visits=agg_group("sum", "1"))
        .rows.where(f"n_lower < {sample_size}")
        .selectExpr(
            KEY,
            "projectkey",
            "n_lower + 1 AS draw_no",
            "n_visits",
            f"n_visits / {sample_size} AS weight",
        )
    )
