"""Aggregate typed observations into cover, gap and height indicators.

A *pin* is one drop of the sampling pin, identified by its line reading (``reckey``) and its point
number (``pointnbr``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from plotmill.functions.text import ascii_lower, is_in
from plotmill.operators import visits
from plotmill.operators.joins import lookup, union_all
from plotmill.operators.ordered import (
    MEDIAN,
    OrderedGroups,
    agg_following,
    agg_preceding,
    merge_intervals,
    agg_group,
    with_middle_values,
)
from plotmill.operators.polygons import PolygonGrid, in_layer
from plotmill.operators.visits import HAS_KEY, KEY
from plotmill.plans.assemble import ScanResult
from plotmill.sources.csv_files import case_by_table_sql

# Layers that record plant hits; the only other layer is the soil surface.
PLANT_LAYERS = ("TopCanopy", "Lower1", "Lower2", "Lower3")
IS_PLANT = f"({is_in('layer', PLANT_LAYERS)} AND code IS NOT NULL)"
IS_BARE_SOIL = "(layer = 'SoilSurface' AND code = 'S')"

# Crews enter 0, -1 and 9999 as sentinel values for "no plant" and "no reading".
IS_VALID_HEIGHT = "(height > 0 AND height < 9999)"

# Canopy gap classes and their bounds in centimetres.
GAP_CLASSES = {
    "cm_25_50": "BETWEEN 25 AND 50",
    "cm_51_100": "BETWEEN 51 AND 100",
    "cm_101_200": "BETWEEN 101 AND 200",
    "cm_over_200": "> 200",
}

ECOREGION_LEVELS = ("na_l1name", "na_l2name", "us_l3name", "us_l4name")

INVENTORY = "dataSpeciesInventory"
SPECIES_TABLES = (INVENTORY, "geoSpecies", "dataHeight", "dataLPI")

_HAS_PIN_KEY = "(reckey IS NOT NULL AND pointnbr IS NOT NULL)"
_VISIT_PACKET_KEY = [KEY, "packet_id"]


def plot_cover(lpi_df: DataFrame) -> DataFrame:
    """Compute the percentages of pins hitting a plant and only bare soil in each visit's latest packet."""
    pins_df = (
        lpi_df.where(HAS_KEY)
        .groupBy(*_VISIT_PACKET_KEY, "reckey", "pointnbr")
        .agg(
            expr(f"count_if({IS_PLANT}) > 0 AS plant"),
            expr(f"count_if({IS_BARE_SOIL}) > 0 AS soil"),
        )
    )
    # Aggregate every packet, then keep the latest per visit, to avoid a join back to the input rows.
    pin_counts_df = pins_df.groupBy(*_VISIT_PACKET_KEY).agg(
        expr(f"count_if({_HAS_PIN_KEY}) AS n_pins"),
        expr(f"count_if({_HAS_PIN_KEY} AND plant) AS n_foliar"),
        expr(f"count_if({_HAS_PIN_KEY} AND soil AND NOT plant) AS n_bare"),
    )
    return (
        visits.get_latest_row_per_key(pin_counts_df)
        .where("n_pins > 0")
        .selectExpr(
            *_VISIT_PACKET_KEY,
            "n_pins",
            "100D * n_foliar / n_pins AS foliar_pct",
            "100D * n_bare / n_pins AS bare_pct",
        )
    )


def species_cover(lpi_df: DataFrame) -> DataFrame:
    """Compute pin hits, percent cover and rank per species in each visit's latest packet."""
    # Also emit each row with a null species, so one aggregation counts both species hits and total pins.
    hits_df = (
        lpi_df.where(HAS_KEY)
        .selectExpr(
            *_VISIT_PACKET_KEY,
            "reckey",
            "pointnbr",
            f"explode(IF({IS_PLANT}, array(NULL, code), array(NULL))) AS species",
        )
        .distinct()
        .groupBy(*_VISIT_PACKET_KEY, "species")
        .agg(expr(f"count_if({_HAS_PIN_KEY}) AS n_hits"))
    )
    # Each window partition has only one row per species, regardless of the number of observations.
    partition_sql = f"PARTITION BY {', '.join(_VISIT_PACKET_KEY)}"
    ranked_df = hits_df.selectExpr(
        "*",
        f"max(n_hits) OVER ({partition_sql}) AS n_pins",
        f"rank() OVER ({partition_sql} ORDER BY species IS NULL, n_hits DESC) AS cover_rank",
    )
    return (
        lookup(
            ranked_df,
            visits.get_latest_packet_ids(lpi_df),
            _VISIT_PACKET_KEY,
            "left_semi",
        )
        .where("species IS NOT NULL AND n_hits > 0")
        .selectExpr(
            KEY,
            "species",
            "n_hits",
            "100D * n_hits / n_pins AS cover_pct",
            "cover_rank",
        )
    )


def sum_gaps_by_size_class(gaps_df: DataFrame) -> DataFrame:
    """Sum canopy gap lengths (cm) by size class in each visit's latest packet, after merging overlaps."""
    canopy_df = visits.filter_to_latest_packet(gaps_df).where(
        "rectype = 'C' AND reckey IS NOT NULL AND gapstart < gapend"
    )
    return (
        merge_intervals(canopy_df, [KEY, "reckey"], "gapstart", "gapend")
        .selectExpr(KEY, "bigint(gapend) - gapstart AS size")
        .groupBy(KEY)
        .agg(
            expr("count(*) AS n_gaps"),
            expr("max(size) AS largest_cm"),
            *(
                expr(f"sum(IF(size {bounds}, size, 0)) AS {name}")
                for name, bounds in GAP_CLASSES.items()
            ),
        )
    )


def find_invalid_gaps(gaps_df: DataFrame) -> DataFrame:
    """Return each line's distinct invalid gaps, flagged as ``backwards``, ``off_line`` or ``overlap``."""
    line_keys = ["packet_id", KEY, "reckey", "rectype"]
    interval_cols = ["gapstart", "gapend"]
    distinct_df = (
        gaps_df.dropna(subset=[*line_keys, *interval_cols])
        .groupBy(*line_keys, *interval_cols)
        .agg(expr("max(linelengthamount) AS metres"))
    )
    groups = OrderedGroups.of(distinct_df, line_keys, interval_cols).with_running(
        line_metres=agg_group("max", "metres"),
        reach=agg_preceding("max", "IF(gapstart < gapend, gapend, NULL)"),
        next_start=agg_following("min", "IF(gapstart < gapend, gapstart, NULL)"),
    )
    fault_sql = """CASE
        WHEN gapend <= gapstart THEN 'backwards'
        WHEN gapstart < 0 OR gapend > 100L * line_metres THEN 'off_line'
        WHEN reach > gapstart OR next_start < gapend THEN 'overlap'
    END"""
    return groups.rows.selectExpr(
        *line_keys, *interval_cols, f"{fault_sql} AS fault"
    ).where("fault IS NOT NULL")


def summarize_heights(heights_df: DataFrame) -> DataFrame:
    """Compute the mean, exact median and maximum height per growth form in each visit's latest packet."""
    group_keys = [KEY, "growthform"]
    counts_df = (
        visits.filter_to_latest_packet(heights_df)
        .where(IS_VALID_HEIGHT)
        .distinct()
        .groupBy(
            KEY, expr(f"{ascii_lower('trim(growthform)')} AS growthform"), "height"
        )
        .agg(expr("count(*) AS n"), expr("min(species) AS species"))
    )
    return (
        with_middle_values(counts_df, group_keys, "height", "n")
        .groupBy(*group_keys)
        .agg(
            expr("sum(n) AS n_heights"),
            expr("sum(n * height) / sum(n) AS mean_cm"),
            expr(f"{MEDIAN} AS median_cm"),
            expr("max(height) AS max_cm"),
            expr("max_by(species, height) AS tallest_species"),
        )
    )


def crosscheck_foliar_cover(
    indicators_df: DataFrame, lpi_df: DataFrame, project_keys_df: DataFrame
) -> DataFrame:
    """Compare reported foliar cover with the cover computed from point observations, per project."""
    reported_df = visits.get_unambiguous_rows(indicators_df).where(
        "totalfoliarcover IS NOT NULL"
    )
    joined_df = reported_df.join(plot_cover(lpi_df).select(KEY, "foliar_pct"), KEY)
    return (
        lookup(joined_df, project_keys_df, ["packet_id"])
        .groupBy("projectkey")
        .agg(
            expr("count(*) AS n_visits"),
            expr("avg(totalfoliarcover) AS mean_reported"),
            expr("avg(foliar_pct) AS mean_measured"),
            expr("avg(abs(totalfoliarcover - foliar_pct)) AS mean_abs_diff"),
        )
    )


def rollup_cover_by_ecoregion(
    visits_df: DataFrame, polygons_df: DataFrame
) -> DataFrame:
    """Compute mean cover for visits with coordinates, overall (``depth`` 0) and at each ecoregion level."""
    grid = PolygonGrid.of(in_layer(polygons_df, "ecoregion"), ECOREGION_LEVELS)
    labels = {name: ("ecoregion", name) for name in ("polygon_id", *ECOREGION_LEVELS)}
    labelled_df = grid.label(
        visits_df.select("totalfoliarcover", "baresoilcover", "x", "y"), labels
    )
    # The aggregates ignore visits outside all ecoregions, since filtering them out would re-evaluate the
    # spatial predicate. The placeholder row is needed because a rollup of empty input has no grand total.
    placeholder_df = visits_df.sparkSession.sql("SELECT bigint(NULL) AS polygon_id")
    depth_sql = " + ".join(f"1 - grouping({level})" for level in ECOREGION_LEVELS)
    return (
        union_all([labelled_df, placeholder_df])
        .rollup(*ECOREGION_LEVELS)
        .agg(
            expr(f"{depth_sql} AS depth"),
            expr("count(polygon_id) AS n_visits"),
            expr("avg(nvl2(polygon_id, totalfoliarcover, NULL)) AS mean_foliar"),
            expr("avg(nvl2(polygon_id, baresoilcover, NULL)) AS mean_bare"),
        )
        .where("depth = 0 OR n_visits > 0")
        .select("depth", *ECOREGION_LEVELS, "n_visits", "mean_foliar", "mean_bare")
    )


def compute_revisit_change(visits_df: DataFrame) -> DataFrame:
    """Compute the change in cover since the previous visit to the same plot, excluding first visits."""
    visit_cols = ["datevisited", KEY, "totalfoliarcover", "baresoilcover"]
    dated_df = visits_df.dropna(subset=["plotid", "datevisited"]).select(
        "plotid", *visit_cols
    )
    return (
        OrderedGroups.of(dated_df, ["plotid"], ["datevisited", KEY])
        .with_running(previous=agg_preceding("max", f"struct({', '.join(visit_cols)})"))
        .rows.where("previous IS NOT NULL")
        .selectExpr(
            KEY,
            "plotid",
            "datevisited",
            f"previous.{KEY} AS previous_key",
            "datediff(datevisited, previous.datevisited) AS days_between",
            "totalfoliarcover - previous.totalfoliarcover AS foliar_change",
            "baresoilcover - previous.baresoilcover AS bare_change",
        )
    )


def species_lists(scanned: ScanResult) -> DataFrame:
    """Count the species found by any method, and those missing from the inventory, per packet and visit."""
    method_bits = {table: 1 << i for i, table in enumerate(SPECIES_TABLES)}
    species_methods_df = (
        scanned.records.selectExpr(
            "*",
            *(
                f"{scanned.field(name)} AS {name}"
                for name in ("Species", "Layer", "Code")
            ),
        )
        .selectExpr(
            "packet_id",
            f"record_key AS {KEY}",
            f"IF({IS_PLANT}, code, species) AS species",
            f"IF(fate = 'accepted', {case_by_table_sql(method_bits)}, 0) AS method",
        )
        .groupBy("packet_id", KEY, "species")
        .agg(
            expr(f"bit_or(IF({HAS_KEY} AND species IS NOT NULL, method, 0)) AS methods")
        )
        .where("methods != 0")
    )
    in_inventory_sql = f"methods & {method_bits[INVENTORY]} != 0"
    return species_methods_df.groupBy("packet_id", KEY).agg(
        expr("count(*) AS n_species"),
        expr(f"count_if({in_inventory_sql}) AS n_inventory"),
        expr(f"count_if(NOT {in_inventory_sql}) AS n_overlooked"),
        expr("bit_count(bit_or(methods)) AS n_methods"),
    )
