"""Approximate aggregations using fixed-size sketches, for queries that don't need exact results."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from plotmill.operators.joins import lookup
from plotmill.operators.minhash import find_similar_pairs
from plotmill.operators.visits import HAS_KEY, KEY
from plotmill.plans.quality import count_rows_by_key
from plotmill.plans.vegetation import IS_VALID_HEIGHT, IS_PLANT
from plotmill.sources.staged import Staged

KEY_SKETCHES = "key_sketches"

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# Quantiles have a relative rank error of at most 1/1000.
_QUANTILE_ACCURACY = 1_000
# The error in frequent-item counts is at most 3.5 / 16,384 of the total row count.
_MAX_ITEMS_TRACKED = 10_000

HEIGHT_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
OBSERVATION_COLUMNS = (KEY, "reckey", "pointnbr", "layer", "code")


def build_monthly_key_sketches(
    tables: Sequence[Staged], packets_df: DataFrame
) -> DataFrame:
    """Compute the row count and a mergeable HyperLogLog key ``sketch`` per table and month received."""
    packet_months_df = packets_df.selectExpr(
        "packet_id", "trunc(date(received_at), 'month') AS received_month"
    )
    return (
        lookup(
            count_rows_by_key(tables).where(HAS_KEY),
            packet_months_df,
            ["packet_id"],
            "inner",
        )
        .groupBy("table_name", "received_month")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr(f"hll_sketch_agg({KEY}, {_HLL_PRECISION}) AS sketch"),
        )
    )


def estimate_distinct_keys_by_month(sketches_df: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct key counts. Sketches for the same month are merged."""
    monthly_df = sketches_df.groupBy("table_name", "received_month").agg(
        expr("sum(n_rows) AS n_rows"), expr("hll_union_agg(sketch) AS sketch")
    )
    cumulative_sketch_sql = (
        "hll_union_agg(sketch) OVER (PARTITION BY table_name ORDER BY received_month)"
    )
    return monthly_df.selectExpr(
        "table_name",
        "received_month",
        "n_rows",
        "hll_sketch_estimate(sketch) AS keys_in_month",
        f"hll_sketch_estimate({cumulative_sketch_sql}) AS keys_to_date",
    )


def estimate_height_quantiles(heights_df: DataFrame) -> DataFrame:
    """Compute the count and approximate quantiles of valid heights per species."""
    quantiles_sql = ", ".join(map(str, HEIGHT_QUANTILES.values()))
    return (
        heights_df.where(f"species IS NOT NULL AND {IS_VALID_HEIGHT}")
        .groupBy("species")
        .agg(
            expr("count(*) AS n_heights"),
            expr(
                f"percentile_approx(height, array({quantiles_sql}), {_QUANTILE_ACCURACY}) AS found"
            ),
        )
        .selectExpr(
            "species",
            "n_heights",
            *(f"found[{i}] AS {name}" for i, name in enumerate(HEIGHT_QUANTILES)),
        )
    )


def find_frequent_species(lpi_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find species with at least ``min_share`` of all plant hits. May include some just below it."""
    # Lower the threshold by 10% so that an underestimated count cannot exclude a frequent species.
    threshold = 0.9 * min_share
    top_k_sql = f"approx_top_k(code, {math.ceil(1 / threshold)}, {_MAX_ITEMS_TRACKED})"
    return (
        lpi_df.where(IS_PLANT)
        .selectExpr(f"{top_k_sql} AS top", "count(*) AS total_hits")
        .selectExpr("inline(top) AS (code, est_hits)", "total_hits")
        .where(f"est_hits >= {threshold!r}D * total_hits")
    )


def find_similar_packets(lpi_df: DataFrame, threshold: float = 0.55) -> DataFrame:
    """Find near-duplicate packet pairs using MinHash on their point observations."""
    pairs_df = find_similar_pairs(
        lpi_df.where(HAS_KEY), "packet_id", OBSERVATION_COLUMNS, threshold
    )
    return pairs_df.toDF("packet_a", "packet_b", "similarity")
