"""Deduplicate plot visit rows across repeated and corrected packets.

A visit's *current* rows in a table are its distinct rows from the latest packet (highest
``packet_id``) containing its key. A visit is *unambiguous* if it has exactly one current row. All
operators here use partial aggregation or skew-safe joins, so they tolerate heavily skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from plotmill.functions.text import quoted
from plotmill.operators.joins import lookup, broadcast_if_small

KEY = "primarykey"
HAS_KEY = f"{KEY} IS NOT NULL"


def _value_columns(df: DataFrame) -> list[str]:
    return [
        quoted(name) for name in df.columns if name.lower() not in ("packet_id", KEY)
    ]


def _value_columns_sql(df: DataFrame) -> str:
    return ", ".join(_value_columns(df))


def get_latest_packet_ids(df: DataFrame) -> DataFrame:
    """Return the highest ``packet_id`` for each non-null key."""
    return df.where(HAS_KEY).groupBy(KEY).agg(expr("max(packet_id) AS packet_id"))


def filter_to_latest_packet(df: DataFrame) -> DataFrame:
    """Keep the rows from each key's latest packet, including duplicates."""
    return lookup(
        df,
        broadcast_if_small(get_latest_packet_ids(df)),
        [KEY, "packet_id"],
        "left_semi",
    )


def get_latest_row_per_key(df: DataFrame) -> DataFrame:
    """Return the row from each key's latest packet. The input must be unique per key and packet."""
    latest = expr(
        f"max_by(struct(packet_id, {_value_columns_sql(df)}), packet_id) AS latest"
    )
    return df.groupBy(KEY).agg(latest).select(KEY, "latest.*")


def get_unambiguous_rows(typed_df: DataFrame) -> DataFrame:
    """Return the current row for each key that has exactly one.

    Rows are compared by a 124-bit hash and each column is aggregated separately, so only the
    columns used downstream are shuffled.
    """
    # xxhash64 skips nulls, so without null flags the same value in adjacent columns could collide.
    hash_inputs = ", ".join(
        f"{name}, {name} IS NULL" for name in _value_columns(typed_df)
    )
    hash_exprs = [
        f"CAST(xxhash64({half}, {hash_inputs}) >>> 2 AS decimal(19)) AS _half_{half}"
        for half in (0, 1)
    ]
    # Putting the packet id in the leading digits makes the min and max hash both come from the latest packet.
    packet_prefix = f"CAST(packet_id AS decimal(19)) * {2**62}BD"
    hash_checks = [
        f"max({packet_prefix} + _half_{half}) + max({packet_prefix} - _half_{half}) = 2 * max({packet_prefix})"
        for half in (0, 1)
    ]
    return (
        typed_df.where(HAS_KEY)
        .selectExpr("*", *hash_exprs)
        .groupBy(KEY)
        .agg(
            expr(f"{' AND '.join(hash_checks)} AS _agrees"),
            expr("max(packet_id) AS packet_id"),
            *(
                expr(f"max_by({name}, packet_id) AS {name}")
                for name in _value_columns(typed_df)
            ),
        )
        .where("_agrees")
        .drop("_agrees")
    )


def flag_first_loaded(loaded_df: DataFrame, key: str = KEY) -> DataFrame:
    """Add ``is_first``, which marks the row with the lowest ``(packet_id, record_no)`` for each key."""
    load_order = "struct(packet_id, record_no)"
    first_loaded_df = loaded_df.groupBy(key).agg(expr(f"min({load_order}) AS _first"))
    return lookup(loaded_df, first_loaded_df, [key]).selectExpr(
        "* EXCEPT (_first)", f"_first <=> {load_order} AS is_first"
    )


def get_consistent_packet_rows(typed_df: DataFrame) -> DataFrame:
    """Return one row per key and packet, provided the packet's rows for that key are all identical."""
    row_struct = f"struct({_value_columns_sql(typed_df)})"
    min_max_df = (
        typed_df.where(HAS_KEY)
        .groupBy(KEY, "packet_id")
        .agg(
            expr(f"max({row_struct}) AS greatest"), expr(f"min({row_struct}) AS least")
        )
    )
    return min_max_df.where("greatest = least").select(KEY, "packet_id", "greatest.*")


def join_indicators(header_df: DataFrame, indicators_df: DataFrame) -> DataFrame:
    """Join header rows to indicator measures for visits that are unambiguous in both typed tables."""
    return get_unambiguous_rows(header_df).join(
        get_unambiguous_rows(indicators_df).drop("packet_id"), KEY
    )
