"""Packet filtering and referential integrity checks between child and header rows within a packet."""

from __future__ import annotations

from pyspark.sql import DataFrame

from plotmill.operators.joins import lookup, broadcast_if_small


def filter_by_packets(df: DataFrame, packets: DataFrame) -> DataFrame:
    """Return the rows whose ``packet_id`` appears in ``packets``.

    IDs increase over time, so a range filter on them lets the scan skip most older files.
    """
    packet_ids = broadcast_if_small(packets.select("packet_id").distinct())
    min_id, max_id = packet_ids.selectExpr("min(packet_id)", "max(packet_id)").first()
    return lookup(
        df.where(df.packet_id.between(min_id, max_id)),
        packet_ids,
        ["packet_id"],
        "left_semi",
    )


def _parent_keys(header: DataFrame, key: str) -> DataFrame:
    return broadcast_if_small(header.select("packet_id", key).distinct())


def drop_orphans(
    df: DataFrame, header: DataFrame, key: str = "primarykey"
) -> DataFrame:
    """Keep the rows whose key matches a header row in the same packet. Null keys never match."""
    return lookup(df, _parent_keys(header, key), ["packet_id", key], "left_semi")


def find_orphans(
    df: DataFrame, header: DataFrame, key: str = "primarykey"
) -> DataFrame:
    """Return the rows that ``drop_orphans`` would drop."""
    return lookup(df, _parent_keys(header, key), ["packet_id", key], "left_anti")


def flag_orphans(
    df: DataFrame, header: DataFrame, key: str = "primarykey"
) -> DataFrame:
    """Add ``is_orphan``, true for rows with no matching header row in the same packet."""
    parent_keys = _parent_keys(header, key).selectExpr("*", "false AS is_orphan")
    return lookup(df, parent_keys, ["packet_id", key]).fillna({"is_orphan": True})
