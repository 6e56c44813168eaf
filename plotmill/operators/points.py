"""Point conversions between coordinate columns and well-known binary (WKB) geometry.

All spatial operators expect the point in columns ``x`` and ``y``, both null if it is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from plotmill.functions import wkb
from plotmill.model import GEOMETRY, LATITUDE, LONGITUDE


def _with_coordinates(df: DataFrame, x: str, y: str) -> DataFrame:
    return df.selectExpr(
        "*", f"nvl2({y}, {x}, NULL) AS x", f"nvl2({x}, {y}, NULL) AS y"
    )


def with_header_point(header: DataFrame) -> DataFrame:
    """Add ``x`` and ``y`` from the typed header's longitude and latitude, without reprojecting."""
    return _with_coordinates(header, LONGITUDE, LATITUDE)


def with_stored_point(df: DataFrame, column: str = GEOMETRY) -> DataFrame:
    """Decode a hex-encoded WKB point column into ``x``, ``y`` and ``srid`` (null if absent)."""

    def read_bits(start: int, n_bytes: int) -> str:
        hex_digits = f"substring(_point, {start}, {2 * n_bytes})"
        swapped_digits = wkb.swap_bytes(hex_digits, n_bytes)
        return wkb.hex_to_bits(
            f"IF(startswith(_point, '00'), {hex_digits}, {swapped_digits})"
        )

    signed_srid = f"int(shiftright(shiftleft({read_bits(11, 4)}, 32), 32))"
    decoded_df = (
        df.selectExpr("*", f"IF({wkb.is_point(column)}, {column}, NULL) AS _point")
        .selectExpr(
            "*", f"{read_bits(-32, 8)} AS _x_bits", f"{read_bits(-16, 8)} AS _y_bits"
        )
        .selectExpr(
            "*",
            f"{wkb.bits_to_double('_x_bits')} AS _x",
            f"{wkb.bits_to_double('_y_bits')} AS _y",
        )
    )
    return (
        _with_coordinates(decoded_df, "_x", "_y")
        .selectExpr(
            "*",
            f"IF(x IS NOT NULL AND length(_point) = 50, {signed_srid}, NULL) AS srid",
        )
        .drop("_point", "_x_bits", "_y_bits", "_x", "_y")
    )


def with_wkb_geometry(header: DataFrame) -> DataFrame:
    """Encode the header's point as standard WKB in the geometry column, and add ``srid``.

    NAD83 and WGS 84 differ by only a metre or two, so coordinates are tagged as WGS 84 without reprojecting.
    """
    has_point = f"{LONGITUDE} IS NOT NULL AND {LATITUDE} IS NOT NULL"
    return header.withColumns(
        {
            GEOMETRY: expr(wkb.encode_point(LONGITUDE, LATITUDE)),
            "srid": expr(f"IF({has_point}, {wkb.WGS_84}, NULL)"),
        }
    )


def relabel_srid(
    df: DataFrame, srid: int = wkb.WGS_84, column: str = GEOMETRY
) -> DataFrame:
    """Set each stored point's SRID without reprojecting, keeping the previous one in ``old_srid``.

    Values that are not points become null.
    """
    return (
        with_stored_point(df.drop("old_srid"), column)
        .withColumn(column, expr(wkb.encode_point_with_srid("x", "y", srid)))
        .withColumnRenamed("srid", "old_srid")
        .drop("x", "y")
    )
