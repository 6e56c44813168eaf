"""Encode and decode points as hexadecimal well-known binary (WKB) using only arithmetic.

Scaling a double by a power of two is exact, so conversion is lossless in both directions.
"""

from __future__ import annotations

WGS_84 = 4326

# Five-byte point headers: byte order, then geometry type, with or without the SRID flag.
BIG_ENDIAN_POINT = "0000000001"
BIG_ENDIAN_SRID_POINT = "0020000001"
LITTLE_ENDIAN_POINT = "0101000000"
LITTLE_ENDIAN_SRID_POINT = "0101000020"

_IMPLICIT_BIT = 2**52


def is_point(text: str) -> str:
    """Check whether the text has the layout of a hex WKB point, in either byte order or letter case."""
    plain_header = f"{BIG_ENDIAN_POINT}|{LITTLE_ENDIAN_POINT}"
    srid_header = (
        rf"(?:{BIG_ENDIAN_SRID_POINT}|{LITTLE_ENDIAN_SRID_POINT})\p{{XDigit}}{{8}}"
    )
    return rf"{text} RLIKE r'\A(?:{plain_header}|{srid_header})\p{{XDigit}}{{32}}\z'"


def swap_bytes(hex_digits: str, n_bytes: int) -> str:
    """Reverse the byte order of a hex string."""
    reversed_groups = "".join(f"${group}" for group in range(n_bytes, 0, -1))
    return f"regexp_replace({hex_digits}, '{'(..)' * n_bytes}', '{reversed_groups}')"


def double_to_hex(value: str) -> str:
    """Encode a finite double as 16 big-endian hex digits."""
    magnitude = f"abs({value})"
    rounded_log2 = f"rint(log2({magnitude}))"
    exponent = f"greatest(bigint({rounded_log2}) - int(pow(2, {rounded_log2}) > {magnitude}), -1022)"
    significand = f"bigint({magnitude} / pow(2, {exponent}) * {_IMPLICIT_BIT}D)"
    # Use the reciprocal so that negative zero keeps its sign.
    sign = f"shiftleft(bigint(pow({value}, -1) < 0), 63)"
    return f"lpad(hex({sign} | (shiftleft({exponent} + 1022, 52) + {significand})), 16, '0')"


def hex_to_bits(hex_digits: str) -> str:
    """Convert up to 16 big-endian hex digits to a signed 64-bit integer."""
    return f"bigint(conv({hex_digits}, 16, -10))"


def bits_to_double(bits: str) -> str:
    """Reinterpret 64 bits as an IEEE 754 double, returning null for infinities and NaN."""
    exponent = f"(shiftright({bits}, 52) & 2047)"
    significand = (
        f"(({bits} & {_IMPLICIT_BIT - 1}) + IF({exponent} = 0, 0, {_IMPLICIT_BIT}))"
    )
    magnitude = f"{significand} * pow(2, greatest({exponent}, 1) - 1075)"
    return f"IF({exponent} = 2047, NULL, IF({bits} < 0, -1D, 1D) * {magnitude})"


def encode_point(x: str, y: str) -> str:
    """Encode a point as big-endian WKB, returning null if either coordinate is null."""
    return f"concat('{BIG_ENDIAN_POINT}', {double_to_hex(x)}, {double_to_hex(y)})"


def encode_point_with_srid(x: str, y: str, srid: int = WGS_84) -> str:
    """Encode a point as little-endian extended WKB (EWKB), the hex format that PostGIS reads and writes."""
    header = LITTLE_ENDIAN_SRID_POINT + srid.to_bytes(4, "little").hex().upper()
    coordinates = ", ".join(swap_bytes(double_to_hex(value), 8) for value in (x, y))
    return f"concat('{header}', {coordinates})"
