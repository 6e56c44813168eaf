"""SQL expressions that parse raw text cells and detect missing or invalid values.

Spark's casts accept more than the input format allows (``1d``, ``Infinity``, ``2021``), so a regex
guards each cast. A non-missing cell that doesn't match its field's format is *invalid* and becomes null.
"""

from __future__ import annotations

from plotmill.functions.text import is_in

# Missing-value markers exported by spreadsheets and statistics packages.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Tokens whose presence in a bit column determines how its other cells are parsed.
BIT_TOKENS = {
    "has_true_false": ("TRUE", "FALSE"),
    "has_y_n": ("Y", "N"),
    "has_zero": ("0",),
}

DIGITS = r"[+-]?\d+"
INTEGER = rf"{DIGITS}(?:\.0*)?"
NUMBER = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
SHORT_DECIMAL = r"-?\d{1,18}(?:\.\d+)?"
ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
MONTH_FIRST_DATE = r"\d\d?/\d\d?/(?!0000)\d{4}"


def matches_pattern(cell: str, pattern: str) -> str:
    """Check whether the entire cell matches ``pattern``, ignoring leading and trailing spaces."""
    return rf"{cell} RLIKE r'\A *{pattern} *\z'"


def is_missing(cell: str) -> str:
    return f"({cell} IS NULL OR {is_in(cell, MISSING_TOKENS)})"


def is_invalid(cell: str, parsed_value: str) -> str:
    """Check whether a non-missing cell failed to parse."""
    return f"({parsed_value} IS NULL AND NOT {is_missing(cell)})"


def as_text(cell: str) -> str:
    return f"IF({is_in(cell, MISSING_TOKENS)}, NULL, {cell})"


def as_integer(cell: str, target_type: str = "int") -> str:
    """Parse an integer, including forms like ``3.0``, without converting through floating point."""
    cast_expr = f"try_cast(substring_index({cell}, '.', 1) AS {target_type})"
    return f"IF({matches_pattern(cell, INTEGER)}, {cast_expr}, NULL)"


def as_number(cell: str) -> str:
    """Parse a finite double. Short decimals cannot overflow, so they skip the range check."""
    cast_expr = f"try_cast({cell} AS double)"
    is_finite = (
        f"{matches_pattern(cell, NUMBER)} AND abs({cast_expr}) < double('Infinity')"
    )
    return f"IF({matches_pattern(cell, SHORT_DECIMAL)} OR ({is_finite}), {cast_expr}, NULL)"


def as_date(cell: str, target_type: str = "date") -> str:
    """Parse a valid calendar date in ISO or month/day/year format, without time zone conversion."""
    year = f"substring_index(trim({cell}), '/', -1)"
    month_day = f"replace(substring_index(trim({cell}), '/', 2), '/', '-')"
    return f"""try_cast(CASE
        WHEN {matches_pattern(cell, ISO_DATE)} THEN {cell}
        WHEN {matches_pattern(cell, MONTH_FIRST_DATE)} THEN concat({year}, '-', {month_day})
    END AS {target_type})"""


def as_bit(cell: str, has_true_false: str, has_y_n: str, has_zero: str) -> str:
    """Parse a boolean cell as 1 or 0, based on the tokens found in the same column and packet.

    Once a token pair is detected, cells are matched by substring. For example, ``YES`` is true
    in a column that uses ``Y`` and ``N`` but invalid on its own.
    """

    def match_tokens(true_token: str, false_token: str) -> str:
        return f"IF(contains({cell}, '{true_token}'), 1, IF(contains({cell}, '{false_token}'), 0, NULL))"

    return f"""CASE
        WHEN {cell} = '0' THEN 0
        WHEN {cell} = '1' THEN 1
        WHEN {is_missing(cell)} OR NOT ({has_true_false} OR {has_y_n}) THEN NULL
        WHEN {has_zero} AND contains({cell}, '0') THEN 0
        WHEN {has_true_false} THEN {match_tokens(*BIT_TOKENS["has_true_false"])}
        ELSE {match_tokens(*BIT_TOKENS["has_y_n"])}
    END"""


def as_typed_value(cell: str, field_type: str) -> str:
    """Parse a cell as ``field_type``. ``bit`` is unsupported because it needs column-level context."""
    match field_type:
        case "text":
            return as_text(cell)
        case "smallint" | "int" | "bigint":
            return as_integer(cell, field_type)
        case "number":
            return as_number(cell)
        case "date":
            return as_date(cell)
        case "timestamp":
            return as_date(cell, "timestamp_ntz")
    raise ValueError(f"A cell of kind {field_type!r} cannot be typed by itself.")
