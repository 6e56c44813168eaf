"""SQL expressions that split CSV text into records and cells.

A quote is an opening quote only at the start of a cell, and an unterminated quoted cell extends to
the end of the file. Every repeated group is possessive, so matching takes linear time and constant
stack space regardless of cell length.
"""

from __future__ import annotations

# A quoted string, excluding its closing quote.
_QUOTED = r'"(?:[^"]+|"")*+'
# A carriage return that is not part of a line ending is treated as data.
_LONE_CR = r"\r(?!\n|\z)"
LINE_ENDS = r"(?:\r?\n)*+"
RECORD = rf'(?:[^"\r\n]+|(?<![^,\n]){_QUOTED}"?|"|{_LONE_CR})++'
_CELL_IN_TEXT = rf'(?:{_QUOTED}"?)?+(?:[^,\r\n]+|{_LONE_CR})*+'
_CELL_AFTER_COMMA = rf',({_QUOTED}(?:"[^,]+)?|[^,]*)"?'


def split_records(text: str) -> str:
    """Split CSV text into records, dropping line endings and empty lines."""
    return f"regexp_extract_all({text}, r'{RECORD}', 0)"


def extract_column(text: str, position: str) -> str:
    """Extract each record's raw cell at 1-based ``position``. Much cheaper than splitting every record."""
    pattern_prefix = f"(?:(?:{_CELL_IN_TEXT},){{"
    pattern_suffix = f"}}+({_CELL_IN_TEXT}))?+(?:{RECORD})?+{LINE_ENDS}"
    return f"regexp_extract_all({text}, concat(r'{pattern_prefix}', string({position} - 1), r'{pattern_suffix}'), 1)"


def split_cells(record: str) -> str:
    """Split a record into cells. Quoted cells keep their opening quote, which ``unquote`` removes."""
    quote_aware_split = (
        f"regexp_extract_all(concat(',', {record}), r'{_CELL_AFTER_COMMA}', 1)"
    )
    return f"""IF(contains({record}, '"'), {quote_aware_split}, split({record}, ','))"""


def unquote(cell: str) -> str:
    return f"""IF(startswith({cell}, '"'), replace(substring({cell}, 2), '""', '"'), {cell})"""


def parse_record(record: str) -> str:
    """Parse a record into an array of unquoted cells."""
    return f"transform({split_cells(record)}, cell -> {unquote('cell')})"
