"""Quoting for SQL, and the clean-ups that text goes through before it is stored."""

from __future__ import annotations

from collections.abc import Iterable

# Characters with a meaning in bulk-load text: backslash, line feed, carriage return and tab.
CONTROL_CHARACTERS = r"\\\n\r\t"

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = ASCII_UPPER.lower()


def literal(value: str) -> str:
    """``value`` as a SQL string."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def quoted(name: str) -> str:
    """``name`` as a SQL identifier, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def is_in(text: str, values: Iterable[str]) -> str:
    """Whether ``text`` is exactly one of ``values``."""
    listed = ", ".join(literal(value) for value in values)
    return f"{text} IN ({listed})" if listed else "false"


def strip_control(text: str) -> str:
    """Delete, rather than escape, the characters that would break a line of bulk-load text."""
    is_clean = rf"{text} RLIKE r'\A(?>[^{CONTROL_CHARACTERS}]*)\z'"
    return (
        f"IF({is_clean}, {text}, regexp_replace({text}, r'[{CONTROL_CHARACTERS}]', ''))"
    )


def trim_whitespace(text: str) -> str:
    """Remove outer Unicode white space; ``trim`` alone knows only the plain space."""
    return rf"regexp_replace({text}, r'(?U)\A\s+|(?<!\s)\s+\z', '')"


def clean_name(text: str) -> str:
    """Tidy a hand-typed name: no-break spaces go wherever they are, other space at the ends."""
    return trim_whitespace(f"replace({text}, chr(160))")


def ascii_lower(text: str) -> str:
    """Lower-case A to Z and leave every other letter as it is."""
    general = f"translate({text}, '{ASCII_UPPER}', '{ASCII_LOWER}')"
    return f"IF(octet_length({text}) = length({text}), lower({text}), {general})"


def ascii_upper(text: str) -> str:
    """Upper-case a to z and leave every other letter as it is."""
    general = f"translate({text}, '{ASCII_LOWER}', '{ASCII_UPPER}')"
    return f"IF(octet_length({text}) = length({text}), upper({text}), {general})"
