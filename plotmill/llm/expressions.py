"""Helpers for operators implemented as a single SQL expression over a text column."""

from __future__ import annotations

from collections.abc import Mapping


def let(bindings: Mapping[str, str], body: str) -> str:
    """Build a SQL expression that evaluates each binding once, in order, and then evaluates ``body``.

    A column alias is not enough: the optimizer may inline it into a lambda and re-evaluate it per element.
    """
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body
