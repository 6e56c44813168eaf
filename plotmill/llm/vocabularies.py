"""Shared tokenizer utilities for resolving vocabulary paths and caching frequent words."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

_CACHE_MAX_ENTRIES = 2**18
_CACHE_MAX_KEY_LENGTH = 40


def resolve_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path to ``name`` in ``folder`` (default: ``$TOKENIZER_DIR``). Executors never read the file."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "Name the folder of the vocabulary files, or set TOKENIZER_DIR."
        )
    return Path(folder, name)


class BoundedCache(dict):
    """Memoize a function's results for short strings. The cache is cleared when full to bound its size."""

    def __init__(self, function: Callable[[str], object]):
        self._function = function

    def __missing__(self, key: str):
        value = self._function(key)
        if len(key) <= _CACHE_MAX_KEY_LENGTH:
            if len(self) >= _CACHE_MAX_ENTRIES:
                self.clear()
            self[key] = value
        return value
