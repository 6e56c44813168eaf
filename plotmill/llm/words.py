"""Tokenize batches of text into flat word arrays and compute n-gram hashes."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from plotmill.llm.batches import as_bytes, as_lists

_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def byte_class(members: bytes) -> np.ndarray:
    """Return a boolean lookup table marking which byte values are in ``members``."""
    return np.isin(np.arange(256), list(members))


IS_SPACE = byte_class(b" \t\n\v\f\r")


@dataclass(frozen=True)
class Words:
    """Flattened, dictionary-encoded words for a batch of texts. Text ``i`` is ``ids[bounds[i]:bounds[i + 1]]``."""

    ids: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = tokens.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        bounds = tokens.offsets.to_numpy()
        # Drop the empty tokens produced by leading or trailing whitespace.
        empty_indices = np.flatnonzero(ids == pc.index(encoded.dictionary, "").as_py())
        return cls(
            np.delete(ids, empty_indices),
            encoded.dictionary,
            bounds - np.searchsorted(empty_indices, bounds),
        )

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, deterministic across tasks."""
        return hash_strings(self.vocabulary)[self.ids]

    def starts_run(self, length: int) -> np.ndarray:
        """Return a mask of the positions that start a full ``length``-word n-gram within their text."""
        return np.arange(len(self.ids)) + length <= np.repeat(
            self.bounds[1:], self.sizes
        )

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the words in each range, joined by spaces."""
        selected_words = self.vocabulary.take(self.ids[expand_ranges(starts, ends)])
        return pc.binary_join(
            as_lists(selected_words, ends - starts), pa.scalar(" ", selected_words.type)
        )


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, as_bytes(strings)), np.uint64, len(strings)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which every output bit depends on every input bit."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * np.uint64(_GOLDEN_RATIO_64)
    return values ^ (values >> np.uint64(29))


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length``-word n-gram starting at each position. Only valid where a full n-gram fits."""
    rolling_hashes, covered = hashes, 1
    for bit in bin(length)[3:]:
        rolling_hashes = rolling_hashes * np.uint64(
            pow(_GOLDEN_RATIO_64, covered, 2**64)
        ) + np.roll(rolling_hashes, -covered)
        covered *= 2
        if bit == "1":
            rolling_hashes = rolling_hashes * np.uint64(_GOLDEN_RATIO_64) + np.roll(
                hashes, -covered
            )
            covered += 1
    return mix64(rolling_hashes)


def expand_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Expand half-open ranges into one concatenated array of indices."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(ends - np.cumsum(sizes), sizes)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of consecutive true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort half-open ranges and merge those that overlap or are adjacent."""
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged
