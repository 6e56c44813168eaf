"""Relative Lempel-Ziv parsing within one block of passages.

The block is indexed by a suffix array over its words. A passage's reference consists of all passages
in the block that come from earlier documents. A position's longest match in that reference is at
one of the two nearest earlier suffixes in the array (Kärkkäinen, Kempa and Puglisi, "Linear
time Lempel-Ziv factorization: simple, fast, small", 2013).
"""

from __future__ import annotations

import numpy as np

from plotmill.llm.words import Words


class ReferenceBlock:
    """Concatenated passages, each terminated by a unique sentinel so that matches cannot span passages."""

    def __init__(self, words: Words, doc_ids: np.ndarray):
        self._words = words
        passage_indices = np.arange(len(doc_ids))
        self._starts = words.bounds[:-1] + passage_indices
        self._ends = words.bounds[1:] + passage_indices
        symbols = np.insert(
            words.ids, words.bounds[1:], len(words.vocabulary) + passage_indices
        )
        self._ranks, suffix_array = _build_suffix_array(symbols)
        symbol_doc_ids = np.repeat(doc_ids, words.sizes + 1)
        self._neighbours = np.stack(
            [
                _find_earlier_doc_predecessors(order, symbol_doc_ids)
                for order in (suffix_array, suffix_array[::-1])
            ]
        )

    def longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return the length, in words, of the longest reference match starting at each position."""
        candidates = self._neighbours[:, positions]
        lengths = np.zeros(candidates.shape, np.int64)
        for level, ranks in reversed(list(enumerate(self._ranks))):
            lengths += (ranks[positions + lengths] == ranks[candidates + lengths]) * (
                1 << level
            )
        return lengths.max(axis=0)

    def factor_starts(self) -> np.ndarray:
        """Greedily parse all passages at once and return a mask of factor starts.

        A word missing from the reference forms its own factor.
        """
        is_start = np.zeros(self._ends[-1] + 1, bool)
        positions, ends = self._starts, self._ends
        while len(positions):
            is_start[positions] = True
            positions = positions + np.maximum(self.longest_match(positions), 1)
            positions, ends = positions[positions < ends], ends[positions < ends]
        return is_start

    def repeated_windows(self, window: int) -> np.ndarray:
        """Return a mask of the words that start a span of ``window`` words found in their reference.

        A window inside one factor always matches. One that crosses two boundaries cannot match, or the
        factor between them would have been longer. Only windows crossing one boundary need a lookup.
        """
        window_starts = np.flatnonzero(self._words.starts_run(window))
        positions = window_starts + self._words.owners[window_starts]
        factor_ids = np.cumsum(self.factor_starts())
        n_boundaries = factor_ids[positions + window - 1] - factor_ids[positions]
        is_repeated = np.zeros(len(self._words.ids), bool)
        is_repeated[window_starts[n_boundaries == 0]] = True
        is_repeated[window_starts[n_boundaries == 1]] = (
            self.longest_match(positions[n_boundaries == 1]) >= window
        )
        return is_repeated


def _build_suffix_array(symbols: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Sort suffixes by prefix doubling until all prefixes are distinct.

    Returns the rank arrays for prefix lengths 1, 2, 4, ... and the suffix array.
    """
    levels, ranks = [], symbols
    while True:
        rank_pairs = ranks.astype(np.int64) << 32 | np.roll(ranks, -(1 << len(levels)))
        levels.append(ranks)
        order = np.argsort(rank_pairs)
        is_new_rank = np.diff(rank_pairs[order], prepend=-1) != 0
        if is_new_rank.all():
            return levels, order
        ranks = np.empty_like(symbols)
        ranks[order] = np.cumsum(is_new_rank)


def _find_earlier_doc_predecessors(
    order: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Return each position's nearest predecessor in ``order`` that belongs to an earlier document.

    Positions without one map to the block's final sentinel, which matches nothing.
    """
    doc_ids = doc_ids[order]
    predecessors = np.arange(-1, len(order) - 1)
    unresolved = np.arange(1, len(order))
    while len(unresolved):
        unresolved = unresolved[
            doc_ids[predecessors[unresolved]] >= doc_ids[unresolved]
        ]
        predecessors[unresolved] = predecessors[predecessors[unresolved]]
        unresolved = unresolved[predecessors[unresolved] >= 0]
    nearest = np.empty_like(order)
    nearest[order] = np.where(predecessors >= 0, order[predecessors], len(order) - 1)
    return nearest
