"""Count unigram tokens without materializing them.

An Aho-Corasick automaton finds the vocabulary pieces in a text, ordered by end position and then
longest first. The Viterbi pass tracks only the best score and its token count, so it needs no
lattice or backtracking. As in unigram tokenizers, a later candidate must score strictly higher,
so ties go to the path with the longest final piece.
"""

from __future__ import annotations

import math
import re
from functools import cached_property
from operator import itemgetter
from pathlib import Path

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from sentencepiece import SentencePieceProcessor

from plotmill.llm.batches import as_strings, with_arrow_columns
from plotmill.llm.vocabularies import BoundedCache

# SentencePiece's whitespace marker, and its unknown-character penalty relative to the lowest piece score.
SPACE = "▁"
UNKNOWN_PENALTY = 10.0

_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def count_tokens(docs: DataFrame, counter: UnigramCounter) -> DataFrame:
    """Add ``n_tokens``, excluding BOS and EOS tokens. Null and empty texts have zero tokens."""
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(counter)
    return with_arrow_columns(
        docs,
        lambda texts: [list(map(broadcast_counter.value.count, as_strings(texts)))],
        "n_tokens bigint",
        "text",
    )


def count_tokens_by_group(
    docs: DataFrame, counter: UnigramCounter, *group_cols: str
) -> DataFrame:
    """Aggregate ``n_documents`` and ``n_tokens`` by ``group_cols``. Null keys form their own group."""
    grouped = count_tokens(docs, counter).groupBy(*group_cols)
    return grouped.agg(
        expr("count(*) AS n_documents"), expr("coalesce(sum(n_tokens), 0) AS n_tokens")
    )


class UnigramCounter:
    """Unigram token counter using a SentencePiece model's normalizer, pieces and scores.

    Scores are summed in double precision. A BPE model is also treated as a unigram model, so counts
    follow its highest-scoring segmentation, which may differ from the one its merge rules produce.
    """

    def __init__(self, model: bytes):
        self.model = model

    @classmethod
    def from_file(cls, path: str | Path) -> UnigramCounter:
        return cls(Path(path).read_bytes())

    def __getstate__(self) -> dict:
        return {"model": self.model}

    def count(self, text: str) -> int:
        normalized = self._processor.normalize(text)
        if self._splits_at_spaces:
            return sum(map(self._word_counts.__getitem__, _WORD.findall(normalized)))
        return self._viterbi(normalized)

    @cached_property
    def scores(self) -> dict[str, float]:
        """Scores keyed by piece, excluding special pieces that cannot match text."""
        processor = self._processor
        special_checks = (
            processor.is_unknown,
            processor.is_control,
            processor.is_byte,
            processor.is_unused,
        )
        regular_ids = (
            i
            for i in range(processor.vocab_size())
            if not any(check(i) for check in special_checks)
        )
        return {processor.id_to_piece(i): processor.get_score(i) for i in regular_ids}

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            automaton.add_word(piece, (len(piece), score, 1))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _alphabet(self) -> frozenset[str]:
        return frozenset(piece for piece in self.scores if len(piece) == 1)

    @cached_property
    def _unknown_score(self) -> float:
        return min(self.scores.values()) - UNKNOWN_PENALTY

    @cached_property
    def _falls_back_to_bytes(self) -> bool:
        return self._processor.is_byte(self._processor.piece_to_id("<0x00>"))

    @cached_property
    def _splits_at_spaces(self) -> bool:
        """Whether every segmentation splits at word boundaries, so words can be counted independently."""
        return SPACE in self.scores and not any(
            SPACE in piece.lstrip(SPACE) for piece in self.scores
        )

    @cached_property
    def _word_counts(self) -> BoundedCache:
        return BoundedCache(self._viterbi)

    def _viterbi(self, text: str) -> int:
        matches = self._automaton.iter(text)
        if not self._alphabet.issuperset(text):
            matches = sorted(
                [*matches, *self._unknown_characters(text)], key=itemgetter(0)
            )
        # Index -1 represents the empty prefix.
        best_scores = [-math.inf] * len(text) + [0.0]
        counts = [0] * (len(text) + 1)
        last_piece_known = [True] * (len(text) + 1)
        for end, (length, score, n_tokens) in matches:
            start = end - length
            if best_scores[start] + score > best_scores[end]:
                best_scores[end] = best_scores[start] + score
                counts[end] = counts[start] + (n_tokens or last_piece_known[start])
                last_piece_known[end] = n_tokens > 0
        return counts[len(text) - 1]

    def _unknown_characters(
        self, text: str
    ) -> list[tuple[int, tuple[int, float, int]]]:
        """Return a match for each out-of-vocabulary character.

        With byte fallback, each byte counts as one token. Otherwise the count is the sentinel 0,
        meaning that consecutive unknown characters collapse into a single token.
        """
        return [
            (
                position,
                (
                    1,
                    self._unknown_score,
                    len(character.encode()) * self._falls_back_to_bytes,
                ),
            )
            for position, character in enumerate(text)
            if character not in self._alphabet
        ]
