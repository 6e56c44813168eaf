"""Evaluate document quality using two base rules and the fraction of each document that is content.

A conditional random field labels each line as content or boilerplate, from the line's surface
features and its neighbours' labels. The features are non-lexical, so one model covers all
space-delimited languages. Evaluation takes a single pass over the corpus, without a shuffle.
"""

from __future__ import annotations

import string
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from plotmill.llm.batches import (
    Columns,
    as_bytes,
    as_lists,
    map_bounded_batches,
    with_arrow_columns,
)
from plotmill.llm.line_crf import LineCrf
from plotmill.llm.words import Words, byte_class
from plotmill.operators.joins import union_all

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Character classes counted within words.
_CODE_POINT_START = ~byte_class(bytes(range(0x80, 0xC0)))
_SYMBOL = byte_class(b"#*$%&|<>")
_CAPITAL = byte_class(string.ascii_uppercase.encode())
_DIGIT = byte_class(string.digits.encode())
_PUNCTUATION = byte_class(string.punctuation.encode())
_PERIOD_OR_COMMA = byte_class(b".,")

N_FEATURES = 12

# Longer training examples are split into sequences of this many lines.
SEQUENCE_LINES = 32

_RESULT_SCHEMA = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, content_lines array<boolean>, content_share double, kept boolean"""


def evaluate_quality(
    docs: DataFrame, model: LineCrf, min_content_share: float = 0.5
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag to each document.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters in ``#*$%&|<>``,
    ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words
    in trigrams that repeat within the text. ``base_failed`` means fewer than 50 words, or over half
    of them in repeated trigrams. ``content_lines`` has one label per non-blank line, and
    ``content_share`` is the fraction of words that are in content lines. A document is kept if it
    passes the base rules and reaches ``min_content_share``.

    A null or blank text scores 0 on every metric and fails. Duplicate rows get identical results.
    """
    return with_arrow_columns(
        docs,
        partial(_evaluate_batch, model=model, min_share=min_content_share),
        _RESULT_SCHEMA,
        "text",
    )


def fit_line_model(examples: DataFrame, max_sequences: int = 2000) -> LineCrf:
    """Train the line model on ``text`` and ``is_content``, an array with one label per non-blank line.

    At most ``max_sequences`` sequences of ``SEQUENCE_LINES`` lines are sampled by hash. Examples
    whose labels are null or don't match the line count are skipped. Unless the sample contains both
    classes, the model labels every line as content.
    """
    sequences = map_bounded_batches(
        examples.select("text", "is_content"),
        _build_training_sequences,
        "features array<double>, labels array<boolean>",
    )
    sample = [
        (np.reshape(features, (-1, N_FEATURES)), np.array(labels))
        for features, labels in sequences.orderBy(xxhash64("features", "labels"))
        .limit(max_sequences)
        .collect()
    ]
    if len({label for _, labels in sample for label in labels}) < 2:
        return LineCrf(np.zeros(N_FEATURES), 0.0, np.zeros((2, 2)))
    return LineCrf.fit(sample)


def build_line_examples(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 2000,
    excerpt_lines: int = 4,
) -> DataFrame:
    """Build examples for ``fit_line_model`` from document-level labels (``doc_id``, ``quality`` 0 or 1).

    Samples up to ``max_documents`` per class by hash and takes ``excerpt_lines`` consecutive lines
    from each. Each example concatenates several excerpts, so that the model also sees transitions
    between content and boilerplate. Null labels and documents with conflicting labels are ignored.
    """
    mean_labels = labels.groupBy("doc_id").agg(expr("avg(quality) AS quality"))
    sample = union_all(
        mean_labels.where(f"quality = {quality}")
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
        for quality in (0, 1)
    )
    excerpts = (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .selectExpr(
            "doc_id",
            "quality",
            r"filter(split(text, '\n'), line -> line RLIKE r'\S') AS lines",
        )
        .selectExpr(
            "doc_id",
            "quality",
            f"slice(lines, 1 + pmod(hash(doc_id), greatest(1, size(lines) - {excerpt_lines - 1})), {excerpt_lines}) AS lines",
        )
        .groupBy("doc_id", "quality")
        .agg(expr("max(lines) AS lines"))
        .where("lines IS NOT NULL")
    )
    # Well below max_documents, excerpts rarely share a hash bucket, so each also goes into one of a few long examples.
    example_id = expr(
        f"explode(array(pmod(xxhash64(doc_id, 1), {max_documents // 2 + 1}), -1 - pmod(hash(doc_id), 16)))"
    )
    return (
        excerpts.withColumn("example", example_id)
        .groupBy("example")
        .agg(
            expr(
                "array_sort(collect_list(struct(xxhash64(doc_id, example), quality, lines))) AS runs"
            )
        )
        .selectExpr(
            r"array_join(flatten(runs.lines), '\n') AS text",
            "flatten(transform(runs, run -> array_repeat(run.quality = 1, size(run.lines)))) AS is_content",
        )
    )


class _Lines:
    """Statistics for the non-blank lines in a batch of texts. Text ``i`` has lines ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: pa.Array):
        line_lists = pc.split_pattern(texts.fill_null(""), "\n")
        lines = line_lists.flatten()
        self._words = words = Words.of(lines)
        text_indices = pc.list_parent_indices(line_lists).to_numpy()
        has_words = words.sizes > 0
        self.bounds = np.searchsorted(
            text_indices[has_words], np.arange(len(texts) + 1)
        )
        self._word_bounds = np.r_[0, words.bounds[1:][has_words]]
        self._spellings = np.frombuffer(b"".join(as_bytes(words.vocabulary)), np.uint8)
        self._spelling_bounds = np.r_[
            0, np.cumsum(pc.binary_length(words.vocabulary).to_numpy())
        ]

        self.n_words = words.sizes[has_words]
        self.n_chars = self._per_line(self._per_word(_CODE_POINT_START))
        self.n_symbols = self._per_line(self._per_word(_SYMBOL))
        self.n_repeat_words = self._per_line(
            _in_repeated_trigram(words.ids, text_indices[words.owners])
        )
        line_ids = lines.dictionary_encode().indices.to_numpy()
        self.is_duplicate = pd.Index(text_indices << 32 | line_ids).duplicated()[
            has_words
        ]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return _range_sums(values, self.bounds)

    def features(self) -> np.ndarray:
        word_ids = self._words.ids
        lengths = self._per_word(_CODE_POINT_START)
        period_comma_counts = self._per_word(_PERIOD_OR_COMMA)
        repeats_previous = word_ids == np.roll(word_ids, 1)
        repeats_previous[self._word_bounds[:-1]] = False
        char_counts = [
            self.n_symbols,
            *(
                self._per_line(self._per_word(char_class))
                for char_class in (_CAPITAL, _DIGIT, _PUNCTUATION)
            ),
        ]
        word_counts = [
            self.n_repeat_words,
            *map(
                self._per_line,
                (repeats_previous, lengths <= 3, period_comma_counts > 0),
            ),
        ]
        return np.column_stack(
            [
                np.log(self.n_words.clip(max=100)),
                np.log1p(self.n_chars / self.n_words),
                *(count / self.n_chars.clip(min=1) for count in char_counts),
                *(count / self.n_words for count in word_counts),
                period_comma_counts[self._word_bounds[1:] - 1] > 0,
                self.is_duplicate,
            ]
        )

    def _per_word(self, char_class: np.ndarray) -> np.ndarray:
        return _range_sums(char_class[self._spellings], self._spelling_bounds)[
            self._words.ids
        ]

    def _per_line(self, values: np.ndarray) -> np.ndarray:
        return _range_sums(values, self._word_bounds)


def _range_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.r_[0, np.cumsum(values, dtype=np.int64)][bounds])


def _in_repeated_trigram(word_ids: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Return a mask of the words that belong to a trigram occurring more than once in the same text."""
    starts = np.flatnonzero(texts[:-2] == texts[2:])
    n_ids = int(word_ids.max(initial=0)) + 1
    ngram_ids = texts[starts]
    for offset in range(3):
        ngram_ids = pd.factorize(ngram_ids * n_ids + word_ids[starts + offset])[0]
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    mask = np.zeros(len(word_ids), bool)
    mask[np.r_[starts, starts + 1, starts + 2]] = True
    return mask


def _evaluate_batch(texts: pa.Array, model: LineCrf, min_share: float) -> Columns:
    lines = _Lines(texts)
    features = lines.features()
    labels = [
        label
        for start, end in pairwise(lines.bounds)
        for label in model.decode(features[start:end])
    ]
    is_content = np.array(labels, bool)
    n_words = lines.per_text(lines.n_words)
    n_repeat_words = lines.per_text(lines.n_repeat_words)
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    content_share = lines.per_text(lines.n_words * is_content) / n_words.clip(min=1)
    return (
        n_words,
        *map(lines.per_text, (lines.n_chars, lines.n_symbols, lines.is_duplicate)),
        n_repeat_words,
        base_failed,
        as_lists(is_content, np.diff(lines.bounds)),
        content_share,
        ~base_failed & (content_share >= min_share),
    )


def _build_training_sequences(examples: pa.RecordBatch) -> Columns:
    lines = _Lines(examples["text"])
    features, sequences = lines.features(), ([], [])
    for (start, end), labels in zip(
        pairwise(lines.bounds), examples["is_content"].to_pylist()
    ):
        if labels and len(labels) == end - start and None not in labels:
            for offset in range(0, len(labels), SEQUENCE_LINES):
                sequences[0].append(
                    features[start:end][offset : offset + SEQUENCE_LINES].ravel()
                )
                sequences[1].append(labels[offset : offset + SEQUENCE_LINES])
    return sequences
